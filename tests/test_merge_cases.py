"""Hand-worked merge cases on small made-up messages."""

from pyspark.sql import functions as F

from entrysnap.operators import messages as msg
from entrysnap.operators import snapshot as snap
from helpers import SMALL_SPEC, attr, obj, records, update


def _rows(spark, payloads, **kw):
    return msg.change_rows(msg.prepare_records(records(spark, payloads, **kw), SMALL_SPEC), SMALL_SPEC)


def _vehicle(*fields):
    names = ("VehicleDescription", "VehicleId", "VehicleDelete")
    return obj("VEHICLE", *(attr(n, v) for n, v in zip(names, fields) if v is not None))


HISTORY = [
    update(attr("LoginName", "u1") + attr("Email", "a@example.org") + attr("MPPhoneMobile", "0001")
           + _vehicle("red", "v1", None)),
    update(attr("LoginName", "u1") + attr("MPPhoneMobile", "") + _vehicle("blue", "v2", None)),
    update(attr("LoginName", "u1") + attr("Email", "b@example.org") + _vehicle(None, "v1", "true")),
    update(attr("LoginName", "u1") + _vehicle("green", "v1", None)),
    update(attr("LoginName", "u1") + _vehicle("blue", "v2", None)),
    update(attr("LoginName", "u1") + _vehicle("navy", "v2", None)),
    update(attr("LoginName", "u1") + _vehicle(None, "v3", None)),
]


def test_merge_history(spark):
    row = snap.build_snapshot(_rows(spark, HISTORY), SMALL_SPEC).collect()[0]
    assert row.Email == "b@example.org"
    assert row.MPPhoneMobile == "0001"
    assert row.VEHICLE == ";v3;;#\nnavy;v2;;#\nblue;v2;;#\ngreen;v1;;"


def test_merge_history_legacy_modes(spark):
    row = snap.build_snapshot(_rows(spark, HISTORY), SMALL_SPEC, legacy=True, presence="first_field").collect()[0]
    assert row.VEHICLE == "navy;v2;;blue;v2;;#\ngreen;v1;;#\n"


def test_merge_ignores_row_order_and_replays(spark):
    rows = _rows(spark, HISTORY)
    shuffled = rows.unionByName(rows).repartition(5)
    a = snap.build_snapshot(rows, SMALL_SPEC).collect()
    b = snap.build_snapshot(shuffled, SMALL_SPEC).collect()
    assert a == b


def test_repeated_attribute_last_wins_first_value(spark):
    payloads = [update(attr("LoginName", "u1") + attr("Email", "a", "b") + attr("Email", "c", "d"))]
    assert snap.build_snapshot(_rows(spark, payloads), SMALL_SPEC).collect()[0].Email == "c"


def test_values_kept_exactly(spark):
    payloads = [update(attr("LoginName", "u1") + attr("Email", "007")),
                update(attr("LoginName", "u2") + attr("Email", " ")),
                update(attr("LoginName", "u3") + attr("Email", "a &amp; b"))]
    got = {r.LoginName: r.Email for r in snap.build_snapshot(_rows(spark, payloads), SMALL_SPEC).collect()}
    assert got == {"u1": "007", "u2": " ", "u3": "a & b"}


def test_only_exact_true_deletes_and_only_own_entity(spark):
    payloads = [update(attr("LoginName", "u1") + _vehicle("red", "v1", None)),
                update(attr("LoginName", "u1") + _vehicle("x", "v1", "TRUE")),
                update(attr("LoginName", "u2") + _vehicle("y", "v1", "true"))]
    got = {r.LoginName: r.VEHICLE for r in snap.build_snapshot(_rows(spark, payloads), SMALL_SPEC).collect()}
    assert got["u1"] == "x;v1;TRUE;#\nred;v1;;"
    assert got["u2"] == ""


def test_two_items_two_objects_each(spark):
    item1 = attr("LoginName", "u1") + _vehicle("a", "v1", None) + _vehicle("b", "v2", None)
    item2 = attr("LoginName", "u2") + _vehicle("c", "v3", None) + _vehicle("d", "v4", None)
    rows = _rows(spark, [update(item1, item2)]).select("LoginName", "item_pos", "object_pos",
                                                      F.col("object_values")[1].alias("id")).collect()
    assert sorted(tuple(r) for r in rows) == [("u1", 0, 0, "v1"), ("u1", 0, 1, "v2"),
                                               ("u2", 1, 0, "v3"), ("u2", 1, 1, "v4")]


def test_object_attribute_never_sets_scalars(spark):
    payloads = [update(attr("LoginName", "u1") + obj("VEHICLE", attr("LoginName", "evil"), attr("VehicleId", "v1"))
                       + obj("PETS", attr("Email", "pet@example.org")))]
    row = snap.build_snapshot(_rows(spark, payloads), SMALL_SPEC).collect()[0]
    assert (row.LoginName, row.Email, row.VEHICLE) == ("u1", "", ";v1;;")


def test_rejects_and_blank_keys(spark):
    payloads = [None, "", "abc<UpdateEntryRequest/>", "<UpdateEntryRequest><EntryItem>",
                "<DeleteEntryRequest/>", "<UpdateEntryRequest></UpdateEntryRequest>",
                update("<Seq>1</Seq>").replace("<EntryName>user</EntryName>", ""),
                update(attr("LoginName", "u1") + "<Attribute><Name>Email</Name></Attribute>"),
                "﻿## " + update(attr("LoginName", "u9")) + " trailing junk",
                update(attr("Email", "nokey@example.org"))]
    prep = msg.prepare_records(records(spark, payloads), SMALL_SPEC)
    reasons = [r.reject_reason for r in prep.orderBy("offset").collect()]
    assert reasons == ["null", "unparseable", "unparseable", "unparseable", "unrouted", "no_items",
                       "no_entry_name", "no_value", None, None]
    snapshot = snap.build_snapshot(msg.change_rows(prep, SMALL_SPEC), SMALL_SPEC).collect()
    assert [r.LoginName for r in snapshot] == ["u9"]


def test_lookback_bound_is_strict(spark):
    recs = records(spark, [update(attr("LoginName", "u1"))] * 3, start_ms=9_999, step_ms=1)
    kept = snap.filter_lookback(recs, as_of_ms=20_000, lookback_ms=10_001).select("offset").collect()
    assert [r.offset for r in kept] == [1, 2]


def test_version_ids_repeatable(spark):
    a = _rows(spark, HISTORY).select("ts").collect()
    b = _rows(spark, HISTORY).select("ts").collect()
    assert a == b and all("@" in r.ts for r in a)
