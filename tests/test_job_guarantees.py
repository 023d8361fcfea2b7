"""What jobs promise on small, made-up topics."""

import os
import tempfile
from datetime import datetime, timezone

import pytest

from conftest import data_dir
from entrysnap.operators.components import connected_components
from entrysnap.operators import delivery
from entrysnap.plans import forward_jobs, report_jobs, snapshot_jobs
from entrysnap.sources.tables import distinct_records, read_topic
from entrysnap.sources.versioned import replace_table
from entrysnap.spec import EntitySpec
from helpers import attr, records, update

DAY = 86_400_000


def folder_with_topic(spark, topic):
    """A data folder with this topic and the usual configuration tables."""
    folder = tempfile.mkdtemp(prefix="entrysnap-topic-")
    topic.write.parquet(f"{folder}/entry_topic.parquet")
    for name in ("spec_fields", "forward_routes"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def person(login, email):
    return update(attr("LoginName", login) + attr("Email", email))


def test_a_person_who_arrives_between_two_snapshots_is_added(spark):
    start = int(datetime(2026, 11, 10, tzinfo=timezone.utc).timestamp() * 1000)
    topic = records(spark, [person("old", "a@x"), person("new", "b@x"), person("old", "c@x")], start, 10 * DAY)
    folder = folder_with_topic(spark, topic.union(topic))
    rows = snapshot_jobs.snapshot_diff(spark, folder).collect()
    got = {(r.LoginName, r.column_name): (r.change, r.old_value, r.new_value) for r in rows}
    assert len(got) == len(rows)
    assert got["new", "Email"] == ("added", None, "b@x")
    assert got["old", "Email"] == ("changed", "a@x", "c@x")
    before = snapshot_jobs.snapshot_as_of(spark, folder).collect()
    assert [(r.LoginName, r.Email) for r in before] == [("old", "a@x")]
    later = snapshot_jobs.snapshot_as_of(spark, folder, upper_bound="none").collect()
    assert sorted((r.LoginName, r.Email) for r in later) == [("new", "b@x"), ("old", "c@x")]


def test_every_heavy_person_is_reported(spark):
    # 30 equally frequent persons and many rare ones.
    topic = records(spark, [person(f"p{i % 30:02}", "x") for i in range(90)] + [person(f"rare{i}", "x") for i in range(20)])
    rows = report_jobs.approx_top_persons(spark, folder_with_topic(spark, topic), k=20).collect()
    assert [(r.rank, r.LoginName, r.count_est) for r in rows] == [(i + 1, f"p{i:02}", 3) for i in range(30)]


def test_a_long_chain_is_one_component(spark):
    edges = [(f"n{i:03}", f"n{i + 1:03}") for i in range(200)] + [("x", "y"), ("z", "z"), ("z", None)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert found == {f"n{i:03}": "n000" for i in range(201)} | {"x": "x", "y": "x"}


def test_a_missing_object_type_is_taken_from_the_neighbours():
    def row(i, name, kind, role="field"):
        return {"column_name": name, "change_position": i, "section": "object", "object_type": kind, "role": role,
                "snapshot_position": None}

    login = row(0, "LoginName", None, "entity_key") | {"section": "scalar"}
    rows = [login, row(1, "CarId", "CAR", "id"), row(2, "CarColour", None), row(3, "CarVin", "CAR"), row(4, "PetId", "PET", "id")]
    assert EntitySpec.from_rows(rows).objects[0].fields == ("CarId", "CarColour", "CarVin")
    rows[3]["object_type"] = None
    with pytest.raises(ValueError, match="CarColour"):
        EntitySpec.from_rows(rows)


def test_a_failed_replacement_leaves_the_table_readable(spark):
    location = tempfile.mkdtemp(prefix="entrysnap-table-")
    first = replace_table(spark.range(5), "t_replaced", location)
    with pytest.raises(Exception, match="made up"):
        replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('made up'), id) AS id"), "t_replaced", location)
    assert spark.table("t_replaced").count() == first.count() == 5
    # A new version may be computed from the table itself.
    assert replace_table(spark.table("t_replaced").where("id < 2"), "t_replaced", location).count() == 2
    assert spark.table("t_replaced").count() == 2
    with pytest.raises(ValueError, match="other columns"):
        replace_table(spark.range(3).toDF("other"), "t_replaced", location)


def test_older_configuration_files_give_the_same_spec():
    old = {"systeminfo": ["From"], "singles": ["LoginName", "Email"], "objectnames": ["CAR", "PET"],
           "objectkeys": [["CarVin", "CarId", "CarDelete"], ["PetId"]], "mains": ["CarId", "PetId"],
           "dels": ["CarDelete", ""]}
    new = {"header": ["From"], "scalars": ["LoginName", "Email"],
           "objects": [{"name": "CAR", "fields": ["CarVin", "CarId", "CarDelete"], "id": "CarId", "delete": "CarDelete"},
                       {"name": "PET", "fields": ["PetId"], "id": "PetId"}]}
    assert EntitySpec.from_json(old) == EntitySpec.from_json(new)


def test_what_a_resend_delivers_is_not_sent_again(spark):
    class Accepting(delivery.Transport):
        def send(self, url, key, envelope, hint):
            return "ok"

    # Made-up attempts: offset 0 was delivered, 1 failed, 2 was never tried, 3 has no route.
    folder = folder_with_topic(spark, records(spark, [person("a", "x"), person("b", "x"), person("c", "x"), "junk"]))
    spark.sql("""SELECT 't' topic, 0 partition, offset, 1 attempt, timestamp'2026-10-01' attempted_at, 'https://x.invalid'
                 endpoint_url, if(offset = 0, 'ok', 'error') outcome FROM VALUES (0L), (1L) AS t(offset)"""
              ).write.parquet(f"{folder}/delivery_outcomes.parquet")
    first = forward_jobs.resend_failed_deliveries(spark, folder, "t_outcomes", Accepting)
    assert sorted((r.offset, r.last_outcome, r.next_attempt) for r in first.collect()) == [(1, "error", 2), (2, "none", 1)]
    assert forward_jobs.resend_failed_deliveries(spark, folder, "t_outcomes", Accepting).count() == 0
    state = {r.offset: (r.attempts, r.delivered) for r in forward_jobs.delivery_status(spark, folder, "t_outcomes").collect()}
    assert state == {0: (1, True), 1: (2, True), 2: (1, True)}


def test_resends_within_a_minute_are_found(spark):
    # Made-up requests: (id, second of arrival, client, envelope).
    requests = [(1, 0, "a", "<x/>"), (2, 5, "a", "<x/>"), (3, 50, "a", "<x/>"), (4, 6, "b", "<x/>"), (5, 7, "a", "<y/>"),
                (6, 111, "a", "<x/>"), (7, 111, "b", "<x/>"), (8, 200, "a", "<z/>"), (9, 261, "a", "<z/>")]
    folder = folder_with_topic(spark, records(spark, []))
    spark.createDataFrame(requests, "request_id long, s long, client_addr string, envelope string").selectExpr(
        "request_id", "timestamp_seconds(s) AS received_at", "client_addr", "envelope"
    ).write.parquet(f"{folder}/gateway_requests.parquet")
    found = forward_jobs.gateway_resend_detection(spark, folder).collect()
    assert sorted(map(tuple, found)) == [(2, 1, 5_000), (3, 4, 44_000), (4, 2, 1_000), (7, 6, 0)]


@pytest.mark.parametrize("broadcast_rows", [100_000, 0])
def test_replays_are_dropped_without_moving_payloads(spark, broadcast_rows):
    topic = read_topic(spark, data_dir("odd"))
    once = distinct_records(topic, broadcast_rows)
    want = topic.dropDuplicates(["topic", "partition", "offset"]).select(once.columns)
    assert once.count() == want.count() < topic.count()
    assert once.exceptAll(want).isEmpty()
    if broadcast_rows:
        plan = once._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastExchange" in plan and "Exchange hashpartitioning" not in plan


def test_the_audit_log_lasts(spark):
    folder = folder_with_topic(spark, records(spark, [person("a", "x"), person("b", "y")]))
    log = tempfile.mkdtemp(prefix="entrysnap-audit-")
    lines = [r.line for _ in range(2) for r in forward_jobs.append_audit_log(spark, folder, log).collect()]
    assert len(lines) == 4 and sorted(r.value for r in spark.read.text(log).collect()) == sorted(lines)
