"""Erasing persons from the raw log."""

import re
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from entrysnap.operators.erasure import cut_persons
from entrysnap.plans import log_jobs
from entrysnap.plans.common import Inputs
from entrysnap.sources.rawlog import RawLog, new_table_name, raw_log_rows
from entrysnap.sources.checkpoints import job_folder
from helpers import attr, obj, records, update

LOGIN = frozenset({"gone"})


def item(*parts):
    return f"<EntryItem><EntryName>u</EntryName>{''.join(parts)}</EntryItem>"


def test_elements_are_cut_and_all_else_stays():
    mine, other = item(attr("LoginName", " Gone\n")), item(attr("LoginName", "gone.not"), attr("Email", "gone"))
    head, tail = "﻿## <?xml version='1.0'?><!-- <EntryItem> ü --><n:UpdateEntryRequest xmlns:n='x>y' a=\"<\">".replace('a="<"', "a='>'"), "\n</n:UpdateEntryRequest> junk"
    noise = "<![CDATA[<EntryItem>]]>"
    assert cut_persons(head + mine + noise + other + mine + tail, "LoginName", LOGIN) == {
        "payload": head + noise + other + tail, "items_removed": 2, "objects_removed": 0}
    # Objects go from items that stay; a second value counts too, an object's login doesn't erase its item.
    pet, child = obj("PETS", attr("LoginName", "x", "GONE")), obj("CHILDREN", attr("Other", "gone"))
    kept = item(attr("LoginName", "a"), child)
    assert cut_persons(head + item(attr("LoginName", "a"), pet, child, pet) + tail, "LoginName", LOGIN) == {
        "payload": head + kept + tail, "items_removed": 0, "objects_removed": 2}
    assert cut_persons(head + mine + tail, "LoginName", LOGIN) == {"payload": None, "items_removed": 1, "objects_removed": 0}
    add = f"<AddEntryRequest>{attr('LoginName', 'a')}<Seq/>{pet}</AddEntryRequest>"
    assert cut_persons(add, "LoginName", LOGIN)["payload"] == add.replace(pet, "")
    assert cut_persons(add, "LoginName", frozenset({"a"})) == {"payload": None, "items_removed": 1, "objects_removed": 0}
    assert cut_persons("<UpdateEntryRequest>" + mine, "LoginName", LOGIN)["payload"] is None


def test_a_person_is_erased_from_the_log(spark):
    both = update(attr("LoginName", "Gone "), attr("LoginName", "stays"))
    texts = [both, update(attr("LoginName", "gone")), update(attr("LoginName", "stays")), "note: GONE!", "begone", "gone1", None,
             "<StatusNotice>gone</StatusNotice>", update(attr("Email", "gone")), "<UpdateEntryRequest>gone</UpdateEntryRequest>"]
    inp = Inputs.load(spark, data_dir("sf0.001"))
    log = RawLog(spark, new_table_name("erased"), job_folder(spark, "erased"))
    # The second record is the only one of its day.
    rows = raw_log_rows(records(spark, texts)).withColumn("ingest_date", F.when(F.col("offset") == 1, "2020-02-02").otherwise("2020-01-01").cast("date"))
    log.append(rows)
    found = log_jobs.erase_from_log(log, inp, ["gone"])
    assert sorted(map(tuple, found.collect())) == [
        ("t", 0, 0, "rewritten", 1, 0), ("t", 0, 1, "dropped", 1, 0), ("t", 0, 3, "dropped", 0, 0), ("t", 0, 7, "dropped", 0, 0)]
    left = {r.offset: r.payload for r in log.read().collect()}
    assert left == {0: both.replace(both[both.index("<EntryItem>"):both.index("</EntryItem>") + 12], "")} | {
        i: texts[i] for i in (2, 4, 5, 6, 8, 9)}
    assert log.partitions() == ["2020-01-01"] and log.read().columns[-1] == "ingest_date"
    assert log_jobs.erase_from_log(log, inp, ["gone"]).count() == 0
    with pytest.raises(ValueError):
        log_jobs.erase_from_log(log, inp, [" "])


def model(payload, login):
    """The erasure of one payload by element trees: (action, items, objects) or None."""
    text = re.sub(r"^[^\w<]+<", "<", payload).strip()
    root = re.match(r"<(?:\w+:)?(\w+)", text)
    # What follows the root element doesn't count.
    whole = root and re.match(rf"(?s).*</(?:\w+:)?{root[1]}\s*>", text)
    text = whole[0] if whole else text
    try:
        tree = ET.fromstring(text)
    except ET.ParseError:
        tree = None
    if tree is None or root[1] not in ("AddEntryRequest", "UpdateEntryRequest", "AddEntryExRequest"):
        return ("dropped", 0, 0) if re.search(rf"(?i)(?<![^\W_]){re.escape(login)}(?![^\W_])", payload) else None

    def children(e, name):
        return [c for c in e if c.tag.rpartition("}")[2] == name]

    def has(e):
        return any("".join(v.itertext()).strip().lower() == login for a in children(e, "Attribute")
                   if children(a, "Name") and children(a, "Name")[0].text == "LoginName" for v in children(a, "Value"))

    items = [tree] if root[1] == "AddEntryRequest" else children(tree, "EntryItem")
    left = [i for i in items if not has(i)]
    objects = sum(has(o) for i in left for o in children(i, "Object"))
    if len(left) == len(items) and not objects:
        return None
    return ("rewritten" if left else "dropped", len(items) - len(left), objects)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_log_against_a_model(spark, scale):
    inp = Inputs.load(spark, data_dir(scale))
    rows = raw_log_rows(inp.topic()).where("payload IS NOT NULL").collect()
    want = {(r.topic, r.partition, r.offset): f for r in rows if (f := model(r.payload, "qa.loadprobe"))}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in log_jobs.erase_persons(spark, data_dir(scale)).collect()}
    assert {k: (want.get(k), got.get(k)) for k in want.keys() | got.keys() if want.get(k) != got.get(k)} == {}
    assert len(got) > 50
