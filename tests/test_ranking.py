"""Row numbers of persons with very many rows, and the jobs that give them."""

import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from entrysnap.operators.ranking import RANGE_MS, numbered
from entrysnap.plans import snapshot_jobs
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, to_ms
import model
from test_against_model import _records, _spec


@pytest.mark.parametrize("newest_first", [False, True])
def test_one_person_with_half_of_the_rows(spark, newest_first):
    rng = random.Random(3)
    # Some rows share a time, and some persons have a single row.
    rows = [("hot" if i % 2 else f"p{rng.randrange(40)}", rng.randrange(30) * RANGE_MS // 4, i) for i in range(600)]
    df = spark.createDataFrame(rows, "p string, ms long, i int").select(
        "p", F.struct(F.col("ms").alias("ingest_ms"), "i").alias("ord"))
    got = {(r.p, r.ord.ingest_ms, r.ord.i): r.n for r in numbered(df, ["p"], "n", newest_first).collect()}
    want = {}
    for p in {r[0] for r in rows}:
        want |= {r: n for n, r in enumerate(sorted((r for r in rows if r[0] == p), reverse=newest_first), 1)}
    assert got == want


def test_object_history_and_timeline_match_the_model(spark):
    folder = data_dir("odd")
    spec = _spec(folder)
    rows = sorted((r for r in model.flatten(_records(folder), spec)[0] if r[spec.key] != ""), key=lambda r: r["ord"])
    items, objects = {}, {}
    for r in rows:
        if r["object_pos"] <= 0:
            items.setdefault(r[spec.key], []).append(r["ord"][1:5])
        if r["object_type"] and r["ingest_ms"] > to_ms(DEFAULT_AS_OF) - LOOKBACK_MS:
            objects.setdefault((r[spec.key], r["object_type"]), []).insert(0, r["ts"])
    timeline = {(r[spec.key], r.seq): (r.topic, r.partition, r.offset, r.item_pos)
                for r in snapshot_jobs.entity_timeline(spark, folder).collect()}
    assert timeline == {(k, i): place for k, places in items.items() for i, place in enumerate(places, 1)}
    history = {(r[spec.key], r.object_type, r["rank"]): r.version for r in snapshot_jobs.object_history(spark, folder).collect()}
    assert history == {(*k, i): ts for k, versions in objects.items() for i, ts in enumerate(versions, 1)}
