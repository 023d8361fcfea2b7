"""A snapshot refreshed batch by batch equals one computed from all records."""

import random
import tempfile

from pyspark.sql import functions as F

from entrysnap.operators import incremental as inc
from entrysnap.operators import messages as msg
from entrysnap.operators import snapshot as snap
from entrysnap.plans import snapshot_jobs, stream_jobs
from helpers import SMALL_SPEC, attr, obj, records, update
from test_job_guarantees import DAY, folder_with_topic, person


def random_message(rng):
    """A made-up update with values, objects and deletes of few persons and vehicles."""
    attrs = [attr("LoginName", rng.choice(["a", "b", "c", ""]))]
    attrs += [attr(name, rng.choice(["", "1", "2", "3"])) for name in ("Email", "MPPhoneMobile") if rng.random() < 0.5]
    for _ in range(rng.randint(0, 2)):
        deleted = [attr("VehicleDelete", "true")] if rng.random() < 0.3 else []
        attrs.append(obj("VEHICLE", attr("VehicleDescription", rng.choice("xyz")), attr("VehicleId", rng.choice(["1", "2", ""])), *deleted))
    return update("".join(attrs))


def test_any_batches_in_any_order_give_the_same_snapshot(spark):
    rng = random.Random(4)
    topic = records(spark, [random_message(rng) for _ in range(120)], 1_000, 1_000)
    rows = msg.change_rows(msg.prepare_records(topic, SMALL_SPEC), SMALL_SPEC).persist()
    for seed, lookback in ((1, 30_000), (2, 70_000), (3, 500_000)):
        batch = [random.Random(seed * 1000 + i).randrange(3) for i in range(120)]
        parts = None
        # Times of the runs; records from after a run's time wait for a later one.
        for run, as_of in enumerate((60_000, 60_000, 100_000)):
            # A tenth of the records comes again in each later run.
            offsets = [i for i, b in enumerate(batch) if b == run or (b < run and i % 10 == 0)]
            new = inc.snapshot_parts(rows.where(F.col("offset").isin(offsets)), SMALL_SPEC)
            parts = inc.merge_parts(new if parts is None else parts.unionByName(new), SMALL_SPEC, as_of, lookback).checkpoint()
            seen = [i for i, b in enumerate(batch) if b <= run]
            inside = (F.col("ingest_ms") > as_of - lookback) & (F.col("ingest_ms") <= as_of) & F.col("offset").isin(seen)
            want = snap.build_snapshot(rows.where(inside), SMALL_SPEC)
            got = inc.snapshot_from_parts(parts, SMALL_SPEC, as_of)
            assert got.columns == want.columns
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())), (seed, run)
    rows.unpersist()


def test_runs_go_on_where_the_last_one_ended(spark):
    start = 1_791_000_000_000
    folder = folder_with_topic(spark, records(spark, [person("a", "a@x"), person("b", "b@x")], start, DAY))
    location = tempfile.mkdtemp(prefix="entrysnap-refresh-")

    def run(as_of):
        table = stream_jobs.refresh_snapshot(spark, folder, as_of, 10 * DAY, "t_refreshed", location)
        assert table.columns == snapshot_jobs.snapshot_as_of(spark, folder).columns
        return {r.LoginName: r.Email for r in table.collect()}

    assert run(start + DAY) == {"a": "a@x", "b": "b@x"}
    late = records(spark, [person("b", "late@x"), person("c", "c@x")], start + DAY - 5, DAY, partition=1)
    late.write.mode("append").parquet(f"{folder}/entry_topic.parquet")
    assert run(start + 3 * DAY) == {"a": "a@x", "b": "b@x", "c": "c@x"}
    # No new record, but the first two have expired.
    assert run(start + 11 * DAY) == {"c": "c@x"}
    assert spark.table("t_refreshed").count() == 1
