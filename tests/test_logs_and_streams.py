"""Raw log maintenance and the relay stream on made-up records."""

import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from conftest import data_dir
from entrysnap.operators import delivery as dl
from entrysnap.plans import stream_jobs
from entrysnap.sources import rawlog
from entrysnap.sources.tables import Route, Routes
from entrysnap.streaming import relay as rs
from entrysnap.streaming.replays import BLOCK, add_offsets
from helpers import SMALL_SPEC, attr, records, update

ROUTES = Routes((Route("add_ex", "AddEntryExRequest", "https://a.example.invalid/x", "urn:x", False),
                 Route("update", "UpdateEntryRequest", "https://a.example.invalid/u", "urn:x", True),
                 Route("add", "AddEntryRequest", "https://a.example.invalid/a", "urn:x", False)))


def _log(spark, name):
    return rawlog.RawLog(spark, rawlog.new_table_name(name), tempfile.mkdtemp(prefix="entrysnap-log-"))


def _payloads(n):
    return [update(attr("LoginName", f"u{i % 3}")) for i in range(n)] + [None, "junk"]


def test_append_is_idempotent_and_keeps_every_record(spark):
    recs = records(spark, _payloads(20), step_ms=3_600_000 * 5)
    log = _log(spark, "t_append")
    log.append(rawlog.raw_log_rows(recs.unionByName(recs)))
    log.append(rawlog.raw_log_rows(recs))
    rows = log.read()
    assert rows.count() == 22
    assert rows.where(F.col("payload").isNull()).count() == 1


def test_an_append_that_died_before_registering_its_partition_is_not_doubled(spark):
    recs = rawlog.raw_log_rows(records(spark, _payloads(20)))
    log = _log(spark, "t_crash")
    log.append(recs)
    # The files stay in place, as after a crash between writing and registering.
    spark.sql(f"ALTER TABLE {log.table} DROP PARTITION (ingest_date='1970-01-01')")
    assert log.read().count() == 0
    log.append(recs)
    assert log.read().count() == 22


def test_compaction_keeps_contents(spark):
    recs = records(spark, _payloads(30), step_ms=3_600_000 * 3)
    log = _log(spark, "t_compact")
    for i in range(3):
        log.append(rawlog.raw_log_rows(recs.where(F.col("offset") < (i + 1) * 10)))
    before = sorted(tuple(r) for r in log.read().collect())
    log.compact(max_files=1)
    after = sorted(tuple(r) for r in log.read().collect())
    assert before == after
    for day in log.partitions():
        files = log.read().where(F.col("ingest_date") == F.lit(day).cast("date")).inputFiles()
        assert len(files) <= 1


def test_compaction_makes_files_of_one_size(spark):
    payloads = [update(attr("LoginName", f"u{i}") + attr("Email", "x" * 1000)) for i in range(330)]
    # Two days: 300 records and 30.
    log = _log(spark, "t_sizes")
    log.append(rawlog.raw_log_rows(records(spark, payloads, step_ms=287_999)))
    log.compact(file_bytes=30 * len(payloads[0]))
    rows = log.read().groupBy("ingest_date", F.input_file_name().alias("file")).count().collect()
    sizes = {day: sorted(r["count"] for r in rows if str(r.ingest_date) == day) for day in ("1970-01-01", "1970-01-02")}
    assert len(sizes["1970-01-01"]) == 10 and sizes["1970-01-01"][-1] < 60 and sizes["1970-01-02"] == [30]
    log.compact(file_bytes=30 * len(payloads[0]), max_files=2)
    assert log.read().select("ingest_date", F.input_file_name()).distinct().count() == 3


def test_purge_drops_whole_old_partitions(spark):
    recs = records(spark, _payloads(10), start_ms=0, step_ms=86_400_000)
    log = _log(spark, "t_purge")
    log.append(rawlog.raw_log_rows(recs))
    log.purge_before("1970-01-05")
    days = sorted(str(r.ingest_date) for r in log.read().select("ingest_date").distinct().collect())
    assert days[0] == "1970-01-05" and len(days) == 8


def test_relay_restart_neither_loses_nor_repeats(spark):
    base = tempfile.mkdtemp(prefix="entrysnap-relay-")
    src = os.path.join(base, "topic")
    first = records(spark, _payloads(10))
    first.write.parquet(os.path.join(src, "wave1"))
    log = _log(spark, "t_relay")
    relay = rs.Relay(spark, SMALL_SPEC, ROUTES, log, os.path.join(base, "out"))
    ckpt = os.path.join(base, "checkpoint")
    relay.run(rs.read_topic_stream(spark, src + "/*"), ckpt)
    # Second wave: replays of three records and new ones.
    second = records(spark, _payloads(15)).where(F.col("offset") >= 7)
    second.write.parquet(os.path.join(src, "wave2"))
    relay.run(rs.read_topic_stream(spark, src + "/*"), ckpt)
    relay.run(rs.read_topic_stream(spark, src + "/*"), ckpt)
    logged = relay.logged()
    assert logged.count() == logged.select("offset").distinct().count() == 17
    statuses = spark.read.parquet(os.path.join(base, "out", "delivery"))
    assert statuses.where(F.col("idempotency_key") == "t:0:3").count() >= 1


def all_but(offset):
    """A transport that takes every record but this one."""
    class Picky(dl.Transport):
        def send(self, url, key, envelope, hint):
            return "error" if key.endswith(f":{offset}") else "ok"
    return Picky


def test_replays_in_later_batches_are_sent_again_only_if_they_failed(spark):
    base = tempfile.mkdtemp(prefix="entrysnap-relay-")
    log = _log(spark, "t_replays")
    relay = rs.Relay(spark, SMALL_SPEC, ROUTES, log, os.path.join(base, "out"), all_but(8))
    for wave, low in enumerate((0, 7)):
        records(spark, _payloads(10 + 5 * wave)).where(F.col("offset") >= low).write.parquet(f"{base}/topic/wave{wave}")
        relay.run(rs.read_topic_stream(spark, base + "/topic/*"), base + "/checkpoint")
    sent = [r.offset for r in spark.read.parquet(base + "/out/delivery").where("status IN ('ok', 'error')").collect()]
    assert sorted(sent) == sorted([*range(15), 8])


def test_a_batch_that_fails_after_logging_is_repeated(spark):
    base = tempfile.mkdtemp(prefix="entrysnap-relay-")
    records(spark, _payloads(10)).write.parquet(f"{base}/topic/wave")
    log = _log(spark, "t_midbatch")
    relay = rs.Relay(spark, SMALL_SPEC, ROUTES, log, os.path.join(base, "out"), dl.UnreachableTransport)
    with pytest.raises(StreamingQueryException):
        relay.run(rs.read_topic_stream(spark, base + "/topic/*"), base + "/checkpoint")
    assert log.read().count() == 12
    relay.transport_factory = all_but(8)
    relay.run(rs.read_topic_stream(spark, base + "/topic/*"), base + "/checkpoint")
    assert log.read().count() == 12
    assert spark.read.parquet(base + "/out/delivery").where("status = 'ok'").count() == 9


def test_a_restart_repeats_only_the_batch_that_failed(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="entrysnap-restart-")
    for name in ("spec_fields", "forward_routes", "delivery_outcomes"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    records(spark, _payloads(28)).repartition(3).write.parquet(f"{folder}/entry_topic.parquet")
    taken, process = [], rs.Relay.process_batch

    def counted(self, batch, batch_id):
        taken.append((batch_id, batch.count()))
        process(self, batch, batch_id)

    monkeypatch.setattr(rs.Relay, "process_batch", counted)
    monkeypatch.setattr(stream_jobs, "RELAY_BATCH_BYTES", 1, raising=False)
    assert stream_jobs.resume_stream(spark, folder).count() == 30
    assert [i for i, _ in taken] == [0, 0, 1, 2] and sum(n for _, n in taken[1:]) == 30


def test_send_errors_become_statuses(spark):
    class Flaky(dl.Transport):
        def send(self, url, key, envelope, hint):
            if key.endswith(":1"):
                raise ConnectionError("made up for the test")
            return "ok"

    df = spark.createDataFrame([("t", 0, i, "https://x.invalid", f"t:0:{i}", None if i == 2 else "<e/>")
                                for i in range(4)],
                               "topic string, partition int, offset bigint, endpoint_url string, "
                               "idempotency_key string, envelope string")
    got = {r.offset: r.status for r in dl.send_envelopes(df, Flaky).collect()}
    assert got == {0: "ok", 1: "error: ConnectionError", 2: "not_rendered", 3: "ok"}


def test_seen_offsets_are_kept_as_ranges():
    rng = random.Random(1)
    starts = ends = np.zeros(0, np.int64)
    left = list(range(200))
    rng.shuffle(left)
    while left:
        taken, left = left[:9], left[9:]
        starts, ends = add_offsets(starts, ends, np.array(taken))
        seen = set(range(200)) - set(left)
        assert [x for s, e in zip(starts, ends) for x in range(s, e)] == sorted(seen)
        assert all(e < s for e, s in zip(ends, starts[1:]))
    assert (starts.tolist(), ends.tolist()) == ([0], [200])


def test_replays_are_told_over_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="entrysnap-replays-")
    waves = [[0, 1, 2, 2, 5], [1, 3, 5, BLOCK, BLOCK + 1], [4, 3, BLOCK + 1, BLOCK - 1]]
    recs = records(spark, ["x"])
    for i, offsets in enumerate(waves):
        wave = recs.drop("offset").join(spark.createDataFrame([(o,) for o in offsets], "offset long"))
        wave.select(recs.columns).coalesce(1).write.parquet(f"{base}/topic/wave{i}")
        stream = rs.partition_progress_stream(rs.read_topic_stream(spark, base + "/topic/*", max_files_per_trigger=1))
        got = rs.aggregate_stream(stream, rs.partition_progress, base + "/progress").collect()
        rows = [o for w in waves[:i + 1] for o in w]
        assert [(r.records, r.replays, r.min_offset, r.max_offset) for r in got] == [
            (len(set(rows)), len(rows) - len(set(rows)), 0, max(rows))]
