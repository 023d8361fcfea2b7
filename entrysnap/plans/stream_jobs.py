"""Streaming jobs over the change topic: each runs its stream over all
records available now (``availableNow``) with its checkpoint in a fresh
folder, then returns the result it wrote."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.operators import delivery as dl
from entrysnap.plans.common import DEFAULT_AS_OF, LOOKBACK_MS, Inputs, to_ms
from entrysnap.plans.snapshot_jobs import with_header_list
from entrysnap.sources import rawlog
from entrysnap.sources.checkpoints import job_folder
from entrysnap.sources.tables import table_path
from entrysnap.streaming import relay as rs
from entrysnap.streaming.refresh import RefreshedSnapshot

ID = ["topic", "partition", "offset"]

#: Topic files that the relay takes at once, in bytes: what it keeps in memory meanwhile, and
#: what it repeats after a stop.
RELAY_BATCH_BYTES = 256 * 1024 * 1024


def _stream(inp: Inputs, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    return rs.read_topic_stream(inp.spark, table_path(inp.folder, "entry_topic"), max_files_per_trigger=max_files_per_trigger,
                                max_bytes_per_trigger=max_bytes_per_trigger)


def read_message_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream, payloads as text, written to a table."""
    inp = Inputs.load(spark, folder)
    out = job_folder(spark, "message_stream")
    rs.run_to_end(rs.payload_stream(_stream(inp)).writeStream.format("parquet").option("path", out + "/data")
                  .option("checkpointLocation", out + "/checkpoint"))
    return spark.read.parquet(out + "/data")


def _relay(inp: Inputs, out: str, transport_factory=dl.RecordedOutcomeTransport) -> rs.Relay:
    log = rawlog.RawLog(inp.spark, rawlog.new_table_name("relay_log"), out + "/raw_log")
    hints = dl.first_attempt_outcomes(inp.table("delivery_outcomes"))
    return rs.Relay(inp.spark, inp.spec, inp.routes, log, out, transport_factory, hints)


def relay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The whole relay run over the topic stream; returns the raw log."""
    inp = Inputs.load(spark, folder)
    out = job_folder(spark, "relay")
    relay = _relay(inp, out)
    relay.run(_stream(inp, max_bytes_per_trigger=RELAY_BATCH_BYTES), out + "/checkpoint")
    return relay.logged()


def resume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A recovery drill: the relay dies inside a batch, after logging it and before
    forwarding, because its gateway cannot be reached. Started again on the same
    checkpoint it repeats that batch and goes on, and the raw log holds each record
    exactly once."""
    inp = Inputs.load(spark, folder)
    out = job_folder(spark, "relay")
    relay = _relay(inp, out, dl.UnreachableTransport)
    try:
        relay.run(_stream(inp, max_bytes_per_trigger=RELAY_BATCH_BYTES), out + "/checkpoint")
    except StreamingQueryException:
        relay.transport_factory = dl.RecordedOutcomeTransport
        relay.run(_stream(inp, max_bytes_per_trigger=RELAY_BATCH_BYTES), out + "/checkpoint")
    return relay.logged().drop("message_type")


def refresh_snapshot(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, lookback_ms: int = LOOKBACK_MS,
                     table: str | None = None, location: str | None = None) -> DataFrame:
    """The snapshot table brought up to date with the topic records that have arrived since
    the last run with the same ``table`` and ``location``; without these, a table of its own
    from all records. Message and item columns are returned as one list."""
    inp = Inputs.load(spark, folder)
    location = location or job_folder(spark, "refreshed_snapshot")
    table = table or f"snapshot_{location.rsplit('-', 1)[-1]}"
    snapshot = RefreshedSnapshot(spark, inp.spec, table, location, inp.routes.root_types)
    return with_header_list(snapshot.run(_stream(inp), to_ms(as_of), lookback_ms), inp.spec)


def stream_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The topic stream with replayed records dropped."""
    inp = Inputs.load(spark, folder)
    out = job_folder(spark, "stream_dedupe")
    rs.run_to_end(rs.dedupe_stream(_stream(inp)).writeStream.format("parquet").option("path", out + "/data")
                  .option("checkpointLocation", out + "/checkpoint"))
    return spark.read.parquet(out + "/data")


def stream_message_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages and bytes per hour window and type, from the stream."""
    inp = Inputs.load(spark, folder)
    return rs.aggregate_stream(rs.message_counts_stream(_stream(inp), inp.routes), rs.sums("window_start", "message_type"),
                               job_folder(spark, "stream_counts"))


def stream_partition_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: records read, offset range, gaps, latest time and replays."""
    inp = Inputs.load(spark, folder)
    progress = rs.aggregate_stream(rs.partition_progress_stream(_stream(inp)), rs.partition_progress,
                                   job_folder(spark, "stream_progress"))
    return progress.select("topic", "partition", "records", "min_offset", "max_offset",
                           (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                           F.timestamp_micros("max_micros").alias("max_ts"), "replays")


def stream_reject_alerts(spark: SparkSession, folder: str, threshold: int = 3) -> DataFrame:
    """Alerts for senders with at least ``threshold`` rejected messages in a
    ten-minute window."""
    inp = Inputs.load(spark, folder)
    counts = rs.aggregate_stream(rs.reject_counts_stream(_stream(inp), inp.spec, inp.routes), rs.sums("window_start", "sender"),
                                 job_folder(spark, "stream_rejects"))
    return counts.where(F.col("rejected") >= threshold)
