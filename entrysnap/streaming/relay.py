"""Structured Streaming jobs over the change topic.

The topic is read with its fixed record schema (``format('kafka')`` with a
subscription, or a folder of topic files standing in for it). Progress lives
in the query's checkpoint, so a restart resumes after the last committed
micro-batch. Writes made inside ``foreachBatch`` are keyed so that a replayed
batch overwrites or skips its own output instead of duplicating it."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.functions.text import utf8_text
from entrysnap.functions.timecols import utc_window_start
from entrysnap.operators import delivery as dl
from entrysnap.operators import documents as doc
from entrysnap.operators import messages as msg
from entrysnap.sources import rawlog
from entrysnap.sources.tables import TOPIC_SCHEMA, Route, Routes
from entrysnap.spec import EntitySpec
from entrysnap.streaming.replays import mark_replays, without_replays

ID = msg.IDENTITY


def read_topic_stream(spark: SparkSession, source: str, topic: str | None = None,
                      kafka_options: dict | None = None, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The change topic as a stream with the fixed record schema.

    With ``kafka_options`` (bootstrap servers) the broker is subscribed to
    ``topic``; otherwise ``source`` is a folder (or file pattern) of topic
    files, filtered to ``topic`` when given."""
    if kafka_options:
        return (spark.readStream.format("kafka").options(**kafka_options).option("subscribe", topic).load()
                .select(*[c.split()[0] for c in TOPIC_SCHEMA.split(", ")]))
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if source.endswith(".parquet"):
        # A single topic file: a one-file glob lets the file source, which
        # watches folders, read it.
        source = source[: -len(".parquet")] + "[.]parquet"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    df = reader.parquet(source)
    return df.where(F.col("topic") == topic) if topic else df


def payload_stream(stream: DataFrame) -> DataFrame:
    """Identity, timestamp and the payload as UTF-8 text, unchanged otherwise."""
    return stream.select(*ID, "timestamp", utf8_text(F.col("value")).alias("payload"))


def run_to_end(stream_writer) -> None:
    """Run a stream over everything available now, then stop."""
    q = stream_writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def render_routed(prepared: DataFrame, spec: EntitySpec, routes: Collection[Route]) -> DataFrame:
    """The envelope of each record that has one of these routes, with its ``endpoint_url``."""
    urls = F.create_map(*(F.lit(x) for r in routes for x in (r.message_type, r.endpoint_url)))
    out = doc.render_all(prepared, spec, {r.message_type: r.namespace_uri for r in routes})
    return out.select(*ID, "ingest_ms", "message_type", F.try_element_at(urls, F.col("message_type")).alias("endpoint_url"),
                      "ok", "envelope")


class Relay:
    """The relay: stamp and log every record, then route, render, audit and
    forward each message. Logging comes first in every micro-batch, so a
    failed forward still leaves the record logged."""

    def __init__(self, spark: SparkSession, spec: EntitySpec, routes: Routes, log: rawlog.RawLog,
                 out_dir: str, transport_factory=dl.RecordedOutcomeTransport, hints: DataFrame | None = None):
        self.spark = spark
        self.spec = spec
        self.routes = routes
        self.log = log
        self.out_dir = out_dir.rstrip("/")
        self.transport_factory = transport_factory
        self.hints = hints

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Copies are dropped first, so that payloads are shuffled for it only once.
        batch = batch.dropDuplicates(ID).persist()
        try:
            # 1. Log: the append skips identities already logged, so a replayed
            #    batch adds nothing.
            self.log.append(rawlog.raw_log_rows(batch))
            # 2. Route, render, audit and forward, each written under the batch
            #    id with overwrite, so a replay replaces its own output.
            prepared = msg.prepare_records(self.undelivered(batch, batch_id), self.spec,
                                           self.routes.root_types)
            envelopes = render_routed(prepared, self.spec, self.routes.routes)
            envelopes = envelopes.persist()
            from entrysnap.functions.timecols import audit_date_text
            audited = [r.message_type for r in self.routes.routes if r.audit]
            (envelopes.where(F.col("ok") & F.col("message_type").isin(*audited))
             .select(F.concat(audit_date_text(F.col("ingest_ms")), F.col("envelope")).alias("line"))
             .write.mode("overwrite").text(f"{self.out_dir}/audit/batch={batch_id}"))
            to_send = envelopes.select(*ID, "endpoint_url", dl.idempotency_key().alias("idempotency_key"), "envelope")
            if self.hints is not None:
                to_send = to_send.join(self.hints, ID, "left")
            (dl.send_envelopes(to_send, self.transport_factory)
             .write.mode("overwrite").parquet(f"{self.out_dir}/delivery/batch={batch_id}"))
            envelopes.unpersist()
        finally:
            batch.unpersist()

    def undelivered(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Without the records that an earlier batch has delivered. Offsets rise with time,
        so the batch's offset range keeps most files of earlier statuses unread."""
        if batch_id == 0:
            return records
        low, high = records.agg(F.min("offset"), F.max("offset")).first()
        done = self.spark.read.parquet(f"{self.out_dir}/delivery").where(
            (F.col("batch") != batch_id) & (F.col("status") == "ok") & F.col("offset").between(low, high))
        return records.join(done.select(*ID), ID, "left_anti")

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        run_to_end(stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint))

    def logged(self) -> DataFrame:
        """The raw log with each record's message type."""
        from entrysnap.functions.text import normalize_payload
        log = self.log.read()
        mtype = msg.message_type_of(normalize_payload(F.col("payload")), self.routes.root_types)
        return log.select(*ID, "ingest_ms", "ingest_date", "payload", mtype.alias("message_type"))


# ---------------------------------------------------------------------------
# Monitoring streams
# ---------------------------------------------------------------------------

def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Identity, timestamp and value of each record once; what has been seen is kept in the
    query's checkpointed state, so replays in later batches or after a restart are dropped."""
    rows = stream.select(*ID, F.unix_micros("timestamp").alias("micros"), "value")
    return without_replays(rows).select(*ID, F.timestamp_micros("micros").alias("timestamp"), "value")


def message_counts_stream(stream: DataFrame, routes: Routes) -> DataFrame:
    """Each record's UTC hour window and message type, with its ``messages`` (1) and ``bytes``
    to add up."""
    from entrysnap.functions.text import normalize_payload
    mtype = msg.message_type_of(normalize_payload(utf8_text(F.col("value"))), routes.root_types)
    hour = utc_window_start(F.unix_millis("timestamp"), 3_600_000)
    return without_replays(stream.select(*ID, hour.alias("window_start"), F.coalesce(mtype, F.lit("none")).alias("message_type"),
                                         F.lit(1).cast("long").alias("messages"),
                                         F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("bytes"))).drop(*ID)


def partition_progress(rows: DataFrame) -> DataFrame:
    """Records, replays, offset range and latest time per topic partition; results for some
    of the rows each give those for all of them in the same way."""
    return rows.groupBy("topic", "partition").agg(
        F.sum("records").alias("records"), F.sum("replays").alias("replays"), F.min("min_offset").alias("min_offset"),
        F.max("max_offset").alias("max_offset"), F.max("max_micros").alias("max_micros"))


def partition_progress_stream(stream: DataFrame) -> DataFrame:
    """One row per record for :func:`partition_progress`."""
    marked = mark_replays(stream.select(*ID, F.unix_micros("timestamp").alias("max_micros")))
    replay = F.col("replayed").cast("long")
    return marked.select("topic", "partition", (1 - replay).alias("records"), replay.alias("replays"),
                         F.col("offset").alias("min_offset"), F.col("offset").alias("max_offset"), "max_micros")


FIRST_FROM = r"<(?:[A-Za-z_][\w.\-]*:)?From>([^<]*)</(?:[A-Za-z_][\w.\-]*:)?From>"


def reject_counts_stream(stream: DataFrame, spec: EntitySpec, routes: Routes, window_ms: int = 600_000) -> DataFrame:
    """Each record's ten-minute UTC window and sender, with ``rejected`` (1 or 0) and ``total``
    (1) to add up. The sender is the first complete From element's text."""
    prepared = msg.prepare_records(stream, spec, routes.root_types)
    sender = F.regexp_extract(F.coalesce(F.col("payload"), F.lit("")), FIRST_FROM, 1)
    return without_replays(prepared.select(*ID, utc_window_start(F.col("ingest_ms"), window_ms).alias("window_start"),
                                           sender.alias("sender"),
                                           F.col("reject_reason").isNotNull().cast("long").alias("rejected"),
                                           F.lit(1).cast("long").alias("total"))).drop(*ID)


def sums(*by: str) -> Callable[[DataFrame], DataFrame]:
    """Adds up all other columns per ``by``."""
    return lambda rows: rows.groupBy(*by).agg(*(F.sum(c).alias(c) for c in rows.columns if c not in by))


def aggregate_stream(stream: DataFrame, aggregate: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Runs the stream to its present end and returns its aggregate since its first run.

    Each micro-batch is aggregated by itself and stored under its id, so a repeated batch
    replaces its own part and no groups are kept as state. ``aggregate`` must give the same
    from its own results as from the rows behind them."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        aggregate(batch).write.mode("overwrite").parquet(f"{folder}/parts/batch={batch_id}")
    run_to_end(stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint"))
    return aggregate(stream.sparkSession.read.parquet(f"{folder}/parts").drop("batch"))
