"""Jobs over the topic and the message logs: stamping, decoding, the raw log
and its maintenance, replays, and record-level reports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.functions.text import normalize_payload, utf8_text
from entrysnap.functions.timecols import utc_date
from entrysnap.operators import messages as msg
from entrysnap.operators import records as rec
from entrysnap.operators.erasure import erase_persons as erase_persons_from
from entrysnap.plans.common import DEFAULT_AS_OF, Inputs, to_ms
from entrysnap.sources import rawlog
from entrysnap.sources.avro import read_avro_archive, write_avro_archive
from entrysnap.sources.checkpoints import job_folder, saved
from entrysnap.sources.tables import table_path
from entrysnap.sources.topicsink import write_topic_records

ID = msg.IDENTITY

# Default window of the replay job.
DEFAULT_REPLAY_FROM = datetime(2026, 11, 1, tzinfo=timezone.utc)
DEFAULT_REPLAY_TO = datetime(2026, 11, 2, tzinfo=timezone.utc)


def _distinct_prepared(inp: Inputs) -> DataFrame:
    return msg.prepare_records(inp.records(), inp.spec, inp.routes.root_types)


def stamp_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record's arrival ms and 8-byte big-endian row key."""
    inp = Inputs.load(spark, folder)
    return rawlog.stamp_ingest(inp.topic().dropDuplicates(ID)).select(*ID, "ingest_ms", "row_key")


def decode_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The binary cell log decoded into milliseconds and text."""
    cells = rawlog.scan_cells(spark, table_path(folder, "log_cells"))
    return rawlog.decode_cells(cells.select("row_key", "rec", "ts"))


def scan_raw_log(spark: SparkSession, folder: str, fmt: str = "parquet", mapping: dict | None = None,
                 options: dict | None = None) -> DataFrame:
    """The cell log read through a (configurable) column mapping."""
    return rawlog.scan_cells(spark, table_path(folder, "log_cells"), fmt, mapping, options)


def cell_time_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose time cell is missing, short or disagrees with the row key."""
    return rawlog.cell_time_problems(rawlog.scan_cells(spark, table_path(folder, "log_cells")))


def _new_raw_log(spark: SparkSession, name: str) -> rawlog.RawLog:
    return rawlog.RawLog(spark, rawlog.new_table_name(name), job_folder(spark, name))


def _logged(inp: Inputs, name: str, appends: int = 1) -> rawlog.RawLog:
    log = _new_raw_log(inp.spark, name)
    rows = rawlog.raw_log_rows(inp.topic())
    for _ in range(appends):
        log.append(rows)
    return log


def append_raw_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record stored once in a log partitioned by ingest date;
    the records are appended twice to show the second append adds nothing."""
    return _logged(Inputs.load(spark, folder), "raw_log", appends=2).read()


def raw_log_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The binary cell log converted into a raw log table partitioned by ingest
    date; written twice to show the rewrite is idempotent."""
    cells = rawlog.decode_cells(rawlog.scan_cells(spark, table_path(folder, "log_cells")))
    rows = cells.select("row_key_ms", "ingest_ms", "payload", utc_date(F.col("ingest_ms")).alias("ingest_date"))
    log = rawlog.RawLog(spark, rawlog.new_table_name("cell_log"), job_folder(spark, "cell_log"),
                        schema=rawlog.CELL_LOG_SCHEMA, key=["row_key_ms"])
    log.rewrite(rows)
    log.rewrite(rows)
    return log.read()


def raw_log_compaction(spark: SparkSession, folder: str, file_bytes: int = rawlog.FILE_BYTES,
                       max_files: int | None = None) -> DataFrame:
    """The raw log, built by one append per source topic and then a repeat of all of them,
    rewritten into files of about ``file_bytes``, at most ``max_files`` per date partition."""
    inp = Inputs.load(spark, folder)
    log = _new_raw_log(spark, "raw_log")
    rows = rawlog.raw_log_rows(inp.topic())
    topics = [r[0] for r in rows.select("topic").distinct().collect()]
    for t in topics:
        log.append(rows.where(F.col("topic") == t))
    log.append(rows)
    log.compact(file_bytes, max_files)
    return log.read()


def erase_from_log(log: rawlog.RawLog, inp: Inputs, logins: list[str]) -> DataFrame:
    """Replaces ``log`` by one without the persons with these logins and returns a row for
    each record that this has changed or dropped."""
    rows = erase_persons_from(log.read(), inp.spec, logins, inp.routes.root_types)
    written = log.replace(rows, ~F.col("action").eqNullSafe("dropped"))
    return written.where("action IS NOT NULL").select(*ID, "action", "items_removed", "objects_removed")


def erase_persons(spark: SparkSession, folder: str, logins: tuple[str, ...] = ("qa.loadprobe",)) -> DataFrame:
    """Persons erased from the raw log of the topic, by default the one that test traffic
    uses: their items and objects are cut out of messages with other persons' data."""
    inp = Inputs.load(spark, folder)
    return erase_from_log(_logged(inp, "raw_log"), inp, list(logins))


def raw_log_retention_purge(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                            retention_days: int = 42) -> DataFrame:
    """The raw log without the date partitions wholly outside the horizon."""
    inp = Inputs.load(spark, folder)
    log = _logged(inp, "raw_log")
    horizon = to_ms(as_of) - retention_days * 86_400_000
    first_kept = datetime.fromtimestamp(horizon / 1000, tz=timezone.utc).strftime("%Y-%m-%d")
    log.purge_before(first_kept)
    return log.read()


def replay_log_to_topic(spark: SparkSession, folder: str, from_ms=DEFAULT_REPLAY_FROM,
                        to_ms_=DEFAULT_REPLAY_TO) -> DataFrame:
    """Logged messages of a time range republished to a topic stand-in, in
    offset order within each source partition."""
    inp = Inputs.load(spark, folder)
    log = _logged(inp, "raw_log").read()
    lo, hi = to_ms(from_ms), to_ms(to_ms_)
    sel = log.where((F.col("ingest_ms") >= lo) & (F.col("ingest_ms") < hi) & F.col("payload").isNotNull())
    out = sel.select(*ID, F.col("payload").alias("value"))
    write_topic_records(out.select(F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
                                   F.concat_ws(":", *ID).alias("source"), "topic", "partition", "offset"),
                        job_folder(spark, "replay_topic"), order_within=("topic", "partition"), order_by=("offset",))
    return out


def dedupe_replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record once, with how many copies arrived."""
    return rec.dedupe_replayed(Inputs.load(spark, folder).topic())


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived with an earlier time than a lower offset."""
    return rec.late_records(Inputs.load(spark, folder).topic())


def same_millisecond_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Records sharing a partition and millisecond, with their persons."""
    inp = Inputs.load(spark, folder)
    topic = inp.topic()
    groups = rec.millisecond_collisions(topic)
    members = (topic.withColumn("ingest_ms", F.unix_millis("timestamp"))
               .join(groups.select("topic", "partition", "ingest_ms"), ["topic", "partition", "ingest_ms"],
                     "left_semi").dropDuplicates(ID))
    keys = msg.entity_keys(msg.prepare_records(members, inp.spec, inp.routes.root_types), inp.spec,
                           [*ID, "ingest_ms"])
    persons = (keys.where(F.col(inp.spec.key) != "").groupBy("topic", "partition", "ingest_ms")
               .agg(F.count_distinct(inp.spec.key).alias("persons")))
    out = groups.join(persons, ["topic", "partition", "ingest_ms"], "left")
    return out.select("topic", "partition", "ingest_ms", F.col("records").cast("bigint"), "offsets",
                      F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"))


def archive_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw payload archived as a one-field Avro record and read
    back."""
    inp = Inputs.load(spark, folder)
    recs = inp.records().select(utf8_text(F.col("value")).alias("rec"))
    path = job_folder(spark, "avro_archive")
    write_avro_archive(recs, path)
    return read_avro_archive(spark, path)


def quarantine_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages written to a quarantine table; counts per day and
    reason, with their share of the day's records."""
    inp = Inputs.load(spark, folder)
    rejected = F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    prep = inp.prepared().select(*ID, "ingest_ms", rejected.alias("payload"), "reject_reason").dropDuplicates(ID)
    dated = rec.with_ingest_date(prep)
    bad = dated.where(F.col("reject_reason").isNotNull())
    bad.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(job_folder(spark, "quarantine"))
    per_day = dated.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("all_records"))
    counts = bad.groupBy("ingest_date", "reject_reason").agg(F.count(F.lit(1)).alias("rejected"))
    out = counts.join(per_day, "ingest_date")
    return out.select("ingest_date", "reject_reason", F.col("rejected").cast("bigint"),
                      (F.col("rejected") / F.col("all_records")).alias("share"))


def daily_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, items and distinct persons per day and message type."""
    inp = Inputs.load(spark, folder)
    # Only item keys are kept of a message, so it is parsed once for both counts.
    routed = F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(*msg.PARSE_FAILURES)
    keys = F.when(routed, msg.item_key_array(inp.spec)).otherwise(F.array())
    recs = saved(rec.with_ingest_date(_distinct_prepared(inp).select(
        "ingest_ms", F.coalesce("message_type", F.lit("none")).alias("message_type"), keys.alias("keys")))
        .drop("ingest_ms"), "message-keys")
    agg = recs.groupBy("ingest_date", "message_type").agg(F.count(F.lit(1)).alias("messages"),
                                                          F.sum(F.size("keys")).alias("items"))
    people = (recs.select("ingest_date", "message_type", F.explode("keys").alias("key")).where("key != ''")
              .groupBy("ingest_date", "message_type").agg(F.count_distinct("key").alias("persons")))
    out = agg.join(people, ["ingest_date", "message_type"], "left")
    return out.select("ingest_date", "message_type", F.col("messages").cast("bigint"),
                      F.col("items").cast("bigint"), F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"))


def sender_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending system: messages, rejects and messages without a login."""
    inp = Inputs.load(spark, folder)
    prep = msg.parseable_routed(_distinct_prepared(inp)).where(F.col("message_type").isin("update", "add_ex"))
    keys = msg.entity_keys(prep, inp.spec, [*ID, "reject_reason", "message_type", "msg"])
    with_sender = keys.select(*ID, "reject_reason", inp.spec.key,
                              F.expr("coalesce(try_element_at(try_element_at(msg.SystemInfo, 1).`From`, 1), '')")
                              .alias("sender"))
    agg = with_sender.groupBy("sender").agg(
        F.count(F.lit(1)).alias("messages"), F.count("reject_reason").alias("rejected"),
        F.sum((F.col(inp.spec.key) == "").cast("long")).alias("no_login"))
    return agg.select("sender", F.col("messages").cast("bigint"), F.col("rejected").cast("bigint"),
                      F.col("no_login").cast("bigint"), (F.col("rejected") / F.col("messages")).alias("reject_share"))


def sent_time_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender, how far SentDateTime lies from the arrival time."""
    inp = Inputs.load(spark, folder)
    prep = msg.parseable_routed(_distinct_prepared(inp)).where(F.col("message_type").isin("update", "add_ex"))
    return rec.sent_time_skew(prep.select(*ID, "ingest_ms", "message_type", *msg.header_columns(inp.spec)))


def undeclared_names_report(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute names and object types in messages that the spec lacks."""
    inp = Inputs.load(spark, folder)
    return rec.undeclared_names(msg.parseable_routed(_distinct_prepared(inp)), inp.spec)


def _parseable(prep: DataFrame) -> DataFrame:
    return prep.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin("null", "unparseable"))


def mask_sensitive_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Copies of parseable payloads with secrets and document numbers masked."""
    inp = Inputs.load(spark, folder)
    return rec.mask_payloads(_parseable(_distinct_prepared(inp)))


def profile_xml_paths(spark: SparkSession, folder: str) -> DataFrame:
    """How often each element path occurs across parseable messages."""
    inp = Inputs.load(spark, folder)
    return rec.path_profile(_parseable(_distinct_prepared(inp)))
