"""Gateway and relay jobs: acknowledging and unwrapping SOAP requests,
publishing them, rendering envelopes for receiving systems, auditing,
forwarding and delivery reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.functions.timecols import audit_date_text, utc_date
from entrysnap.operators import delivery as dl
from entrysnap.operators import documents as doc
from entrysnap.operators import messages as msg
from entrysnap.plans.common import Inputs
from entrysnap.sources.checkpoints import ensure_checkpoint_dir, job_folder, saved
from entrysnap.sources.topicsink import write_topic_records
from entrysnap.streaming.relay import render_routed

ID = msg.IDENTITY
#: Payload in a partition, where payloads are shuffled.
PARTITION_BYTES = 64 * 1024 * 1024
ATTEMPT_COLUMNS = [*ID, "attempt", "attempted_at", "endpoint_url", "outcome"]


# ---------------------------------------------------------------------------
# Gateway
# ---------------------------------------------------------------------------

def _acks(inp: Inputs) -> DataFrame:
    return doc.acknowledge(doc.unwrap_envelopes(inp.table("gateway_requests")))


def unwrap_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """The body of each gateway request as a standalone XML payload."""
    inp = Inputs.load(spark, folder)
    return doc.unwrap_envelopes(inp.table("gateway_requests")).select("request_id", "operation", "payload")


def acknowledge_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The response code and description of each gateway request."""
    inp = Inputs.load(spark, folder)
    return _acks(inp).select("request_id", F.col("ack_operation").alias("operation"), "response_code",
                             "response_description")


def publish_accepted(acks: DataFrame, target: str, kafka_options: dict | None = None) -> DataFrame:
    """Publish accepted request bodies as unkeyed topic records; any write
    failure fails the job, so a partial publish is never reported as done."""
    accepted = doc.accepted_for_publish(acks).select("request_id", F.col("payload").alias("value"))
    write_topic_records(accepted.select(F.lit(None).cast("binary").alias("key"),
                                        F.encode("value", "UTF-8").alias("value"), "request_id"),
                        target, kafka_options)
    return accepted


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted gateway payload published to the topic stand-in."""
    inp = Inputs.load(spark, folder)
    return publish_accepted(_acks(inp), job_folder(spark, "published_topic"))


def gateway_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole gateway: acknowledgement table written, accepted bodies
    published; returns the acknowledgements."""
    inp = Inputs.load(spark, folder)
    acks = _acks(inp)
    out = acks.select("request_id", F.col("ack_operation").alias("operation"), "response_code",
                      "response_description")
    path = job_folder(spark, "acknowledgements")
    out.write.parquet(path)
    publish_accepted(acks, job_folder(spark, "published_topic"))
    return spark.read.parquet(path)


def gateway_ack_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Acknowledgements per day, operation and response code."""
    inp = Inputs.load(spark, folder)
    acks = _acks(inp)
    day = utc_date(F.unix_millis("received_at"))
    agg = acks.groupBy(day.alias("received_date"), F.col("ack_operation").alias("operation"), "response_code").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("client_addr").alias("clients"))
    return agg.select("received_date", "operation", "response_code", F.col("requests").cast("bigint"),
                      F.col("clients").cast("bigint"))


# A request counts as a resend up to this long after the one that it repeats.
RESEND_WINDOW_MS = 60_000

# Reference SQL (DuckDB, tables as views) of gateway_resend_detection's result.
RESEND_DETECTION_SQL = """
SELECT b.request_id,
       arg_max(a.request_id, struct_pack(t := a.received_at, id := a.request_id)) AS earlier_request_id,
       min(epoch_ms(b.received_at) - epoch_ms(a.received_at)) AS gap_ms
FROM gateway_requests b JOIN gateway_requests a
  ON a.envelope = b.envelope
 AND (a.received_at < b.received_at OR (a.received_at = b.received_at AND a.request_id < b.request_id))
 AND epoch_ms(b.received_at) - epoch_ms(a.received_at) <= 60000
GROUP BY b.request_id
"""


def gateway_resend_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Requests repeating an earlier request's exact envelope within a minute, whatever
    address they come from, with the latest such earlier request."""
    from pyspark.sql import Window
    inp = Inputs.load(spark, folder)
    # A digest stands for the envelope, so no envelope is moved or sorted.
    ms = F.unix_millis("received_at")
    req = inp.table("gateway_requests").select("request_id", "received_at", ms.alias("ms"),
                                               F.sha2("envelope", 256).alias("envelope"))
    # Each request is compared within its minute and shown to the next one, so an envelope
    # that everybody sends is spread over the minutes.
    minute = F.floor(F.col("ms") / RESEND_WINDOW_MS)
    req = req.select("*", F.posexplode(F.array(minute, minute + 1)).alias("later", "minute"))
    w = Window.partitionBy("envelope", "minute").orderBy("received_at", "request_id")
    prev = req.select("request_id", "ms", "later", F.lag("request_id").over(w).alias("earlier_request_id"),
                      F.lag("ms").over(w).alias("prev_ms"))
    gap = F.col("ms") - F.col("prev_ms")
    return (prev.where((F.col("later") == 0) & F.col("earlier_request_id").isNotNull() & (gap <= RESEND_WINDOW_MS))
                .select("request_id", "earlier_request_id", gap.cast("bigint").alias("gap_ms")))


# ---------------------------------------------------------------------------
# Envelopes, audit and forwarding
# ---------------------------------------------------------------------------

def _prepared(inp: Inputs) -> DataFrame:
    return msg.prepare_records(inp.records(), inp.spec, inp.routes.root_types)


def rendered(inp: Inputs, prepared: DataFrame, message_type: str) -> DataFrame:
    route = inp.routes.by_type(message_type)
    return doc.render_envelopes(prepared, inp.spec, message_type, route.namespace_uri).withColumn(
        "endpoint_url", F.lit(route.endpoint_url))


def all_rendered(inp: Inputs, prepared: DataFrame, audited_only: bool = False) -> DataFrame:
    return render_routed(prepared, inp.spec, [r for r in inp.routes.routes if r.audit or not audited_only])


def _render_job(message_type: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        inp = Inputs.load(spark, folder)
        return rendered(inp, _prepared(inp), message_type).select(*ID, "ok", "envelope")
    job.__name__ = f"render_{message_type}_envelopes"
    job.__doc__ = f"Each distinct record routed '{message_type}' rebuilt as a SOAP envelope for forwarding."
    return job


render_update_envelopes = _render_job("update")
render_add_envelopes = _render_job("add")
render_add_ex_envelopes = _render_job("add_ex")


def audit_lines(inp: Inputs, envelopes: DataFrame) -> DataFrame:
    audited = [r.message_type for r in inp.routes.routes if r.audit]
    ok = envelopes.where(F.col("ok") & F.col("message_type").isin(*audited))
    return ok.select(*ID, F.concat(audit_date_text(F.col("ingest_ms")), F.col("envelope")).alias("line"))


def append_audit_log(spark: SparkSession, folder: str, audit_log: str | None = None) -> DataFrame:
    """One audit line per forwarded update: send date, then the envelope; appended to the
    text files in ``audit_log``, without which the run has a log of its own."""
    inp = Inputs.load(spark, folder)
    # Stored, so that the log and the returned rows come from one rendering.
    lines = saved(audit_lines(inp, all_rendered(inp, _prepared(inp), audited_only=True)), "audit-lines", "zstd")
    lines.select("line").write.mode("append").text(audit_log or job_folder(spark, "audit_log"))
    return lines


def forward(inp: Inputs, envelopes: DataFrame, transport_factory, status_path: str) -> DataFrame:
    """Send rendered envelopes once each and write one status row per record."""
    hints = dl.first_attempt_outcomes(inp.table("delivery_outcomes"))
    to_send = envelopes.join(hints, ID, "left").select(*ID, "endpoint_url", dl.idempotency_key().alias(
        "idempotency_key"), "envelope", "hint")
    statuses = dl.send_envelopes(to_send, transport_factory)
    statuses.write.mode("overwrite").parquet(status_path)
    return inp.spark.read.parquet(status_path)


def forward_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Every routed record's envelope sent once through the recorded-outcome
    transport; one delivery status per record, failures kept for re-sending."""
    inp = Inputs.load(spark, folder)
    return forward(inp, all_rendered(inp, _prepared(inp)), dl.RecordedOutcomeTransport,
                   job_folder(spark, "delivery_status"))


def _routed(inp: Inputs) -> DataFrame:
    from entrysnap.functions.text import normalize_payload, utf8_text
    mtype = msg.message_type_of(normalize_payload(utf8_text(F.col("value"))), inp.routes.root_types)
    return inp.topic().select(*ID, mtype.alias("message_type")).dropDuplicates(ID).where(F.col("message_type").isNotNull())


def _outcomes(inp: Inputs, table: str | None) -> DataFrame:
    """All known attempts: those of the data folder and those in a lasting table."""
    known = inp.table("delivery_outcomes").select(*ATTEMPT_COLUMNS)
    if table and inp.spark.catalog.tableExists(table):
        known = known.unionByName(inp.spark.table(table))
    return known


def delivery_status(spark: SparkSession, folder: str, outcomes_table: str | None = None) -> DataFrame:
    """Delivery state of every routable record, counting the attempts that re-sending
    has added to ``outcomes_table``."""
    inp = Inputs.load(spark, folder)
    return dl.delivery_state(_routed(inp), _outcomes(inp, outcomes_table))


def resend_failed_deliveries(spark: SparkSession, folder: str, outcomes_table: str | None = None,
                             transport_factory=dl.RecordedOutcomeTransport) -> DataFrame:
    """Records never delivered, re-rendered and re-sent with their idempotency key.

    New outcomes are appended to ``outcomes_table``, which the next run reads, so what
    has been delivered is not sent again; without a name the run has a table of its own.
    A record that does not render is listed but not sent, and no attempt is noted."""
    inp = Inputs.load(spark, folder)
    state = dl.delivery_state(_routed(inp), _outcomes(inp, outcomes_table)).where(~F.col("delivered"))
    urls = F.create_map(*[x for r in inp.routes.routes for x in (F.lit(r.message_type), F.lit(r.endpoint_url))])
    ensure_checkpoint_dir(spark)
    # Stored, as the outcomes that it is read from change below.
    todo = state.select(*ID, "message_type", F.try_element_at(urls, F.col("message_type")).alias("endpoint_url"),
                        "last_outcome", (F.col("attempts") + 1).cast("int").alias("next_attempt")).checkpoint()
    # Payloads meet their identities here, so there are as many partitions as these need.
    size = inp.topic().agg(F.sum(F.octet_length("value"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // PARTITION_BYTES + 1)
    failed = inp.topic().repartition(parts, *ID).join(
        todo.select(*ID).repartition(parts, *ID).hint("merge"), ID, "left_semi").dropDuplicates(ID)
    prepared = msg.prepare_records(failed, inp.spec, inp.routes.root_types)
    to_send = all_rendered(inp, prepared).where("envelope IS NOT NULL").select(
        *ID, "endpoint_url", dl.idempotency_key().alias("idempotency_key"), "envelope")
    sent = dl.send_envelopes(to_send, transport_factory).select(*ID, F.col("status").alias("outcome"))
    attempts = sent.join(todo, ID).select(
        *ID, F.col("next_attempt").alias("attempt"), F.current_timestamp().alias("attempted_at"), "endpoint_url",
        "outcome")
    if outcomes_table:
        attempts.write.mode("append").saveAsTable(outcomes_table)
    else:
        attempts.write.parquet(job_folder(spark, "delivery_outcomes"))
    return todo


def endpoint_error_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Failure rates per endpoint and UTC hour of day."""
    return dl.error_rate_by_hour(Inputs.load(spark, folder).table("delivery_outcomes"))


def delivery_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Latency percentiles of successful forwards per endpoint."""
    return dl.latency_quantiles(Inputs.load(spark, folder).table("delivery_outcomes"))


def nest_json(spark: SparkSession, folder: str, paths: dict | None = None) -> DataFrame:
    """Snapshot rows exported as nested JSON from a dotted path mapping."""
    from entrysnap.plans.snapshot_jobs import snapshot_of
    inp = Inputs.load(spark, folder)
    paths = paths or {"person.login": "LoginName", "person.email": "Email", "person.vehicles[]": "VEHICLE",
                      "person.phone": "MPPhoneMobile"}
    snap = snapshot_of(inp)
    return snap.select(inp.spec.key, doc.nested_json(snap, paths).alias("json"))
