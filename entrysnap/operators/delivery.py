"""Forwarding to receiving systems: sending envelopes through a transport,
delivery state per record, and failure statistics.

Sending runs inside tasks with ``mapInArrow``: each task opens its transport
once, sends its partition's envelopes one by one with the record's
idempotency key, and turns any transport error into a status, so one failure
never stops the job and nothing passes through the driver."""

from __future__ import annotations

import sys
import uuid
from typing import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's sender and transports to Python workers by value, so
# executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDENTITY = ["topic", "partition", "offset"]
ATTEMPT_KEY = [*IDENTITY, "attempt"]
STATUS_SCHEMA = "topic STRING, partition INT, offset BIGINT, endpoint_url STRING, idempotency_key STRING, status STRING"


class Transport:
    """Sends one envelope; returns an outcome such as 'ok', 'error',
    'timeout' or 'rejected', or raises."""

    def send(self, endpoint_url: str, idempotency_key: str, envelope: str, hint: str | None) -> str:
        raise NotImplementedError

    def close(self) -> None:
        pass


class RecordedOutcomeTransport(Transport):
    """A stand-in that answers with the outcome recorded for the record's
    first attempt (passed along as ``hint``), or 'timeout' when none was."""

    def send(self, endpoint_url, idempotency_key, envelope, hint):
        return hint if hint is not None else "timeout"


class UnreachableTransport(Transport):
    """A stand-in for a gateway that cannot be reached: it fails on opening, and with it
    the job that wanted to send."""

    def __init__(self):
        raise ConnectionError("the gateway cannot be reached")


def idempotency_key() -> F.Column:
    return F.concat_ws(":", *(F.col(c).cast("string") for c in IDENTITY))


def with_statuses(batch: pa.RecordBatch, transport: Transport) -> pa.RecordBatch:
    """Sends each envelope of a batch and returns its status."""
    d = batch.to_pydict()
    statuses = []
    for url, key, env, hint in zip(d["endpoint_url"], d["idempotency_key"], d["envelope"], d["hint"]):
        if env is None:
            statuses.append("not_rendered")
            continue
        try:
            statuses.append(str(transport.send(url, key, env, hint)))
        except Exception as exc:
            statuses.append(f"error: {type(exc).__name__}")
    return pa.RecordBatch.from_pydict({
        "topic": d["topic"], "partition": d["partition"], "offset": d["offset"],
        "endpoint_url": d["endpoint_url"], "idempotency_key": d["idempotency_key"],
        "status": statuses,
    }, schema=pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                         ("endpoint_url", pa.string()), ("idempotency_key", pa.string()),
                         ("status", pa.string())]))


def send_envelopes(envelopes: DataFrame, transport_factory: Callable[[], Transport]) -> DataFrame:
    """Send each row's envelope once to its ``endpoint_url`` with its
    idempotency key; one status row per input row. Rows with a null envelope
    are not sent and get 'not_rendered'. ``hint`` (optional column) is passed
    to the transport."""
    cols = [*IDENTITY, "endpoint_url", "idempotency_key", "envelope", "hint"]
    df = envelopes
    if "hint" not in df.columns:
        df = df.withColumn("hint", F.lit(None).cast("string"))
    df = df.select(*cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transport = transport_factory()
        try:
            for batch in batches:
                yield with_statuses(batch, transport)
        finally:
            transport.close()

    return df.mapInArrow(run, STATUS_SCHEMA)


def send_and_record(envelopes: DataFrame, transport_factory: Callable[[], Transport], ledger: str,
                    at_once: int = 500) -> int:
    """Send like :func:`send_envelopes` and return the number of envelopes, but let each task
    write its answers to the folder ``ledger`` after every ``at_once`` of them.

    So the answers survive a job that dies later, and a repeated task skips what has an
    answer. Only the envelopes of one such portion can be sent twice, with the same key.
    ``envelopes`` must be the same, in the same tasks, when a task is repeated: read them
    from stored files. The ledger has the columns of ``ATTEMPT_KEY`` and ``outcome``."""
    cols = [*ATTEMPT_KEY, "endpoint_url", "idempotency_key", "envelope", "hint"]
    run_id = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = fs.FileSystem.from_uri(ledger)
        name = f"{run_id}-{TaskContext.get().partitionId()}"
        portions = (b.slice(at, at_once) for b in batches for at in range(0, len(b), at_once))
        transport = transport_factory()
        try:
            for n, portion in enumerate(portions):
                path = f"{folder}/{name}-{n}.parquet"
                if files.get_file_info(path).type == fs.FileType.NotFound:
                    outcomes = with_statuses(portion, transport).column("status")
                    answers = pa.table([*(portion.column(c) for c in ATTEMPT_KEY), outcomes], [*ATTEMPT_KEY, "outcome"])
                    # Readers skip names that begin with an underscore.
                    unfinished = f"{folder}/_{uuid.uuid4().hex}"
                    pq.write_table(answers, unfinished, filesystem=files)
                    files.move(unfinished, path)
                yield pa.record_batch([pa.array([len(portion)], pa.int64())], names=["n"])
        finally:
            transport.close()

    return envelopes.select(*cols).mapInArrow(run, "n long").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def first_attempt_outcomes(outcomes: DataFrame) -> DataFrame:
    """The outcome of each record's first attempt (copies count once)."""
    return (outcomes.where(F.col("attempt") == 1).dropDuplicates(ATTEMPT_KEY)
            .select(*IDENTITY, F.col("outcome").alias("hint")))


def delivery_state(routed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per routed record: attempts, outcome of the highest attempt, whether any
    attempt was 'ok', first and last attempt time."""
    att = outcomes.dropDuplicates(ATTEMPT_KEY)
    per = att.groupBy(*IDENTITY).agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("outcome", "attempt").alias("last_outcome"),
        F.max((F.col("outcome") == "ok").cast("int")).alias("any_ok"),
        F.min("attempted_at").alias("first_at"), F.max("attempted_at").alias("last_at"))
    j = routed.select(*IDENTITY, "message_type").join(per, IDENTITY, "left")
    return j.select(*IDENTITY, "message_type", F.coalesce("attempts", F.lit(0)).cast("int").alias("attempts"),
                    F.coalesce("last_outcome", F.lit("none")).alias("last_outcome"),
                    F.coalesce(F.col("any_ok") == 1, F.lit(False)).alias("delivered"), "first_at", "last_at")


def error_rate_by_hour(outcomes: DataFrame) -> DataFrame:
    att = outcomes.dropDuplicates(ATTEMPT_KEY)
    hour = F.pmod(F.floor(F.unix_millis("attempted_at") / 3_600_000), 24).cast("int")
    agg = att.groupBy("endpoint_url", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("attempts"), F.sum((F.col("outcome") != "ok").cast("long")).alias("failures"),
        F.sum((F.col("outcome") == "timeout").cast("long")).alias("timeouts"))
    return agg.select("endpoint_url", "hour", F.col("attempts").cast("bigint"), F.col("failures").cast("bigint"),
                      F.col("timeouts").cast("bigint"), (F.col("failures") / F.col("attempts")).alias("failure_rate"))


# Reference SQL (DuckDB, tables as views) of error_rate_by_hour's result.
ERROR_RATE_BY_HOUR_SQL = """
WITH a AS (SELECT DISTINCT * FROM delivery_outcomes)
SELECT endpoint_url, CAST((epoch_ms(attempted_at) // 3600000) % 24 AS INTEGER) AS hour,
       count(*) AS attempts, count(*) FILTER (WHERE outcome <> 'ok') AS failures,
       count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
       (count(*) FILTER (WHERE outcome <> 'ok')) / count(*) AS failure_rate
FROM a GROUP BY 1, 2
"""


def latency_quantiles(outcomes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per endpoint: exact count and approximate p50/p95/p99 of elapsed ms of
    successful attempts; the rank error is at most n / ``accuracy``."""
    ok = outcomes.dropDuplicates(ATTEMPT_KEY).where(F.col("outcome") == "ok")
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = ok.groupBy("endpoint_url").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("endpoint_url", F.col("n").cast("bigint"), F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p95"), F.col("q")[2].cast("int").alias("p99"))

