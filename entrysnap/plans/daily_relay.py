"""The relay as a daily job on one lasting log.

A day's run logs the records that arrived that day, renders those that have a route, and
sends them together with all that earlier runs could not deliver. Everything lies below
one folder:

* ``log``: the raw log;
* ``outbox/day=...``: the envelopes that were open when that day's run began to send;
* ``audit/day=...``: audit lines of the envelopes that were new that day;
* ``ledger/day=...``: every answer, written by the tasks that send, as they go.

What is left to send follows from outbox and ledger alone. So a run that died at any point
can be started again, and a day can be repeated, without sending again what has been
delivered or has had an answer in that day's run."""

from __future__ import annotations

from datetime import date, timedelta

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.functions.timecols import utc_date
from entrysnap.operators import delivery as dl
from entrysnap.operators import messages as msg
from entrysnap.plans.common import Inputs
from entrysnap.plans.forward_jobs import all_rendered, audit_lines
from entrysnap.sources import rawlog
from entrysnap.sources.checkpoints import job_folder

ID = msg.IDENTITY
OUTBOX = ("topic STRING, partition INT, offset BIGINT, ingest_ms BIGINT, message_type STRING, endpoint_url STRING, ok BOOLEAN, "
          "envelope STRING, attempt INT, idempotency_key STRING, hint STRING")
LEDGER = "topic STRING, partition INT, offset BIGINT, attempt INT, outcome STRING"


class DailyRelay:
    """Runs of the relay below one ``location``. ``answers``, if given, has a ``hint`` for the
    transport by record and attempt. Tasks note their answers after every ``at_once``."""

    def __init__(self, inp: Inputs, location: str, log_table: str, transport_factory=dl.RecordedOutcomeTransport,
                 answers: DataFrame | None = None, at_once: int = 500):
        self.inp, self.location = inp, location.rstrip("/")
        self.log = rawlog.RawLog(inp.spark, log_table, f"{self.location}/log")
        self.transport_factory, self.answers, self.at_once = transport_factory, answers, at_once

    def _folder(self, name: str, day: date) -> str:
        return f"{self.location}/{name}/day={day}"

    def _days(self, name: str, file: str = "") -> list[date]:
        """Days that have a folder, or a file in it, in order."""
        files, path = fs.FileSystem.from_uri(f"{self.location}/{name}")
        found = files.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
        names = (f.path[len(path):].strip("/").split("/") for f in found)
        return sorted({date.fromisoformat(n[0][4:]) for n in names if n[0].startswith("day=") and n[-1].endswith(file)})

    def _earlier_run(self, day: date) -> date | None:
        """The last day before ``day`` that had a run."""
        last = max((d for d in self._days("outbox") if d < day), default=None)
        if last and last not in self._days("outbox", "_SUCCESS"):
            raise RuntimeError(f"the run of {last} has not finished; repeat it first")
        return last

    def _ledger(self) -> DataFrame:
        """All answers with the day of their run."""
        return self.inp.spark.read.schema(f"{LEDGER}, day DATE").parquet(f"{self.location}/ledger")

    def _open(self, day: date) -> DataFrame:
        """What the run of a day has left undelivered, with the number of the next attempt."""
        outbox = self.inp.spark.read.schema(OUTBOX).parquet(self._folder("outbox", day)).where("ok")
        answers = self.inp.spark.read.schema(LEDGER).parquet(self._folder("ledger", day)).select(
            *ID, "outcome").dropDuplicates(ID)
        left = outbox.join(answers, ID, "left").where(~F.col("outcome").eqNullSafe("ok"))
        attempt = F.col("attempt") + F.col("outcome").isNotNull().cast("int")
        return left.withColumn("attempt", attempt).drop("outcome", "hint", "idempotency_key")

    def run(self, records: DataFrame, day: date) -> int:
        """One day's run over that day's topic records; returns how many envelopes it sent."""
        spark = self.inp.spark
        before = self._earlier_run(day)
        self.log.append(rawlog.raw_log_rows(records))
        files, path = fs.FileSystem.from_uri(self._folder("ledger", day))
        files.create_dir(path, recursive=True)
        logged = self.log.read().where(F.col("ingest_date") == F.lit(day))
        prepared = msg.prepare_records(logged, self.inp.spec, self.inp.routes.root_types, text_col="payload")
        outbox = all_rendered(self.inp, prepared).withColumn("attempt", F.lit(1))
        if before:
            outbox = outbox.unionByName(self._open(before))
        if self.answers is None:
            outbox = outbox.withColumn("hint", F.lit(None).cast("string"))
        else:
            outbox = outbox.join(self.answers, dl.ATTEMPT_KEY, "left")
        columns = [c.split()[0] for c in OUTBOX.split(", ")]
        outbox = outbox.withColumn("idempotency_key", dl.idempotency_key()).select(*columns)
        outbox.write.mode("overwrite").parquet(self._folder("outbox", day))
        to_send = spark.read.schema(OUTBOX).parquet(self._folder("outbox", day)).where("ok")
        new = to_send.where(utc_date(F.col("ingest_ms")) == F.lit(day))
        audit_lines(self.inp, new).select("line").write.mode("overwrite").text(self._folder("audit", day))
        if max(self._days("ledger", ".parquet"), default=date.min) >= day:
            # A repeated run leaves out what it has had an answer for, or a later run delivered.
            answered = (F.col("day") == F.lit(day)) | ((F.col("day") > F.lit(day)) & (F.col("outcome") == "ok"))
            left = to_send.join(self._ledger().where(answered), ID, "left_anti")
            again = job_folder(spark, "sending")
            left.write.parquet(again)
            to_send = spark.read.schema(OUTBOX).parquet(again)
        return dl.send_and_record(to_send, self.transport_factory, self._folder("ledger", day), self.at_once)

    def state(self) -> DataFrame:
        """Per routed record the number of its sendings, the last answer, or 'not_rendered',
        and the day of the run that delivered it."""
        per_record = self._ledger().groupBy(*ID).agg(
            F.count(F.lit(1)).cast("int").alias("attempts"), F.max_by("outcome", "attempt").alias("last_outcome"),
            F.min(F.when(F.col("outcome") == "ok", F.col("day"))).alias("delivered_on"))
        outbox = self.inp.spark.read.schema(f"{OUTBOX}, day DATE").parquet(f"{self.location}/outbox")
        unsent = outbox.where("NOT ok").select(*ID, F.lit(0).alias("attempts"), F.lit("not_rendered").alias("last_outcome"),
                                               F.lit(None).cast("date").alias("delivered_on"))
        return per_record.unionByName(unsent)


def daily_relay(spark: SparkSession, folder: str) -> DataFrame:
    """A run for each day from the topic's first record to its last, and then the state of
    all routed records. Answers are those recorded for each attempt."""
    inp = Inputs.load(spark, folder)
    answers = inp.table("delivery_outcomes").dropDuplicates(dl.ATTEMPT_KEY).select(*dl.ATTEMPT_KEY, F.col("outcome").alias("hint"))
    relay = DailyRelay(inp, job_folder(spark, "daily_relay"), rawlog.new_table_name("daily_log"), answers=answers)
    # Laid out by day first, so that a day's run reads that day's records only.
    arrived = job_folder(spark, "arrived")
    by_day = inp.topic().withColumn("day", utc_date(F.unix_millis("timestamp")))
    by_day.hint("rebalance", "day").write.partitionBy("day").parquet(arrived, compression="zstd")
    topic = spark.read.schema(by_day.schema).parquet(arrived)
    day, last = topic.agg(F.min("day"), F.max("day")).first()
    while day and day <= last:
        relay.run(topic.where(F.col("day") == F.lit(day)).drop("day"), day)
        day += timedelta(1)
    return relay.state()
