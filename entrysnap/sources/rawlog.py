"""The raw message log: every topic record verbatim with its arrival time, in
a catalog table partitioned by ingest date, plus the binary cell log it can be
backfilled from.

Partition maintenance goes through the catalog: compaction writes a
partition's rows to a new folder and then repoints the partition, a single
metadata update, so readers see either the old files or the new ones; the
retention purge drops whole partitions from the table."""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.functions.binary import be8_to_long, long_to_be8
from entrysnap.functions.sqltext import ident, lit
from entrysnap.functions.text import utf8_text
from entrysnap.functions.timecols import epoch_ms, utc_date

IDENTITY = ["topic", "partition", "offset"]
RAW_LOG_SCHEMA = "topic STRING, partition INT, offset BIGINT, ingest_ms BIGINT, payload STRING, ingest_date DATE"
CELL_LOG_SCHEMA = "row_key_ms BIGINT, ingest_ms BIGINT, payload STRING, ingest_date DATE"


def stamp_ingest(records: DataFrame) -> DataFrame:
    """Arrival time in ms and its 8-byte big-endian row key."""
    ms = epoch_ms(F.col("timestamp"))
    return records.select("*", ms.alias("ingest_ms")).withColumn("row_key", long_to_be8(F.col("ingest_ms")))


def raw_log_rows(records: DataFrame) -> DataFrame:
    """Topic records in raw-log form: identity, arrival ms, UTF-8 payload
    (null for a null value) and UTC ingest date."""
    ms = epoch_ms(F.col("timestamp"))
    return records.select(*IDENTITY, ms.alias("ingest_ms"), utf8_text(F.col("value")).alias("payload"),
                          utc_date(ms).alias("ingest_date"))


def decode_cells(cells: DataFrame) -> DataFrame:
    """Binary cells as (row_key_ms, ingest_ms, payload): the time cell's first
    8 bytes as a signed big-endian integer, 0 when null or shorter; the
    payload as UTF-8 with invalid sequences replaced."""
    return cells.select(be8_to_long(F.col("row_key")).alias("row_key_ms"),
                        F.coalesce(be8_to_long(F.col("ts")), F.lit(0)).cast("bigint").alias("ingest_ms"),
                        utf8_text(F.col("rec")).alias("payload"))


def scan_cells(spark: SparkSession, path: str, fmt: str = "parquet", mapping: dict[str, str] | None = None,
               options: dict[str, str] | None = None, row_key: str = "row_key") -> DataFrame:
    """Read a cell log through a column mapping: ``mapping`` names the source
    columns of the payload cell (rec) and the time cell (ts)."""
    mapping = {"rec": "rec", "ts": "ts", **(mapping or {})}
    df = spark.read.format(fmt).options(**(options or {})).load(path)
    return df.select(F.col(row_key).alias("row_key"), F.col(mapping["rec"]).alias("rec"),
                     F.col(mapping["ts"]).alias("ts"))


def cell_time_problems(cells: DataFrame) -> DataFrame:
    """Cells whose time cell is null, shorter than 8 bytes, or differs from the
    row key."""
    rk = be8_to_long(F.col("row_key"))
    cell = be8_to_long(F.col("ts"))
    problem = (F.when(F.col("ts").isNull(), F.lit("null"))
               .when(F.length("ts") < 8, F.lit("short"))
               .when(cell != rk, F.lit("differs")))
    df = cells.select(rk.alias("row_key_ms"), problem.alias("problem"), cell.alias("cell"))
    df = df.where(F.col("problem").isNotNull())
    differs = F.col("problem") == "differs"
    return df.select("row_key_ms", "problem", F.when(differs, F.col("cell")).alias("cell_ms"),
                     F.when(differs, F.col("cell") - F.col("row_key_ms")).alias("diff_ms"))


#: Payload in a file of a compacted log, before compression.
FILE_BYTES = 512 * 1024 * 1024


class RawLog:
    """An append-only log table partitioned by ``ingest_date``."""

    def __init__(self, spark: SparkSession, table: str, location: str, schema: str = RAW_LOG_SCHEMA,
                 key: list[str] | None = None):
        self.spark = spark
        self.table = table
        self.location = location.rstrip("/")
        self.schema = schema
        self.key = key or IDENTITY
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({schema}) USING parquet "
                  f"PARTITIONED BY (ingest_date) LOCATION {lit(self.location)}")

    def read(self) -> DataFrame:
        # Appends may come from another session (a stream's micro-batches run
        # in a cloned one), so drop any cached file listing first.
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, rows: DataFrame) -> None:
        """Append rows whose identity the log does not hold yet; a replay, in
        the batch or of an earlier append, is stored once. Only the partitions of
        the rows' dates are read for that, and a day's rows are written by as many
        tasks as they need.

        The partitions are registered first, so that files left by an append that
        died before its end are seen, and skipped, by the one that repeats it."""
        fresh = rows.dropDuplicates(self.key)
        days = [r.ingest_date for r in rows.select("ingest_date").distinct().collect()]
        if days:
            self.spark.sql(f"ALTER TABLE {self.table} ADD IF NOT EXISTS "
                           + " ".join(f"PARTITION (ingest_date={lit(str(d))})" for d in days))
        existing = self.read().where(F.col("ingest_date").isin(days)).select("ingest_date", *self.key)
        new = fresh.join(existing, ["ingest_date", *self.key], "left_anti")
        columns = [f.split()[0] for f in self.schema.split(", ")]
        new.select(*columns).hint("rebalance", "ingest_date").write.insertInto(self.table)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows`` with exactly those rows,
        leaving other partitions alone (idempotent backfill)."""
        columns = [f.split()[0] for f in self.schema.split(", ")]
        (rows.dropDuplicates(self.key).select(*columns).hint("rebalance", "ingest_date").write
             .option("partitionOverwriteMode", "dynamic").insertInto(self.table, overwrite=True))

    def partitions(self) -> list[str]:
        """Partition dates (one per day; metadata, not data)."""
        return [r[0].split("=", 1)[1] for r in self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()]

    def compact(self, file_bytes: int = FILE_BYTES, max_files: int | None = None) -> None:
        """Rewrite every date partition into files of about ``file_bytes`` of payload, but at
        most ``max_files``, in a new folder, all in one job, then repoint the partitions at
        them. Each file is written by a task of its own."""
        target = f"{self.location}/_compacted/{uuid.uuid4().hex[:12]}"
        rows = self.read()
        total, files = 0, []
        for day, size in rows.groupBy("ingest_date").agg(F.sum(F.coalesce(F.octet_length("payload"), F.lit(0)))).collect():
            count = min(max(1, round(size / file_bytes)), max_files or sys.maxsize)
            files.append((day, total, count))
            total += count
        if not files:
            return
        # One row per day.
        by_day = F.broadcast(self.spark.createDataFrame(files, "ingest_date date, first int, count int"))
        file = F.col("first") + F.pmod(F.xxhash64(*self.key), F.col("count")).cast("int")
        placed = rows.join(by_day, "ingest_date").repartitionById(total, file)
        placed.select(*rows.columns).write.partitionBy("ingest_date").parquet(target)
        self.repoint(target, [str(day) for day, *_ in files])

    def repoint(self, folder: str, days: list[str]) -> None:
        """Make the files in ``folder``, partitioned by date, the content of these days."""
        for day in days:
            self.spark.sql(f"ALTER TABLE {self.table} PARTITION (ingest_date={lit(day)}) "
                           f"SET LOCATION {lit(f'{folder}/ingest_date={day}')}")
        self.spark.catalog.refreshTable(self.table)

    def replace(self, rows: DataFrame, kept: Column) -> DataFrame:
        """Replace the whole log by those of ``rows`` that are ``kept``, once all rows are
        written, and return all of them as written. Columns that the log doesn't have are
        only in what is returned. The former files stay until an operator clears them."""
        target = f"{self.location}/_replaced/{uuid.uuid4().hex[:12]}"
        (rows.withColumn("kept", kept).hint("rebalance", "ingest_date", "kept").write
             .partitionBy("kept", "ingest_date").parquet(target))
        # A log without any row has no files whose columns could be read.
        written = self.spark.read.schema(rows.withColumn("kept", kept).schema).parquet(target)
        days = [str(r.ingest_date) for r in written.where("kept").select("ingest_date").distinct().collect()]
        before = self.partitions()
        self.repoint(f"{target}/kept=true", days)
        self._drop([d for d in before if d not in days])
        return written

    def purge_before(self, first_kept: str) -> list[str]:
        """Drop every partition dated before ``first_kept`` (yyyy-mm-dd)."""
        dropped = [d for d in self.partitions() if d < first_kept]
        self._drop(dropped)
        return dropped

    def _drop(self, days: list[str]) -> None:
        for day in days:
            self.spark.sql(f"ALTER TABLE {self.table} DROP IF EXISTS PARTITION (ingest_date={lit(day)})")
        self.spark.catalog.refreshTable(self.table)


def new_table_name(prefix: str) -> str:
    return ident(f"{prefix}_{uuid.uuid4().hex[:12]}")
