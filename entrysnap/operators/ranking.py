"""Row numbers within keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entrysnap.sources.checkpoints import ensure_checkpoint_dir

#: Rows of a key that arrived within so many ms are sorted in one task.
RANGE_MS = 3_600_000


def numbered(rows: DataFrame, by: list[str], name: str, newest_first: bool = False) -> DataFrame:
    """``rows`` with their number, from 1, in the order of ``ord`` among those with equal
    ``by``, as a long column ``name``.

    A row's number is its rank within an hour of arrival plus the number of the key's rows in
    the hours before, so a key's rows are never sorted together; what meets in one task is one
    count for each of its hours. Rows are stored once, as they are needed for both. The counts
    grow with the rows, so they are merged in where they lie and never sent to all tasks."""
    ensure_checkpoint_dir(rows.sparkSession)
    hour = F.floor(F.col("ord.ingest_ms") / RANGE_MS)
    stored = rows.withColumn("range_", -hour if newest_first else hour).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(*by, "range_").agg(F.count(F.lit(1)).alias("count_"))
    before = counts.select(*by, "range_", F.coalesce(F.sum("count_").over(earlier), F.lit(0)).alias("before_"))
    within = Window.partitionBy(*by, "range_").orderBy(F.col("ord").desc() if newest_first else F.col("ord"))
    ranked = stored.withColumn("rank_", F.row_number().over(within))
    return ranked.join(before.hint("merge"), [*by, "range_"]).select(*rows.columns, (F.col("before_") + F.col("rank_")).alias(name))
