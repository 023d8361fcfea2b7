"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entrysnap.sources.checkpoints import saved
from entrysnap.sources.tables import read_table

__all__ = ["documents", "saved"]


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select(*columns or "*")
