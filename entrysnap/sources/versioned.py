"""Tables that are replaced as a whole: a new version is written beside the old
one, and the table is pointed at it once it is complete."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from entrysnap.functions.sqltext import lit


def replace_table(rows: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Make ``rows`` the content of ``table`` and return the table.

    If the write fails, the table keeps its former content; readers see either the old
    version or the new one. Versions are folders below ``location`` (by default beside
    the warehouse's tables) and stay there until an operator clears them. ``rows`` may
    be computed from the table itself. New columns need a new table."""
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists and spark.table(table).columns != rows.columns:
        raise ValueError(f"{table} has other columns than its new version")
    location = location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}-versions"
    version = f"{location.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.parquet(version)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {lit(version)}")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION {lit(version)}")
    spark.catalog.refreshTable(table)
    return spark.table(table)
