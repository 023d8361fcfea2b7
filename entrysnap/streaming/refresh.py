"""Keeping the snapshot table up to date from the topic stream.

Each run merges only the records that have arrived since the last one into the stored
parts of the snapshot, and then replaces the snapshot table. The stream's checkpoint says
where to go on. A run that dies repeats its last batch, which changes nothing that has
been merged already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from entrysnap.operators import incremental as inc
from entrysnap.operators import messages as msg
from entrysnap.operators import snapshot as snap
from entrysnap.sources.checkpoints import saved
from entrysnap.sources.versioned import replace_table
from entrysnap.spec import EntitySpec
from entrysnap.streaming.relay import run_to_end


class RefreshedSnapshot:
    """The snapshot in ``table`` and its parts in ``<table>_parts``, with all files and the
    stream's checkpoint below ``location``."""

    def __init__(self, spark: SparkSession, spec: EntitySpec, table: str, location: str,
                 root_types: dict[str, str] | None = None):
        self.spark, self.spec, self.root_types = spark, spec, root_types
        self.table, self.parts_table, self.location = table, f"{table}_parts", location.rstrip("/")

    def merge(self, records: DataFrame, as_of_ms: int, lookback_ms: int) -> None:
        """Merges topic records into the stored parts."""
        recent = snap.filter_lookback(records, as_of_ms, lookback_ms)
        rows = msg.change_rows(msg.prepare_records(recent, self.spec, self.root_types), self.spec)
        # Stored, so that each payload is parsed once for both kinds of parts.
        parts = inc.snapshot_parts(saved(snap.merge_columns(rows, self.spec), "change-rows"), self.spec)
        session = records.sparkSession
        if session.catalog.tableExists(self.parts_table):
            session.catalog.refreshTable(self.parts_table)
            parts = session.table(self.parts_table).unionByName(parts)
        merged = inc.merge_parts(parts, self.spec, as_of_ms, lookback_ms)
        replace_table(merged, self.parts_table, f"{self.location}/parts")

    def run(self, stream: DataFrame, as_of_ms: int, lookback_ms: int) -> DataFrame:
        """Reads the stream from where the last run ended to its present end and returns the
        table as it then stands at ``as_of_ms``, which must not go back between runs."""
        run_to_end(stream.writeStream.foreachBatch(lambda batch, _: self.merge(batch, as_of_ms, lookback_ms))
                   .option("checkpointLocation", f"{self.location}/checkpoint"))
        if not self.spark.catalog.tableExists(self.parts_table):
            raise ValueError("no record has arrived yet")
        self.spark.catalog.refreshTable(self.parts_table)
        # Without new records, what has expired since the last run is still stored.
        parts = inc.merge_parts(self.spark.table(self.parts_table), self.spec, as_of_ms, lookback_ms)
        return replace_table(inc.snapshot_from_parts(parts, self.spec, as_of_ms), self.table, f"{self.location}/snapshot")
