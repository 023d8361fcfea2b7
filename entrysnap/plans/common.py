"""Shared loading steps of the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.operators import messages as msg
from entrysnap.operators import snapshot as snap
from entrysnap.sources.tables import Routes, distinct_records, load_routes, load_spec, read_table, read_topic
from entrysnap.spec import EntitySpec

# Default clock of the snapshot jobs and the 42-day lookback horizon.
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
LOOKBACK_MS = 3_628_800_000


def to_ms(t: datetime | int) -> int:
    if isinstance(t, int):
        return t
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return int(t.timestamp() * 1000)


@dataclass
class Inputs:
    """The tables of one data folder, with the spec and routes read once."""

    spark: SparkSession
    folder: str
    spec: EntitySpec
    routes: Routes

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(spark, folder, load_spec(spark, folder), load_routes(spark, folder))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def topic(self, as_of=None, lookback_ms: int | None = LOOKBACK_MS, until=None) -> DataFrame:
        """Topic records, with ``as_of`` those within the lookback horizon before it, and
        with ``until`` those that had arrived by then."""
        t = read_topic(self.spark, self.folder)
        if as_of is not None and lookback_ms is not None:
            t = snap.filter_lookback(t, to_ms(as_of), lookback_ms)
        if until is not None:
            t = t.where(F.col("timestamp") < F.timestamp_millis(F.lit(to_ms(until) + 1)))
        return t

    def records(self) -> DataFrame:
        """Each topic record once, for jobs that need whole payloads."""
        return distinct_records(self.topic())

    def prepared(self, as_of=None, lookback_ms: int | None = LOOKBACK_MS, until=None) -> DataFrame:
        """Topic records decoded, routed, parsed and validated. Replayed copies are still
        there: they are dropped from what a job returns, which is smaller to shuffle."""
        return msg.prepare_records(self.topic(as_of, lookback_ms, until), self.spec, self.routes.root_types)

    def change_rows(self, as_of=None, lookback_ms: int | None = LOOKBACK_MS, until=None,
                    keep: list[str] | None = None) -> DataFrame:
        return msg.change_rows(self.prepared(as_of, lookback_ms, until), self.spec, keep)
