"""Reading the input tables of a data folder and the small configuration
tables (entity spec and forward routes)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.sources.checkpoints import ensure_checkpoint_dir
from entrysnap.spec import EntitySpec

TOPIC_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_topic(spark: SparkSession, folder: str, name: str = "entry_topic") -> DataFrame:
    """The change topic as a batch table with the fixed record schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(folder, name))


def distinct_records(topic: DataFrame, broadcast_rows: int = 100_000) -> DataFrame:
    """The records of a topic table once each, without shuffling their payloads.

    Surplus copies are found by identity and known by their file and row there. Up to
    ``broadcast_rows`` of them are sent to the tasks that read the table; only if there are
    more do records meet them in a shuffle."""
    ensure_checkpoint_dir(topic.sparkSession)
    identity = ["topic", "partition", "offset"]
    place = [F.col("_metadata.file_path").alias("file_"), F.col("_metadata.row_index").alias("row_")]
    repeated = topic.groupBy(*identity).count().where("count > 1").select(*identity)
    copy = F.row_number().over(Window.partitionBy(*identity).orderBy("file_", "row_"))
    surplus = (topic.select(*identity, *place).join(repeated, identity).withColumn("copy", copy).where("copy > 1")
               .select("file_", "row_").checkpoint())
    few = surplus.count() <= broadcast_rows
    return topic.select("*", *place).join(F.broadcast(surplus) if few else surplus, ["file_", "row_"],
                                          "left_anti").select(*topic.columns)


def load_spec(spark: SparkSession, folder: str, name: str = "spec_fields") -> EntitySpec:
    """The entity spec from its table (one row per column)."""
    return EntitySpec.from_rows(read_table(spark, folder, name).collect())


@dataclass(frozen=True)
class Route:
    message_type: str
    root_element: str
    endpoint_url: str
    namespace_uri: str
    audit: bool


@dataclass(frozen=True)
class Routes:
    """Where each message type is forwarded."""

    routes: tuple[Route, ...]

    @property
    def root_types(self) -> dict[str, str]:
        return {r.root_element: r.message_type for r in self.routes}

    def by_type(self, message_type: str) -> Route:
        for r in self.routes:
            if r.message_type == message_type:
                return r
        raise KeyError(message_type)

    @classmethod
    def from_rows(cls, rows) -> "Routes":
        rows = [r.asDict() if hasattr(r, "asDict") else dict(r) for r in rows]
        # Routing tests extended add, update and plain add in that order.
        rank = {"add_ex": 0, "update": 1, "add": 2}
        rows.sort(key=lambda r: rank.get(r["message_type"], 9))
        return cls(tuple(Route(r["message_type"], r["root_element"], r["endpoint_url"], r["namespace_uri"],
                               bool(r["audit"])) for r in rows))


def load_routes(spark: SparkSession, folder: str, name: str = "forward_routes") -> Routes:
    return Routes.from_rows(read_table(spark, folder, name).collect())
