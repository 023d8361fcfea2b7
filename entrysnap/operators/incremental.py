"""The snapshot's content in parts that can be merged with new change rows at any time.

A part is either the newest non-empty value of one scalar column, the newest copy of one
version of an object, or the newest delete of an object, each with its place in the order
of all change rows. Merging parts gives the same whatever their order and however often
one comes, so batches may be cut anywhere and may be repeated.

Time only takes parts away at its old end and adds some at its new one:

* Of two values of a column the older one is never needed, as it expires first.
* A delete is kept until it expires, since older versions of its object may still arrive.
* Rows from after the snapshot's time are kept one by one until that time has come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrysnap.operators import snapshot as snap
from entrysnap.spec import EntitySpec

#: ``section`` is the object type, '' for scalars; ``name`` the object's id or the column.
IDENTITY = ["section", "name", "record", "deleted"]


def snapshot_parts(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """The parts of change rows with a non-empty key."""
    columns = [c for c in spec.merged_columns if c != spec.key]
    values = F.filter(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in columns)),
                      lambda v: v["value"] != "")
    none = F.lit("")
    scalars = snap.keyed(rows, spec).select(spec.key, "ord", F.explode(values).alias("v")).select(
        spec.key, none.alias("section"), "v.name", none.alias("record"), F.lit(False).alias("deleted"), "ord", "v.value")
    versions = snap.object_versions(rows, spec).where("object_id != ''")
    objects = versions.select(spec.key, F.col("object_type").alias("section"), F.col("object_id").alias("name"),
                              F.when(F.col("deleted"), "").otherwise(F.col("record")).alias("record"), "deleted", "ord",
                              none.alias("value"))
    return scalars.unionByName(objects)


def _due(as_of_ms: int) -> Column:
    return F.col("ord.ingest_ms") <= as_of_ms


def merge_parts(parts: DataFrame, spec: EntitySpec, as_of_ms: int, lookback_ms: int) -> DataFrame:
    """The parts still needed for snapshots at ``as_of_ms`` or later: expired ones, older
    values and deleted versions are gone."""
    recent = parts.where(F.col("ord.ingest_ms") > as_of_ms - lookback_ms)
    later = F.when(~_due(as_of_ms), F.col("ord")).alias("later")
    newest = recent.groupBy(spec.key, *IDENTITY, later).agg(F.max(F.struct("ord", "value")).alias("newest"))
    newest = newest.select(spec.key, *IDENTITY, "newest.ord", "newest.value")
    same_object = Window.partitionBy(spec.key, "section", "name")
    cut = F.max(F.when(F.col("deleted") & _due(as_of_ms), F.col("ord"))).over(same_object)
    kept = F.col("cut").isNull() | F.col("deleted") | (F.col("ord") > F.col("cut"))
    return newest.withColumn("cut", cut).where(kept).drop("cut")


def snapshot_from_parts(parts: DataFrame, spec: EntitySpec, as_of_ms: int) -> DataFrame:
    """The snapshot at ``as_of_ms`` from parts merged for that time."""
    due = parts.where(_due(as_of_ms))
    columns = [c for c in spec.merged_columns if c != spec.key]
    scalars = due.where("section = ''").groupBy(spec.key).agg(
        *(F.coalesce(F.max(F.when(F.col("name") == c, F.col("value"))), F.lit("")).alias(c) for c in columns))
    objects = due.where("section != '' AND NOT deleted").withColumnRenamed("section", "object_type")
    return snap.with_collections(scalars, snap.collections_by_entity(objects, spec), spec)
