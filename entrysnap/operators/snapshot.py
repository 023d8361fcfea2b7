"""Merging change rows into one current row per entity.

Scalars merge independently per column: the newest non-empty value wins, so a
value can never be cleared and one output row can mix many messages. Child
objects merge per type: a delete flag of exactly 'true' removes that version
and every older version of the same (entity, type, id); newer versions survive,
so an id can come back. Surviving versions are de-duplicated by their rendered
text and listed newest first.

Order is explicit: ``ord`` = (ingest_ms, topic, partition, offset, item_pos,
object_pos). Replayed records repeat an identity, so their rows carry equal
``ord`` and equal values; every merge here is idempotent under such copies,
which lets the snapshot skip a de-duplication shuffle of the raw payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrysnap.functions.sqltext import ident, lit
from entrysnap.operators.ranking import RANGE_MS, numbered
from entrysnap.spec import EntitySpec

RECORD_SEPARATOR = "#\n"


def filter_lookback(records: DataFrame, as_of_ms: int, lookback_ms: int,
                    ts_col: str = "timestamp") -> DataFrame:
    """Keep records whose arrival ms is strictly greater than
    ``as_of_ms - lookback_ms``; there is no upper bound.

    The bound is expressed on the timestamp column itself, so it reaches the
    Parquet scan as a pushed filter and prunes row groups:
    floor(ts / 1 ms) > B  <=>  ts >= (B + 1) ms."""
    bound = as_of_ms - lookback_ms
    return records.where(F.col(ts_col) >= F.timestamp_millis(F.lit(bound + 1)))


def filter_lookback_ms(rows: DataFrame, as_of_ms: int, lookback_ms: int, ms_col: str = "ingest_ms") -> DataFrame:
    """The same bound on an epoch-ms column (for the raw log)."""
    return rows.where(F.col(ms_col) > F.lit(as_of_ms - lookback_ms))


def keyed(rows: DataFrame, spec: EntitySpec, keep_blank_key: bool = False) -> DataFrame:
    return rows if keep_blank_key else rows.where(F.col(spec.key) != "")


def merge_columns(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """What merging needs of change rows, to be stored. An item's rows repeat its values,
    which take next to no room in columnar files."""
    return keyed(rows, spec).select("ingest_ms", *spec.merged_columns, "object_type", "object_values", "ord")


# ---------------------------------------------------------------------------
# Scalars
# ---------------------------------------------------------------------------

def latest_non_empty(rows: DataFrame, spec: EntitySpec, columns: list[str] | None = None,
                     keep_blank_key: bool = False) -> DataFrame:
    """One row per entity: each column is the value of the newest row where it
    is not '', else ''. ``max_by`` keeps constant state per key, so the
    aggregate is partially computed before the shuffle and a hot entity costs
    one buffer per map task, not one list."""
    columns = columns or [c for c in spec.merged_columns]
    aggs = [F.expr(f"coalesce(max_by({ident(c)}, CASE WHEN {ident(c)} != '' THEN ord END), '')").alias(c)
            for c in columns if c != spec.key]
    merged = keyed(rows, spec, keep_blank_key).groupBy(spec.key).agg(*aggs)
    return merged.select(*columns) if spec.key in columns else merged


def collect_history(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each entity's change rows as an ordered list of version ids, oldest
    first, with the row count and first and last arrival ms.

    Rows are sorted, and copies dropped, within an hour of arrival; an entity's
    hours are then joined in order, so only its version ids ever meet."""
    hourly = keyed(rows, spec).groupBy(spec.key, F.floor(F.col("ingest_ms") / RANGE_MS).alias("range_")).agg(
        F.sort_array(F.collect_set(F.struct("ord", F.col(spec.version).alias("v")))).alias("h"),
        F.min("ingest_ms").alias("first_ms"), F.max("ingest_ms").alias("last_ms"))
    hist = hourly.groupBy(spec.key).agg(
        F.sum(F.size("h")).alias("n_rows"), F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
        F.sort_array(F.collect_list(F.struct("range_", F.transform("h", lambda x: x["v"]).alias("v")))).alias("hours"))
    return hist.select(spec.key, "n_rows", "first_ms", "last_ms", F.flatten(F.col("hours.v")).alias("versions"))


# ---------------------------------------------------------------------------
# Objects
# ---------------------------------------------------------------------------

def _per_type(spec: EntitySpec, pick) -> Column:
    """CASE over object_type: ``pick(o)`` gives the SQL text for type o, or
    None to leave that type null."""
    branches = [(o.name, pick(o)) for o in spec.objects]
    branches = [(n, v) for n, v in branches if v is not None]
    if not branches:
        return F.lit(None)
    return F.expr("CASE " + " ".join(f"WHEN object_type = {lit(n)} THEN {v}" for n, v in branches) + " END")


def render_record(values: Column) -> Column:
    """A record's text: every field followed by ';', nothing escaped."""
    return F.array_join(F.transform(values, lambda v: F.concat(v, F.lit(";"))), "")


def object_versions(rows: DataFrame, spec: EntitySpec, presence: str = "id",
                    keep_blank_key: bool = False) -> DataFrame:
    """Object rows of declared types and non-empty entity key, with
    ``object_id``, ``deleted`` (flag exactly 'true'; never for types without a
    flag), ``present`` (id, or with presence='first_field' the type's first
    field, is non-empty), ``record`` text, ``version`` and ``ord``."""
    vals = F.col("object_values")

    def at(o, f):
        return f"object_values[{o.fields.index(f)}]"
    oid = _per_type(spec, lambda o: at(o, o.id_field))
    deleted = _per_type(spec, lambda o: f"{at(o, o.delete_flag)} = 'true'" if o.delete_flag else "false")
    first_field = _per_type(spec, lambda o: "object_values[0]")
    present = (first_field if presence == "first_field" else oid) != ""
    objs = keyed(rows, spec, keep_blank_key).where(F.col("object_type").isNotNull())
    flag = _per_type(spec, lambda o: at(o, o.delete_flag) if o.delete_flag else None)
    sender = F.col("From") if "From" in rows.columns else F.lit("")
    return objs.select(spec.key, "object_type", oid.alias("object_id"), F.col(spec.version).alias("version"),
                       F.coalesce(deleted, F.lit(False)).alias("deleted"), present.alias("present"),
                       render_record(vals).alias("record"), "object_values", "ingest_ms", "ord",
                       F.coalesce(flag.cast("string"), F.lit("")).alias("flag"), sender.alias("sender"))


def object_history(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every object version per entity and type, newest first (``rank`` 1),
    tombstones included."""
    ranked = numbered(versions, [spec.key, "object_type"], "rank", newest_first=True)
    return ranked.select(spec.key, "object_type", "object_id", "version", "deleted", "record", F.col("rank").cast("int"))


def apply_tombstones(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Drop each deleted version and every older version of the same
    (entity, type, id); newer versions survive, unmerged.

    The cut is a window aggregate over one object's versions, so the shuffle
    spreads a hot entity across its object ids."""
    w = Window.partitionBy(spec.key, "object_type", "object_id")
    cut = F.max(F.when(F.col("deleted"), F.col("ord"))).over(w)
    with_cut = versions.where(F.col("object_id") != "").withColumn("cut", cut)
    return with_cut.where(F.col("cut").isNull() | (F.col("ord") > F.col("cut"))).drop("cut")


def newest_distinct(survivors: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per (entity, type, record text) among present survivors, with
    the newest copy's ``ord``. Grouping by the object id as well keeps the
    hash partitioning of the tombstone window, so no new shuffle is needed."""
    present = survivors.where(F.col("present"))
    return present.groupBy(spec.key, "object_type", "object_id", "record").agg(
        F.max("ord").alias("ord"), F.max_by("object_values", "ord").alias("object_values"))


def distinct_objects(survivors: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each entity's kept records per type, ``position`` 1 for the newest."""
    kept = numbered(newest_distinct(survivors, spec), [spec.key, "object_type"], "position", newest_first=True)
    return kept.select(spec.key, "object_type", F.col("position").cast("int"), "object_id", "record", "object_values")


def join_records(records_newest_first: Column, legacy: bool = False) -> Column:
    """Join records with '#' + newline between them; legacy=True reproduces the
    older layout with no separator after the first record and one after each
    later record."""
    if not legacy:
        return F.array_join(records_newest_first, RECORD_SEPARATOR)
    head = F.coalesce(F.try_element_at(records_newest_first, F.lit(1)), F.lit(""))
    rest = F.slice(records_newest_first, 2, F.greatest(F.size(records_newest_first) - 1, F.lit(0)))
    return F.concat(head, F.array_join(F.transform(rest, lambda r: F.concat(r, F.lit(RECORD_SEPARATOR))), ""))


def serialize_objects(kept: DataFrame, spec: EntitySpec, legacy: bool = False) -> DataFrame:
    """One text value per (entity, type) from ``newest_distinct`` rows."""
    grouped = kept.groupBy(spec.key, "object_type").agg(
        F.sort_array(F.collect_list(F.struct("ord", "record")), asc=False).alias("recs"))
    return grouped.select(spec.key, "object_type",
                          join_records(F.transform("recs", lambda r: r["record"]), legacy).alias("collection"))


def collections_by_entity(kept: DataFrame, spec: EntitySpec, legacy: bool = False) -> DataFrame:
    """One row per entity with one collection column per object type."""
    aggs = [F.sort_array(F.collect_list(F.when(F.col("object_type") == o.name, F.struct("ord", "record"))),
                         asc=False).alias(o.name) for o in spec.objects]
    grouped = kept.groupBy(spec.key).agg(*aggs)
    return grouped.select(spec.key, *(join_records(F.transform(o.name, lambda r: r["record"]), legacy).alias(o.name)
                                      for o in spec.objects))


def build_snapshot(rows: DataFrame, spec: EntitySpec, legacy: bool = False, presence: str = "id",
                   keep_blank_key: bool = False) -> DataFrame:
    """The current-state table: one row per entity with the newest non-empty
    scalar values and one rendered collection per object type ('' if none).

    Plan: scalars aggregate partially then shuffle once by key; objects
    shuffle once by (key, type, id) for the tombstone cut and de-duplication,
    then once by key to assemble collections; the join of the two sides reuses
    their common hash partitioning on the key."""
    scalars = latest_non_empty(rows, spec, keep_blank_key=keep_blank_key)
    kept = newest_distinct(apply_tombstones(object_versions(rows, spec, presence), spec), spec)
    colls = collections_by_entity(kept, spec, legacy)
    return with_collections(scalars, colls, spec)


def with_collections(scalars: DataFrame, collections: DataFrame, spec: EntitySpec) -> DataFrame:
    """The snapshot's columns: merged scalars and, '' if none, each type's collection."""
    out = scalars.join(collections, spec.key, "left")
    return out.select(*spec.merged_columns,
                      *(F.coalesce(F.col(o.name), F.lit("")).alias(o.name) for o in spec.objects))
