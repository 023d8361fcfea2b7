"""Where the current profiles come from, where their sources disagree, and what they
become when several logins belong to one person.

All of it is taken from change rows within the snapshot's bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrysnap.functions.sqltext import lit
from entrysnap.operators import incremental as inc
from entrysnap.operators import snapshot as snap
from entrysnap.operators.components import connected_components
from entrysnap.operators.ranking import numbered
from entrysnap.spec import EntitySpec


def _compared(spec: EntitySpec) -> list[str]:
    return [c for c in spec.scalars if c != spec.key]


# ---------------------------------------------------------------------------
# One person under several logins
# ---------------------------------------------------------------------------

def identity_number(name: Column, value: Column) -> Column:
    """The number that a column's value identifies a person by, else null."""
    snils = F.translate(value, "- ", "")
    return (F.when((name == "Snils") & (snils != ""), F.concat(F.lit("snils:"), snils))
            .when((name == "Inn") & (value != ""), F.concat(F.lit("inn:"), value)))


def linked_logins(parts: DataFrame, spec: EntitySpec) -> DataFrame:
    """Logins that share a current Snils or Inn with another one, directly or over others:
    ``id`` and ``component``, the smallest login of the person.

    Each login is tied to the smallest one with the same number, so a number that very many
    share makes as many edges as it has logins."""
    numbers = parts.where("section = ''").select(F.col(spec.key).alias("src"),
                                                 identity_number(F.col("name"), F.col("value")).alias("number"))
    numbers = numbers.where("number IS NOT NULL")
    smallest = numbers.groupBy("number").agg(F.min("src").alias("dst"))
    return connected_components(numbers.join(smallest, "number").where("src <> dst"))


def golden_profiles(rows: DataFrame, spec: EntitySpec, as_of_ms: int, lookback_ms: int) -> DataFrame:
    """The snapshot with one row per person instead of one per login, and ``logins``, the
    person's logins in binary order; the smallest one stands in the key column.

    Histories are merged, not finished rows: a delete under one login removes older versions
    of the object under the others. Each login is first reduced to the parts of its profile
    that may still matter, and only the parts of linked logins are merged once more.
    ``spark.checkpoint.dir`` must be set."""
    key = spec.key
    parts = inc.merge_parts(inc.snapshot_parts(rows, spec), spec, as_of_ms, lookback_ms).checkpoint()
    linked = linked_logins(parts, spec).select(F.col("id").alias(key), "component")
    shared = parts.join(linked, key).drop(key).withColumnRenamed("component", key).select(*parts.columns)
    merged = parts.join(linked, key, "left_anti").unionByName(inc.merge_parts(shared, spec, as_of_ms, lookback_ms))
    # Every login has exactly one newest version id.
    logins = parts.where((F.col("section") == "") & (F.col("name") == spec.version)).select(key).join(linked, key, "left")
    logins = logins.groupBy(F.coalesce("component", key).alias("person")).agg(F.sort_array(F.collect_list(key)).alias("logins"))
    return inc.snapshot_from_parts(merged, spec, as_of_ms).join(logins.withColumnRenamed("person", key), key)


# ---------------------------------------------------------------------------
# Sources of values
# ---------------------------------------------------------------------------

def newest_values(rows: DataFrame, spec: EntitySpec, per_sender: bool = False) -> DataFrame:
    """For each person and scalar column, and each sender if wanted, the newest non-empty
    value: ``column_name``, ``value``, ``sender`` and ``ord``, its change row's place.

    Columns are aggregated side by side, partially before the shuffle, and become rows after
    it. An item's first row has all of its values."""
    items = snap.keyed(rows, spec).where("object_pos <= 0").withColumn("sender", F.col("From"))
    newest = items.groupBy(spec.key, *(["sender"] if per_sender else [])).agg(
        *(F.max(F.when(F.col(c) != "", F.struct("ord", F.col(c).alias("value"), F.col("From").alias("sender")))).alias(c)
          for c in _compared(spec)))
    said = F.filter(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("newest")) for c in _compared(spec))),
                    lambda s: s["newest"].isNotNull())
    return (newest.select(spec.key, F.explode(said).alias("said"))
            .select(spec.key, "said.column_name", "said.newest.value", "said.newest.sender", "said.newest.ord"))


def sender_conflicts(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """The newest value of each sender in columns where senders disagree about a person.
    ``current`` marks the newest of these, which the snapshot has."""
    same_column = Window.partitionBy(spec.key, "column_name")
    said = newest_values(rows, spec, per_sender=True).select(
        "*", (F.min("value").over(same_column) != F.max("value").over(same_column)).alias("differ"),
        F.max("ord").over(same_column).alias("last"))
    return said.where("differ").select(spec.key, "column_name", "sender", "value", F.col("ord.ingest_ms").alias("said_ms"),
                                       (F.col("ord") == F.col("last")).alias("current"))


def profile_sources(rows: DataFrame, spec: EntitySpec, lookback_ms: int) -> DataFrame:
    """The item behind every scalar value (``position`` 0) and every object record of the
    snapshot, with its sender and the time from which the snapshot lacks the value unless
    it is sent again."""
    survivors = snap.apply_tombstones(snap.object_versions(rows, spec), spec).where("present")
    # Grouping by the object id too keeps the partitioning of the step before.
    records = survivors.groupBy(spec.key, "object_type", "object_id", "record").agg(
        F.max(F.struct("ord", "sender")).alias("newest"))
    ranked = numbered(records.select("*", "newest.*"), [spec.key, "object_type"], "position", newest_first=True)
    objects = ranked.select(spec.key, F.col("object_type").alias("column_name"), F.col("position").cast("int"),
                            F.col("record").alias("value"), "sender", "ord")
    found = newest_values(rows, spec).withColumn("position", F.lit(0)).unionByName(objects)
    return found.select(spec.key, "column_name", "position", "value", "ord.topic", "ord.partition", "ord.offset",
                        "ord.item_pos", "sender", F.col("ord.ingest_ms").alias("said_ms"),
                        (F.col("ord.ingest_ms") + lookback_ms).alias("lost_ms"))


# ---------------------------------------------------------------------------
# Deliveries
# ---------------------------------------------------------------------------

def downstream_drift(ours: DataFrame, theirs: DataFrame, spec: EntitySpec) -> DataFrame:
    """Columns of a person in which snapshot ``theirs``, made from some of the records, differs
    from ``ours``, made from all. ``known`` is false for persons that theirs lacks."""
    columns = [*_compared(spec), *spec.object_type_names]
    both = ours.select(spec.key, F.struct(*columns).alias("our")).join(
        theirs.select(spec.key, F.struct(*columns).alias("their")), spec.key, "left")
    values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col("our")[c].alias("our_value"),
                                F.coalesce(F.col("their")[c], F.lit("")).alias("their_value")) for c in columns))
    differing = F.filter(values, lambda v: v["our_value"] != v["their_value"])
    return (both.select(spec.key, F.explode(differing).alias("v"), F.col("their").isNotNull().alias("known"))
            .select(spec.key, "v.*", "known"))


# ---------------------------------------------------------------------------
# Objects
# ---------------------------------------------------------------------------

def merge_objects(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """One row per object with a version that no delete has removed: ``values`` has the newest
    non-empty text of each of the type's fields in spec order, '' if none; ``versions`` and
    ``changed_ms`` count these versions and give the newest one's arrival."""
    identity = [spec.key, "object_type", "object_id"]
    survivors = snap.apply_tombstones(snap.object_versions(rows, spec), spec).dropDuplicates([*identity, "version"])
    width = max((len(o.fields) for o in spec.objects), default=0)
    field = [F.get("object_values", F.lit(i)) for i in range(width)]
    return survivors.groupBy(*identity).agg(
        F.array(*(F.coalesce(F.max_by(f, F.when(f != "", F.col("ord"))), F.lit("")) for f in field)).alias("values"),
        F.count(F.lit(1)).alias("versions"), F.max("ingest_ms").alias("changed_ms"))


def filled_fields(spec: EntitySpec) -> Column:
    """The non-empty fields of merged objects as 'name=value', in binary order of the name."""
    def listed(o):
        order = sorted(range(len(o.fields)), key=lambda i: o.fields[i].encode())
        return "array(" + ", ".join(f"IF(values[{i}] != '', concat({lit(o.fields[i] + '=')}, values[{i}]), NULL)"
                                    for i in order) + ")"
    cases = " ".join(f"WHEN {lit(o.name)} THEN {listed(o)}" for o in spec.objects)
    return F.array_compact(F.expr(f"CASE object_type {cases} END"))
