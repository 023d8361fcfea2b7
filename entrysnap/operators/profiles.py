"""Operators over current profiles and their histories: value histories,
object lifecycles, timelines, fill rates, diffs, format checks and identity
links between persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.operators.messages import IDENTITY
from entrysnap.operators.components import connected_components
from entrysnap.operators.ranking import numbered
from entrysnap.spec import EntitySpec


def distinct_change_rows(rows: DataFrame) -> DataFrame:
    """Change rows once per (record, item, object), dropping replayed copies."""
    return rows.dropDuplicates([*IDENTITY, "item_pos", "object_pos"])


def item_rows(rows: DataFrame) -> DataFrame:
    """One change row per (record, item): the item's first row carries all of
    its scalars, so object rows add nothing for scalar questions."""
    return rows.where(F.col("object_pos") <= 0).dropDuplicates([*IDENTITY, "item_pos"])


def unpivot_columns(df: DataFrame, ids: list[str], columns: list[str], name: str = "column_name",
                    value: str = "value") -> DataFrame:
    return df.unpivot(ids, columns, name, value)


def scalar_value_history(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Validity intervals of every scalar value per person: a new interval
    starts when a non-empty value differs from the current one. Replayed and
    object copies of an item repeat its value, so they never start one."""
    key = spec.key
    cols = [c for c in spec.scalars]
    base = rows.where(F.col(key) != "").select(key, "ingest_ms", "ord", F.col(spec.version).alias("version"),
                                               *[F.col(c).alias(f"v_{c}") for c in cols])
    long = unpivot_columns(base, [key, "ingest_ms", "ord", "version"], [f"v_{c}" for c in cols])
    long = (long.where(F.col("value") != "")
                .withColumn("column_name", F.expr("substring(column_name, 3)")))
    w = Window.partitionBy(key, "column_name").orderBy("ord")
    starts = long.withColumn("prev", F.lag("value").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("value")))
    w2 = Window.partitionBy(key, "column_name").orderBy("ord")
    return starts.select(key, "column_name", F.col("ingest_ms").alias("valid_from_ms"),
                         F.lead("ingest_ms").over(w2).alias("valid_to_ms"), "value", "version")


def attribute_change_counts(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per scalar column: items that set it, distinct persons among them, and
    items whose value differs from the person's previous non-empty value."""
    key = spec.key
    items = item_rows(rows)
    base = items.select(key, "ord", *[F.col(c).alias(f"v_{c}") for c in spec.scalars])
    long = unpivot_columns(base, [key, "ord"], [f"v_{c}" for c in spec.scalars])
    long = long.where(F.col("value") != "").withColumn("column_name", F.expr("substring(column_name, 3)"))
    w = Window.partitionBy(key, "column_name").orderBy("ord")
    flagged = long.withColumn("changed", F.lag("value").over(w).isNull() | (F.lag("value").over(w) != F.col("value")))
    counts = flagged.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("sets"),
        F.count_distinct(F.when(F.col(key) != "", F.col(key))).alias("persons"),
        F.sum(F.col("changed").cast("long")).alias("changes"))
    spark = rows.sparkSession
    names = spark.createDataFrame([(c,) for c in spec.scalars], "column_name string")
    return (names.join(counts, "column_name", "left")
                 .select("column_name", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                          for c in ("sets", "persons", "changes"))))


def object_lifecycle(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per (person, type, id): first and last arrival, versions, deletes,
    whether some version is newer than the newest delete (alive) and whether
    some version is newer than any delete (returned)."""
    key = spec.key
    v = versions.where(F.col("object_id") != "").dropDuplicates(["version"])
    agg = v.groupBy(key, "object_type", "object_id").agg(
        F.min("ingest_ms").alias("first_ms"), F.max("ingest_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("versions"), F.sum(F.col("deleted").cast("long")).alias("deletes"),
        F.max("ord").alias("newest"), F.max(F.when(F.col("deleted"), F.col("ord"))).alias("last_del"),
        F.min(F.when(F.col("deleted"), F.col("ord"))).alias("first_del"))
    return agg.select(key, "object_type", "object_id", "first_ms", "last_ms", "versions",
                      F.col("deletes").cast("bigint").alias("deletes"),
                      (F.col("last_del").isNull() | (F.col("newest") > F.col("last_del"))).alias("alive"),
                      (F.col("first_del").isNotNull() & (F.col("newest") > F.col("first_del"))).alias("returned"))


def orphan_tombstones(versions: DataFrame, spec: EntitySpec) -> DataFrame:
    """Deletes whose object id was never seen before for that person and type."""
    key = spec.key
    v = versions.where(F.col("object_id") != "").dropDuplicates(["version"])
    w = Window.partitionBy(key, "object_type", "object_id")
    first_ord = F.min("ord").over(w)
    firsts = v.withColumn("first_ord", first_ord).where(F.col("deleted") & (F.col("ord") == F.col("first_ord")))
    return firsts.select("version", key, "object_type", "object_id", "ingest_ms", "sender")


def entity_timeline(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """Each person's items in arrival order with type, sender, how many scalars
    they set and which objects they carry."""
    key = spec.key
    items = item_rows(rows).where(F.col(key) != "")
    non_empty = sum((F.col(c) != "").cast("int") for c in spec.scalars if c != key)
    narrow = items.select(key, *IDENTITY, "item_pos", "ingest_ms", "message_type", F.col("From").alias("sender"),
                          non_empty.cast("int").alias("n_scalars"), "object_types", "ord")
    return numbered(narrow, [key], "seq").select(key, "seq", *(c for c in narrow.columns if c not in (key, "ord")))


def entity_activity_top_k(rows: DataFrame, spec: EntitySpec, k: int = 100) -> DataFrame:
    """The k persons with the most change rows (ties by key, binary order)."""
    key = spec.key
    per = (distinct_change_rows(rows).where(F.col(key) != "")
           .groupBy(key).agg(F.count(F.lit(1)).alias("change_rows"),
                             F.count_distinct(*IDENTITY).alias("messages")))
    top = per.orderBy(F.col("change_rows").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("change_rows").desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key,
                      F.col("change_rows").cast("bigint"), F.col("messages").cast("bigint"))


def object_activity_summary(rows: DataFrame, spec: EntitySpec, lifecycle: DataFrame) -> DataFrame:
    """Per declared object type: versions, empty ids, deletes, other flag
    values, persons and live objects."""
    key = spec.key
    from entrysnap.operators.snapshot import object_versions
    v = object_versions(distinct_change_rows(rows), spec, keep_blank_key=True)
    agg = v.groupBy("object_type").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum((F.col("object_id") == "").cast("long")).alias("empty_ids"),
        F.sum(F.col("deleted").cast("long")).alias("deletes"),
        F.sum(((F.col("flag") != "") & (F.col("flag") != "true")).cast("long")).alias("other_flags"),
        F.count_distinct(F.when(F.col(key) != "", F.col(key))).alias("persons"))
    live = lifecycle.where("alive").groupBy("object_type").agg(F.count(F.lit(1)).alias("live_objects"))
    types = rows.sparkSession.createDataFrame([(o.name,) for o in spec.objects], "object_type string")
    out = types.join(agg, "object_type", "left").join(live, "object_type", "left")
    return out.select("object_type", *(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                       for c in ("versions", "empty_ids", "deletes", "other_flags", "persons",
                                                 "live_objects")))


def attribute_fill_rates(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Share of persons with a non-empty value in each snapshot column."""
    cols = [c for c in spec.snapshot_columns if c != spec.key]
    sums = snapshot.agg(F.count(F.lit(1)).alias("persons"),
                        *[F.sum((F.col(c) != "").cast("long")).alias(c) for c in cols])
    long = sums.unpivot(["persons"], cols, "column_name", "filled")
    return long.select("column_name", F.coalesce("filled", F.lit(0)).cast("bigint").alias("filled"),
                       F.col("persons").cast("bigint"),
                       (F.col("filled") / F.col("persons")).alias("fill_rate"))


def snapshot_diff(a: DataFrame, b: DataFrame, spec: EntitySpec) -> DataFrame:
    """Per person and column, how the value changed from snapshot a to b."""
    key = spec.key
    cols = [c for c in spec.snapshot_columns if c not in (key, spec.version)]
    la = a.select(key, F.lit(True).alias("in_a"), *[F.col(c).alias(f"a_{c}") for c in cols])
    lb = b.select(key, F.lit(True).alias("in_b"), *[F.col(c).alias(f"b_{c}") for c in cols])
    j = la.join(lb, key, "full_outer")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"a_{c}").alias("old_value"),
                               F.col(f"b_{c}").alias("new_value")) for c in cols])
    ex = j.select(key, "in_a", "in_b", F.explode(pairs).alias("p")).select(key, "in_a", "in_b", "p.*")
    change = (F.when(F.col("in_a").isNull(), F.lit("added"))
              .when(F.col("in_b").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    keep = (F.when(F.col("in_a").isNull(), F.col("new_value") != "")
            .when(F.col("in_b").isNull(), F.col("old_value") != "")
            .otherwise(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    return ex.where(keep).select(key, "column_name", change.alias("change"),
                                 F.when(F.col("in_a").isNotNull(), F.col("old_value")).alias("old_value"),
                                 F.when(F.col("in_b").isNotNull(), F.col("new_value")).alias("new_value"))


# ---------------------------------------------------------------------------
# Formats and identity links
# ---------------------------------------------------------------------------

def _digits(col: Column, n) -> Column:
    if isinstance(n, tuple):
        return col.rlike("^(" + "|".join(rf"\d{{{k}}}" for k in n) + ")$")
    return col.rlike(rf"^\d{{{n}}}$")


def snils_checksum_ok(digits11: Column) -> Column:
    total = sum(F.substring(digits11, i, 1).cast("int") * (10 - i) for i in range(1, 10))
    m = F.pmod(total, F.lit(101))
    check = F.when(m == 100, F.lit(0)).otherwise(m)
    return check == F.substring(digits11, 10, 2).cast("int")


def _calendar_date_ok(v: Column) -> Column:
    """A real calendar date written as dd.mm.yyyy or yyyy-mm-dd."""
    dmy = v.rlike(r"^\d{2}\.\d{2}\.\d{4}$")
    ymd = v.rlike(r"^\d{4}-\d{2}-\d{2}$")
    d = F.when(dmy, F.substring(v, 1, 2)).when(ymd, F.substring(v, 9, 2)).cast("int")
    m = F.when(dmy, F.substring(v, 4, 2)).when(ymd, F.substring(v, 6, 2)).cast("int")
    y = F.when(dmy, F.substring(v, 7, 4)).when(ymd, F.substring(v, 1, 4)).cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (F.when(m.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31)).when(m.isin(4, 6, 9, 11), F.lit(30))
            .when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28))))
    return F.coalesce((dmy | ymd) & (y >= 1) & days.isNotNull() & (d >= 1) & (d <= days), F.lit(False))


SNILS_SINGLE_SPACE = r"(?<! ) (?! )"


def format_violations(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Non-empty identity-document and contact values that break their rule."""
    key = spec.key
    rules = {
        "Snils": None, "Inn": ("digits", lambda v: _digits(v, (10, 12))),
        "PassportSeries": ("digits", lambda v: _digits(v, 4)),
        "PassportNumber": ("digits", lambda v: _digits(v, 6)),
        "Email": ("email", lambda v: v.rlike(r"^[^@ ]+@[^@ ]+$")),
        "Birthday": ("date", _calendar_date_ok), "PassportIssueDate": ("date", _calendar_date_ok),
    }
    present = [c for c in rules if c in snapshot.columns]
    long = snapshot.select(key, *present).unpivot([key], present, "column_name", "value")
    long = long.where(F.col("value") != "")
    v = F.col("value")
    snils_digits = F.regexp_replace(F.regexp_replace(v, "-", ""), SNILS_SINGLE_SPACE, "")
    rule = None
    for c, spec_rule in rules.items():
        if c not in present:
            continue
        if c == "Snils":
            r = (F.when(~_digits(snils_digits, 11), F.lit("snils_format"))
                 .when(~snils_checksum_ok(snils_digits), F.lit("snils_checksum")))
        else:
            name, check = spec_rule
            r = F.when(~check(v), F.lit(name))
        branch = F.col("column_name") == c
        rule = F.when(branch, r) if rule is None else rule.when(branch, r)
    return long.select(key, "column_name", "value", rule.alias("rule")).where(F.col("rule").isNotNull())


def normalized_snils(col: Column) -> Column:
    return F.regexp_replace(col, r"[-\s]", "")


def duplicate_candidates(snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """Pairs of persons sharing a non-empty normalized Snils or a non-empty Inn.

    An equi-join on the shared value: its output is, by definition, every pair
    within a shared value."""
    key = spec.key
    ids = snapshot.select(key, normalized_snils(F.col("Snils")).alias("snils"), F.col("Inn").alias("inn"))
    links = (ids.where(F.col("snils") != "").select(key, F.lit("snils").alias("kind"), F.col("snils").alias("v"))
             .unionByName(ids.where(F.col("inn") != "").select(key, F.lit("inn").alias("kind"),
                                                                 F.col("inn").alias("v")))).distinct()
    a = links.select(F.col(key).alias("login_a"), "kind", "v")
    b = links.select(F.col(key).alias("login_b"), "kind", "v")
    pairs = a.join(b, ["kind", "v"]).where(F.col("login_a") < F.col("login_b"))
    agg = pairs.groupBy("login_a", "login_b").agg(F.collect_set("kind").alias("kinds"))
    shared = F.filter(F.array(F.lit("snils"), F.lit("inn")), lambda k: F.array_contains(F.col("kinds"), k))
    return agg.select("login_a", "login_b", shared.alias("shared"))


def _only_digits(c: Column) -> Column:
    return F.regexp_replace(c, r"\D", "")


def linked_person_groups(snapshot: DataFrame, current_objects: DataFrame, spec: EntitySpec) -> DataFrame:
    """Connected groups of persons linked by a shared Snils or Inn, or by a
    relative's or child's Snils equal to another person's Snils."""
    key = spec.key
    own = snapshot.select(F.col(key).alias("p"), _only_digits(F.col("Snils")).alias("s"), F.col("Inn").alias("i"))
    snils_edges = own.where(F.col("s") != "").select("p", F.concat(F.lit("s:"), "s").alias("n"))
    inn_edges = own.where(F.col("i") != "").select("p", F.concat(F.lit("i:"), "i").alias("n"))
    fields = {"RELATIVES": "RltvSnils", "CHILDREN": "ChildSnils"}
    rel = None
    for t, f in fields.items():
        if t not in spec.object_type_names:
            continue
        idx = spec.object_type(t).fields.index(f)
        r = (current_objects.where(F.col("object_type") == t)
             .select(F.col(key).alias("p"), _only_digits(F.col("fields")[idx]).alias("s")).where(F.col("s") != ""))
        rel = r if rel is None else rel.unionByName(r)
    edges = snils_edges.unionByName(inn_edges)
    if rel is not None:
        # A relative's Snils links only to a person who has it as their own.
        owned = snils_edges.select(F.expr("substring(n, 3)").alias("s")).distinct()
        rel_edges = rel.join(owned, "s", "left_semi").select("p", F.concat(F.lit("s:"), "s").alias("n"))
        edges = edges.unionByName(rel_edges)
    # Numbers sort after every login, so the least node of a group is a person.
    linked = connected_components(edges.select(F.col("p").alias("src"), F.concat(F.lit("\U0010ffff"), "n").alias("dst")))
    people = (snapshot.select(F.col(key).alias("id")).join(linked, "id", "left")
              .select("id", F.coalesce("component", "id").alias("label")))
    sizes = people.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return people.join(sizes, "label").select(F.col("id").alias(key), F.col("label").alias("group_id"),
                                              F.col("group_size").cast("bigint"))
