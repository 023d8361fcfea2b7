"""Message operators: decode, normalize, route, parse, validate and flatten.

A record of the change topic carries one XML message. Three kinds are routed:

* ``UpdateEntryRequest`` and ``AddEntryExRequest``: optional ``SystemInfo``
  header, optional ``ComplexOperId``, then ``EntryItem`` elements;
* ``AddEntryRequest``: a single item as the root.

An item is ``EntryName``, optional ``Seq``, ``Attribute`` (Name, Value*) and
``Object`` (Name, Attribute*). Each message is parsed once with Spark's
``from_xml`` against a schema generated from the spec; every later step is a
column expression over the parsed struct, so the flatten runs as one narrow,
shuffle-free stage and serves batch and streaming alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrysnap.functions.sqltext import ident, in_list, lit
from entrysnap.functions.text import normalize_payload, root_local_name, utf8_text
from entrysnap.functions.timecols import epoch_ms
from entrysnap.spec import EntitySpec

IDENTITY = ["topic", "partition", "offset"]

# Root element local name -> message type, in the order routing tests them.
MESSAGE_TYPES = {
    "AddEntryExRequest": "add_ex",
    "UpdateEntryRequest": "update",
    "AddEntryRequest": "add",
}

CORRUPT = "_corrupt_record"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}

_ATTRS = "ARRAY<STRUCT<Name: ARRAY<STRING>, Value: ARRAY<STRING>>>"
_ITEM_FIELDS = [
    ("EntryName", "ARRAY<STRING>"),
    ("Seq", "ARRAY<STRING>"),
    ("Attribute", _ATTRS),
    ("Object", f"ARRAY<STRUCT<Name: ARRAY<STRING>, Attribute: {_ATTRS}>>"),
]


def message_schema(spec: EntitySpec) -> str:
    """DDL schema for ``from_xml`` covering all three message kinds.

    Elements that should occur once are declared as arrays so the first
    occurrence can be taken. A plain add's item fields sit at the root."""
    header = ", ".join(f"`{h}`: ARRAY<STRING>" for h in spec.header)
    item = ", ".join(f"{n}: {t}" for n, t in _ITEM_FIELDS)
    root_item = ", ".join(f"{n} {t}" for n, t in _ITEM_FIELDS)
    return (f"SystemInfo ARRAY<STRUCT<{header}>>, ComplexOperId ARRAY<STRING>, "
            f"EntryItem ARRAY<STRUCT<{item}>>, {root_item}, {CORRUPT} STRING")


def first(arr: Column) -> Column:
    """First element of an array, null when the array is null or empty."""
    return F.try_element_at(arr, F.lit(1))


def text_or_empty(arr: Column) -> Column:
    return F.coalesce(first(arr), F.lit(""))


# ---------------------------------------------------------------------------
# Decoding, normalizing, routing
# ---------------------------------------------------------------------------

def with_ingest_ms(records: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Add ``ingest_ms``: the record timestamp as epoch milliseconds."""
    return records.withColumn("ingest_ms", epoch_ms(F.col(ts_col)))


def with_payload_text(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``payload``: the binary value as UTF-8 text, invalid bytes replaced."""
    return records.withColumn("payload", utf8_text(F.col(value_col)))


def with_normalized(records: DataFrame, text_col: str = "payload") -> DataFrame:
    """Add ``normalized``: the payload cleaned for parsing."""
    return records.withColumn("normalized", normalize_payload(F.col(text_col)))


def message_type_of(normalized: Column, routes: dict[str, str] | None = None) -> Column:
    """Message type from the root element's local name; null for any other
    root, text that is not XML, empty or null. Values never influence it."""
    routes = routes or MESSAGE_TYPES
    kinds = F.create_map(*(F.lit(x) for pair in routes.items() for x in pair))
    return F.try_element_at(kinds, root_local_name(normalized))


def with_message_type(records: DataFrame, routes: dict[str, str] | None = None) -> DataFrame:
    return records.withColumn("message_type", message_type_of(F.col("normalized"), routes))


# ---------------------------------------------------------------------------
# Parsing and validation
# ---------------------------------------------------------------------------

def parse_column(normalized: Column, spec: EntitySpec) -> Column:
    return F.from_xml(normalized, message_schema(spec), XML_OPTIONS)


def with_parsed(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Add ``msg``, the parsed message struct, and ``items``, the entry items
    (a plain add becomes a one-item array).

    The parse is placed in a generator so that Catalyst evaluates it exactly
    once per record however many columns later read from it."""
    parsed = records.select("*", F.explode(F.array(parse_column(F.col("normalized"), spec))).alias("msg"))
    m = F.col("msg")
    root_item = F.struct(*(m[n].alias(n) for n, _ in _ITEM_FIELDS))
    items = F.when(F.col("message_type") == "add", F.array(root_item)).otherwise(m["EntryItem"])
    return parsed.select("*", items.alias("items"))


def _declared_object_attribute_sql(spec: EntitySpec, obj_name: str, attr_name: str) -> str:
    if not spec.objects:
        return "false"
    return "(" + " OR ".join(f"({obj_name} = {lit(o.name)} AND {attr_name} IN {in_list(o.fields)})"
                             for o in spec.objects) + ")"


def reject_reason(spec: EntitySpec) -> Column:
    """First applicable reason a parsed record cannot be flattened, else null.

    null: no value; unparseable: empty, not XML, truncated or junk before the
    root; unrouted: another root; no_items: an update or extended add without
    items; no_entry_name: an item without EntryName; no_value: a declared
    attribute (scalar, or a field of a declared object) without a Value."""
    name = "try_element_at(a.Name, 1)"
    oname = "try_element_at(o.Name, 1)"
    scalar_gap = f"exists(coalesce(i.Attribute, array()), a -> {name} IN {in_list(spec.scalars)} AND a.Value IS NULL)"
    object_gap = (f"exists(coalesce(i.Object, array()), o -> exists(coalesce(o.Attribute, array()), a -> "
                  f"{_declared_object_attribute_sql(spec, oname, name)} AND a.Value IS NULL))")
    return F.expr(f"""CASE
        WHEN payload IS NULL THEN 'null'
        WHEN msg IS NULL OR msg.{CORRUPT} IS NOT NULL OR normalized IS NULL OR NOT startswith(normalized, '<')
            THEN 'unparseable'
        WHEN message_type IS NULL THEN 'unrouted'
        WHEN message_type IN ('update', 'add_ex') AND (msg.EntryItem IS NULL OR size(msg.EntryItem) = 0)
            THEN 'no_items'
        WHEN exists(items, i -> i.EntryName IS NULL) THEN 'no_entry_name'
        WHEN exists(items, i -> {scalar_gap} OR {object_gap}) THEN 'no_value'
    END""")


def prepare_records(records: DataFrame, spec: EntitySpec, routes: dict[str, str] | None = None,
                    value_col: str = "value", text_col: str | None = None) -> DataFrame:
    """Decode, normalize, route, parse and validate topic records.

    Adds ``ingest_ms`` (if absent), ``payload``, ``normalized``,
    ``message_type``, ``msg``, ``items`` and ``reject_reason``. Pass
    ``text_col`` when the payload is already text (the raw log)."""
    extra = []
    if "ingest_ms" not in records.columns:
        extra.append(epoch_ms(F.col("timestamp")).alias("ingest_ms"))
    payload = utf8_text(F.col(value_col)) if text_col is None else F.col(text_col)
    base = [c for c in records.columns if c not in ("payload", "normalized", "message_type")]
    df = records.select(*base, *extra, payload.alias("payload"))
    # Generators here too: a filter on the type would otherwise clean each payload again.
    df = df.select("*", F.explode(F.array(normalize_payload(F.col("payload")))).alias("normalized"))
    df = df.select("*", F.explode(F.array(message_type_of(F.col("normalized"), routes))).alias("message_type"))
    df = with_parsed(df, spec)
    return df.select("*", reject_reason(spec).alias("reject_reason"))


# ---------------------------------------------------------------------------
# Headers, items, attributes
# ---------------------------------------------------------------------------

def header_columns(spec: EntitySpec) -> list[Column]:
    """The header fields and ComplexOperId: first occurrence, '' when absent;
    always '' for a plain add, which has no header."""
    def field(path):
        return F.expr(f"CASE WHEN message_type = 'add' THEN '' ELSE coalesce(try_element_at({path}, 1), '') END")
    cols = [field(f"try_element_at(msg.SystemInfo, 1).{ident(h)}").alias(h) for h in spec.header]
    cols.append(field("msg.ComplexOperId").alias("ComplexOperId"))
    return cols


def attribute_value(attrs: Column, name: str) -> Column:
    """Text of the named attribute: the last attribute with exactly that Name
    wins and its first Value is taken, untrimmed; '' when there is none."""
    last = F.try_element_at(F.filter(F.coalesce(attrs, F.array()), lambda a: first(a["Name"]) == name),
                            F.lit(-1))
    return F.coalesce(first(last["Value"]), F.lit(""))


PARSE_FAILURES = ("null", "unparseable", "unrouted")


def parseable_routed(prepared: DataFrame) -> DataFrame:
    """Records that parse and have a message type, rejected or not."""
    return prepared.where(F.col("reject_reason").isNull() | ~F.col("reject_reason").isin(*PARSE_FAILURES))


def explode_items(prepared: DataFrame, spec: EntitySpec, keep: list[str] | None = None,
                  good_only: bool = True) -> DataFrame:
    """One row per entry item, with ``item_pos`` (0-based, document order), the
    header columns, ``EntryName``, ``Seq`` and ``item``. By default only good
    records; ``good_only=False`` takes every parseable, routed record."""
    keep = keep if keep is not None else [*IDENTITY, "ingest_ms", "message_type"]
    good = prepared.where(F.col("reject_reason").isNull()) if good_only else parseable_routed(prepared)
    df = good.select(*keep, *header_columns(spec), F.posexplode("items").alias("item_pos", "item"))
    return df.select(*keep, *[c for c in df.columns if c not in keep and c not in ("item_pos", "item")],
                     F.col("item_pos").cast("int").alias("item_pos"), "item",
                     text_or_empty(F.col("item.EntryName")).alias("EntryName"),
                     text_or_empty(F.col("item.Seq")).alias("Seq"))


def _pairs_sql(attrs_sql: str) -> str:
    """Attributes as (n, v) pairs: first Name and first Value ('' if none)."""
    return (f"transform(coalesce({attrs_sql}, array()), a -> named_struct("
            f"'n', try_element_at(a.Name, 1), 'v', coalesce(try_element_at(a.Value, 1), '')))")


def attribute_fold_sql(attrs_sql: str, names, as_array: bool = False) -> str:
    """SQL text folding an attribute list into the named attributes' texts in
    one pass, as a struct (or an array in ``names`` order).

    Walking the list in document order and overwriting on every match makes
    the last attribute with a name win; its first Value is taken, untrimmed,
    and '' stands for no such attribute, no Value or an empty Value."""
    names = list(names)
    init = "named_struct(" + ", ".join(f"{lit(n)}, ''" for n in names) + ")"
    step = "named_struct(" + ", ".join(
        f"{lit(n)}, CASE WHEN p.n = {lit(n)} THEN p.v ELSE acc.{ident(n)} END" for n in names) + ")"
    declared = f"filter({_pairs_sql(attrs_sql)}, p -> p.n IN {in_list(names)})"
    finish = ""
    if as_array:
        finish = ", acc -> array(" + ", ".join(f"acc.{ident(n)}" for n in names) + ")"
    return f"aggregate({declared}, {init}, (acc, p) -> {step}{finish})"


def attribute_fold(attrs: str, names, as_array: bool = False) -> Column:
    """Column form of :func:`attribute_fold_sql`; ``attrs`` is a column path."""
    return F.expr(attribute_fold_sql(attrs, names, as_array))


def scalar_struct(spec: EntitySpec, item_col: str = "item") -> Column:
    """The spec's scalar attributes of an item (not of its objects), as one
    struct; select its fields in a later projection so the fold runs once."""
    return attribute_fold(f"{ident(item_col)}.Attribute", spec.scalars)


def with_scalars(items: DataFrame, spec: EntitySpec, item_col: str = "item") -> DataFrame:
    """Add the scalar columns of each item."""
    # A generator keeps filters on these columns from being pushed below the
    # fold, which would evaluate it twice.
    df = items.select("*", F.explode(F.array(scalar_struct(spec, item_col))).alias("_scalars"))
    return df.select(*[c for c in items.columns], "_scalars.*")


def object_type_sql(spec: EntitySpec, obj_col: str = "obj") -> str:
    name = f"try_element_at({ident(obj_col)}.Name, 1)"
    if not spec.objects:
        return "CAST(NULL AS STRING)"
    return f"CASE WHEN {name} IN {in_list(spec.object_type_names)} THEN {name} END"


def object_values_sql(spec: EntitySpec, obj_col: str = "obj") -> str:
    """The object's declared type's field values in spec order; null for an
    undeclared type. Only the matching type's fields are folded."""
    if not spec.objects:
        return "CAST(NULL AS ARRAY<STRING>)"
    name = f"try_element_at({ident(obj_col)}.Name, 1)"
    branches = " ".join(
        f"WHEN {name} = {lit(o.name)} THEN {attribute_fold_sql(ident(obj_col) + '.Attribute', o.fields, True)}"
        for o in spec.objects)
    return f"CASE {branches} END"


def object_values(spec: EntitySpec, obj_col: str = "obj") -> tuple[Column, Column]:
    """(object_type, values) of a child object: the declared type name, or null
    for an undeclared type, and that type's field values in spec order."""
    return F.expr(object_type_sql(spec, obj_col)), F.expr(object_values_sql(spec, obj_col))


def version_id(ingest_ms: Column, *parts: Column) -> Column:
    """'<epoch ms>@<uuid-shaped md5 of topic:partition:offset:item:object>'."""
    h = F.md5(F.concat_ws(":", *(p.cast("string") for p in parts)))
    uuid = F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
    return F.concat(ingest_ms.cast("string"), F.lit("@"), uuid)


def order_key() -> Column:
    """Total order of change rows: later arrival is newer; ties break by
    record identity, item and object position."""
    return F.struct("ingest_ms", "topic", "partition", "offset", "item_pos", "object_pos")


def change_rows(prepared: DataFrame, spec: EntitySpec, keep: list[str] | None = None) -> DataFrame:
    """Good change rows: one per (item, object), or one per item without
    objects (``object_pos`` -1). Scalars are computed once per item; an
    object sets only its own type's fields (``object_type``, ``object_values``;
    both null for an undeclared type). ``ts`` is the version id and ``ord``
    the row's position in the total order."""
    keep = keep if keep is not None else [*IDENTITY, "ingest_ms", "message_type"]
    items = explode_items(prepared, spec, keep)
    header_names = [*spec.header, "ComplexOperId"]
    per_item = with_scalars(items.select(*keep, *header_names, "item_pos", "EntryName", "Seq", "item"), spec, "item")
    objects = F.coalesce(F.col("item.Object"), F.array())
    per_item = per_item.select(*[c for c in per_item.columns if c != "item"], objects.alias("objects"),
                               F.transform(objects, lambda o: first(o["Name"])).alias("object_types"))
    rows = per_item.select("*", F.posexplode_outer("objects").alias("object_pos", "obj"))
    otype, ovalues = object_values(spec, "obj")
    carried = [c for c in per_item.columns if c != "objects"]
    rows = rows.select(*carried, F.coalesce(F.col("object_pos").cast("int"), F.lit(-1)).alias("object_pos"),
                       first(F.col("obj.Name")).alias("object_name"), otype.alias("object_type"),
                       ovalues.alias("object_values"))
    ts = version_id(F.col("ingest_ms"), *(F.col(c) for c in IDENTITY), F.col("item_pos"), F.col("object_pos"))
    return rows.select("*", ts.alias(spec.version), order_key().alias("ord"))


def spread_object_fields(rows: DataFrame, spec: EntitySpec) -> list[Column]:
    """The object fields of every type as separate columns: the row's own
    type's values, '' for every other field."""
    cols = []
    for o in spec.objects:
        for i, f in enumerate(o.fields):
            cols.append(F.expr(f"CASE WHEN object_type = {lit(o.name)} THEN object_values[{i}] ELSE '' END").alias(f))
    return cols


def flatten_messages(prepared: DataFrame, spec: EntitySpec) -> DataFrame:
    """The wide change table: identity, positions, ``reject_reason``, then the
    spec's change columns (version, header, item fields, scalars, object
    fields). A rejected record gives exactly one blank row with version '0'."""
    keep = [*IDENTITY, "ingest_ms", "message_type"]
    good = change_rows(prepared, spec, keep)
    good_out = good.select(*keep, "item_pos", "object_pos", F.lit(None).cast("string").alias("reject_reason"),
                           spec.version, *spec.header, *spec.item_fields, *spec.scalars,
                           *spread_object_fields(good, spec))
    bad = prepared.where(F.col("reject_reason").isNotNull())
    blanks = [F.lit("").alias(c) for c in spec.change_columns[1:]]
    bad_out = bad.select(*keep, F.lit(-1).alias("item_pos"), F.lit(-1).alias("object_pos"), "reject_reason",
                         F.lit("0").alias(spec.version), *blanks)
    return good_out.unionByName(bad_out)


def item_key_array(spec: EntitySpec) -> Column:
    """The entity key of each of a prepared record's items (exact text, possibly '')."""
    fold = attribute_fold_sql("i.Attribute", [spec.key])
    return F.expr(f"transform(coalesce(items, array()), i -> {fold}.{ident(spec.key)})")


def entity_keys(prepared: DataFrame, spec: EntitySpec, keep: list[str] | None = None) -> DataFrame:
    """Per parseable, routed record: the entity key of the last item with a
    non-empty key ('' if none) and the number of items. Only the key attribute
    is folded, not the whole item."""
    keep = keep if keep is not None else [*IDENTITY]
    recs = parseable_routed(prepared)
    df = recs.select(*keep, item_key_array(spec).alias("_keys"))
    last = F.try_element_at(F.filter("_keys", lambda k: k != ""), F.lit(-1))
    return df.select(*keep, F.coalesce(last, F.lit("")).alias(spec.key), F.size("_keys").cast("int").alias("n_items"))


def item_keys(prepared: DataFrame, spec: EntitySpec, keep: list[str] | None = None) -> DataFrame:
    """One row per item of each parseable, routed record with its entity key
    (exact text, possibly '')."""
    keep = keep if keep is not None else [*IDENTITY]
    recs = parseable_routed(prepared)
    df = recs.select(*keep, F.posexplode(F.coalesce(F.col("items"), F.array())).alias("item_pos", "item"))
    return df.select(*keep, F.col("item_pos").cast("int").alias("item_pos"),
                     attribute_fold("item.Attribute", [spec.key])[spec.key].alias(spec.key))
