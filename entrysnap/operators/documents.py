"""Document operators: SOAP envelopes in and out, and JSON export.

Envelopes are rendered as text with Spark's string and higher-order
functions over the parsed message struct, copying only grammar elements in
grammar order; unwrapping takes the body element out of a gateway envelope.
Both run JVM-side per record, without a Python XML library."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrysnap.functions.sqltext import ident, lit
from entrysnap.functions.text import normalize_payload
from entrysnap.spec import EntitySpec

SOAP_ENV_NS = "http://schemas.xmlsoap.org/soap/envelope/"
ROOTS = {"update": "UpdateEntryRequest", "add_ex": "AddEntryExRequest", "add": "AddEntryRequest"}


def _esc(x: str) -> str:
    """SQL text escaping a string for XML element content."""
    return f"replace(replace(replace(coalesce({x}, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


def _el(tag: str, text_sql: str) -> str:
    return f"concat('<con:{tag}>', {_esc(text_sql)}, '</con:{tag}>')"


def _attr_sql(a: str, all_values: bool) -> str:
    if all_values:
        values = f"array_join(transform(coalesce({a}.Value, array()), v -> {_el('Value', 'v')}), '')"
    else:
        values = f"CASE WHEN {a}.Value IS NULL THEN '' ELSE {_el('Value', f'try_element_at({a}.Value, 1)')} END"
    return (f"concat('<con:Attribute>', {_el('Name', f'try_element_at({a}.Name, 1)')}, {values}, "
            f"'</con:Attribute>')")


def _item_body_sql(i: str, all_values: bool) -> str:
    attrs = f"array_join(transform(coalesce({i}.Attribute, array()), a -> {_attr_sql('a', all_values)}), '')"
    obj_name = f"CASE WHEN o.Name IS NULL THEN '' ELSE {_el('Name', 'try_element_at(o.Name, 1)')} END"
    obj_attrs = f"array_join(transform(coalesce(o.Attribute, array()), a -> {_attr_sql('a', all_values)}), '')"
    objs = f"array_join(transform(coalesce({i}.Object, array()), o -> concat('<con:Object>', {obj_name}, {obj_attrs}, '</con:Object>')), '')"
    seq = f"CASE WHEN {i}.Seq IS NULL THEN '' ELSE {_el('Seq', f'try_element_at({i}.Seq, 1)')} END"
    return f"concat({_el('EntryName', f'try_element_at({i}.EntryName, 1)')}, {seq}, {attrs}, {objs})"


def _header_sql(spec: EntitySpec) -> str:
    si = "try_element_at(msg.SystemInfo, 1)"
    fields = ", ".join(
        f"CASE WHEN {si}.{ident(h)} IS NULL THEN '' ELSE {_el(h, f'try_element_at({si}.{ident(h)}, 1)')} END"
        for h in spec.header)
    return f"CASE WHEN msg.SystemInfo IS NULL THEN '' ELSE concat('<con:SystemInfo>', {fields}, '</con:SystemInfo>') END"


def _envelope(body_sql: str, ns_col: str) -> str:
    return (f"concat('<soapenv:Envelope xmlns:soapenv=\"{SOAP_ENV_NS}\" xmlns:con=\"', "
            f"replace(replace({ns_col}, '&', '&amp;'), '\"', '&quot;'), '\">"
            f"<soapenv:Header/><soapenv:Body>', {body_sql}, '</soapenv:Body></soapenv:Envelope>')")


def render_ok_sql(message_type: str) -> str:
    """Whether the parsed message has every required element: parsed, every
    item has an EntryName, every attribute a Name, and for a plain add every
    attribute a Value."""
    has_name = "a -> a.Name IS NOT NULL"
    checks = (f"forall(coalesce(items, array()), i -> i.EntryName IS NOT NULL "
              f"AND forall(coalesce(i.Attribute, array()), {has_name}) "
              f"AND forall(coalesce(i.Object, array()), o -> forall(coalesce(o.Attribute, array()), {has_name})))")
    if message_type == "add":
        checks = (f"{checks} AND forall(coalesce(items, array()), i -> forall(coalesce(i.Attribute, array()), "
                  f"a -> a.Value IS NOT NULL) AND forall(coalesce(i.Object, array()), "
                  f"o -> forall(coalesce(o.Attribute, array()), a -> a.Value IS NOT NULL)))")
    parsed = ("(msg IS NOT NULL AND msg._corrupt_record IS NULL AND normalized IS NOT NULL "
              "AND startswith(normalized, '<'))")
    return f"coalesce({parsed} AND {checks}, false)"


def _envelope_sql(spec: EntitySpec, message_type: str, namespace_uri: str) -> str:
    root = ROOTS[message_type]
    if message_type == "add":
        body = (f"concat('<con:{root}>', coalesce({_item_body_sql('try_element_at(items, 1)', False)}, ''), "
                f"'</con:{root}>')")
    else:
        items = f"array_join(transform(coalesce(items, array()), i -> concat('<con:EntryItem>', {_item_body_sql('i', True)}, '</con:EntryItem>')), '')"
        cop = f"CASE WHEN msg.ComplexOperId IS NULL THEN '' ELSE {_el('ComplexOperId', 'try_element_at(msg.ComplexOperId, 1)')} END"
        body = f"concat('<con:{root}>', {_header_sql(spec)}, {cop}, {items}, '</con:{root}>')"
    return _envelope(body, lit(namespace_uri))


def render_all(prepared: DataFrame, spec: EntitySpec, namespaces: dict[str, str]) -> DataFrame:
    """Rendered envelopes of the records of all message types in ``namespaces``, which has
    the namespace of each, in one pass: ``ok`` and the envelope text (null when a required
    element is missing or the payload does not parse)."""
    def by_type(sql) -> Column:
        return F.expr("CASE message_type " + " ".join(f"WHEN {lit(t)} THEN {sql(t)}" for t in namespaces) + " END")

    recs = prepared.where(F.col("message_type").isin(*namespaces))
    out = recs.select("*", by_type(render_ok_sql).alias("ok"))
    return out.select("*", F.when(F.col("ok"), by_type(lambda t: _envelope_sql(spec, t, namespaces[t]))).alias("envelope"))


def render_envelopes(prepared: DataFrame, spec: EntitySpec, message_type: str, namespace_uri: str) -> DataFrame:
    """Like :func:`render_all`, for the records of one message type."""
    return render_all(prepared, spec, {message_type: namespace_uri})


# ---------------------------------------------------------------------------
# Gateway envelopes
# ---------------------------------------------------------------------------

ENVELOPE_SCHEMA = "Header STRING, Body STRING, _corrupt_record STRING"
_BODY_FIRST = r"(?s)<(?:[A-Za-z_][\w.\-]*:)?Body(?:\s[^>]*)?>\s*<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)"
_BODY_CONTENT = r"(?s)^.*?<(?:[A-Za-z_][\w.\-]*:)?Body(?:\s[^>]*)?>\s*(.*?)\s*</(?:[A-Za-z_][\w.\-]*:)?Body\s*>.*$"


def envelope_parts(envelope: Column) -> tuple[Column, Column]:
    """(operation element local name, standalone body payload) of a SOAP
    envelope; both null when the envelope does not parse."""
    text = normalize_payload(envelope)
    parsed = F.from_xml(text, ENVELOPE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                                                "ignoreNamespace": "true"})
    ok = parsed.isNotNull() & parsed["_corrupt_record"].isNull() & text.startswith("<")
    name = F.regexp_extract(text, _BODY_FIRST, 1)
    op = F.when(ok & (name != ""), name)
    inner = F.regexp_extract(text, _BODY_CONTENT, 1)
    # Drop namespace prefixes from tags and their declarations: the element
    # names and text content are kept exactly.
    unprefixed = F.regexp_replace(inner, r"<(/?)[A-Za-z_][\w.\-]*:", "<$1")
    payload = F.regexp_replace(unprefixed, r"\s+xmlns(?::[A-Za-z_][\w.\-]*)?\s*=\s*\"[^\"]*\"", "")
    return op, F.when(op.isNotNull(), payload)


def unwrap_envelopes(requests: DataFrame) -> DataFrame:
    op, payload = envelope_parts(F.col("envelope"))
    df = requests.select("*", F.explode(F.array(F.struct(op.alias("op"), payload.alias("pl")))).alias("_u"))
    return df.select("*", F.col("_u.op").alias("operation"), F.col("_u.pl").alias("payload")).drop("_u")


# Response codes and descriptions per gateway operation outcome.
ACCEPTED_OPERATIONS = ("UpdateEntry", "AddEntry", "AddEntryEx")
REFUSED_OPERATIONS = ("DeleteEntry", "FindEntry", "GetNextEntries", "GetSessKey", "SelectEntries")
CODE_OK, DESC_OK = 0, "OK"
CODE_ERROR, DESC_ERROR = -1, "Error"
CODE_NOT_SUPPORTED, DESC_NOT_SUPPORTED = 14, "Not supported"


def acknowledge(unwrapped: DataFrame) -> DataFrame:
    """Response code and description per request: accepted operations 0/OK if
    published, else -1/Error; refused operations 14/Not supported; anything
    else null."""
    el = F.col("operation")
    op = F.when(el.endswith("Request"), F.expr("substring(operation, 1, length(operation) - 7)"))
    known = op.isin(*ACCEPTED_OPERATIONS, *REFUSED_OPERATIONS)
    accepted = op.isin(*ACCEPTED_OPERATIONS)
    published = F.coalesce(F.col("publish_ok"), F.lit(False))
    code = (F.when(~known | op.isNull(), F.lit(None).cast("int"))
            .when(accepted & published, F.lit(CODE_OK)).when(accepted, F.lit(CODE_ERROR))
            .otherwise(F.lit(CODE_NOT_SUPPORTED)))
    desc = (F.when(~known | op.isNull(), F.lit(None).cast("string"))
            .when(accepted & published, F.lit(DESC_OK)).when(accepted, F.lit(DESC_ERROR))
            .otherwise(F.lit(DESC_NOT_SUPPORTED)))
    return unwrapped.select("*", F.when(known, op).alias("ack_operation"), code.alias("response_code"),
                            desc.alias("response_description"))


def accepted_for_publish(acks: DataFrame) -> DataFrame:
    """Requests whose body is published: accepted operation, parsed, published."""
    return acks.where(F.col("ack_operation").isin(*ACCEPTED_OPERATIONS) & F.col("publish_ok")
                      & F.col("payload").isNotNull())


# ---------------------------------------------------------------------------
# JSON export
# ---------------------------------------------------------------------------

def _tree(paths: dict[str, str | None]) -> dict:
    tree: dict = {}
    for path, column in paths.items():
        node = tree
        parts = path.split(".")
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = column
    return tree


def nested_json(df: DataFrame, paths: dict[str, str | None], separator: str = "#\n") -> Column:
    """A JSON object shaped by dotted ``paths`` (a name ending in '[]' is an
    array): a mapped leaf holds its column's text, an unmapped leaf "", an
    unmapped array [], a mapped array the column's records split on
    ``separator``."""
    def build(node: dict) -> Column:
        fields = []
        for name, sub in node.items():
            if isinstance(sub, dict):
                fields.append(build(sub).alias(name.removesuffix("[]")))
            elif name.endswith("[]"):
                arr = (F.filter(F.split(F.col(sub), F.lit(separator)), lambda x: x != "") if sub
                       else F.array().cast("array<string>"))
                fields.append(arr.alias(name[:-2]))
            else:
                fields.append((F.coalesce(F.col(sub), F.lit("")) if sub else F.lit("")).alias(name))
        return F.struct(*fields)
    return F.to_json(build(_tree(paths)))
