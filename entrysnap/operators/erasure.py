"""Erasing persons from the message log.

Items and objects of the persons are cut out of the payload's text, so all other text
stays as it was, byte by byte. Spark finds the messages concerned; only those are handed
to an XML parser that tells where each element begins and ends."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass, field
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrysnap.functions.sqltext import in_list, lit
from entrysnap.operators import messages as msg
from entrysnap.spec import EntitySpec

# Executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TAG = re.compile(rb"""<(?:[^<>"']|"[^"]*"|'[^']*')*>""")
CUT = pa.struct([("payload", pa.string()), ("items_removed", pa.int32()), ("objects_removed", pa.int32())])
CUT_COLUMNS = "payload string, items_removed int, objects_removed int"


@dataclass
class Element:
    """An item or object in a payload, and whether it is about a person to erase."""

    start: int
    end: int = 0
    erase: bool = False
    objects: list[Element] = field(default_factory=list)


class ItemFinder:
    """Finds the items of a message and their objects with their places in the text."""

    def __init__(self, key: str, logins: frozenset[str]):
        self.key, self.logins = key, logins
        self.items: list[Element] = []
        self.path: list[str] = []
        self.open: list[Element] = []
        self.name, self.matches, self.text = None, False, None

    def find(self, payload: bytes) -> list[Element]:
        """The items; none if the text is no complete message. What stands before the
        first tag or behind the root element is ignored."""
        self.payload, self.offset = payload, max(payload.find(b"<"), 0)
        self.parser = expat.ParserCreate("utf-8")
        self.parser.StartElementHandler, self.parser.EndElementHandler = self.start, self.end
        self.parser.CharacterDataHandler = lambda data: self.text is not None and self.text.append(data)
        complete = True
        try:
            self.parser.Parse(payload[self.offset:], True)
        except expat.ExpatError:
            complete = not self.path and bool(self.items)
        return self.items if complete else []

    def _place(self) -> int:
        return self.offset + self.parser.CurrentByteIndex

    def start(self, tag: str, attributes: dict) -> None:
        name = tag.rpartition(":")[2]
        self.path.append(name)
        depth = len(self.path) - (self.path[0] != "AddEntryRequest")
        if (depth == 1 and (len(self.path) == 1 or name == "EntryItem")) or (depth == 2 and name == "Object" and self.open):
            self.open.append(Element(self._place()))
        elif name == "Attribute" and depth == len(self.open) + 1:
            self.name, self.matches = None, False
        elif name in ("Name", "Value") and self.path[-2] == "Attribute" and depth == len(self.open) + 2:
            self.text = []

    def end(self, tag: str) -> None:
        name = self.path.pop()
        depth = len(self.path) + 1 - ((self.path or [name])[0] != "AddEntryRequest")
        if self.text is not None and name in ("Name", "Value"):
            text, self.text = "".join(self.text), None
            if name == "Value":
                self.matches |= text.strip().lower() in self.logins
            elif self.name is None:
                self.name = text
        elif name == "Attribute" and self.open and depth == len(self.open) + 1:
            self.open[-1].erase |= self.matches and self.name == self.key
        elif self.open and depth == len(self.open) and name in ("AddEntryRequest", "EntryItem", "Object"):
            element = self.open.pop()
            element.end = TAG.match(self.payload, self._place()).end()
            (self.open[-1].objects if self.open else self.items).append(element)


def cut_persons(payload: str, key: str, logins: frozenset[str]) -> dict:
    """The payload without the persons' items, and without their objects in other items;
    null if no item is left. The text of a message that cannot be read to its end is
    dropped as a whole."""
    data = payload.encode()
    items = ItemFinder(key, logins).find(data)
    left = [i for i in items if not i.erase]
    objects = [o for i in left for o in i.objects if o.erase]
    cut, at = b"", 0
    for element in sorted([i for i in items if i.erase] + objects, key=lambda e: e.start):
        cut += data[at:element.start]
        at = element.end
    return {"payload": (cut + data[at:]).decode() if left else None, "items_removed": len(items) - len(left),
            "objects_removed": len(objects)}


def _concerns(spec: EntitySpec, logins: list[str]) -> Column:
    """Whether an item or object of a parsed message has one of the logins."""
    def has(attributes: str) -> str:
        return (f"exists(coalesce({attributes}, array()), a -> try_element_at(a.Name, 1) = {lit(spec.key)} AND exists("
                f"coalesce(a.Value, array()), v -> lower(regexp_replace(v, '(?U)^\\\\s+|\\\\s+$', '')) IN {in_list(logins)}))")
    return F.expr(f"exists(coalesce(items, array()), i -> {has('i.Attribute')} "
                  f"OR exists(coalesce(i.Object, array()), o -> {has('o.Attribute')}))")


def erase_persons(log: DataFrame, spec: EntitySpec, logins: list[str], root_types: dict[str, str] | None = None) -> DataFrame:
    """The rows of a raw log with ``action``, ``items_removed`` and ``objects_removed``.

    ``action`` is null for rows that stay as they are, 'rewritten' for messages without the
    persons' items and objects, and 'dropped', with a null payload, for messages that have
    no item left and for other texts that mention a login as a word of its own. Case and
    white space around a login don't matter. ``logins`` is a list of moderate length, as it
    becomes part of the plan."""
    logins = sorted({x.strip().lower() for x in logins} - {""})
    if not logins:
        raise ValueError("no logins to erase")
    key, wanted = spec.key, frozenset(logins)

    @F.arrow_udf(f"struct<{CUT_COLUMNS.replace(' ', ':').replace(',:', ', ')}>")
    def cut(payloads: pa.Array) -> pa.Array:
        return pa.array([cut_persons(p, key, wanted) if p is not None else None for p in payloads.to_pylist()], CUT)

    reason = F.col("reject_reason")
    message = reason.isNull() | ~reason.isin(*msg.PARSE_FAILURES)
    words = "|".join(f"\\Q{x}\\E" for x in logins)
    mention = F.col("payload").rlike(rf"(?iu)(?<![\p{{L}}\p{{Nd}}])(?:{words})(?![\p{{L}}\p{{Nd}}])")
    found = msg.prepare_records(log, spec, root_types, text_col="payload").select(
        *log.columns, F.when(message, F.when(_concerns(spec, logins), "cut")).when(mention, "drop").alias("_todo"))
    found = found.select("*", cut(F.when(F.col("_todo") == "cut", F.col("payload"))).alias("_cut"))
    payload = F.when(F.col("_todo").isNull(), F.col("payload")).otherwise(F.col("_cut.payload"))
    action = F.when(F.col("_todo").isNotNull(), F.when(payload.isNull(), "dropped").otherwise("rewritten"))
    return found.select(*(payload.alias(c) if c == "payload" else c for c in log.columns), action.alias("action"),
                        *(F.coalesce(F.col(f"_cut.{c}"), F.lit(0)).alias(c) for c in ("items_removed", "objects_removed")))
