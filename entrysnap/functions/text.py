"""Payload text: decoding and the clean-up applied before parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading run of characters that are not letters, digits or underscore (a BOM,
# '#', white space) directly before the first '<'.
LEADING_JUNK = r"(?U)^[^\w<]+<"
# Trimmed at either end.
EDGE_SPACE = " \t\n\x0b\f\r"
# A default namespace declaration with the white space before it; prefixed
# declarations such as xmlns:ns2="..." are kept. A run of white space is only tried
# from its start.
DEFAULT_NAMESPACE = r"\s(?<!\s\s)\s*+xmlns\s*=\s*\"[^\"]*\""
# What may stand before the root element: an XML declaration, other processing
# instructions, comments, a document type and white space. Matched without
# backtracking, so a long text without a root costs one pass.
PROLOG = r"(?>\s+|<\?(?s:.*?)\?>|<!--(?s:.*?)-->|<!DOCTYPE[^<>\[]*(?:\[[^\]]*\]\s*)?>)*+"
# Local name of the root element of a normalized payload (prefix dropped).
ROOT_NAME = rf"^{PROLOG}<(?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*)(?:[\s/>]|$)"


def utf8_text(value: Column) -> Column:
    """Binary payload as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def normalize_payload(text: Column) -> Column:
    """Strip leading junk before the first tag, trim edge white space and drop
    default namespace declarations. Null stays null."""
    t = F.when(text.startswith("<"), text).otherwise(F.regexp_replace(text, LEADING_JUNK, "<"))
    t = F.btrim(t, F.lit(EDGE_SPACE))
    return F.regexp_replace(t, DEFAULT_NAMESPACE, "")


def root_local_name(normalized: Column) -> Column:
    """Local name of the root element, or null when the text does not start
    with markup that leads to one."""
    name = F.regexp_extract(normalized, ROOT_NAME, 1)
    return F.when(name != "", name)
