"""Quoting for expressions generated as SQL text. Large generated expressions
(one branch per spec field) are parsed by Spark in one call instead of being
assembled node by node."""

from __future__ import annotations


def lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ident(s: str) -> str:
    """A quoted SQL identifier."""
    return "`" + s.replace("`", "``") + "`"


def in_list(items) -> str:
    return "(" + ", ".join(lit(x) for x in items) + ")"
