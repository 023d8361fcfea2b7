"""entrysnap: change-message pipelines on Spark.

XML "add" and "update" messages about people arrive on a topic. This package logs
them, routes and re-renders them for receiving systems, flattens their nested
attributes and child objects into change rows, and merges each person's history
into one current row: the newest non-empty value per column, and child
collections with tombstone deletes. Everything is a DataFrame transformation, so
the same code serves batch jobs and Structured Streaming micro-batches.
"""

from entrysnap.spec import EntitySpec, ObjectType

__all__ = ["EntitySpec", "ObjectType"]
