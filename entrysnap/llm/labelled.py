"""Choosing labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_documents(docs: DataFrame, labels: DataFrame, label: str, allowed: Column, limit: int) -> DataFrame:
    """About ``limit`` documents (``doc_id``, ``text``, ``label``) with a label in
    rows where ``allowed`` holds, or all if there are fewer.

    Rows are chosen by a hash of the id, so the choice is the same each time and
    bounded whatever the corpus size. Null labels and null ids are left out, and
    of several labels for one id the largest counts.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & allowed)
              .groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("label")))
    share = min(1.0, limit / max(1, usable.count()))
    cut = int(share * 1_000_000)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < cut)
    # At most about ``limit`` ids of 16 bytes each.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
