"""Prepares the ``documents`` table for training a language model.

Documents pass the stages in order; each stage works on what the one before it has
kept. ``run`` returns the pieces of the remaining texts, packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.host_rules import well_formed
from entrysnap.llm.labelled import fold
from entrysnap.llm.near_duplicates import without_near_duplicates
from entrysnap.llm.packing import pack_documents
from entrysnap.llm.repeats import without_repeats
from entrysnap.llm.storage import documents, saved
from entrysnap.llm.tokens import tokenizer_json
from entrysnap.llm.toxicity import train_toxicity_model
from entrysnap.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves, and those of hosts
    whose documents mostly do."""
    return well_formed(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops toxic documents. The labels of a fifth of the documents stay unused, as in
    the job that scores them, so the model's accuracy can be measured on those."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"), fold(F.col("doc_id"), 5) != 0)
    return model.without_toxic(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages out of a text that an earlier document has already."""
    return without_repeats(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the texts' token ids into training sequences."""
    return pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", quality_rules),
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each one's result stored as Parquet."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
