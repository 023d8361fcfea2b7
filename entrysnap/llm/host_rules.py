"""Quality rules for documents and for the hosts they come from.

A document fails a rule by its own text: it is too short or mostly repeats itself, is
full of symbols, repeats its lines, or has words of unusual length. How often a host's
documents fail each rule, and any of them, is shrunk towards the rate of all hosts by
a beta prior estimated from the hosts themselves, so that a host with three documents
isn't judged like one with a million. A host that mostly fails is rejected with all
its documents.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from entrysnap.llm.storage import documents, saved

MIN_WORDS = 50
#: Percent of words that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Symbols for each hundred words that a text may have.
MAX_SYMBOLS = 10
#: Percent of lines that may repeat an earlier one; blank lines don't count.
MAX_DUP_LINES = 50
#: The mean length of words, in characters.
WORD_LENGTHS = (3, 10)
#: A host is rejected if more than this share of its documents fails, as shrunk.
MAX_HOST_FAILURES = 0.8
#: The prior counts as at most so many documents, also if all hosts are alike.
MAX_PRIOR = 1000.0

NAMES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = StructType([StructField(c, LongType()) for c in NAMES])

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in three-word windows that occur twice or more."""
    n = len(words) - 2
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (codes[:-2] * _MIX[0] ^ codes[1:-1]) * _MIX[1] + codes[2:] * _MIX[2]
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n + 2, bool)
    for at in (order[1:][same], order[:-1][same]):
        for k in range(3):
            found[at + k] = True
    return int(found.sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts named in ``NAMES``; all 0 for null."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII white space only
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += bool(line.strip(WHITE_SPACE))
        else:
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)), repeated_lines,
            repeated_words(words))


@F.pandas_udf(COUNTS)
def count_text(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in text], columns=NAMES, dtype="int64")


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Too short, or mostly repeating itself."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED * n_words)


def failures() -> dict[str, Column]:
    """Each rule's failures by name, from the counts, ``base_failed`` and ``n_lines_``."""
    words, characters = F.col("n_words"), F.col("word_chars")
    least, most = WORD_LENGTHS
    return {
        "base": F.col("base_failed"),
        "symbols": 100 * F.col("n_symbols") > MAX_SYMBOLS * words,
        "lines": 100 * F.col("n_dup_lines") > MAX_DUP_LINES * F.col("n_lines_"),
        "lengths": (characters < least * words) | (characters > most * words),
    }


def rejected_hosts(measured: DataFrame, host: str, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """The hosts whose shrunk failure rate is above ``max_failures`` for one of the
    rules, or for all together. ``measured`` has the failures in ``failed_``.

    Each prior's mean and strength come from the spread of the hosts' rates, less
    what chance alone explains; a rule that hosts differ much in so needs fewer
    documents to tell. The hosts' counts are stored, so that Spark knows their size
    when it plans how to join them.
    """
    rules = measured.schema["failed_"].dataType.names
    hosts = saved(measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                  .agg(F.count(F.lit(1)).alias("n"), *(F.count_if(F.col("failed_")[k]).alias(k) for k in rules)), "host-counts")
    rates = {k: F.col(k) / F.col("n") for k in rules}
    spread = hosts.agg(F.avg(1 / F.col("n")).alias("noise"), *(F.avg(x).alias(f"{k}_mean") for k, x in rates.items()),
                       *(F.var_pop(x).alias(f"{k}_variance") for k, x in rates.items())).first()
    bad = F.lit(False)
    for k in rules:
        mean = spread[f"{k}_mean"] or 0.0
        chance = mean * (1 - mean)
        variance = max((spread[f"{k}_variance"] or 0.0) - chance * (spread["noise"] or 0.0), 0.0)
        strength = min(chance / variance - 1, MAX_PRIOR) if variance > 0 else MAX_PRIOR
        strength = max(strength, 1.0)
        bad |= (F.col(k) + mean * strength) / (F.col("n") + strength) > max_failures
    return hosts.where(bad).select("host")


def apply_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """``docs`` with the counts of its texts, ``base_failed`` and ``kept``.

    ``kept`` is false if the document itself fails any rule or its host is rejected;
    ``base_failed`` tells only of short and repetitive texts. A null text counts as empty and fails; a document without a host is judged alone.
    Input columns named like a result are replaced; repeated rows stay. Texts are
    read twice, for the hosts and for the result, rather than stored in between.
    """
    others = [c for c in docs.columns if c not in (*NAMES, "base_failed", "kept")]
    lines = F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r][^\n]*")), F.lit(0))
    counted = docs.select(*others, lines.alias("n_lines_"), count_text(text).alias("counts_")).select(*others, "n_lines_", "counts_.*")
    measured = counted.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words")))
    rules = failures()
    any_ = reduce(or_, rules.values())
    measured = measured.withColumn("failed_", F.struct(*(x.alias(k) for k, x in rules.items()), any_.alias("any")))
    bad = rejected_hosts(measured, host).select(F.col("host").alias("host_"))
    judged = measured.join(bad, F.col(host) == F.col("host_"), "left")
    return judged.withColumn("kept", ~F.col("failed_.any") & F.col("host_").isNull()).drop("host_", "failed_", "n_lines_")


def well_formed(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The rows of ``docs`` that ``apply_rules`` keeps, with all their columns."""
    boxed = docs.select(F.col(text).alias("text"), F.col(host).alias("host"), F.struct("*").alias("row"))
    return apply_rules(boxed, "text", "host").where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return apply_rules(documents(spark, folder, "doc_id", "text", "source")).select("doc_id", *NAMES, "base_failed", "kept")
