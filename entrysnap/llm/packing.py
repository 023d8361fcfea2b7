"""Packing documents into training sequences with little padding.

Shortest-pack-first over the histogram of lengths: lengths are placed longest
first, always into the emptiest pack that still fits them. Only counts are
handled: a pattern is a list of lengths that share a sequence, together with the
number of such sequences. Documents then find their sequence by their rank among
the pieces of equal length, so the packing itself never sees a document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.llm.storage import documents, saved
from entrysnap.llm.tokens import END_ID, ids_crc32, text_encoder, tokenizer_json

SEQUENCE_LENGTH = 2048

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, rank_in_part long"


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths with their counts, which together hold ``counts``
    pieces of each length and no sum above ``capacity``."""
    open_packs: list[tuple[int, int, int, tuple[int, ...]]] = []  # filled, tie-break, count, pattern
    made = 0

    def put(filled: int, count: int, pattern: tuple[int, ...]) -> None:
        nonlocal made
        if count:
            made += 1
            heapq.heappush(open_packs, (filled, made, count, pattern))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if open_packs and open_packs[0][0] + length <= capacity:
                filled, _, count, pattern = heapq.heappop(open_packs)
                used = min(left, count)
                put(filled, count - used, pattern)
                put(filled + length, used, (*pattern, length))
                left -= used
            else:
                each = capacity // length
                full, rest = divmod(left, each)
                put(each * length, full, (length,) * each)
                put(rest * length, min(rest, 1), (length,) * rest)
                left = 0
    return [(count, pattern) for _, _, count, pattern in open_packs]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of all ``docs`` (``doc_id``, ``text``): their ids and the end id,
    cut every ``capacity`` ids. A null text counts as empty.

    ``part`` and ``rank_in_part`` number the pieces of one length within a task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        end, part = np.array([END_ID], encoder.dtype), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.concatenate([encoder.encode(text.as_py()), end])
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    rows.append((doc_id, start, len(piece), ids_crc32(piece), len(ids), part, int(seen[len(piece)])))
                    seen[len(piece)] += 1
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                      names=[c.split()[0] for c in PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Gives each piece its ``sequence_id`` and the ``offset`` where it starts there.

    ``pieces`` must be a stored table, as its ranks are read more than once. The
    driver sees one count per length, at most ``capacity`` rows.
    """
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # Of each length, the ranks from ``lows`` on go to one place in one pattern.
    places, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for count, pattern in pack_histogram(counts, capacity):
        offset = 0
        for length in pattern:
            places.append((length, ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    places.sort()
    table = np.array(places, np.int64).reshape(-1, 4)
    starts = {n: table[table[:, 0] == n] for n in counts}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(rank), 2), np.int64)
        lengths, wanted = length.to_numpy(), rank.to_numpy()
        for n in np.unique(lengths):
            here, options = np.flatnonzero(lengths == n), starts[n]
            k = np.searchsorted(options[:, 1], wanted[here], "right") - 1
            out[here, 0] = options[k, 2] + wanted[here] - options[k, 1]
            out[here, 1] = options[k, 3]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    rank = F.col("before") + F.col("rank_in_part")
    ranked = pieces.join(first, ["part", "length"]).withColumn("place", place("length", rank))
    return ranked.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """All ``docs`` (``doc_id``, ``text``) as pieces in sequences of at most
    ``capacity`` ids. Every id lies in exactly one piece; repeated rows are packed
    as often as they occur; an empty table gives no rows."""
    return pack_pieces(saved(cut_documents(docs, tokenizer, capacity), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2048 ids."""
    return pack_documents(documents(spark, folder), tokenizer_json(tokenizer_path))
