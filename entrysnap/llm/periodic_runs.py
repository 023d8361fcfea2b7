"""Finds words that repeat periodically in a text, like "very very very very very very".

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal)
that is long enough, at least ``least_repeats`` periods, and that no neighbouring word
extends. It shows as a maximal pair: two places ``q`` words apart from which the same
words follow, with different words behind these and different words before the places.

Maximal pairs come from the tree of intervals over the text's suffixes in sorted order.
It is walked from the bottom up; each interval lists its places by the word before them,
and when intervals merge, only places with different words before them, and as near to
each other as a run needs, form pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 6
LEAST_REPEATS = 4

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``codes`` in the order of what follows from there, and each place's
    rank in it. Every step doubles the number of codes that are compared."""
    n, step = len(codes), 1
    rank = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    while True:
        key = rank * (n + 1)
        key[:n - step] += rank[step:] + 1
        order = np.argsort(key, kind="stable")
        found = key[order]
        ranks = np.concatenate([[0], np.cumsum(found[1:] != found[:-1])])
        rank[order] = ranks
        if ranks[-1] == n - 1:
            return order, rank
        step *= 2


def common_lengths(codes: list[int], order: list[int], rank: list[int]) -> list[int]:
    """For each suffix in sorted order how many codes it shares with the one before it."""
    n, same = len(codes), 0
    shared = [0] * n
    for i in range(n):
        if rank[i] == 0:
            same = 0
            continue
        j = order[rank[i] - 1]
        end = n - max(i, j)
        while same < end and codes[i + same] == codes[j + same]:
            same += 1
        shared[rank[i]] = same
        same = max(same - 1, 0)
    return shared


class Places:
    """The places below one interval, in a sorted list for each word before them."""

    def __init__(self, place: int, before: int):
        self.size, self.lists = 1, {before: [place]}

    def near(self, place: int, before: int, reach: int, words_before: list[int]) -> Iterator[int]:
        """Places at most ``reach`` from ``place`` that have another word before them."""
        if len(self.lists) <= 2 * reach:
            for other, places in self.lists.items():
                if other != before:
                    k = bisect_left(places, place - reach)
                    while k < len(places) and places[k] <= place + reach:
                        yield places[k]
                        k += 1
            return
        for q in range(max(place - reach, 0), min(place + reach + 1, len(words_before))):
            places = self.lists.get(words_before[q], ()) if words_before[q] != before else ()
            k = bisect_left(places, q)
            if k < len(places) and places[k] == q:
                yield q

    def take(self, other: Places) -> None:
        self.size += other.size
        for before, places in other.lists.items():
            mine = self.lists.setdefault(before, [])
            for p in places:
                insort(mine, p)


def find_runs(words: list, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """All runs of ``words`` as (start, length, period), in that order.

    ``least_repeats`` is 2 or more. Fewer words than ``least_length`` have no run."""
    n, times = len(words), least_repeats - 1
    # The shortest stretch that a run repeats at a distance of its period.
    least = min(max(least_length - d, times * d) for d in range(1, least_length + 1))
    if n < least_length or len(set(zip(*(words[k:] for k in range(least))))) == n - least + 1:
        return []
    numbers: dict = {}
    codes = [numbers.setdefault(w, len(numbers)) for w in words]
    order, rank = (a.tolist() for a in sorted_suffixes(np.array(codes, np.int64)))
    shared = common_lengths(codes, order, rank)
    words_before = [-1, *codes[:-1]]
    periods: dict[tuple[int, int], int] = {}

    def merged(a: Places, b: Places, depth: int) -> Places:
        """Both sets of places, which have ``depth`` words in common and differ behind them."""
        small, large = (a, b) if a.size < b.size else (b, a)
        for before, places in small.lists.items():
            for p in places:
                for q in large.near(p, before, depth // times, words_before):
                    stretch = (min(p, q), depth + abs(p - q))
                    if stretch[1] >= least_length:
                        # Its other pairs lie a multiple of the smallest period apart.
                        periods[stretch] = min(abs(p - q), periods.get(stretch, n))
        large.take(small)
        return large

    open_intervals: list[tuple[int, Places]] = []
    for place, depth in zip(order, [*shared[1:], 0]):
        child = Places(place, words_before[place])
        while open_intervals and open_intervals[-1][0] >= depth:
            at, found = open_intervals.pop()
            child = merged(found, child, at)
            if at == depth:
                break
        if depth >= least:
            open_intervals.append((depth, child))
    return sorted((start, length, period) for (start, length), period in periods.items())


def without_repeats_in(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains behind its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, inside in zip(words, np.cumsum(change[:-1]).tolist()) if not inside]


def periodic_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``) its ``runs`` and ``collapsed``, the text's
    words with only the first period of each run, joined by one space.

    Words are what ASCII white space separates. A null or empty text has no words and no
    runs; a null id and repeated rows are kept; other columns are left out. Each text is
    one row's own work, in memory that grows with its length."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                found = find_runs(words, least_length, least_repeats)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                collapsed.append(b" ".join(without_repeats_in(words, found)))
            yield pa.record_batch([batch.column(0), pa.array(runs, pa.list_(RUN)), pa.array(collapsed, pa.binary())],
                                  names=["doc_id", "runs", "collapsed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` the number of runs, the longest one (of equal ones the first,
    then that with the smallest period; nulls if there is none) with its length in
    thousandths of its period, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    longest = F.expr("array_max(transform(runs, r -> struct(r.length AS length, -r.start AS s, -r.period AS p)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    found = found.select("*", longest.alias("longest"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.s")).alias("start"), F.col("longest.length"),
        (-F.col("longest.p")).alias("period"), F.expr("1000 * longest.length div -longest.p").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
