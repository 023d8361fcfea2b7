"""Near-duplicate documents by weighted MinHash.

A text is the set of its five-word shingles, weighted by how often the text has
them and, slightly, by how rare they are in the corpus. Improved consistent
weighted sampling draws shingles so that two texts agree in a sample with a
probability equal to their weighted Jaccard similarity. Samples are banded; texts
that agree in a band are candidates, whose similarity is then computed exactly. At
first each is compared with one other of its band. Where that leaves a band's texts
in several classes, all texts of different classes are compared, tile by tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from entrysnap.llm.shingles import shingle_codes
from entrysnap.llm.storage import documents, saved
from entrysnap.operators.components import connected_components

THRESHOLD = 0.8
#: Texts at the threshold share a band of this many samples with a probability
#: of 1 - (1 - 0.8 ** 4) ** 16 = 0.9998.
BANDS, BAND_SAMPLES = 16, 4
SAMPLES = BANDS * BAND_SAMPLES

#: Document frequencies are counted for hashed shingles, so their size is fixed.
FREQUENCY_BITS = 18
#: The rarest shingle weighs so much more than one that every text has. More would
#: pull apart texts that have very many copies, as their common part gets cheap.
RARITY = 0.1

#: Texts at the threshold agree in fewer samples than this once in a million pairs.
LEAST_AGREEING = SAMPLES // 2

#: Texts and characters that a tile has, about. A text that is longer has its own.
TILE_TEXTS, TILE_CHARACTERS = 256, 4_000_000
#: Bits for each id that texts are sought by, and for all of them (8 MB) at most.
ID_BITS, MOST_ID_BITS = 16, 1 << 26
#: Bits in one of Spark's bitmaps.
BITMAP_BITS = 1 << 15
#: Texts in a tile of samples.
SKETCH_TILE = 1024
#: Shingles whose common weights are summed up at once.
TILE_SHINGLES = 4096
#: Rounding that a similarity in single precision may be off by.
MARGIN = 1e-3

_TABLE_BITS = 16
_rng = np.random.default_rng(11)
_GAMMA = _rng.gamma(2, 1, 1 << _TABLE_BITS).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, 1 << _TABLE_BITS)).astype(np.float32)
_BETA = _rng.random(1 << _TABLE_BITS).astype(np.float32)
_SPREAD = _rng.integers(1, 2 ** 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROWS_AT_ONCE = 2048


def _bucket(codes: np.ndarray) -> np.ndarray:
    return (codes >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """The weight of each hashed shingle by its document frequency in all ``docs``."""
    slices = 64
    size = (1 << FREQUENCY_BITS) // slices

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(1 << FREQUENCY_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0):
                found = _bucket(shingle_codes(text.as_py()))
                total[np.unique(found)] += 1
                n += 1
        if n:
            yield pa.record_batch([pa.array(range(slices)), pa.array([x.tobytes() for x in total.reshape(slices, size)]),
                                   pa.array([n] * slices)], names=["slice", "counts", "n"])

    def add(table: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"slice": table["slice"][:1], "counts": [counts.tobytes()], "n": [sum(table["n"].to_pylist())]})

    schema = "slice long, counts binary, n long"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("slice").applyInArrow(add, schema).collect()
    if not rows:
        return np.ones(1 << FREQUENCY_BITS, np.float32)
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.slice)])
    n = rows[0].n
    return (1 + RARITY * np.log((n + 1) / (np.minimum(counts, n) + 1)) / np.log(n + 1)).astype(np.float32)


def weighted_shingles(text: str | None, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct shingles in ascending order, and their weights."""
    codes, times = np.unique(shingle_codes(text), return_counts=True)
    return codes, times.astype(np.float32) * weights[_bucket(codes)]


def weighted_samples(codes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per column: a code for the drawn shingle and
    its quantized weight. ``codes`` must ascend, so that equal draws fall alike."""
    best = np.full(SAMPLES, np.inf, np.float32)
    drawn = np.zeros(SAMPLES, np.uint64)
    columns = np.arange(SAMPLES)
    for at in range(0, len(codes), _ROWS_AT_ONCE):
        some = codes[at:at + _ROWS_AT_ONCE]
        random = (some[:, None] * _SPREAD) >> np.uint64(64 - _TABLE_BITS)
        gamma, beta = _GAMMA[random], _BETA[random]
        steps = np.floor(np.log(weights[at:at + _ROWS_AT_ONCE])[:, None] / gamma + beta)
        value = _LOG_C[random] - gamma * (steps - beta + 1)
        row = value.argmin(0)
        least = value[row, columns]
        better = least < best
        found = some[row] * np.uint64(31) + steps[row, columns].astype(np.int64).view(np.uint64)
        best, drawn = np.where(better, least, best), np.where(better, found, drawn)
    return drawn


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    return common / (float(a[1].sum()) + float(b[1].sum()) - common or 1.0)


def sketch(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """The samples of every text with words, with a digest that equal texts share."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(2):
                codes, own = weighted_shingles(text.as_py(), shared.value)
                found.append(weighted_samples(codes, own).astype(np.uint32).tobytes() if len(codes) else None)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                  names=["doc_id", "digest", "samples"])

    return (docs.select("doc_id", F.unhex(F.md5("text")).alias("digest"), "text")
            .mapInArrow(sample, "doc_id long, digest binary, samples binary").where("samples IS NOT NULL"))


def band_groups(texts: DataFrame) -> DataFrame:
    """The texts (``doc_id``, ``samples``) that agree with others in a band: ``band``,
    ``key``, ``doc_id``, the group's size ``n`` and its first text ``a``.

    The first is told by a hash that differs between bands. Pairs of it with every
    other text are in proportion to the texts, and connect most groups already.
    """
    width = BAND_SAMPLES * 4
    bands = texts.select("doc_id", F.posexplode(F.array(*(
        F.xxhash64(F.lit(k), F.substring("samples", k * width + 1, width)) for k in range(BANDS)))).alias("band", "key"))
    first = F.min_by("doc_id", F.xxhash64("doc_id", F.col("band") % 4))
    groups = bands.groupBy("band", "key").agg(first.alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return bands.join(groups, ["band", "key"])


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others.

    The ids are told by bitmaps of their hashes, which are small enough for every task, so
    no text travels to be looked up. A join by ``doc_id`` drops the others later."""
    n = ids.agg(F.approx_count_distinct("doc_id")).first()[0]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(min(max(n * ID_BITS, BITMAP_BITS), MOST_ID_BITS)))
    bitmap, bit = F.floor(place / BITMAP_BITS), place % BITMAP_BITS
    bitmaps = ids.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (docs.join(F.broadcast(bitmaps), bitmap == F.col("bitmap")).where(F.getbit(byte, (bit % 8).cast("int")) == 1)
            .select(*docs.columns))


@F.pandas_udf(IntegerType())
def _agreeing(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([int((np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)).sum()) for x, y in zip(a, b)], dtype="int32")


def common_weights(texts: list[tuple[np.ndarray, np.ndarray]], split: int) -> np.ndarray:
    """The weight that each of the first ``split`` texts (shingles and weights) has in
    common with each of the others, or with each of the first if there are no others;
    what it has in common with itself is not told."""
    row = np.repeat(np.arange(len(texts)), [len(codes) for codes, _ in texts])
    codes, weights = (np.concatenate(x) for x in zip(*texts))
    order = np.argsort(codes, kind="stable")
    row, codes, weights = row[order], codes[order], weights[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    times = np.diff(np.append(starts, len(codes)))
    shared = np.repeat(times > 1, times)
    row, weights, times = row[shared], weights[shared], times[times > 1]
    column = np.repeat(np.arange(len(times)), times)
    others = slice(split, None) if split < len(texts) else slice(None)
    common = np.zeros((split, len(texts[others])), np.float32)
    ends = np.cumsum(times)
    for at in range(0, len(times), TILE_SHINGLES):
        own = slice(ends[at] - times[at], ends[min(at + TILE_SHINGLES, len(times)) - 1])
        table = np.zeros((len(texts), min(TILE_SHINGLES, len(times) - at)), np.float32)
        table[row[own], column[own] - at] = weights[own]
        # The lesser of two weights is the sum of the steps up to it, which both reach.
        while table.size:
            least = np.where(table > 0, table, np.inf).min(0)
            reached = (table > 0).astype(np.float32)
            common += (reached[:split] * least) @ reached[others].T
            table = np.where(table > 0, table - least, 0)
            table = table[:, (table > 0).sum(0) > 1]
    return common


def joined_classes(classes: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], split: int,
                   threshold: float) -> list[tuple[int, int]]:
    """Pairs of classes that a similarity of at least ``threshold`` joins, enough to
    connect all that belong together. Compared are the first ``split`` texts with the
    others, or with each other if there are no others."""
    common = common_weights(texts, split)
    shift = split if split < len(texts) else 0
    total = np.array([weights.sum() for _, weights in texts])
    similarity = common / (total[:split, None] + total[None, shift:] - common)
    i, j = np.nonzero((similarity >= threshold - MARGIN) & (classes[:split, None] != classes[None, shift:]))
    order = np.argsort(-similarity[i, j], kind="stable")
    i, j = i[order], j[order] + shift
    now, found = classes.copy(), []
    while len(i):
        a, b = i[0], j[0]
        if weighted_jaccard(texts[a], texts[b]) >= threshold:
            found.append((int(classes[a]), int(classes[b])))
            now[now == now[b]] = now[a]
        open_ = now[i] != now[j]
        open_[0] = False
        i, j = i[open_], j[open_]
    return found


def met_tiles(members: DataFrame, contents: DataFrame, most_rows: int, most_size: int) -> DataFrame:
    """Pairs of tiles in which all texts of a band's group meet those of other classes.

    ``members`` has ``band``, ``key``, ``doc_id``, ``class`` and ``large``, which marks the
    group's largest class, and ``contents`` a ``content`` of some ``size`` by ``doc_id``. A
    group is dealt over tiles of about ``most_rows`` and ``most_size``, its largest class
    apart from the others. Each tile of the others meets itself and every tile after it, so
    no task has more than two tiles at a time, and the largest class isn't compared with
    itself. Columns are ``band``, ``key``, ``texts`` and, null for a tile that meets itself,
    ``others``.
    """
    def tiles_of(some: Column) -> Column:
        return F.ceil(F.greatest(F.count_if(some) / most_rows, F.sum(F.when(some, F.col("size"))) / most_size, F.lit(1)))

    group = ["band", "key"]
    sizes = members.join(contents.select("doc_id", "size"), "doc_id").groupBy(*group).agg(
        tiles_of(~F.col("large")).alias("n_others"), tiles_of(F.col("large")).alias("n_large"))
    code = F.xxhash64("doc_id", F.lit(1))
    tile = F.when(F.col("large"), F.col("n_others") + F.pmod(code, "n_large")).otherwise(F.pmod(code, "n_others"))
    dealt = members.join(sizes, group).join(contents.select("doc_id", "content"), "doc_id").withColumn("tile", tile)
    tiles = saved(dealt.groupBy(*group, "n_others", "n_large", "tile")
                  .agg(F.collect_list(F.struct("doc_id", "class", "content")).alias("texts")), "text-tiles", "zstd")
    met = tiles.where("tile < n_others").withColumn("other", F.explode(F.expr("sequence(tile, n_others + n_large - 1)")))
    # A tile that meets itself needs no second copy.
    met = met.withColumn("other", F.when(F.col("other") > F.col("tile"), F.col("other")))
    others = tiles.select(*group, F.col("tile").alias("other"), F.col("texts").alias("others"))
    return met.join(others, [*group, "other"], "left").select(*group, "texts", "others")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (batch.slice(at, 1).to_pylist()[0] for batch in batches for at in range(len(batch)))


def likely_partners(a: np.ndarray, b: np.ndarray, band: int) -> np.ndarray:
    """Which rows of samples ``a`` and ``b`` are likely similar and agree in ``band``, but in
    no band before it."""
    agreeing, earlier = np.zeros((len(a), len(b)), np.int16), np.zeros((len(a), len(b)), bool)
    for k in range(BANDS):
        whole = np.ones_like(earlier)
        for column in range(k * BAND_SAMPLES, (k + 1) * BAND_SAMPLES):
            equal = a[:, column, None] == b[:, column]
            agreeing += equal
            whole &= equal
        if k < band:
            earlier |= whole
    return (agreeing >= LEAST_AGREEING) & ~earlier


def with_likely_partners(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``members`` that are likely similar to one of another class and have no band
    before this one in common with it. Only samples travel for that, not texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            texts, others = row["texts"], row["others"] or row["texts"]
            samples = [np.frombuffer(b"".join(x["content"] for x in side), np.uint32).reshape(-1, SAMPLES) for side in (texts, others)]
            classes, ids = ([np.array([x[c] for x in side]) for side in (texts, others)] for c in ("class", "doc_id"))
            likely = likely_partners(*samples, row["band"]) & (classes[0][:, None] != classes[1])
            found = np.unique(np.concatenate([ids[0][likely.any(1)], ids[1][likely.any(0)]]))
            yield pa.record_batch([pa.array(np.full(len(found), row["band"], np.int32)), pa.array(np.full(len(found), row["key"])),
                                   pa.array(found)], names=["band", "key", "doc_id"])

    samples = texts.select("doc_id", F.col("samples").alias("content"), F.lit(1).alias("size"))
    found = met_tiles(members, samples, SKETCH_TILE, SKETCH_TILE).mapInArrow(compare, "band int, key long, doc_id long")
    return members.join(found.distinct(), ["band", "key", "doc_id"], "left_semi")


def links_between_classes(members: DataFrame, texts: DataFrame, docs: DataFrame, weights: Broadcast, threshold: float) -> DataFrame:
    """Links (src, dst) between the classes of texts that agree in a band. ``members``
    has ``band``, ``key``, ``doc_id`` and ``class``, ``texts`` their samples."""
    # Bands often have the very same group, which is compared once, in the first of them.
    digest = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    groups = (members.groupBy("band", "key", "class").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest"))
              .groupBy("band", "key").agg(F.max_by("class", F.struct("n", "class")).alias("largest"), F.sum("n").alias("n"),
                                          F.sum("digest").alias("digest"), F.count(F.lit(1)).alias("classes"))
              .where("classes > 1").groupBy("n", "digest").agg(F.min(F.struct("band", "key", "largest")).alias("group"))
              .select("group.*"))
    open_ = saved(members.join(groups, ["band", "key"])
                  .select("band", "key", "doc_id", "class", (F.col("class") == F.col("largest")).alias("large")), "open-groups")
    open_ = saved(with_likely_partners(open_, texts), "likely-groups")
    found = saved(likely_among(docs.select("doc_id", "text"), open_.select("doc_id"))
                  .select("doc_id", F.col("text").alias("content"), F.length("text").alias("size")), "open-texts", "zstd")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            both = row["texts"] + (row["others"] or [])
            links = joined_classes(np.array([x["class"] for x in both]),
                                   [weighted_shingles(x["content"], weights.value) for x in both], len(row["texts"]), threshold)
            if links:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*links)], names=["src", "dst"])

    return met_tiles(open_, found, TILE_TEXTS, TILE_CHARACTERS).mapInArrow(compare, "src long, dst long")


def duplicate_groups(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``class_id``,
    the least id of the texts it is connected with by a similarity of at least
    ``threshold``, and ``kept``, true for that least one.

    Equal texts share a class. Null, empty and blank texts and rows without an id
    are alone in theirs. Texts of fewer than five words are one shingle, so only
    equal ones (but for case and spacing) are similar.
    """
    weights = shingle_weights(docs)
    sketches = saved(sketch(docs, weights).where("doc_id IS NOT NULL"), "text-sketches")
    texts = saved(sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("samples").alias("samples")),
                  "distinct-texts")
    side = {k: texts.select(F.col("doc_id").alias(k), F.col("samples").alias(f"samples_{k}")) for k in "ab"}
    groups = saved(band_groups(texts), "band-groups")
    first = groups.where("a <> doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    likely = (first.join(side["a"], "a").join(side["b"], "b")
              .where(_agreeing("samples_a", "samples_b") >= LEAST_AGREEING).select("a", "b"))
    pairs = saved(likely, "similar-candidates")

    # Texts travel only if they are in a pair.
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b"))
    found = saved(likely_among(docs.select("doc_id", "text"), needed), "candidate-texts")
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, first = None, None
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a = a.as_py()
                if a != last:
                    last, first = a, weighted_shingles(a, shared.value)
                similar.append(weighted_jaccard(first, weighted_shingles(b.as_py(), shared.value)) >= threshold)
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    text_of = {k: found.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab"}
    links = (pairs.join(text_of["a"], "a").join(text_of["b"], "b").select("a", "b", "text_a", "text_b")
             .mapInArrow(verify, "src long, dst long"))
    classes = connected_components(links).withColumnRenamed("id", "doc_id")
    # Two texts have been compared already.
    members = (groups.where("n > 2").join(classes, "doc_id", "left")
               .select("band", "key", "doc_id", F.coalesce("component", "doc_id").alias("class")))
    joined = connected_components(links_between_classes(members, texts, docs, shared, threshold))
    by_text = (texts.join(classes, "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("id"))
               .join(joined, "id", "left").select("digest", F.coalesce("component", "id").alias("class_id")))
    members = sketches.select("doc_id", "digest").join(by_text, "digest").groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    return (docs.select("doc_id").join(members, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns. Rows
    without an id all stay."""
    kept = duplicate_groups(docs.select("doc_id", "text"), threshold).where("kept").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")).select(*docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_groups(documents(spark, folder, "doc_id", "text"))
