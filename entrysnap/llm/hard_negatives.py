"""Mines hard negatives: rows of another label that score nearly as high with an anchor as
one of the anchor's positives does.

A score is the inner product of two vectors whose components are scaled and rounded down
to whole numbers, so scores are exact. All rows are compared with the anchors tile by tile:

* The anchors of a tile, and the origin, are joined by a minimum spanning tree. A row's
  score at an anchor differs from that at the anchor's parent by no more than the length
  of the edge between them times the row's norm. From the origin, where every score is 0,
  these bounds are passed on to all anchors of the tile.
* Each anchor looks for scores in a window. A row is scored again only for anchors in
  whose window its bounds reach, which also tightens the bounds of their children.

The first search finds each anchor's positives, the second the negatives in the window
below each positive. Both keep only the best few rows of an anchor, so its window narrows
from tile to tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entrysnap.llm.storage import saved

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Anchors in a tile of anchors, and rows in a tile of rows.
ANCHORS, ROWS = 512, 4096
#: Tiles of rows that one task compares with a tile of anchors.
TILES_A_TASK = 8

TILE = pa.schema([("tile", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("kind", pa.string()),
                  ("vectors", pa.binary()), ("low", pa.binary()), ("high", pa.binary())])
FOUND = "anchor_id long, slot int, row_id long, score long"
#: Beyond every score.
FAR = np.iinfo(np.int64).max


@dataclass
class Windows:
    """The scores that each anchor looks for, by slot, and how many of the best it keeps."""

    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree over ``points`` and the origin: each point with its parent
    (-1 for the origin), which comes before it, and the distance between them."""
    norms = np.einsum("ij,ij->i", points, points)
    nearest, parent = np.sqrt(norms), np.full(len(points), -1)
    left, tree = np.ones(len(points), bool), []
    for _ in range(len(points)):
        k = int(np.argmin(np.where(left, nearest, np.inf)))
        left[k] = False
        # A little more than the distance makes up for rounding.
        tree.append((k, int(parent[k]), nearest[k] * (1 + 1e-6) + 1e-3))
        away = np.sqrt(np.maximum(norms + norms[k] - 2 * (points @ points[k]), 0))
        closer = left & (away < nearest)
        nearest[closer], parent[closer] = away[closer], k
    return tree


def exact_products(rows: np.ndarray, anchor: np.ndarray, largest: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers with an anchor. ``largest`` bounds each
    product, and so its partial sums: below 2^53 they are exact as they are. Others are
    computed with whole numbers of any size and, if they need more than 64 bits, become
    the nearest number that fits."""
    beyond = np.flatnonzero(largest >= 2 ** 53)
    products = rows @ anchor
    products[beyond] = 0
    products = products.astype(np.int64)
    for k in beyond:
        whole = sum(int(x) * int(y) for x, y in zip(rows[k], anchor))
        products[k] = max(1 - FAR, min(FAR - 1, whole))
    return products


class AnchorTile:
    """Anchors that look for rows with scores in their windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, windows: Windows):
        self.ids, self.labels, self.vectors, self.windows = ids, labels, vectors, windows
        self.tree = spanning_tree(vectors)
        self.norms = np.linalg.norm(vectors, axis=1)
        self.n_scored = 0
        # The best rows of each anchor and slot, best first: scores, ids.
        shape = (*windows.low.shape, windows.keep)
        self.scores, self.rows = np.full(shape, -FAR), np.full(shape, FAR)

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Looks at a tile of rows."""
        width = max(vectors.shape[1], self.vectors.shape[1])
        norms = np.linalg.norm(vectors, axis=1)
        # Single precision holds whole numbers below 2^24.
        kind = np.float32 if norms.max(initial=0) * self.norms.max(initial=0) < 2 ** 24 else np.float64
        own, vectors = (np.pad(v, ((0, 0), (0, width - v.shape[1]))).astype(kind) for v in (self.vectors, vectors))
        # A row that scores less than the last one kept cannot come in any more.
        low = np.maximum(self.windows.low, self.scores[:, :, -1]).min(1).astype(float)
        high = self.windows.high.max(1).astype(float)
        bounds = np.zeros((2, len(own) + 1, len(ids)))
        for k, parent, length in self.tree:
            below, above = bounds[:, parent]
            reach = length * norms
            # Rounding of large scores is made up for.
            reach += 1 + 1e-12 * (np.abs(below) + np.abs(above) + reach)
            below, above = below - reach, above + reach
            overlap = (above >= low[k]) & (below <= high[k]) & (ids != self.ids[k])
            overlap &= (labels == self.labels[k]) == self.windows.same_label
            n = np.count_nonzero(overlap)
            if n:
                # Where most rows overlap, all are scored, which spares copying them.
                again = np.flatnonzero(overlap) if 2 * n < len(ids) else slice(None)
                exact = exact_products(vectors[again], own[k], norms[again] * self.norms[k])
                below[again] = above[again] = exact
                self.n_scored += len(exact)
                self._keep(k, ids[again], exact, overlap[again])
            bounds[0, k], bounds[1, k] = below, above

    def _keep(self, k: int, ids: np.ndarray, scores: np.ndarray, allowed: np.ndarray) -> None:
        """Puts scored rows among the best of anchor ``k``; ties go to smaller ids."""
        w = self.windows
        for slot, (low, high) in enumerate(zip(w.low[k], w.high[k])):
            fits = allowed & (scores >= max(low, self.scores[k, slot, -1])) & (scores <= high)
            if fits.any():
                s = np.concatenate([self.scores[k, slot], scores[fits]])
                i = np.concatenate([self.rows[k, slot], ids[fits]])
                best = np.lexsort((i, -s))[:w.keep]
                self.scores[k, slot], self.rows[k, slot] = s[best], i[best]

    def found(self) -> pa.RecordBatch:
        anchor, slot, place = np.nonzero(self.rows != FAR)
        return pa.record_batch([pa.array(self.ids[anchor]), pa.array(slot.astype(np.int32)),
                                pa.array(self.rows[anchor, slot, place]), pa.array(self.scores[anchor, slot, place])],
                               names=["anchor_id", "slot", "row_id", "score"])


def whole_numbers(column: pa.ListArray) -> np.ndarray:
    """Vectors as rows of scaled whole numbers, short ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), lengths.max(initial=0)))
    scaled = np.floor(np.clip(column.flatten().to_numpy(), -1e140, 1e140) * SCALE)
    out[np.arange(out.shape[1]) < lengths[:, None]] = scaled
    return out


def tiles(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` packed into tiles of at most ``size``, as their tasks hold them. ``low`` and
    ``high`` are the windows of anchors and empty for other rows."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                ids, labels, embeddings, low, high = batch.slice(at, size).columns
                vectors = whole_numbers(embeddings)
                top = np.abs(vectors).max(initial=0)
                kind = next((t for t in ("i2", "i4") if top <= np.iinfo(t).max), "f8")
                data = [x.to_numpy().tobytes() for x in (ids, labels, low.flatten(), high.flatten())]
                yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(
                    (ids[0].as_py(), *data[:2], kind, vectors.astype(kind).tobytes(), *data[2:]), TILE)], schema=TILE)

    schema = "tile long, ids binary, labels binary, kind string, vectors binary, low binary, high binary"
    return rows.select("vec_id", "label", "embedding", "low", "high").mapInArrow(pack, schema)


def search(anchors: DataFrame, row_tiles: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """For each of the ``anchors`` and their windows the ``keep`` best rows, with ``rank``."""
    groups, parts = -(-anchors.count() // ANCHORS), -(-row_tiles.count() // TILES_A_TASK)
    if not groups:
        return anchors.sparkSession.createDataFrame([], f"{FOUND}, rank int")
    # Anchors with components of like signs share a tile, where the tree's edges are short.
    signs = F.array_join(F.transform(F.slice("embedding", 1, 16), lambda x: F.when(x < 0, "0").otherwise("1")), "")
    near = anchors.repartitionByRange(groups, signs, "vec_id")
    # Every tile of anchors meets every tile of rows in one of `parts` tasks.
    anchor_tiles = tiles(near, ANCHORS).select(
        "*", F.lit(0).alias("order"), F.spark_partition_id().alias("group"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    spread = row_tiles.select("*", F.lit(1).alias("order"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                              F.pmod(F.xxhash64("tile"), F.lit(parts)).cast("int").alias("part"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting = None, []
        for row in (row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist()):
            if (row["group"], row["part"]) != key:
                yield from (a.found() for a in waiting)
                key, waiting = (row["group"], row["part"]), []
            ids, labels = (np.frombuffer(row[c], np.int64) for c in ("ids", "labels"))
            vectors = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), -1).astype(float)
            if row["order"] == 0:
                low, high = (np.frombuffer(row[c], np.int64).reshape(len(ids), -1) for c in ("low", "high"))
                waiting.append(AnchorTile(ids, labels, vectors, Windows(low, high, keep, same_label)))
            else:
                for a in waiting:
                    a.compare(ids, labels, vectors)
        yield from (a.found() for a in waiting)

    both = anchor_tiles.unionByName(spread).repartition(groups * parts, "group", "part")
    found = both.sortWithinPartitions("group", "part", "order", "tile").mapInArrow(compare, FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def usable(rows: DataFrame) -> DataFrame:
    """Rows that take part, one for each id."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("r")).select("vec_id", "r.*")


def percent(score: Column, part: int, rounded) -> Column:
    """``part`` percent of a score, ``rounded`` to a whole number without overflow."""
    rest = F.pmod(score, F.lit(100))
    return ((score - rest) / 100).cast("long") * part + rounded(rest * part / 100)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each row where ``is_anchor`` (a condition on ``vec_id``) holds, and each of its
    ``positives`` best other rows of the same label, the ``negatives`` best rows of other
    labels that score from ``low_percent`` to ``high_percent`` of the positive's score.

    Rows have ``vec_id``, ``label`` and ``embedding``; other columns are left out. Those with
    a null in any of these, or a component that is null or not finite, take no part. Of rows
    with one id, that with the smallest label, then the smallest vector, counts. Shorter
    vectors are filled up with zeros. Equal scores are ordered by id."""
    rows = saved(usable(rows), "vectors")
    no_window = F.array().cast("array<long>")
    row_tiles = saved(tiles(rows.withColumns({"low": no_window, "high": no_window}), ROWS), "vector-tiles")
    anchors = rows.where(is_anchor)
    everything = {"low": F.array(F.lit(-FAR)), "high": F.array(F.lit(FAR))}
    same = saved(search(anchors.withColumns(everything), row_tiles, positives, True), "positives").select(
        "anchor_id", "rank", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"))
    # One window for each positive, in order of rank, and impossible ones in place of missing positives.
    score = F.col("positive_score")
    bounds = F.struct("rank", percent(score, low_percent, F.ceil).alias("low"), percent(score, high_percent, F.floor).alias("high"))
    windows = same.groupBy("anchor_id").agg(F.sort_array(F.collect_list(bounds)).alias("w"))
    filled = {c: F.slice(F.concat(F.col(f"w.{c}"), F.array_repeat(F.lit(x), positives)), 1, positives)
              for c, x in (("low", FAR), ("high", -FAR))}
    asking = anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns(filled)
    others = search(asking, row_tiles, negatives, False)
    return others.join(same.withColumn("slot", F.col("rank") - 1).drop("rank"), ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
