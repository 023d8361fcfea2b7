"""Near-duplicate embeddings by a PCA-ordered comparison of tiles.

Vectors are rotated so that their leading dimensions carry most variance. Two
tiles are compared on those first; what the other dimensions can still add is at
most the product of the two remainders' norms. Only pairs whose bound reaches the
threshold are carried on, and those left at the end get their exact cosine. The
comparison covers every pair; the tiles only divide the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.storage import saved
from entrysnap.operators.components import connected_components
from entrysnap.sources.tables import read_table

THRESHOLD = 0.9
TILE_VECTORS = 2048
#: Vectors that the rotation is computed from, at most (about). Any rotation gives
#: the same links; a better one only rules out pairs earlier.
PCA_VECTORS = 5000
#: Shares of the dimensions after which a pair may be ruled out.
STOPS = (0.25, 0.5)
#: Rounding that a bound in single precision may be off by.
MARGIN = 1e-4
#: From this share of undecided pairs on, a strip is multiplied out as a whole.
DENSE = 0.02
STRIP = 512


def _usable(vector: Column) -> Column:
    """Only finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotation(sample: np.ndarray) -> np.ndarray:
    """The principal axes of unit vectors, those with most variance first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray | None, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The index pairs of rows in ``a`` and ``b`` (unit vectors) whose cosine is at
    least ``threshold``, in strips of ``a``. Without ``axes`` they aren't rotated."""
    ra, rb = ((x if axes is None else x @ axes).astype(np.float32) for x in (a, b))
    stops = sorted({max(1, int(a.shape[1] * s)) for s in STOPS})
    rest_a, rest_b = ([np.sqrt((r[:, k:].astype(np.float64) ** 2).sum(1)).astype(np.float32) for k in stops] for r in (ra, rb))
    k = stops[0]
    # With the remainder's norm as one more dimension the product is the bound itself.
    lead_a, lead_b = np.column_stack([ra[:, :k], rest_a[0]]), np.column_stack([rb[:, :k], rest_b[0]]).T
    for at in range(0, len(a), STRIP):
        i, j = np.nonzero(lead_a[at:at + STRIP] @ lead_b >= threshold - MARGIN)
        if len(i) > DENSE * STRIP * len(b):
            i, j = np.nonzero(a[at:at + STRIP] @ b.T >= threshold)
            yield i + at, j
            continue
        i += at
        done = np.einsum("ij,ij->i", ra[i, :k], rb[j, :k])
        for before, stop, na, nb in zip(stops, stops[1:], rest_a[1:], rest_b[1:]):
            done += np.einsum("ij,ij->i", ra[i, before:stop], rb[j, before:stop])
            open_ = done + na[i] * nb[j] >= threshold - MARGIN
            i, j, done = i[open_], j[open_], done[open_]
        exact = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
        yield i[exact], j[exact]


def compare_tiles(ids_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, b: np.ndarray, axes: np.ndarray | None,
                  threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each vector with a link between the tiles: its id, its number of links and
    the least id it is connected with here. A tile compared with itself is given
    as the same ids twice."""
    same = ids_a is ids_b
    ids = ids_a if same else np.concatenate([ids_a, ids_b])
    shift = 0 if same else len(ids_a)
    order = np.argsort(ids)
    place = np.empty_like(order)
    place[order] = np.arange(len(ids))
    label, counts = place.copy(), np.zeros(len(ids), np.int64)
    for i, j in linked_pairs(a, b, axes, threshold):
        if same:
            i, j = i[i != j], j[i != j]
        else:
            counts += np.bincount(j + shift, minlength=len(ids))
        counts += np.bincount(i, minlength=len(ids))
        starts = np.flatnonzero(np.diff(i, prepend=-1))
        for row, partners in zip(i[starts], np.split(j + shift, starts[1:])):
            joined = np.unique(np.append(label[partners], label[row]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    linked = np.flatnonzero(counts)
    return ids[linked], counts[linked], ids[order[label[linked]]]


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id",
                 embedding: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors with a
    cosine of at least ``threshold``), ``component_id`` (the least id reachable by
    links, its own included) and ``kept`` (true for that least one).

    Vectors that are null, zero, or that hold a null or non-finite component link with
    nothing; nor does a row without an id. Only vectors of the same length are compared.
    Rows that share an id count as one vector, the least of theirs.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    usable = (rows.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
              .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    counts = {r.width: r.n for r in usable.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    share = min(1.0, PCA_VECTORS / sum(counts.values()))
    some = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    samples: dict[int, list[np.ndarray]] = {}
    for vector in some.select("embedding").toPandas()["embedding"]:
        samples.setdefault(len(vector), []).append(vector)
    # Fewer vectors than dimensions aren't worth a rotation, which may be huge.
    axes = {width: rotation(unit(np.stack(sample))) for width, sample in samples.items() if len(sample) >= width}

    def tile(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy().astype(np.int64)
        values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
        return pa.table({"width": table["width"][:1], "n_tiles": table["n_tiles"][:1], "tile": table["tile"][:1], "ids": [ids.tobytes()], "vectors": [values.tobytes()]})

    # A hash of the id spreads groups of similar vectors evenly over the tiles.
    sizes = vectors.sparkSession.createDataFrame([(width, -(-n // TILE_VECTORS)) for width, n in counts.items()],
                                                 "width int, n_tiles long")
    tiles = saved(usable.withColumn("width", F.size("embedding")).join(F.broadcast(sizes), "width")
                  .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "n_tiles")).groupBy("width", "n_tiles", "tile")
                  .applyInArrow(tile, "width int, n_tiles long, tile long, ids binary, vectors binary"), "vector-tiles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def load(row: dict, k: str) -> tuple[np.ndarray, np.ndarray]:
            return np.frombuffer(row[f"ids{k}"], np.int64), unit(np.frombuffer(row[f"vectors{k}"]).reshape(-1, row["width"]))

        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                first = load(row, "")
                second = first if row["tile"] == row["other"] else load(row, "_other")
                yield pa.record_batch(list(compare_tiles(*first, *second, axes.get(row["width"]), threshold)),
                                      names=["vec_id", "n_links", "least"])

    # Each tile meets itself and the half of the others of its length that follow it in a
    # circle, so every pair of tiles is compared once and all tiles have equal work.
    met = (tiles.withColumn("step", F.explode(F.expr("sequence(0, n_tiles div 2)")))
           .where((F.col("step") * 2 != F.col("n_tiles")) | (F.col("tile") < F.col("step")))
           .withColumn("other", F.pmod(F.col("tile") + F.col("step"), "n_tiles")).drop("step"))
    others = tiles.select("width", F.col("tile").alias("other"), F.col("ids").alias("ids_other"), F.col("vectors").alias("vectors_other"))
    found = saved(met.join(others, ["width", "other"]).mapInArrow(compare, "vec_id long, n_links long, least long"), "vector-links")

    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("src"), F.col("least").alias("dst")))
    return (rows.select("vec_id").join(links, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every embedding."""
    return link_vectors(read_table(spark, folder, "embeddings"))
