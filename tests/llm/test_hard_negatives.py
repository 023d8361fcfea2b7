"""Hard negatives against all scores, and the bounds that save scoring."""

import numpy as np
from pyspark.sql import functions as F

from entrysnap.llm import hard_negatives as hn


def brute_force(rows, every, positives=5, negatives=3):
    ids, labels = (np.array([r[k] for r in rows]) for k in range(2))
    width = max(len(r[2]) for r in rows)
    vectors = [[int(np.floor(256 * float(np.float32(x)))) for x in r[2]] + [0] * (width - len(r[2])) for r in rows]
    out = []
    for i in np.flatnonzero(ids % every == 0):
        score = [sum(x * y for x, y in zip(v, vectors[i])) for v in vectors]
        order = sorted((j for j in range(len(rows)) if j != i), key=lambda j: (-score[j], ids[j]))
        for p in [j for j in order if labels[j] == labels[i]][:positives]:
            fits = [j for j in order if labels[j] != labels[i] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]]
            out += [(int(ids[i]), int(ids[p]), k + 1, int(ids[j]), score[p], score[j]) for k, j in enumerate(fits[:negatives])]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    # Small tiles, so that anchors and rows come in several.
    monkeypatch.setattr(hn, "ANCHORS", 16)
    monkeypatch.setattr(hn, "ROWS", 32)
    monkeypatch.setattr(hn, "TILES_A_TASK", 3)
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    rows = [(i, int(rng.integers(3)), (centres[rng.integers(12)] + rng.normal(scale=0.2, size=8)).tolist()) for i in range(300)]
    # Ties, zeros, other lengths, a label of its own and components beyond what doubles hold exactly.
    rows += [(300 + i, i % 3, rows[5 * (i % 4)][2]) for i in range(60)] + [(400, 0, [0.0] * 8), (405, 1, []), (410, 2, [1.5, -2.0])]
    rows += [(415, 9, centres[0].tolist()), (420, 0, [3e6, 1e6, 0.5]), (421, 0, [2e6, 5e5]), (422, 1, [1.5e6, 1e5])]
    odd = [(None, 1, [1.0]), (500, None, [1.0]), (505, 1, None), (510, 1, [1.0, None]), (515, 1, [float("nan")]), (520, 1, [float("-inf")])]
    repeated = [rows[0], (5, 8, [1.0] * 8)]
    df = spark.createDataFrame(rows + odd + repeated, "vec_id long, label int, embedding array<float>").withColumn("slot", F.lit(1))
    got = hn.mine_negatives(df.repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 5)
    assert hn.mine_negatives(df.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_too_large_for_64_bits():
    rows = np.array([[2.0 ** 40, 0], [-2.0 ** 40, 0], [1, 1]])
    got = hn.exact_products(rows, np.array([2.0 ** 40, 2.0 ** 30]), np.array([2.0 ** 80, 2.0 ** 80, 2.0 ** 41]))
    assert got.tolist() == [hn.FAR - 1, 1 - hn.FAR, 2 ** 40 + 2 ** 30]


def test_few_rows_are_scored_where_vectors_form_clusters():
    rng = np.random.default_rng(3)
    centres = rng.normal(scale=500, size=(20, 16))
    rows = np.floor(np.repeat(centres, 50, 0) + rng.normal(scale=3, size=(1000, 16)))
    anchors = rows[::10]
    none = np.full((len(anchors), 1), -hn.FAR)
    tile = hn.AnchorTile(np.arange(0, 1000, 10), np.zeros(100, int), anchors, hn.Windows(none, -none, 5, True))
    for at in range(0, 1000, 100):
        tile.compare(np.arange(at, at + 100), np.zeros(100, int), rows[at:at + 100])
    exact = (anchors @ rows.T).astype(int)
    exact[np.arange(100), np.arange(0, 1000, 10)] = -hn.FAR
    assert (tile.scores[:, 0] == -np.sort(-exact, 1)[:, :5]).all()
    assert tile.n_scored < 0.5 * exact.size
