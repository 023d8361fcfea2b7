"""Repeated passages, near duplicates and linked embeddings against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from entrysnap.llm import near_duplicates
from entrysnap.llm.embedding_links import link_vectors
from entrysnap.llm.near_duplicates import common_weights, duplicate_groups, without_near_duplicates
from entrysnap.llm.repeats import common_anchors, common_repeats, find_anchors, passage_digests, settle_anchors, without_repeats


def words(rng, n):
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that share passages of all lengths, with copies and odd ones."""
    rng = random.Random(3)
    shared = [words(rng, n) for n in (8, 10, 12, 40, 200)]
    found = [" ".join(rng.choice([words(rng, 12), rng.choice(shared)]) for _ in range(rng.randint(1, 8))) for _ in range(60)]
    return [*found, found[3], found[3], None, "", "x" * 49, "x" * 50, "x" * 51, "ab" * 4000]


def brute_force(texts):
    seen, out = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(own):
            if s in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(1 for k in range(len(gone)) if gone[k] and not (k and gone[k - 1]))
        out.append((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, passage_digests(docs).collect())) == brute_force(texts)


def test_a_very_common_passage_does_not_meet_in_one_task(spark):
    rng = random.Random(6)
    passage, ends = words(rng, 40), [words(rng, 12) for _ in range(10)] + [""] * 20
    texts = [f"{words(rng, 8)} {rng.choice(ends)[-rng.randint(1, 60):]}{passage}{rng.choice(ends)} {words(rng, 8)}"
             for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    assert sorted(map(tuple, passage_digests(docs).collect())) == brute_force(texts)
    asked = settle_anchors(find_anchors(docs, 8, common_anchors(docs, 64))).where("asked IS NOT NULL").select("asked").collect()
    anchors = Counter(code for row in asked for code in row.asked[1::2])
    assert max(anchors.values(), default=0) < 1000


def test_copies_of_whole_texts_are_not_compared_again(spark):
    rng = random.Random(8)
    texts = [words(rng, 60) for _ in range(20)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    settled = settle_anchors(find_anchors(docs, 4, np.zeros(0, np.uint64)))
    assert settled.where("asked IS NOT NULL").count() == 0 and settled.where("spans IS NOT NULL").count() > 0


def test_strings_around_common_anchors_give_one_row_a_document(spark):
    rng = random.Random(9)
    passage = words(rng, 30)
    texts = [f"{words(rng, 4)} {passage} {words(rng, 4)}" for _ in range(200)]
    docs = spark.createDataFrame([(i, t, [t.encode().index(passage.encode())]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, common array<int>").repartition(4)
    rows = common_repeats(docs, 8).collect()
    assert {r.doc_id for r in rows} == set(range(1, 200))
    assert len(rows) < 2 * len(texts)


def test_cutting_repeats_keeps_rows_and_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[0], "no id")],
                                 "doc_id long, text string, spans string").selectExpr("*", "1 AS spans_", "2 AS doc_id_", "3 AS `a.b`")
    got = without_repeats(docs)
    rows = got.collect()
    assert got.columns == docs.columns and len(rows) == len(texts) + 1
    by_id = {r.doc_id: r.text for r in rows}
    assert by_id[0] == by_id[None] == texts[0] and by_id[60] == "" and by_id[62] is None
    assert without_repeats(docs.where("false")).count() == 0


def test_near_duplicates(spark):
    rng = random.Random(5)
    base = words(rng, 300)
    parts = base.split()
    near = [" ".join([*parts[:k], "changed", *parts[k + 1:]]) for k in (20, 150, 280)]
    half = " ".join(parts[:150] + words(rng, 150).split())
    rows = [base, *near, half, words(rng, 300), "short text", "Short  text", "other text", None, "", "", " \n", base]
    want = [0, 0, 0, 0, 4, 5, 6, 6, 8, 9, 10, 11, 12, 0]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.class_id, r.kept) for r in duplicate_groups(docs).collect()}
    assert got == {i: (c, i == c) for i, c in enumerate(want)}
    again = docs.union(docs.where("doc_id = 5")).union(spark.createDataFrame([(None, base, "no id")], docs.schema))
    kept = without_near_duplicates(again)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([*set(want), None], key=str)
    assert duplicate_groups(docs.where("false")).count() == 0


def test_an_original_connects_copies_that_differ_from_each_other(spark):
    rng = random.Random(8)
    original = words(rng, 200).split()
    copies = []
    for _ in range(600):
        copy = list(original)
        for k in (rng.randrange(5, 60), rng.randrange(70, 125), rng.randrange(135, 195)):
            copy[k] = words(rng, 1) + "x"
        copies.append(" ".join(copy))
    rows = [*enumerate(copies), (600, " ".join(original)), (601, words(rng, 200))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in duplicate_groups(docs).collect()}
    assert got == {i: 0 for i in range(601)} | {601: 601}


def test_common_weights():
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(12):
        codes = np.flatnonzero(rng.random(40) < 0.6).astype(np.uint64)
        texts.append((codes, rng.integers(1, 4, len(codes)).astype(np.float32) * np.float32(1.1)))
    full = [dict(zip(*t)) for t in texts]
    want = np.array([[sum(min(w, b.get(c, 0)) for c, w in a.items()) for b in full] for a in full])
    assert np.allclose(common_weights(texts, 5), want[:5, 5:], atol=1e-3)
    pairs = ~np.eye(12, dtype=bool)
    assert np.allclose(common_weights(texts, 12)[pairs], want[pairs], atol=1e-3)


def test_linked_embeddings(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = np.concatenate([centres + rng.normal(scale=s, size=centres.shape) for s in (0.05, 0.3, 0.45, 0)] + [centres[:2] * 7])
    vectors = vectors.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15]
    rows += [(1000 + i, v) for i, v in enumerate(odd)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(unit))
    while True:
        new = np.minimum(label, np.where(linked, label, len(unit)).min(1))
        if (new == label).all():
            break
        label = new
    want = [(i, int(linked[i].sum()), int(label[i]), label[i] == i) for i in range(len(unit))]
    want += [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, link_vectors(df).collect())) == want
    assert link_vectors(df.where("false")).count() == 0


def test_embeddings_are_compared_within_their_length(spark):
    rng = np.random.default_rng(2)
    short, long = rng.normal(size=8), rng.normal(size=12)
    rows = [(i, (short * (i + 1)).tolist()) for i in range(3)] + [(i, (long * i).tolist()) for i in (10, 11)]
    rows += [(20, rng.normal(size=500).tolist()), (21, [2.0]), (22, [3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(df).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (1, 10), 11: (1, 10), 20: (0, 20), 21: (1, 21), 22: (1, 21)}


def test_only_texts_with_a_candidate_travel(spark, monkeypatch):
    rng = random.Random(12)
    texts = [words(rng, 40) for _ in range(60)]
    texts += [f"{text} {words(rng, 1)}" for text in texts[:5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).localCheckpoint()
    plans, saved = {}, near_duplicates.saved

    def noted(df, name, *args):
        plans[name] = df._jdf.queryExecution().sparkPlan().toString()
        return saved(df, name, *args)

    monkeypatch.setattr(near_duplicates, "saved", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        classes = {r.doc_id: r.class_id for r in duplicate_groups(docs).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert classes == {i: i - 60 if i >= 60 else i for i in range(65)}
    for name in ("candidate-texts", "open-texts"):
        assert "BroadcastHashJoin" in plans[name] and "SortMergeJoin" not in plans[name]
