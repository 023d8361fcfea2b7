"""Periodic runs of words against a search of every period."""

import hashlib
import random

from entrysnap.llm.periodic_runs import find_runs, periodic_runs, run_digests


def brute_force(words, least_length=6, least_repeats=4):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j > i and j - i + period >= max(least_length, least_repeats * period):
                found.setdefault((i, j - i + period), period)
            i = j + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_all_runs_are_found():
    rng = random.Random(1)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 40))]
        period = rng.randint(1, 7)
        words += [words[k % period] if k % period < len(words) else 9 for k in range(rng.randint(0, 40))] + words[:5]
        for limits in ((6, 4), (2, 2), (5, 3)):
            assert find_runs(words, *limits) == brute_force(words, *limits), (words, limits)


def test_long_texts():
    assert find_runs(["a", "b"] * 30_000) == [(0, 60_000, 2)]
    assert find_runs([w for i in range(5_000) for w in (i, "the", "same", "words", "each", "time")]) == []


def test_documents(spark):
    texts = ["so so so so so so good", "so so so so so good", "a b a b a b a b a b b b b b b c", None, "", " \n\t", "x\u00a0y " * 8, "one\x0btwo\x0cthree"]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)] + [(None, texts[0], 5), (0, texts[0], 5)],
                                 "doc_id long, text string, runs int")
    rows = periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 2
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got == {None: ([(0, 6, 1)], "so good"), 0: ([(0, 6, 1)], "so good"), 1: ([], texts[1]),
                   2: ([(0, 10, 2), (9, 6, 1)], "a b c"), 3: ([], ""), 4: ([], ""), 5: ([], ""),
                   6: ([(0, 8, 1)], "x\u00a0y"), 7: ([], "one two three")}
    digests = {r.doc_id: tuple(r)[1:] for r in run_digests(docs).collect()}
    assert digests[2] == (2, 0, 10, 2, 5000, hashlib.sha256(b"0,10,2\n9,6,1\n").hexdigest(), hashlib.sha256(b"a b c").hexdigest())
    assert digests[3] == (0, None, None, None, None, *[hashlib.sha256(b"").hexdigest()] * 2)
    assert run_digests(docs.where("false")).count() == 0
