"""URL and host rules against plain Python and SQL; classifiers by held-out accuracy."""

import os
import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from entrysnap.llm.host_rules import apply_rules, text_counts, well_formed
from entrysnap.llm.quality_model import quality_scores, score_quality, train_quality_model
from entrysnap.llm.toxicity import toxicity_scores, train_toxicity_model
from entrysnap.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts


def test_urls(spark):
    cases = {
        None: (None, "allow"), "": (None, "allow"), "no scheme/net/": (None, "allow"), "http://a.net": (None, "allow"),
        "http://a.net/": ("net/", "block"), "HTTP://A.NET/x": ("net/", "block"), "http://example.net/en/x": ("example.net/en/", "allow"),
        "http://www.example.net/en": ("net/", "block"), "http://notexample.com/de/": (None, "allow"),
        "http://w.example.com/de/?q": ("example.com/de/", "block"), "http://x.org/fr/#a": ("org/fr/", "allow"),
        "http://net/": ("net/", "block"), "http://" + "a." * 3000 + "net/" + "x" * 9000: ("net/", "block"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in cases] * 2, "url string, verdict string")
    got = judge_urls(pages).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.rule, r.verdict) == cases[r.url] for r in got)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_page_verdicts_equal_sql(spark, scale):
    path = os.path.join(data_dir(scale), "pages.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT DISTINCT page_id, url FROM read_parquet('{path}')")
    want = set(con.execute(PAGE_VERDICTS_SQL).fetchall())
    got = set(map(tuple, page_verdicts(spark, data_dir(scale)).collect()))
    assert want <= got if scale == "odd" else want == got


def plain_counts(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    copies = sum(1 for i, x in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", x) and x in lines[:i])
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(repeated)


def test_text_counts():
    rng = random.Random(2)
    texts = [None, "", "\n\n", "a b \x1c c", "x y z x y z x", "a a a a a", "l 1\nl 1\n \n \nl 1"]
    texts += ["".join(rng.choice("ab# \n|é") for _ in range(rng.randint(1, 200))) for _ in range(60)]
    for text in texts:
        assert text_counts(text) == plain_counts(text), text


def test_hosts_that_mostly_fail_are_rejected(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(i, good, "good") for i in range(3000)] + [(10_000 + i, "short", "bad") for i in range(9000)]
    rows += [(20_000, good, "bad"), (20_001, good, None), (20_002, None, "good"), (20_003, "short", "small"), (20_004, good, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_words", F.lit("clash"))
    kept = {r.doc_id for r in apply_rules(docs).where("kept").select("doc_id").collect()}
    assert kept == {*range(3000), 20_001, 20_004}
    filtered = well_formed(docs)
    assert filtered.columns == docs.columns
    assert {r.doc_id for r in filtered.where("n_words = 'clash'").collect()} == kept
    assert apply_rules(docs.where("false")).count() == 0


def test_symbols_lines_and_word_lengths_count(spark):
    plain = [f"word{i}" for i in range(80)]
    texts = {
        "plain": " ".join(plain), "few symbols": " ".join([*plain, "# $ %"]), "symbols": " ".join([*plain, "$$$ ### |||"]),
        "lines": "\n\n".join([" ".join(plain), *["more of it"] * 9]), "short words": "a b c d e f g h " + " ".join(f"{i}" for i in range(80)),
        "long words": " ".join(w * 3 for w in plain),
    }
    rows = [(k, t, "mixed") for k, t in texts.items()] + [(f"plain {i}", texts["plain"], "mixed") for i in range(50)]
    # Half of this host's texts fail one rule and nearly all others another one.
    rows += [(f"{k} {i}", texts[k], "bad") for k in ("symbols", "long words") for i in range(500)] + [("alone", texts["plain"], "bad")]
    got = {r.id: r for r in apply_rules(spark.createDataFrame(rows, "id string, text string, source string")).collect()}
    assert not any(r.base_failed for r in got.values())
    assert {k for k, r in got.items() if r.kept} == {"plain", "few symbols", *(f"plain {i}" for i in range(50))}


@pytest.mark.parametrize("job, label, least", [(quality_scores, "quality", 0.95), (toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, job, label, least):
    folder = data_dir("sf0.01")
    scores = job(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").collect()
    assert len(scores) > 50 and all(0 <= r.score <= 1 for r in scores)
    assert sum(r.predicted == r[label] for r in scores) / len(scores) >= least


def test_models_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x"), (None, "some text", "x")],
                                 "doc_id long, text string, score string")
    for labels in ([], [(1, 1)], [(1, None), (None, 1)]):
        table = spark.createDataFrame(labels, "doc_id long, good int")
        scored = [score_quality(docs, train_quality_model(docs, table, F.lit(True), "good")),
                  train_toxicity_model(docs, table, F.lit(True), "good").score(docs)]
        for got in scored:
            assert len(rows := got.collect()) == 4 and all(0 <= r.score <= 1 for r in rows)
