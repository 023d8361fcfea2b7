"""Toxicity by gradient-boosted trees over a few dense features.

The lexicon is learned: terms (words and word beginnings) that occur in toxic
training documents and hardly elsewhere. A document is described by how densely it
uses the lexicon, how close those terms stand to a second-person pronoun, and how
it uses capitals, punctuation and disguised spellings. Trees score the features,
and isotonic regression turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.labelled import fold, training_documents
from entrysnap.llm.storage import documents, saved
from entrysnap.sources.tables import read_table

#: Labelled documents that the model is fitted on, at most (about).
TRAINING_DOCUMENTS = 20_000
LEXICON_TERMS = 400
#: A lexicon term occurs in so many toxic training documents at least, of which
#: so large a share is toxic.
MIN_TOXIC, MIN_SHARE = 4, 0.8
#: Lengths of word beginnings that count as terms beside the whole word.
BEGINNINGS = (4, 5, 6, 7)

#: English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                          "ti tú tus usted ustedes vosotros".split())

#: Entries in the table of known words; beyond, it starts anew.
KNOWN_WORDS = 100_000

#: Words within this distance of a pronoun are near it.
NEAR = 5

N_FEATURES = 11

WORD = re.compile(r"[^\W\d_]+")
#: A word with digits or signs in place of letters.
DISGUISED = re.compile(r"[^\W\d_]+[@$*#0-9]+[^\W\d_]+")


def terms(word: str) -> tuple[str, ...]:
    """What may stand in the lexicon for a lower-case word."""
    return (word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n))


def learn_lexicon(training: DataFrame, size: int = LEXICON_TERMS) -> list[str]:
    """The terms that tell toxic documents best. Copies of a text count once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        toxic, all_ = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                found = {t for w in set(WORD.findall((text or "").lower())) for t in terms(w)}
                all_.update(found)
                if label == 1:
                    toxic.update(found)
        yield pd.DataFrame([(t, n, toxic[t]) for t, n in all_.items()], columns=["term", "documents", "toxic"])

    counted = (training.dropDuplicates(["text"]).select("text", "label")
               .mapInPandas(count, "term string, documents long, toxic long")
               .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")))
    best = (counted.where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= MIN_SHARE * F.col("documents")))
            .orderBy(F.desc("toxic"), "term").limit(size))
    return [r.term for r in best.collect()]


def text_features(text: str | None, known: dict[str, bool], lexicon: frozenset[str]) -> list[float]:
    """The features of one whole text; ``known`` remembers which words are toxic."""
    text = text or ""
    words = WORD.findall(text.lower())
    n, chars = len(words) or 1, len(text) or 1
    hits = []
    for i, w in enumerate(words):
        if (toxic := known.get(w)) is None:
            if len(known) >= KNOWN_WORDS:
                known.clear()
            toxic = known[w] = not lexicon.isdisjoint(terms(w))
        if toxic:
            hits.append(i)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    return [len(hits) / n, float(np.log1p(len(hits))), float(len({words[i] for i in hits})), near / n, float(near),
            float(np.log1p(len(words))), sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")) / chars,
            sum(map(text.count, "!?")) / chars, sum(map(text.count, ".,;:")) / chars,
            sum(map(text.count, "*#$%&@|")) / chars, sum(1 for _ in DISGUISED.finditer(text)) / n]


def with_features(docs: DataFrame, lexicon: list[str], text: str = "text") -> DataFrame:
    shared = frozenset(lexicon)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        known: dict[str, bool] = {}
        return pd.Series([text_features(t, known, shared) for t in texts], dtype=object)

    return docs.withColumn("features_", array_to_vector(features(text)))


@dataclass
class ToxicityModel:
    lexicon: list[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    #: The score where the labels don't allow a fit.
    constant: float = 0.0

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` with ``score``, the probability of toxicity, and ``predicted``, 1
        from 0.5 on. Null and empty texts are scored as texts without words."""
        if self.trees is None:
            scored = docs.withColumn("score", F.lit(self.constant))
        else:
            raw = self._raw(with_features(docs, self.lexicon, text))
            scored = (self.calibration.transform(raw)
                      .withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("calibrated_")))))
        return (scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
                .select(*(c for c in docs.columns if c not in ("score", "predicted")), "score", "predicted"))

    def without_toxic(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """The rows of ``docs`` that are not predicted toxic, with all their columns."""
        boxed = docs.select(F.col(text).alias("text"), F.struct("*").alias("row"))
        return self.score(boxed).where("predicted = 0").select("row.*")

    def _raw(self, featured: DataFrame) -> DataFrame:
        return self.trees.transform(featured).withColumn("raw_", vector_to_array("probability_")[1])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic",
                         limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learns from about ``limit`` labelled documents for which ``allowed`` holds. The
    trees see each half of them with the lexicon of the other half, so that they learn
    how well it tells texts it was not taken from."""
    training = saved(training_documents(docs, labels, label, allowed, limit), "toxicity-training")
    n, toxic = training.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if toxic in (0, n):
        return ToxicityModel([], None, None, toxic / n if n else 0.0)
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    halves = [training.where(F.coalesce(half, F.lit(0)) == k) for k in (0, 1)]
    crossed = [with_features(halves[k], learn_lexicon(halves[1 - k])) for k in (0, 1)]
    featured = saved(crossed[0].union(crossed[1]).select("doc_id", "label", "features_"), "toxicity-features")
    lexicon = learn_lexicon(training)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    names = {"featuresCol": "features_", "labelCol": "label"}
    boosting = (GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, predictionCol="class_", **names)
                .setProbabilityCol("probability_").setRawPredictionCol("margin_"))
    trees = boosting.fit(featured.where(part != 0))
    model = ToxicityModel(lexicon, trees, None)
    held = model._raw(featured.where(part == 0))
    if not held.limit(1).count():
        held = model._raw(featured)
    model.calibration = IsotonicRegression(featuresCol="raw_", labelCol="label", predictionCol="calibrated_").fit(held)
    return model


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by a model that never saw the labels of a fifth of them."""
    docs, held_out = documents(spark, folder, "doc_id", "text"), fold(F.col("doc_id"), 5) == 0
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"), ~held_out)
    return (model.score(docs)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"))
