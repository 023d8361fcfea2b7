"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Each passage is
encoded on its own; gated attention, learned together with the rest from document
labels, weighs the passages; the weighted mean of their encodings is scored. One
bad page in a long document can so decide, or be outvoted, as the labels teach.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entrysnap.llm.labelled import fold, training_documents
from entrysnap.llm.storage import documents
from entrysnap.sources.tables import read_table

PASSAGE_WORDS = 128
#: Labelled documents that the model is fitted on, at most (about).
TRAINING_DOCUMENTS = 8000

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,", b"!?", b"|", b"#*$%&<>", b"'\"():;-_/@=+[]{}\\^`~",
            bytes(range(128, 256))]
N_FEATURES = len(_CLASSES) + 5
_CLASS_OF = np.zeros(256, np.uint8)
for _i, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _i + 1


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of the whole text: shares of kinds of
    characters, word lengths and repetition. A text without words is one passage
    of zeros."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    n = len(words)
    starts = np.arange(0, n, PASSAGE_WORDS)
    size = np.diff(np.append(starts, n))
    lengths = np.fromiter(map(len, words), np.int64, n)
    codes = np.fromiter(map(hash, words), np.int64, n)
    kinds = _CLASS_OF[np.frombuffer(b"".join(words), np.uint8)]
    passage_bytes = np.add.reduceat(lengths, starts)
    passage = np.repeat(np.arange(len(starts)), passage_bytes)
    counts = np.bincount(passage * 16 + kinds, minlength=16 * len(starts)).reshape(-1, 16)
    shares = counts[:, 1:len(_CLASSES) + 1] / passage_bytes[:, None]
    again = np.append(False, codes[1:] == codes[:-1])
    # Distinct words: the first of each run after sorting within passages.
    of = np.repeat(np.arange(len(starts)), size)
    order = np.lexsort((codes, of))
    new = np.append(True, (codes[order][1:] != codes[order][:-1]) | (of[1:] != of[:-1]))
    mean = passage_bytes / size
    spread = np.sqrt(np.maximum(np.add.reduceat(lengths * lengths, starts) / size - mean * mean, 0))
    return np.column_stack([np.sqrt(shares), np.add.reduceat(again, starts, dtype=np.int64) / size,
                            np.add.reduceat(new, starts, dtype=np.int64) / size, mean / 10, spread / 10,
                            np.log1p(size) / 5]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated-attention pooling over encoded passages."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (rows - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["attend"]), _sigmoid(h @ w["gate"])
        e = (t * g) @ w["focus"]
        size = np.diff(np.append(starts, len(rows)))
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), size))
        a = e / np.repeat(np.add.reduceat(e, starts), size)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "size": size, "p": _sigmoid(z @ w["score"] + w["bias"])}

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag; ``starts`` are the bags' first rows."""
        return self._forward(rows, starts)["p"]

    def _gradient(self, rows: np.ndarray, starts: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(rows, starts)
        error = (f["p"] - label) * weight / len(label)
        back = np.repeat(error[:, None] * w["score"], f["size"], axis=0)
        pull = (back * f["h"]).sum(1)
        de = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, starts), f["size"]))
        dt = de[:, None] * w["focus"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * w["focus"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * back + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {"encode": f["x"].T @ dh, "encode_bias": dh.sum(0), "attend": f["h"].T @ dt, "gate": f["h"].T @ dg,
                "focus": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ error, "bias": error.sum(keepdims=True)}


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, width: int = 16, epochs: int = 30, batch: int = 256,
                  rate: float = 0.01, seed: int = 7) -> AttentionModel:
    """Fits the model by Adam steps over batches of bags, both labels weighing the same.

    Without bags of both labels the model gives every document their mean label,
    or 0.5 where there is none."""
    rng = np.random.default_rng(seed)
    rows = np.concatenate(bags) if bags else np.zeros((1, N_FEATURES), np.float32)
    first = {"encode": (N_FEATURES, width), "attend": (width, width), "gate": (width, width), "focus": (width,), "score": (width,)}
    weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in first.items()}
    model = AttentionModel(rows.mean(0), rows.std(0) + 1e-3, weights | {"encode_bias": np.zeros(width), "bias": np.zeros(1)})
    ones = labels.mean() if len(labels) else 0.5
    if not 0 < ones < 1 or not len(labels):
        weights["score"] *= 0
        model.weights |= {"score": weights["score"], "bias": np.array([30 * (2 * ones - 1.0)])}
        return model
    weight = np.where(labels == 1, 0.5 / ones, 0.5 / (1 - ones))
    mean, square, step = {}, {}, 0
    for _ in range(epochs):
        order = rng.permutation(len(bags))
        for at in range(0, len(order), batch):
            some = order[at:at + batch]
            starts = np.cumsum([0, *(len(bags[i]) for i in some[:-1])])
            step += 1
            for k, g in model._gradient(np.concatenate([bags[i] for i in some]), starts, labels[some], weight[some]).items():
                mean[k] = 0.9 * mean.get(k, 0) + 0.1 * g
                square[k] = 0.999 * square.get(k, 0) + 0.001 * g * g
                model.weights[k] = model.weights[k] - rate * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality",
                        limit: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Learns from about ``limit`` labelled documents for which ``allowed`` holds.
    Executors turn their texts into passage features; the driver fits those."""

    @F.pandas_udf("binary")
    def features(text: pd.Series) -> pd.Series:
        return text.map(lambda t: passages(t).tobytes(), na_action=None)

    chosen = training_documents(docs, labels, label, allowed, limit)
    found = chosen.select("doc_id", features("text").alias("bag"), "label").toPandas().sort_values("doc_id")
    bags = [np.frombuffer(b, np.float32).reshape(-1, N_FEATURES) for b in found["bag"]]
    return fit_attention(bags, found["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``predicted``, 1
    from 0.5 on. Null and empty texts are scored as a passage without words."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 256):
            bags = [passages(t) for t in texts[at:at + 256]]
            out.append(model.scores(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    return docs.withColumn("score", score(text)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by a model that never saw the labels of a third of them."""
    docs, held_out = documents(spark, folder, "doc_id", "text"), fold(F.col("doc_id"), 3) == 1
    model = train_quality_model(docs, read_table(spark, folder, "labels"), ~held_out)
    return (score_quality(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted"))
