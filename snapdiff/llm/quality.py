"""Score document quality with attention-based multiple-instance learning.

A document is a bag of passages.  Every passage is described by a few counts and encoded by a
small network; a gated attention network, learned from document labels only, says how much each
passage matters, and the weighted mean of the encodings gives the score.  One bad passage can so
decide over a long document, wherever it stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, per_text
from snapdiff.llm.text import mix, words

PASSAGE_WORDS = 64
#: The model is fitted on so many labelled documents at most, chosen by a hash of their id.
TRAINING_DOCUMENTS = 8_000
HIDDEN, STEPS, BATCH, RATE = 24, 1500, 256, 0.01
ACCEPTED_FROM = 0.3

_KINDS = {
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:!?",
    "quote": b"'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "foreign": bytes(range(128, 256)),
}
_MARKS = np.stack([np.isin(np.arange(256), list(k)) for k in _KINDS.values()])


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage, and the first passage of each text; an empty text has one of zeros."""
    w = words(texts, lower=False)
    counts = np.diff(w.first)
    parts = np.maximum(1, -(-counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(parts)])
    n = int(first[-1])
    start = np.repeat(w.first[:-1], parts) + PASSAGE_WORDS * (np.arange(n) - np.repeat(first[:-1], parts))
    end = np.minimum(start + PASSAGE_WORDS, np.repeat(w.first[1:], parts))
    size = end - start
    out = np.zeros((n, len(_KINDS) + 8), np.float32)
    if not len(w.begin):
        return out, first

    def total(of_words: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(of_words, dtype=np.float64)])
        return sums[end] - sums[start]

    letters = np.maximum(1, total(w.end - w.begin))
    some = np.maximum(1, size)
    for k, marks in enumerate(_MARKS):
        upto = np.concatenate([[0], np.cumsum(marks[w.data], dtype=np.int64)])
        out[:, k] = total(upto[w.end] - upto[w.begin]) / letters
    k = len(_KINDS)
    hashes = w.hashes()
    of_passage = np.repeat(np.arange(n, dtype=np.uint64), size)
    of_text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)

    def repeated(key: np.ndarray) -> np.ndarray:
        order = np.argsort(key, kind="stable")
        again = np.zeros(len(key), bool)
        again[order[1:]] = key[order[1:]] == key[order[:-1]]
        return again

    pairs = np.concatenate([hashes[1:] * np.uint64(3) + hashes[:-1], [np.uint64(0)]])
    runs = np.concatenate([pairs[2:] * np.uint64(5) + pairs[:-2], pairs[-2:]]) if len(pairs) > 2 else pairs
    last = w.data[w.end - 1]
    out[:, k] = size / PASSAGE_WORDS
    out[:, k + 1] = letters / some / 10
    out[:, k + 2] = total(repeated(mix(hashes + of_passage))) / some
    out[:, k + 3] = total(repeated(mix(runs + of_text))) / some
    out[:, k + 4] = total(_MARKS[4][last]) / some
    out[:, k + 5] = total(w.end - w.begin == 1) / some
    out[:, k + 6] = total(_MARKS[2][last]) / some
    out[:, k + 7] = total(_MARKS[0][w.data[w.begin]]) / some
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """The fitted network: encoder, gated attention and score."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        p, at = self.weights, first[:-1]
        bag = np.repeat(np.arange(len(at)), np.diff(first))
        x = np.clip((x - self.centre) / self.spread, -8, 8)
        h = np.tanh(x @ p["encode"] + p["encode0"])
        t, g = np.tanh(h @ p["tanh"]), _sigmoid(h @ p["gate"])
        e = (t * g) @ p["attend"]
        e = np.exp(e - np.maximum.reduceat(e, at)[bag])
        a = e / np.add.reduceat(e, at)[bag]
        z = np.add.reduceat(a[:, None] * h, at)
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "y": _sigmoid(z @ p["score"] + p["score0"])}

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self.forward(x, first)
        dy = (f["y"] - label) * weight / len(label)
        dz = dy[:, None] * p["score"]
        dh = f["a"][:, None] * dz[f["bag"]]
        da = (f["h"] * dz[f["bag"]]).sum(1)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, first[:-1])[f["bag"]])
        dt = de[:, None] * p["attend"] * f["g"] * (1 - f["t"] ** 2)
        dg = de[:, None] * p["attend"] * f["t"] * f["g"] * (1 - f["g"])
        dh = (dh + dt @ p["tanh"].T + dg @ p["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ dh, "encode0": dh.sum(0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "attend": (f["t"] * f["g"]).T @ de, "score": f["z"].T @ dy, "score0": dy.sum(keepdims=True),
        }


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> Model:
    """Fit the network to bags of passage features by Adam; without bags every score is 0.5."""
    rng = np.random.default_rng(seed)
    width = len(_KINDS) + 8
    shapes = {
        "encode": (width, HIDDEN), "encode0": (HIDDEN,), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
        "attend": (HIDDEN,), "score": (HIDDEN,), "score0": (1,),
    }
    scale = 0.3 if len(bags) else 0
    weights = {k: rng.normal(0, scale, s) * (k[-1] != "0") for k, s in shapes.items()}
    if not len(bags):
        return Model(np.zeros(width), np.ones(width), weights)
    every = np.concatenate(bags)
    model = Model(every.mean(0), every.std(0) + 1e-3, weights)
    moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    weight = np.ones(len(labels))
    for step in range(1, STEPS + 1):
        pick = rng.integers(0, len(bags), BATCH)
        first = np.concatenate([[0], np.cumsum([len(bags[i]) for i in pick])])
        grads = model.gradients(np.concatenate([bags[i] for i in pick]), first, labels[pick], weight[pick])
        rate = RATE * (1 - step / (STEPS + 1))
        for k, g in grads.items():
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(
    df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = TRAINING_DOCUMENTS
) -> Model:
    """Fit the model on `most` labelled documents at most.

    `labels` has the key and a label of 0 or 1; rows with a null in either don't count, and of
    several labels for one key the highest does.  The sample's passages, a few numbers each, are
    all that reaches Spark's driver.
    """
    labels = labels.dropna(subset=[key, label]).groupBy(key).agg(F.max(label).cast("double").alias("_label"))
    chosen = labels.orderBy(F.xxhash64(key), key).limit(most)
    sample = df.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)  # `most` rows

    def describe(texts: pa.Array) -> dict:
        x, first = passages(texts)
        return {"bag": [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]}

    rows = per_text(sample, describe, "bag binary", keep=[key, "_label"]).toPandas().sort_values(key)
    bags = [np.frombuffer(b, np.float32).reshape(-1, len(_KINDS) + 8) for b in rows["bag"]]
    return fit(bags, rows["_label"].to_numpy(float))


def score_quality(df: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with `score`: how likely the model takes each whole text to be good, from 0 to 1."""

    def score(texts: pa.Array) -> dict:
        return {"score": model.forward(*passages(texts))["y"]}

    return per_text(df, score, "score double", text, keep)


def held_out(key: str | Column = "doc_id") -> Column:
    """True for a fifth of the documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; models never see the labels of the held-out fifth."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    scored = score_quality(docs, fit_quality(docs, labels), keep=["doc_id"])
    predicted = F.when(F.col("score") >= ACCEPTED_FROM, 1).otherwise(0)
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))
