"""Toxicity scores from FTRL-proximal logistic regression.

A text's features are the hashes of its words, of pairs of neighbouring words and of
pairs with one word between. The model learns online with a rate of its own for each
feature, and L1 regularisation keeps the weight of almost all of them at zero. What
remains are a few thousand weights at most, small enough for every task.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.llm.common import read_source, saved

#: Labelled documents of each class that the model is fitted on at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 5_000, 8_000
#: One document in this many is never learnt from.
HELD_OUT = 5
#: Sampled documents that must hold a feature before it gets a weight.
MIN_DOCUMENTS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 1.5, 0.01
PASSES = 8
REMEMBERED_WORDS = 300_000

_WORD = re.compile(r"\w+")
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode())
        return value


def features(text: str, hashes: dict) -> np.ndarray:
    """Hashes of all words, neighbouring pairs and skipping pairs, with repeats."""
    words = _WORD.findall(text.lower())
    one = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = one[:-1] * _ODD[0] ^ one[1:] * _ODD[1]
    skips = one[:-2] * _ODD[1] ^ one[2:] * _ODD[2]
    return np.concatenate([one, pairs, skips])


def fit(samples: list[tuple[np.ndarray, int]]) -> tuple[float, np.ndarray, np.ndarray]:
    """Learn from ``(features, label)`` pairs: bias, sorted feature hashes and weights."""
    slots = np.zeros(1 << 24, np.uint8)  # counts by the hash's top bits, to drop rare features
    for found, _ in samples:
        at = np.unique(found >> np.uint64(40))
        slots[at] = np.minimum(slots[at], 254) + 1
    common = [np.unique(found[slots[found >> np.uint64(40)] >= MIN_DOCUMENTS]) for found, _ in samples]
    names, counts = np.unique(np.concatenate(common or [np.empty(0, np.uint64)]), return_counts=True)
    names = names[counts >= MIN_DOCUMENTS]
    rows = []
    for found in common:
        at = np.searchsorted(names, found)
        rows.append(at[names[np.minimum(at, len(names) - 1)] == found] if len(names) else at[:0])
    z, n = np.zeros(len(names) + 1), np.zeros(len(names) + 1)  # the last entry is the bias

    def weights(at):
        w = -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where((np.abs(z[at]) <= L1) & (at < len(names)), 0.0, w)

    for _ in range(PASSES):
        for at, (_, label) in zip(rows, samples):
            at = np.append(at, len(names))
            w = weights(at)
            slope = 1 / (1 + math.exp(-max(-30.0, min(30.0, w.sum())))) - label
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(np.arange(len(names) + 1))
    kept = np.flatnonzero(w[:-1])
    return float(w[-1]), names[kept], w[kept]


def _usable(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels that may be learnt from: those of ``docs`` that are not held out."""
    return labels.where(
        F.col("toxic").isin(0, 1) & (F.crc32(F.col("doc_id").cast("string")) % HELD_OUT != 0)
    ).select("doc_id", F.col("toxic").cast("int").alias("label")).join(
        docs.select("doc_id"), "doc_id", "left_semi")


def _sample(usable: DataFrame) -> DataFrame:
    """The rows to learn from: a bounded number of each class, by hash of the id."""
    order = F.xxhash64("doc_id")
    return (usable.where("label = 1").orderBy(order, "doc_id").limit(TOXIC_SAMPLE)
            .union(usable.where("label = 0").orderBy(order, "doc_id").limit(CLEAN_SAMPLE)))


def _sampling_bias(usable: DataFrame) -> float:
    """Log of the sample's odds of being toxic over the odds among all usable labels."""
    toxic, clean = usable.agg(
        F.count(F.when(F.col("label") == 1, 1)), F.count(F.when(F.col("label") == 0, 1))).first()
    return math.log(max(1, clean / CLEAN_SAMPLE)) - math.log(max(1, toxic / TOXIC_SAMPLE))


def train(docs: DataFrame, labels: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit the model on a bounded sample of labelled documents.

    The sample may hold the classes in other shares than the labels do; the bias is
    corrected for that, so that scores are probabilities at the labels' own shares.
    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and labels without a
    document are ignored. Without any usable label the model scores every text 0.5.
    """

    def hashed(batches):
        hashes = _WordHashes()
        for batch in batches:
            found = [np.unique(features(t.as_py() or "", hashes)).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                names=["doc_id", "label", "features"])

    def learn(batches):
        samples = [(np.frombuffer(found, np.uint64), label) for batch in batches
                   for label, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        bias, names, weights = fit(samples)
        yield pa.RecordBatch.from_arrays(
            [pa.array([bias]), pa.array([names.tobytes()]), pa.array([weights.tobytes()])],
            names=["bias", "names", "weights"])

    usable = saved(_usable(docs, labels), "toxicity-labels")
    sample = (
        docs.select("doc_id", "text").join(F.broadcast(_sample(usable)), "doc_id")  # bounded
        .select("doc_id", "label", "text")
        .mapInArrow(hashed, "doc_id long, label int, features binary")
    )
    model = (
        saved(sample, "toxicity-sample").repartition(1).sortWithinPartitions(F.xxhash64("doc_id", "features"))
        .mapInArrow(learn, "bias double, names binary, weights binary").collect()
    )
    if not model:
        return 0.0, np.empty(0, np.uint64), np.empty(0)
    return (model[0]["bias"] - _sampling_bias(usable), np.frombuffer(model[0]["names"], np.uint64),
            np.frombuffer(model[0]["weights"]))


def scorer(spark: SparkSession, model: tuple[float, np.ndarray, np.ndarray]):
    """A column function that gives a text's probability of being toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        bias, names, weights = shared.value
        hashes, maybe = _WordHashes(), np.zeros(1 << 20, bool)
        maybe[names >> np.uint64(44)] = True
        found = []
        for text in texts:
            each = features(text.as_py() or "", hashes)
            each = np.unique(each[maybe[each >> np.uint64(44)]])
            at = np.minimum(np.searchsorted(names, each), max(0, len(names) - 1))
            total = bias + (weights[at[names[at] == each]].sum() if len(each) else 0.0)
            found.append(1 / (1 + math.exp(-max(-30.0, min(30.0, total)))))
        return pa.array(found, pa.float64())

    return score


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of ``documents`` with a model learnt from ``labels``.

    Returns ``doc_id``, ``held_out`` (never learnt from), ``score`` and ``predicted``.
    Null and empty texts get the score of a text without any known feature.
    """
    docs = read_source(spark, folder, "documents")
    score = scorer(spark, train(docs, read_source(spark, folder, "labels")))
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    return docs.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
