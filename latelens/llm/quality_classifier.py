"""A quality classifier over hashed word n-grams.

Features are the words and word pairs of a text and, since most words of a
large corpus are rare, also their shapes: ``Hello!!`` has the shape ``Aa!``. A
text's score is a logistic function of the mean weight of its features, so
scoring is one sparse dot product per text. Weights are learned with
follow-the-regularised-leader updates on several shards of a bounded sample at
once and then averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.words import Words, by_bytes, document_of, hash_slices, mix

BUCKETS = 1 << 18
#: Labelled texts that a fit uses at most, and the shards that learn from them side by side.
SAMPLE_ROWS = 20_000
SHARDS = 8
EPOCHS = 4

#: Learning rate, its offset, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 1e-4, 1e-3

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[48:58] = ord("9")
_SHAPE[65:91] = ord("A")
_SHAPE[97:123] = ord("a")
_SHAPE[128:] = ord("a")


def _shapes(words: Words) -> np.ndarray:
    """Hashes of the words' shapes: letters and digits by class, runs counted once."""
    shape = _SHAPE[words.data]
    keep = np.ones(len(shape), bool)
    keep[1:] = shape[1:] != shape[:-1]
    keep[words.starts] = True
    place = np.cumsum(keep) - 1
    return hash_slices(shape[keep], place[words.starts], place[words.ends - 1] + 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers, one row per word and one column per kind, and the texts' word ranges."""
    words = Words(texts)
    docs, shapes = document_of(words.first), _shapes(words)
    begins = np.ones(len(docs), bool)
    begins[1:] = docs[1:] != docs[:-1]

    def before(values: np.ndarray) -> np.ndarray:
        out = np.roll(values, 1)
        out[begins] = 0
        return out

    previous = before(words.hashes)
    again = (previous == words.hashes).astype(np.uint64)
    columns = [words.hashes, words.hashes + np.uint64(3) * previous, shapes + np.uint64(1),
               shapes + np.uint64(5) * before(shapes) + np.uint64(2) + again]
    return np.stack([mix(c) % np.uint64(BUCKETS) for c in columns], 1).astype(np.int32), words.first


def learn(examples: list[tuple[np.ndarray, np.ndarray, float]], epochs: int = EPOCHS) -> np.ndarray:
    """Weights, the last one a constant, from (features, values, label) examples."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at=slice(None)) -> np.ndarray:
        return np.where(np.abs(z[at]) > L1, (np.sign(z[at]) * L1 - z[at])
                        / ((BETA + np.sqrt(n[at])) / ALPHA + L2), 0.0)

    for _ in range(epochs):
        for at, values, label in examples:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
            step = error * values
            more = n[at] + step * step
            z[at] += step - (np.sqrt(more) - np.sqrt(n[at])) / ALPHA * w
            n[at] = more
    return weights()


def _examples(texts: pa.Array, labels: list[float]):
    numbers, first = features(texts)
    for i, label in enumerate(labels):
        own = numbers[first[i]:first[i + 1]]
        at, counts = np.unique(own, return_counts=True)
        yield (np.append(at, BUCKETS), np.append(counts / max(len(own), 1), 1.0), label)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn weights from texts whose ``label`` is 0 or 1.

    Of more than ``sample_rows`` labelled keys, those with the smallest hashes
    are used; this bound makes it safe to send them to every task that reads
    ``docs``. Null keys and labels are left out and a key with several labels
    has their mean. Without any example all weights are 0.
    """
    chosen = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
              .groupBy(F.col(key).alias("of")).agg(F.avg(label).alias("label"))
              .orderBy(F.xxhash64("of"), "of").limit(sample_rows))
    sample = (docs.select(docs[key].alias("key"), docs[text].alias("text"))
              .join(F.broadcast(chosen), F.col("key") == F.col("of"))
              .select(F.xxhash64("key", "text").alias("place"), "text",
                      F.col("label").cast("double").alias("label")))

    def train(batches):
        examples = []
        for batch in batches:
            known, at = batch.column(2).to_pylist(), 0
            for part in by_bytes(batch.column(1)):
                examples += _examples(part, known[at:at + len(part)])
                at += len(part)
        if examples:
            yield pa.RecordBatch.from_pydict(
                {"n": pa.array([len(examples)], pa.int64()),
                 "weights": pa.array([learn(examples).astype("<f4").tobytes()], pa.binary())})

    shards = (sample.repartition(SHARDS, "place").sortWithinPartitions("place")
              .mapInArrow(train, "n bigint, weights binary").collect())
    total = np.zeros(BUCKETS + 1)
    for row in sorted(shards, key=lambda r: bytes(r["weights"])):
        total += row["n"] * np.frombuffer(row["weights"], "<f4").astype(float)
    return (total / max(1, sum(row["n"] for row in shards))).astype(np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The probability of label 1; null and empty texts get that of the constant alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for part in by_bytes(texts):
            numbers, first = features(part)
            sums = np.concatenate([[0.0], np.cumsum(weights[numbers].sum(1, dtype=float))])
            mean = np.diff(sums[first]) / np.maximum(np.diff(first), 1)
            found.append(1 / (1 + np.exp(-np.clip(mean + float(weights[BUCKETS]), -30, 30))))
        return pa.array(np.concatenate(found) if found else np.zeros(0), pa.float64())

    return score(text)
