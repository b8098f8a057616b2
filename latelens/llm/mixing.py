"""Mixing of sources to target weights by Poisson replication.

A source's repetition rate is its target share of the output over its share of
the input. Each document occurs as often as a Poisson distribution with that
mean says, inverted at a number hashed from the seed and the document, so a
rerun gives the same mixture and no count has to be coordinated between tasks.
All copies are then shuffled globally.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.session import materialize


def poisson_steps(rate: float) -> np.ndarray:
    """Cumulative probabilities of 0, 1, 2, ... up to the last that a double tells from 1."""
    if rate <= 0:
        return np.ones(1)
    counts = np.arange(int(rate + 12 * np.sqrt(rate) + 30), dtype=float)
    logs = counts * np.log(rate) - rate - np.cumsum(np.log(np.maximum(counts, 1)))
    return np.minimum(np.cumsum(np.exp(logs)), 1.0)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     source: str = "source", text: str = "text", total: float = 1.0,
                     exponent: float = 0.7) -> DataFrame:
    """Each source's bytes, target share, repetition rate and Poisson steps.

    ``weights`` are the target shares in any unit; sources that they leave out
    don't occur in the output. Without weights, a source's share follows its
    bytes to the power ``exponent``, which raises small sources. ``total`` is
    the output's size as a multiple of the input's. A null source is a source
    of its own; its weight has the key None.
    """
    sizes = docs.groupBy(F.col(source).cast("string").alias("source")).agg(
        (F.sum(F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("double"))
         + F.count(F.lit(1))).alias("bytes"))
    if weights is None:
        weight: Column = F.pow("bytes", F.lit(exponent))
    else:
        pairs = [x for k, v in weights.items() if k is not None for x in (F.lit(k), F.lit(float(v)))]
        known = F.create_map(*pairs)[F.col("source")] if pairs else F.lit(None).cast("double")
        weight = F.when(F.col("source").isNull(), F.lit(float(weights.get(None, 0.0)))).otherwise(
            F.coalesce(known, F.lit(0.0)))
    weighed = materialize(sizes.withColumn("weight", weight), "source-sizes")
    sums = weighed.agg(F.sum("weight").alias("weight"), F.sum("bytes").alias("bytes")).first()
    per_weight = total * (sums["bytes"] or 0.0) / (sums["weight"] or 1.0)
    rates = weighed.select("source", "bytes", (F.col("weight") / (sums["weight"] or 1.0)).alias("share"),
                           (F.col("weight") * per_weight / F.col("bytes")).alias("rate"))

    @F.arrow_udf("array<double>")
    def steps(rate: pa.Array) -> pa.Array:
        return pa.array([poisson_steps(r) for r in rate.to_pylist()], pa.list_(pa.float64()))

    return rates.withColumn("steps", steps("rate"))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 17,
                key: str = "doc_id", source: str = "source", text: str = "text",
                total: float = 1.0, exponent: float = 0.7) -> DataFrame:
    """Rows of ``docs``, each as often as its source's rate says, in random order.

    A document's count depends on the seed, its key and its text alone; equal
    rows therefore occur equally often. Null keys and texts are values like
    others. All columns are kept, whatever their names. Partitions and the
    order within them are random, so reading them one after another gives a
    global shuffle.
    """
    names = docs.columns
    # One row per source, read from a stored table so that Spark knows its size before the join.
    rates = repetition_rates(docs, weights, source, text, total, exponent).select("source", "steps")
    inner = docs.select(F.struct(*(docs[c] for c in names)).alias("row"),
                        docs[source].cast("string").alias("source"),
                        F.xxhash64(F.lit(seed), docs[key], docs[text]).alias("draw"))
    uniform = F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53))
    joined = inner.join(rates.withColumnRenamed("source", "of"),
                        F.col("source").eqNullSafe(F.col("of")))
    counted = joined.select("row", "draw", F.size(
        F.filter("steps", lambda p: p <= uniform)).alias("copies"))
    copies = counted.where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"), "draw")
    place = F.xxhash64(F.lit(seed + 1), "draw", "copy").alias("place")
    return (copies.select("row", place).repartition("place").sortWithinPartitions("place")
            .select("row.*"))
