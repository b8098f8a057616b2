"""Weighted Lloyd's k-means on DataFrames.

The points stay distributed. Each round ships the ``k`` current centers to
the tasks inside the function closure (``k`` pairs of floats), and every task
assigns its points with one vectorised NumPy pass over Arrow batches and
emits only its partial sums per center (``k`` rows at most). Those partial
sums - at most ``k`` per partition - are the only thing that returns to the
driver between rounds, where they are added up into the new centers. No
pair table of points and centers is built.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _nearest_fn():
    """Nearest-center search, built as a closure so that the task code ships by
    value and executors need nothing but NumPy."""
    def nearest(xs, ys, centers):
        d = ((xs[:, None] - centers[None, :, 0]) ** 2
             + (ys[:, None] - centers[None, :, 1]) ** 2)
        return d.argmin(axis=1)  # first minimum: ties go to the lower index

    return nearest


def assign_zones(points: DataFrame, x: str, y: str, centers: Sequence[tuple[float, float]],
                 out: str = "zone") -> DataFrame:
    """``points`` plus the index of each point's nearest center."""
    c = np.asarray(centers, dtype="float64")
    schema = T.StructType(points.schema.fields + [T.StructField(out, T.LongType())])
    nearest = _nearest_fn()

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            zone = nearest(pdf[x].to_numpy("float64"), pdf[y].to_numpy("float64"), c)
            yield pdf.assign(**{out: zone.astype("int64")})

    return points.mapInPandas(assign, schema)


def _partial_sums(points: DataFrame, x: str, y: str, weight: str,
                  centers: np.ndarray) -> DataFrame:
    nearest = _nearest_fn()

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(centers)
        sw, swx, swy = np.zeros(k), np.zeros(k), np.zeros(k)
        for pdf in batches:
            xs, ys = pdf[x].to_numpy("float64"), pdf[y].to_numpy("float64")
            w = pdf[weight].to_numpy("float64")
            zone = nearest(xs, ys, centers)
            sw += np.bincount(zone, weights=w, minlength=k)
            swx += np.bincount(zone, weights=w * xs, minlength=k)
            swy += np.bincount(zone, weights=w * ys, minlength=k)
        used = sw > 0
        yield pd.DataFrame({"zone": np.arange(k)[used], "sw": sw[used], "swx": swx[used],
                            "swy": swy[used]})

    return points.select(x, y, weight).mapInPandas(
        sums, "zone long, sw double, swx double, swy double")


def weighted_kmeans(points: DataFrame, x: str, y: str, weight: str,
                    initial: Sequence[tuple[float, float]], rounds: int) -> tuple[DataFrame, list]:
    """Run ``rounds`` Lloyd rounds from ``initial`` centers.

    Returns the points with ``zone`` (their assignment in the last round,
    i.e. to the centers before its update) and the final centers. A center
    that loses all its points keeps its place. Persist ``points`` first:
    every round reads them.
    """
    centers = [tuple(map(float, c)) for c in initial]
    before_last = list(centers)
    for _ in range(rounds):
        before_last = list(centers)
        c = np.asarray(centers, dtype="float64")
        # At most k rows per partition come back; they are summed here.
        parts = _partial_sums(points, x, y, weight, c).collect()
        k = len(centers)
        sw, swx, swy = np.zeros(k), np.zeros(k), np.zeros(k)
        for row in parts:
            z = int(row["zone"])
            sw[z] += row["sw"]
            swx[z] += row["swx"]
            swy[z] += row["swy"]
        for z in np.flatnonzero(sw > 0):
            centers[z] = (float(swx[z] / sw[z]), float(swy[z] / sw[z]))
        if centers == before_last:
            break  # converged: every further round reproduces this one
    return assign_zones(points, x, y, before_last), centers
