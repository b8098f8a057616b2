"""Joins of tables that share column names."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_with_suffixes(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       how: str = "left", suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on differently named keys, keeping both, and suffix clashing names.

    A column present on both sides (other than a key shared by name) becomes
    ``<name>_x`` on the left and ``<name>_y`` on the right.
    """
    clash = (set(left.columns) & set(right.columns))
    lmap = {c: c + suffixes[0] for c in clash}
    rmap = {c: c + suffixes[1] for c in clash}
    lk, rk = lmap.get(left_on, left_on), rmap.get(right_on, right_on)
    l2, r2 = left.withColumnsRenamed(lmap), right.withColumnsRenamed(rmap)
    return l2.join(r2, l2[lk] == r2[rk], how)
