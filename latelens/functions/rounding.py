"""The three rounding rules the reports use.

* ``round_scaled_half_even`` - scale by 10^p, round half to even, unscale:
  the array-library rule used by the master's freight ratio and the
  shipment scorecards.
* ``round_binary_half_even`` - half to even on the exact binary value of the
  double, the rule of Python's ``round``: 2.675 -> 2.67.
* ``ratio_round2`` - 2 places, half away from zero, on an exact rational
  n / d, the rule of SQL ``numeric`` rounding. Working on integers keeps the
  result independent of partitioning and free of double rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_scaled_half_even(c, places: int = 2) -> Column:
    scale = float(10 ** places)
    return F.rint(_col(c) * scale) / scale + F.lit(0.0)


def round_binary_half_even(c, places: int = 2) -> Column:
    text = F.format_number(_col(c), places)
    return F.regexp_replace(text, ",", "").cast("double") + F.lit(0.0)


def to_cents(c) -> Column:
    """Money with at most two decimals as an exact BIGINT number of cents."""
    return F.round(_col(c) * 100).cast("long")


def cents_to_money(c) -> Column:
    return _col(c).cast("double") / F.lit(100.0)


def ratio_hundredths(n, d) -> Column:
    """round(100 * n / d) half away from zero, as an exact BIGINT; null when d <= 0.

    ``n`` and ``d`` are integral columns; ``(200|n| + d) div 2d`` is the
    half-up rounding of 100|n|/d. The numerator is a wide decimal and the
    division an integer one, so sums of any BIGINT size stay exact.
    """
    n = _col(n).cast("long")
    d = _col(d).cast("long")
    wide = F.when(d > 0, d).cast("decimal(20,0)")
    q = F.call_function("div", F.abs(n.cast("decimal(20,0)")) * 200 + wide, wide * 2)
    return F.when(n < 0, -q).otherwise(q)


def ratio_round2(n, d) -> Column:
    """round(n / d, 2) half away from zero as a double; null when d is 0 or null."""
    return ratio_hundredths(n, d).cast("double") / F.lit(100.0) + F.lit(0.0)


def sql_ratio_hundredths(n: str, d: str) -> str:
    """``ratio_hundredths`` written for a DuckDB check query."""
    n, d = f"CAST(({n}) AS BIGINT)", f"CAST(({d}) AS BIGINT)"
    return (f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) AS BIGINT) * "
            f"((200 * abs({n}) + {d}) // (2 * {d})) END)")


def sql_ratio_round2(n: str, d: str) -> str:
    """``ratio_round2`` written for a DuckDB check query."""
    return f"({sql_ratio_hundredths(n, d)} / 100.0 + 0.0)"


def sql_cents(c: str) -> str:
    return f"CAST(round(({c}) * 100) AS BIGINT)"
