"""City ("zone") delivery KPIs over the flat ``zone_orders`` extract.

Every row counts, repeats included; ``delivered`` means the status is
exactly 'delivered' and a null city is a zone of its own. The per-zone
report computes all three KPIs for every city in one ``groupBy`` pass instead
of rescanning the rows once per city.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.functions.labels import cost_band
from latelens.functions.rounding import round_binary_half_even, to_cents

DELIVERED = "delivered"
# Cost above which an order is reported as costly.
COSTLY_ABOVE = 500


def _delivered() -> Column:
    return F.col("status") == DELIVERED


def _mean_cost_delivered() -> Column:
    cents = F.sum(F.when(_delivered(), to_cents("delivery_cost")))
    n = F.count_if(_delivered() & F.col("delivery_cost").isNotNull())
    return F.coalesce(F.try_divide(cents.cast("double"), (n * 100).cast("double")), F.lit(0.0))


def _late_rate() -> Column:
    late = F.count_if(_delivered() & (F.col("days_late") > 0))
    n = F.count_if(_delivered())
    return F.coalesce(F.try_divide(late.cast("double"), n.cast("double")) * 100, F.lit(0.0))


def _freight_ratio() -> Column:
    freight = F.coalesce(F.sum(F.when(_delivered(), to_cents("freight"))), F.lit(0))
    value = F.sum(F.when(_delivered(), to_cents("order_value")))
    ratio = F.try_divide(freight.cast("double"), value.cast("double")) * 100
    return F.coalesce(ratio, F.lit(0.0))


def mean_cost_all_orders(zones: DataFrame) -> DataFrame:
    """Mean delivery cost over every row, cancelled ones included."""
    return zones.agg(F.try_divide(F.sum(to_cents("delivery_cost")).cast("double"),
                                  (F.count(F.lit(1)) * 100).cast("double")).alias("mean_cost"))


def mean_cost_delivered(zones: DataFrame) -> DataFrame:
    """Mean delivery cost of delivered rows; 0 when none is delivered."""
    return zones.agg(_mean_cost_delivered().alias("mean_cost"))


def delivered_late_rate(zones: DataFrame) -> DataFrame:
    """Percentage of delivered rows with days_late > 0; 0 when none is delivered."""
    return zones.agg(_late_rate().alias("late_rate"))


def delivered_freight_ratio(zones: DataFrame) -> DataFrame:
    """Total freight as a percentage of total order value over delivered rows."""
    return zones.agg(_freight_ratio().alias("freight_ratio"))


def zone_summary(zones: DataFrame, city: str | None = None) -> DataFrame:
    """Per city: mean delivered cost, late rate and freight ratio at 2 places.

    With ``city`` given, only that city's row. An all-cancelled city shows zeros.
    """
    if city is not None:
        zones = zones.filter(F.col("city") == city)
    return (zones.groupBy("city")
            .agg(round_binary_half_even(_mean_cost_delivered(), 2).alias("avg_cost"),
                 round_binary_half_even(_late_rate(), 2).alias("late_rate"),
                 round_binary_half_even(_freight_ratio(), 2).alias("freight_ratio"))
            .orderBy(F.asc_nulls_last("city")))


def costly_orders(zones: DataFrame, above: float = COSTLY_ABOVE) -> DataFrame:
    """Rows whose delivery cost exceeds ``above``, whatever their status."""
    return zones.filter(F.col("delivery_cost") > above).select("order_id", "delivery_cost")


def costly_delivered_orders(zones: DataFrame, above: float = COSTLY_ABOVE) -> DataFrame:
    """Delivered rows whose delivery cost exceeds ``above``."""
    return (zones.filter((F.col("delivery_cost") > above) & _delivered())
            .select("city", "order_id"))


def zone_cost_bands(zones: DataFrame) -> DataFrame:
    """Every row labelled with its delivery cost band."""
    return zones.select("order_id", cost_band("delivery_cost").alias("cost_band"), "city")


def distinct_zones(zones: DataFrame) -> DataFrame:
    """Distinct city values, exact text, null included once."""
    return zones.select("city").distinct()


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw ``zone_orders`` table.

_D = "status = 'delivered'"
_CENTS = "CAST(round({c} * 100) AS BIGINT)"
_SQL_MEAN_DELIVERED = (
    f"coalesce(CAST(sum(CASE WHEN {_D} THEN {_CENTS.format(c='delivery_cost')} END) AS DOUBLE)"
    f" / CAST(count_if({_D} AND delivery_cost IS NOT NULL) * 100 AS DOUBLE), 0.0)")
_SQL_LATE_RATE = (f"coalesce(CAST(count_if({_D} AND days_late > 0) AS DOUBLE)"
                  f" / CAST(nullif(count_if({_D}), 0) AS DOUBLE) * 100, 0.0)")
_SQL_FREIGHT_RATIO = (
    f"coalesce(CAST(coalesce(sum(CASE WHEN {_D} THEN {_CENTS.format(c='freight')} END), 0) AS DOUBLE)"
    f" / CAST(nullif(sum(CASE WHEN {_D} THEN {_CENTS.format(c='order_value')} END), 0) AS DOUBLE)"
    f" * 100, 0.0)")


def _py_round(x: str) -> str:
    return f"(CAST(printf('%.2f', {x}) AS DOUBLE) + 0.0)"


MEAN_COST_ALL_ORDERS_SQL = f"""
SELECT CAST(sum({_CENTS.format(c='delivery_cost')}) AS DOUBLE) / CAST(count(*) * 100 AS DOUBLE)
       AS mean_cost FROM zone_orders"""
MEAN_COST_DELIVERED_SQL = f"SELECT {_SQL_MEAN_DELIVERED} AS mean_cost FROM zone_orders"
DELIVERED_LATE_RATE_SQL = f"SELECT {_SQL_LATE_RATE} AS late_rate FROM zone_orders"
DELIVERED_FREIGHT_RATIO_SQL = f"SELECT {_SQL_FREIGHT_RATIO} AS freight_ratio FROM zone_orders"
ZONE_SUMMARY_SQL = f"""
SELECT city, {_py_round(_SQL_MEAN_DELIVERED)} AS avg_cost, {_py_round(_SQL_LATE_RATE)} AS late_rate,
       {_py_round(_SQL_FREIGHT_RATIO)} AS freight_ratio
FROM zone_orders GROUP BY city"""
COSTLY_ORDERS_SQL = "SELECT order_id, delivery_cost FROM zone_orders WHERE delivery_cost > 500"
COSTLY_DELIVERED_ORDERS_SQL = f"SELECT city, order_id FROM zone_orders WHERE delivery_cost > 500 AND {_D}"
ZONE_COST_BANDS_SQL = """
SELECT order_id, CASE WHEN delivery_cost > 800 THEN 'High Cost'
                      WHEN delivery_cost > 400 AND delivery_cost < 800 THEN 'Medium Cost'
                      ELSE 'Low Cost' END AS cost_band, city
FROM zone_orders"""
DISTINCT_ZONES_SQL = "SELECT DISTINCT city FROM zone_orders"
