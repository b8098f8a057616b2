"""Courier, region and state scorecards over the flat shipment extract.

Input is ``shipments`` enriched by ``enrich_shipments``. Cancelled and
repeated rows are kept and counted, rows whose group key is null are dropped,
means are computed in double and rounded half to even after scaling
(``round_scaled_half_even``). Money sums are exact: cents are summed as
integers, so an all-null group sums to 0 and no result depends on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.functions.labels import (
    breach_severity, cost_category, cost_per_kilogram, delivery_status, sales_region,
    shipment_freight_ratio, value_with_tax)
from latelens.functions.rounding import round_scaled_half_even, to_cents

# Region groups reported together.
MIDWEST_SOUTH = ("Midwest", "South")
NORTHEAST_WEST = ("Northeast", "West")


def enrich_shipments(shipments: DataFrame) -> DataFrame:
    """Every shipment row plus status, severity, freight ratio, cost category,
    region, taxed value and cost per kilogram."""
    return shipments.withColumns({
        "delivery_status": delivery_status("days_late"),
        "breach_severity": breach_severity("days_late"),
        "freight_ratio": shipment_freight_ratio("freight", "order_value"),
        "cost_category": cost_category("delivery_cost"),
        "region": sales_region("state"),
        "order_value_with_tax": value_with_tax("order_value"),
        "delivery_cost_per_kilogram": cost_per_kilogram("delivery_cost", "weight_kg"),
    })


def mean_of(c: str) -> Column:
    """Mean in double of a column, nulls skipped (null for no values)."""
    return F.avg(F.col(c).cast("double"))


def money_mean(c: str) -> Column:
    """Mean of a two-decimal money column from its exact cent sum."""
    return F.try_divide(F.sum(to_cents(c)).cast("double"), (F.count(c) * 100).cast("double"))


def money_sum(c: str) -> Column:
    """Exact sum of a two-decimal money column; 0 for an all-null group."""
    return F.coalesce(F.sum(to_cents(c)), F.lit(0)).cast("double") / F.lit(100.0)


def _card(late_name: str) -> list[Column]:
    return [F.count("order_id").alias("total_orders"),
            round_scaled_half_even(mean_of("days_late"), 2).alias("avg_days_late"),
            F.count_if(F.col("days_late") > 0).alias(late_name)]


def city_mean_cost(enriched: DataFrame) -> DataFrame:
    """Mean delivery cost per city, most expensive first."""
    return (enriched.filter(F.col("city").isNotNull()).groupBy("city")
            .agg(round_scaled_half_even(money_mean("delivery_cost"), 2).alias("delivery_cost"))
            .orderBy(F.desc("delivery_cost"), "city"))


def courier_mean_delay(enriched: DataFrame) -> DataFrame:
    """Mean days late per courier in whole days (half to even), worst first."""
    return (enriched.filter(F.col("courier").isNotNull()).groupBy("courier")
            .agg(round_scaled_half_even(mean_of("days_late"), 0).alias("days_late"))
            .orderBy(F.desc_nulls_last("days_late"), "courier"))


def state_order_value(enriched: DataFrame) -> DataFrame:
    """Total order value per state, unrounded, largest first."""
    return (enriched.filter(F.col("state").isNotNull()).groupBy("state")
            .agg(money_sum("order_value").alias("order_value"))
            .orderBy(F.desc("order_value"), "state"))


def status_order_count(enriched: DataFrame) -> DataFrame:
    """Rows with an order id per derived delivery status (column named order_id)."""
    return (enriched.groupBy("delivery_status")
            .agg(F.count("order_id").alias("order_id"))
            .orderBy("delivery_status"))


def state_courier_delay(enriched: DataFrame) -> DataFrame:
    """Mean days late per (state, courier), worst first."""
    return (enriched.filter(F.col("state").isNotNull() & F.col("courier").isNotNull())
            .groupBy("state", "courier")
            .agg(round_scaled_half_even(mean_of("days_late"), 2).alias("days_late"))
            .orderBy(F.desc_nulls_last("days_late"), "state", "courier"))


def courier_scorecard(enriched: DataFrame) -> DataFrame:
    """Volume, mean delay and late count per courier."""
    return (enriched.filter(F.col("courier").isNotNull()).groupBy("courier")
            .agg(*_card("late_count")).orderBy("courier"))


def region_scorecard(enriched: DataFrame) -> DataFrame:
    """Six delivery metrics per sales region, by mean delay descending.

    ``courier`` is the alphabetically greatest courier name, not the most used.
    """
    return (enriched.filter(F.col("region").isNotNull()).groupBy("region")
            .agg(F.count("order_id").alias("total_orders"),
                 round_scaled_half_even(money_mean("delivery_cost"), 2).alias("avg_delivery_cost"),
                 round_scaled_half_even(mean_of("days_late"), 2).alias("avg_days_late"),
                 F.count_if(F.col("days_late") > 0).alias("late_orders"),
                 round_scaled_half_even(money_sum("order_value"), 2).alias("total_revenue"),
                 F.max("courier").alias("courier"))
            .orderBy(F.desc_nulls_last("avg_days_late"), "region"))


def courier_scorecard_for_regions(enriched: DataFrame, regions) -> DataFrame:
    """Courier scorecard restricted to the given regions, by mean delay descending."""
    return (enriched.filter(F.col("region").isin(*regions) & F.col("courier").isNotNull())
            .groupBy("courier").agg(*_card("late_orders"))
            .orderBy(F.desc_nulls_last("avg_days_late"), "courier"))


def region_courier_report(enriched: DataFrame) -> DataFrame:
    """The published courier performance report: scorecard and revenue per
    (region, courier)."""
    return (enriched.filter(F.col("region").isNotNull() & F.col("courier").isNotNull())
            .groupBy("region", "courier")
            .agg(*_card("late_orders"),
                 round_scaled_half_even(money_sum("order_value"), 2).alias("total_revenue"))
            .orderBy("region", "courier"))


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw ``shipments`` table.

SHIPMENTS_ENRICH_SQL = """
WITH e AS (
  SELECT *,
    CASE WHEN days_late > 0 THEN 'Late' WHEN days_late = 0 THEN 'On Time' ELSE 'Early' END
      AS delivery_status,
    CASE WHEN days_late > 7 THEN 'Critical' WHEN days_late > 3 THEN 'Moderate'
         WHEN days_late > 0 THEN 'Minor' ELSE 'None' END AS breach_severity,
    coalesce(round_even(freight / nullif(order_value, 0) * 100 * 100, 0) / 100, 0.0) + 0.0
      AS freight_ratio,
    CASE WHEN delivery_cost > 20 THEN 'High' WHEN delivery_cost > 10 THEN 'Medium' ELSE 'Low' END
      AS cost_category,
    CASE WHEN state IN ('CA', 'OR', 'WA') THEN 'West'
         WHEN state IN ('NY', 'MA', 'PA', 'MD') THEN 'Northeast'
         WHEN state IN ('TX', 'FL', 'GA', 'NC', 'TN', 'LA') THEN 'South'
         ELSE 'Midwest' END AS region,
    CAST(printf('%.2f', order_value + order_value * 0.085) AS DOUBLE) + 0.0 AS order_value_with_tax,
    CAST(printf('%.2f', delivery_cost / nullif(weight_kg, 0)) AS DOUBLE) + 0.0
      AS delivery_cost_per_kilogram
  FROM shipments
)
"""

_MEAN_COST = "CAST(sum(CAST(round(delivery_cost * 100) AS BIGINT)) AS DOUBLE) / CAST(count(delivery_cost) * 100 AS DOUBLE)"
_SUM_VALUE = "CAST(coalesce(sum(CAST(round(order_value * 100) AS BIGINT)), 0) AS DOUBLE) / 100.0"


def _sql_round(x: str, places: int = 2) -> str:
    scale = 10 ** places
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


_CARD_SQL = (f"CAST(count(order_id) AS BIGINT) AS total_orders, "
             f"{_sql_round('avg(CAST(days_late AS DOUBLE))')} AS avg_days_late, "
             f"CAST(count_if(days_late > 0) AS BIGINT)")

SHIPMENTS_ENRICH_CHECK_SQL = SHIPMENTS_ENRICH_SQL + "SELECT * FROM e"

CITY_MEAN_COST_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT city, {_sql_round(_MEAN_COST)} AS delivery_cost FROM e WHERE city IS NOT NULL GROUP BY city"""

COURIER_MEAN_DELAY_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT courier, {_sql_round('avg(CAST(days_late AS DOUBLE))', 0)} AS days_late
FROM e WHERE courier IS NOT NULL GROUP BY courier"""

STATE_ORDER_VALUE_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT state, {_SUM_VALUE} AS order_value FROM e WHERE state IS NOT NULL GROUP BY state"""

STATUS_ORDER_COUNT_SQL = SHIPMENTS_ENRICH_SQL + """
SELECT delivery_status, CAST(count(order_id) AS BIGINT) AS order_id FROM e GROUP BY delivery_status"""

STATE_COURIER_DELAY_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT state, courier, {_sql_round('avg(CAST(days_late AS DOUBLE))')} AS days_late
FROM e WHERE state IS NOT NULL AND courier IS NOT NULL GROUP BY state, courier"""

COURIER_SCORECARD_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT courier, {_CARD_SQL} AS late_count FROM e WHERE courier IS NOT NULL GROUP BY courier"""

REGION_SCORECARD_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT region, CAST(count(order_id) AS BIGINT) AS total_orders,
       {_sql_round(_MEAN_COST)} AS avg_delivery_cost,
       {_sql_round('avg(CAST(days_late AS DOUBLE))')} AS avg_days_late,
       CAST(count_if(days_late > 0) AS BIGINT) AS late_orders,
       {_sql_round(_SUM_VALUE)} AS total_revenue, max(courier) AS courier
FROM e WHERE region IS NOT NULL GROUP BY region"""

COURIER_SCORECARD_MIDWEST_SOUTH_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT courier, {_CARD_SQL} AS late_orders FROM e
WHERE region IN ('Midwest', 'South') AND courier IS NOT NULL GROUP BY courier"""

COURIER_SCORECARD_NORTHEAST_WEST_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT courier, {_CARD_SQL} AS late_orders FROM e
WHERE region IN ('Northeast', 'West') AND courier IS NOT NULL GROUP BY courier"""

REGION_COURIER_REPORT_SQL = SHIPMENTS_ENRICH_SQL + f"""
SELECT region, courier, {_CARD_SQL} AS late_orders, {_sql_round(_SUM_VALUE)} AS total_revenue
FROM e WHERE region IS NOT NULL AND courier IS NOT NULL GROUP BY region, courier"""
