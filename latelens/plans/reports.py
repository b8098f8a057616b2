"""The twenty delivery reports over the reporting relation (``orders_summary``).

Conventions shared by all reports:

* ``orders`` counts distinct ``order_id``; ``late`` counts distinct orders
  whose ``delivery_status`` is 'Late'. A null state is a group of its own.
* Sums and means run over summary rows, so the master's line-by-payment
  fan-out weights them: a payment counts once per line of its order.
* Non-integral outputs are rounded to 2 places half away from zero on the
  exact value. Money is summed as integral cents and means are formed as
  exact integer ratios (``functions.rounding``), so results do not depend on
  partitioning or summation order.
* Distinct counts are computed in two levels - first one row per
  (group, order), then counts per group - which avoids the row-multiplying
  ``Expand`` that several distinct aggregates in one ``agg`` would create.
* Windows and "national" means run over the per-group aggregates (a few rows
  per state, category or month), never over fact rows.
* Sorted outputs put nulls first when descending and last when ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.rounding import (
    cents_to_money, ratio_hundredths, ratio_round2, sql_cents, sql_ratio_hundredths,
    sql_ratio_round2, to_cents)
from latelens.functions.timeparse import order_month
from latelens.operators.running import running_sum_by_time
from latelens.plans.master import ORDERS_MASTER_SQL, UNKNOWN_CATEGORY

STATE = "customer_state"
CATEGORY = "product_category_name_english"
LATE = "Late"


def _is_late() -> F.Column:
    return (F.col("delivery_status") == LATE).cast("long")


def order_stats(summary: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: orders, late orders and row-level sums, in two aggregation levels.

    Columns: keys, total_orders, late_orders, days_sum, days_n, pay_cents,
    freight_cents, freight_n.
    """
    per_order = summary.groupBy(*keys, "order_id").agg(
        F.max(_is_late()).alias("late"),
        F.sum("days_late").alias("days_sum"),
        F.count("days_late").alias("days_n"),
        F.sum(to_cents("payment_value")).alias("pay_cents"),
        F.sum(to_cents("freight_value")).alias("freight_cents"),
        F.count("freight_value").alias("freight_n"),
    )
    return per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("late").alias("late_orders"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
        F.sum("pay_cents").alias("pay_cents"),
        F.sum("freight_cents").alias("freight_cents"),
        F.sum("freight_n").alias("freight_n"),
    )


def _late_rate() -> F.Column:
    return ratio_round2(F.col("late_orders") * 100, F.col("total_orders"))


def _mean_days() -> F.Column:
    return ratio_round2(F.col("days_sum"), F.col("days_n"))


def _known_categories(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col(CATEGORY) != UNKNOWN_CATEGORY)


def orders_by_delivery_status(summary: DataFrame) -> DataFrame:
    """Distinct orders per delivery status, most first."""
    return (summary.groupBy("delivery_status")
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .select("total_orders", "delivery_status")
            .orderBy(F.desc("total_orders"), F.asc_nulls_last("delivery_status")))


def _state_stats(summary: DataFrame | None, stats: DataFrame | None) -> DataFrame:
    return stats if stats is not None else order_stats(summary, [STATE])


def state_mean_days_late(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Mean days late per customer state, worst first."""
    return (_state_stats(summary, stats).select(STATE, _mean_days().alias("avg_days_late"))
            .orderBy(F.desc_nulls_first("avg_days_late"), F.asc_nulls_last(STATE)))


def top_late_states(summary: DataFrame, k: int = 10, stats: DataFrame | None = None) -> DataFrame:
    """The ``k`` states with most late orders; ties by state, null state last."""
    return (_state_stats(summary, stats).filter(F.col("late_orders") > 0)
            .select(STATE, "late_orders")
            .orderBy(F.desc("late_orders"), F.asc_nulls_last(STATE))
            .limit(k))


def states_over_late_threshold(summary: DataFrame, threshold: float = 5.0,
                               stats: DataFrame | None = None) -> DataFrame:
    """States whose rounded late rate exceeds ``threshold`` percent."""
    return (_state_stats(summary, stats)
            .select(STATE, "total_orders", "late_orders", _late_rate().alias("late_rate"))
            .filter(F.col("late_rate") > threshold)
            .orderBy(F.desc("late_rate"), F.asc_nulls_last(STATE)))


def severity_mean_days_late(summary: DataFrame) -> DataFrame:
    """Mean days late per breach severity, a check that the labels separate."""
    return (summary.groupBy("breach_severity")
            .agg(ratio_round2(F.sum("days_late"), F.count("days_late")).alias("avg_days_late"))
            .orderBy(F.desc_nulls_first("avg_days_late")))


def top_freight_categories(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` known categories with the highest mean freight value."""
    return (_known_categories(summary).groupBy(CATEGORY)
            .agg(ratio_round2(F.sum(to_cents("freight_value")),
                              F.count("freight_value") * 100).alias("avg_freight_val"))
            .orderBy(F.desc_nulls_first("avg_freight_val"), F.asc(CATEGORY))
            .limit(k))


def state_business_summary(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Orders, revenue, mean delay and late orders per state, most late first."""
    return (_state_stats(summary, stats)
            .select(STATE, "total_orders",
                    cents_to_money("pay_cents").alias("total_revenue"),
                    _mean_days().alias("avg_days_late"),
                    F.col("late_orders").alias("orders_late"))
            .orderBy(F.desc("orders_late"), F.asc_nulls_last(STATE)))


def busy_slow_states(summary: DataFrame, min_orders: int = 500, min_mean_days: int = -10,
                     stats: DataFrame | None = None) -> DataFrame:
    """States with over ``min_orders`` orders whose unrounded mean delay exceeds
    ``min_mean_days``."""
    stats = _state_stats(summary, stats)
    return (stats.filter((F.col("total_orders") > min_orders)
                         & (F.col("days_sum") > F.col("days_n") * min_mean_days))
            .select(STATE, "total_orders", _mean_days().alias("avg_days_late"))
            .orderBy(F.desc_nulls_first("avg_days_late"), F.asc_nulls_last(STATE)))


def top_sellers(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (seller, city) pairs with most payment revenue; a null total first."""
    return (summary.groupBy("seller_id", "seller_city")
            .agg(cents_to_money(F.sum(to_cents("payment_value"))).alias("seller_total"))
            .select("seller_total", "seller_id", "seller_city")
            .orderBy(F.desc_nulls_first("seller_total"), F.asc_nulls_last("seller_id"),
                     F.asc_nulls_last("seller_city"))
            .limit(k))


def busy_state_late_rates(summary: DataFrame, min_orders: int = 500,
                          stats: DataFrame | None = None) -> DataFrame:
    """Late rate of states with more than ``min_orders`` orders."""
    return (_state_stats(summary, stats)
            .filter(F.col("total_orders") > min_orders)
            .select(STATE, "total_orders", "late_orders", _late_rate().alias("late_rate"))
            .orderBy(F.desc("late_rate"), F.asc_nulls_last(STATE)))


def state_revenue_rank(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """States ranked by unrounded payment revenue; a null revenue ranks first."""
    per_state = _state_stats(summary, stats).select(STATE, F.col("pay_cents").alias("cents"))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("cents")))
    return (per_state.select(STATE, cents_to_money("cents").alias("total_revenue"),
                             rank.cast("long").alias("rev_rank"))
            .orderBy("rev_rank", F.asc_nulls_last(STATE)))


def running_revenue(summary: DataFrame) -> DataFrame:
    """Payments with the revenue up to their purchase time; equal times share a total.

    The rows come in no particular order.

    Computed without a global single-partition window: see
    ``operators.running.running_sum_by_time``.
    """
    paid = (summary.filter(F.col("payment_value").isNotNull())
            .select("order_id", "order_purchase_timestamp", "payment_value",
                    to_cents("payment_value").alias("cents")))
    with_total = running_sum_by_time(paid, "order_purchase_timestamp", "cents", "running_cents")
    return (with_total.select("order_id", "order_purchase_timestamp", "payment_value",
                              cents_to_money("running_cents").alias("running_total")))


def state_freight_vs_national(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Each state's mean freight against the unweighted mean of the state means."""
    per_state = _state_stats(summary, stats).select(
        STATE, ratio_hundredths("freight_cents", F.col("freight_n") * 100).alias("avg_h"))
    everyone = Window.partitionBy()
    with_national = per_state.select(
        STATE, "avg_h",
        F.sum("avg_h").over(everyone).alias("sum_h"),
        F.count("avg_h").over(everyone).alias("k"))
    return (with_national.select(
        STATE,
        (F.col("avg_h") / F.lit(100.0)).alias("freight_avg"),
        ratio_round2("sum_h", F.col("k") * 100).alias("national_avg"),
        F.when(F.col("avg_h").isNotNull(),
               ratio_round2(F.col("avg_h") * F.col("k") - F.col("sum_h"), F.col("k") * 100))
        .alias("diff_from_national"))
        .orderBy(F.desc_nulls_first("freight_avg"), F.asc_nulls_last(STATE)))


def top_categories_per_state(summary: DataFrame, k: int = 3) -> DataFrame:
    """Known categories ranked at most ``k`` by orders within each state (ties kept)."""
    per_pair = (_known_categories(summary).groupBy(STATE, CATEGORY)
                .agg(F.count_distinct("order_id").alias("total_orders")))
    rank = F.rank().over(Window.partitionBy(STATE).orderBy(F.desc("total_orders")))
    return (per_pair.withColumn("state_rank", rank.cast("long"))
            .filter(F.col("state_rank") <= k)
            .orderBy(F.asc_nulls_last(STATE), "state_rank", CATEGORY))


def states_above_mean_late_rate(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """States whose late rate exceeds the unweighted mean of the rounded state rates."""
    stats = _state_stats(summary, stats).select(
        STATE, "total_orders", "late_orders",
        ratio_hundredths(F.col("late_orders") * 100, F.col("total_orders")).alias("rate_h"))
    everyone = Window.partitionBy()
    return (stats.withColumn("sum_h", F.sum("rate_h").over(everyone))
            .withColumn("k", F.count("rate_h").over(everyone))
            .filter(F.col("rate_h") * F.col("k") > F.col("sum_h"))
            .select(STATE, "total_orders", "late_orders",
                    (F.col("rate_h") / F.lit(100.0)).alias("late_rate"))
            .orderBy(F.desc("late_rate"), F.asc_nulls_last(STATE)))


def rows_above_mean_freight(summary: DataFrame) -> DataFrame:
    """Summary rows whose freight exceeds the overall (row-weighted) mean freight, unsorted.

    The mean is one scalar subquery, evaluated once and inlined by Spark.
    """
    freight = summary.filter(F.col("freight_value").isNotNull())
    totals = freight.agg(F.sum(to_cents("freight_value")).alias("s"),
                         F.count(F.lit(1)).alias("n"))
    total_cents = totals.select("s").scalar()
    count = totals.select("n").scalar()
    return (freight.filter(to_cents("freight_value") * count > total_cents)
            .select("order_id", STATE, "freight_value",
                    ratio_round2(total_cents, count * 100).alias("avg_freight")))


def states_above_mean_orders(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """States with more orders than the mean state (the null state included)."""
    per_state = _state_stats(summary, stats).select(STATE, "total_orders")
    everyone = Window.partitionBy()
    return (per_state.withColumn("s", F.sum("total_orders").over(everyone))
            .withColumn("k", F.count(F.lit(1)).over(everyone))
            .filter(F.col("total_orders") * F.col("k") > F.col("s"))
            .select(STATE, "total_orders", ratio_round2("s", "k").alias("avg_orders"))
            .orderBy(F.desc("total_orders"), F.asc_nulls_last(STATE)))


def monthly_order_growth(summary: DataFrame) -> DataFrame:
    """Orders per purchase month against the previous month that had orders."""
    per_month = (summary.filter(F.col("order_purchase_timestamp").isNotNull())
                 .groupBy(order_month("order_purchase_timestamp").alias("order_month"))
                 .agg(F.count_distinct("order_id").alias("total_orders")))
    prev = F.lag("total_orders").over(Window.orderBy("order_month"))
    return (per_month.withColumn("prev_month_orders", prev)
            .withColumn("mom_difference", F.col("total_orders") - F.col("prev_month_orders"))
            .withColumn("pct_growth", ratio_round2(F.col("mom_difference") * 100,
                                                   F.col("prev_month_orders")))
            .orderBy("order_month"))


def category_revenue_rank(summary: DataFrame) -> DataFrame:
    """English categories ('Unknown' included) ranked by payment revenue."""
    per_cat = summary.groupBy(CATEGORY).agg(F.sum(to_cents("payment_value")).alias("cents"))
    rank = F.rank().over(Window.orderBy(F.desc_nulls_first("cents")))
    return (per_cat.select(CATEGORY, cents_to_money("cents").alias("total_revenue"),
                           rank.cast("long").alias("revenue_rank"))
            .orderBy("revenue_rank", F.asc_nulls_last(CATEGORY)))


def state_scorecard(summary: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Per state: orders, revenue and late rate, ranked by revenue and punctuality."""
    stats = _state_stats(summary, stats).select(
        STATE, "total_orders", "pay_cents",
        ratio_hundredths(F.col("late_orders") * 100, F.col("total_orders")).alias("rate_h"))
    by_revenue = Window.orderBy(F.desc_nulls_first("pay_cents"))
    by_rate = Window.orderBy(F.asc_nulls_last("rate_h"))
    return (stats.select(
        STATE, "total_orders",
        cents_to_money("pay_cents").alias("total_revenue_by_state"),
        (F.col("rate_h") / F.lit(100.0)).alias("late_rate"),
        F.rank().over(by_revenue).cast("long").alias("rank_state_revenue"),
        F.rank().over(by_rate).cast("long").alias("rank_late_by_state"))
        .orderBy("rank_state_revenue", F.asc_nulls_last(STATE)))


# Reports that read summary columns coming from the seller lookup
# (seller_city) or the product lookup (the English category). The others run
# without those joins when planned straight from the raw tables.
NEEDS_SELLERS = frozenset({"top_sellers"})
# Reports that read no column of the customers.
NEEDS_NO_CUSTOMERS = frozenset({"severity_mean_days_late", "top_freight_categories", "top_sellers",
                                "running_revenue", "category_revenue_rank"})
NEEDS_PRODUCTS = frozenset({"top_freight_categories", "top_categories_per_state",
                            "category_revenue_rank"})

# Reports computed from the per-state aggregate ``order_stats(summary, [state])``;
# a run of all reports builds that small table once and hands it to each.
STATE_REPORTS = frozenset({
    "state_mean_days_late", "top_late_states", "states_over_late_threshold",
    "state_business_summary", "busy_slow_states", "busy_state_late_rates",
    "state_revenue_rank", "state_freight_vs_national", "states_above_mean_late_rate",
    "states_above_mean_orders", "state_scorecard"})

# All twenty reports, by name, as run over the published summary.
REPORTS = {
    "orders_by_delivery_status": orders_by_delivery_status,
    "state_mean_days_late": state_mean_days_late,
    "top_late_states": top_late_states,
    "states_over_late_threshold": states_over_late_threshold,
    "severity_mean_days_late": severity_mean_days_late,
    "top_freight_categories": top_freight_categories,
    "state_business_summary": state_business_summary,
    "busy_slow_states": busy_slow_states,
    "top_sellers": top_sellers,
    "busy_state_late_rates": busy_state_late_rates,
    "state_revenue_rank": state_revenue_rank,
    "running_revenue": running_revenue,
    "state_freight_vs_national": state_freight_vs_national,
    "top_categories_per_state": top_categories_per_state,
    "states_above_mean_late_rate": states_above_mean_late_rate,
    "rows_above_mean_freight": rows_above_mean_freight,
    "states_above_mean_orders": states_above_mean_orders,
    "monthly_order_growth": monthly_order_growth,
    "category_revenue_rank": category_revenue_rank,
    "state_scorecard": state_scorecard,
}


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables (each starts from the master).

_R = sql_ratio_round2
_H = sql_ratio_hundredths
_C = sql_cents

_STATE_STATS = f"""
, per_order AS (
  SELECT customer_state, order_id, max(CASE WHEN delivery_status = 'Late' THEN 1 ELSE 0 END) AS late,
         sum(days_late) AS days_sum, count(days_late) AS days_n, sum({_C('payment_value')}) AS pay_cents
  FROM orders_summary GROUP BY customer_state, order_id
), st AS (
  SELECT customer_state, count(*) AS total_orders, sum(late) AS late_orders,
         sum(days_sum) AS days_sum, sum(days_n) AS days_n, sum(pay_cents) AS pay_cents
  FROM per_order GROUP BY customer_state
)
"""

ORDERS_BY_DELIVERY_STATUS_SQL = ORDERS_MASTER_SQL + """
SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, delivery_status
FROM orders_summary GROUP BY delivery_status"""

STATE_MEAN_DAYS_LATE_SQL = ORDERS_MASTER_SQL + f"""
SELECT customer_state, {_R('sum(days_late)', 'count(days_late)')} AS avg_days_late
FROM orders_summary GROUP BY customer_state"""

TOP_LATE_STATES_SQL = ORDERS_MASTER_SQL + """
SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS late_orders
FROM orders_summary WHERE delivery_status = 'Late' GROUP BY customer_state
ORDER BY late_orders DESC, customer_state ASC NULLS LAST LIMIT 10"""

STATES_OVER_LATE_THRESHOLD_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(late_orders AS BIGINT) AS late_orders,
       {_R('late_orders * 100', 'total_orders')} AS late_rate
FROM st WHERE {_R('late_orders * 100', 'total_orders')} > 5"""

SEVERITY_MEAN_DAYS_LATE_SQL = ORDERS_MASTER_SQL + f"""
SELECT breach_severity, {_R('sum(days_late)', 'count(days_late)')} AS avg_days_late
FROM orders_summary GROUP BY breach_severity"""

TOP_FREIGHT_CATEGORIES_SQL = ORDERS_MASTER_SQL + f"""
SELECT product_category_name_english,
       {_R(f"sum({_C('freight_value')})", 'count(freight_value) * 100')} AS avg_freight_val
FROM orders_summary
WHERE product_category_name_english <> 'Unknown' AND product_category_name_english IS NOT NULL
GROUP BY product_category_name_english
ORDER BY avg_freight_val DESC NULLS FIRST, product_category_name_english LIMIT 5"""

STATE_BUSINESS_SUMMARY_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       pay_cents / 100.0 AS total_revenue, {_R('days_sum', 'days_n')} AS avg_days_late,
       CAST(late_orders AS BIGINT) AS orders_late
FROM st"""

BUSY_SLOW_STATES_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       {_R('days_sum', 'days_n')} AS avg_days_late
FROM st WHERE total_orders > 500 AND days_sum > -10 * days_n"""

TOP_SELLERS_SQL = ORDERS_MASTER_SQL + f"""
SELECT sum({_C('payment_value')}) / 100.0 AS seller_total, seller_id, seller_city
FROM orders_summary GROUP BY seller_id, seller_city
ORDER BY seller_total DESC NULLS FIRST, seller_id ASC NULLS LAST, seller_city ASC NULLS LAST
LIMIT 10"""

BUSY_STATE_LATE_RATES_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(late_orders AS BIGINT) AS late_orders,
       {_R('late_orders * 100', 'total_orders')} AS late_rate
FROM st WHERE total_orders > 500"""

STATE_REVENUE_RANK_SQL = ORDERS_MASTER_SQL + f"""
, s AS (SELECT customer_state, sum({_C('payment_value')}) AS cents
        FROM orders_summary GROUP BY customer_state)
SELECT customer_state, cents / 100.0 AS total_revenue,
       CAST(rank() OVER (ORDER BY cents DESC NULLS FIRST) AS BIGINT) AS rev_rank
FROM s"""

RUNNING_REVENUE_SQL = ORDERS_MASTER_SQL + f"""
SELECT order_id, order_purchase_timestamp, payment_value,
       sum({_C('payment_value')}) OVER (ORDER BY order_purchase_timestamp
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS running_total
FROM orders_summary WHERE payment_value IS NOT NULL"""

STATE_FREIGHT_VS_NATIONAL_SQL = ORDERS_MASTER_SQL + f"""
, s AS (SELECT customer_state,
               {_H(f"sum({_C('freight_value')})", 'count(freight_value) * 100')} AS avg_h
        FROM orders_summary GROUP BY customer_state),
n AS (SELECT sum(avg_h) AS sum_h, count(avg_h) AS k FROM s)
SELECT customer_state, avg_h / 100.0 AS freight_avg,
       {_R('sum_h', 'k * 100')} AS national_avg,
       CASE WHEN avg_h IS NOT NULL THEN {_R('avg_h * k - sum_h', 'k * 100')} END AS diff_from_national
FROM s, n"""

TOP_CATEGORIES_PER_STATE_SQL = ORDERS_MASTER_SQL + """
, c AS (SELECT customer_state, product_category_name_english,
               CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
        FROM orders_summary
        WHERE product_category_name_english <> 'Unknown' AND product_category_name_english IS NOT NULL
        GROUP BY customer_state, product_category_name_english),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY customer_state ORDER BY total_orders DESC) AS BIGINT)
                AS state_rank FROM c)
SELECT * FROM r WHERE state_rank <= 3"""

STATES_ABOVE_MEAN_LATE_RATE_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
, r AS (SELECT customer_state, total_orders, late_orders,
               {_H('late_orders * 100', 'total_orders')} AS rate_h FROM st),
a AS (SELECT sum(rate_h) AS sum_h, count(rate_h) AS k FROM r)
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       CAST(late_orders AS BIGINT) AS late_orders, rate_h / 100.0 AS late_rate
FROM r, a WHERE rate_h * k > sum_h"""

ROWS_ABOVE_MEAN_FREIGHT_SQL = ORDERS_MASTER_SQL + f"""
, a AS (SELECT sum({_C('freight_value')}) AS s, count(freight_value) AS n FROM orders_summary)
SELECT order_id, customer_state, freight_value, {_R('s', 'n * 100')} AS avg_freight
FROM orders_summary, a
WHERE freight_value IS NOT NULL AND {_C('freight_value')} * n > s"""

STATES_ABOVE_MEAN_ORDERS_SQL = ORDERS_MASTER_SQL + f"""
, s AS (SELECT customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
        FROM orders_summary GROUP BY customer_state),
a AS (SELECT sum(total_orders) AS t, count(*) AS k FROM s)
SELECT customer_state, total_orders, {_R('t', 'k')} AS avg_orders
FROM s, a WHERE total_orders * k > t"""

MONTHLY_ORDER_GROWTH_SQL = ORDERS_MASTER_SQL + f"""
, m AS (SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
               CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
        FROM orders_summary WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
l AS (SELECT *, lag(total_orders) OVER (ORDER BY order_month) AS prev_month_orders FROM m)
SELECT order_month, total_orders, prev_month_orders,
       total_orders - prev_month_orders AS mom_difference,
       {_R('(total_orders - prev_month_orders) * 100', 'prev_month_orders')} AS pct_growth
FROM l"""

CATEGORY_REVENUE_RANK_SQL = ORDERS_MASTER_SQL + f"""
, s AS (SELECT product_category_name_english, sum({_C('payment_value')}) AS cents
        FROM orders_summary GROUP BY product_category_name_english)
SELECT product_category_name_english, cents / 100.0 AS total_revenue,
       CAST(rank() OVER (ORDER BY cents DESC NULLS FIRST) AS BIGINT) AS revenue_rank
FROM s"""

STATE_SCORECARD_SQL = ORDERS_MASTER_SQL + _STATE_STATS + f"""
, r AS (SELECT customer_state, total_orders, pay_cents,
               {_H('late_orders * 100', 'total_orders')} AS rate_h FROM st)
SELECT customer_state, CAST(total_orders AS BIGINT) AS total_orders,
       pay_cents / 100.0 AS total_revenue_by_state, rate_h / 100.0 AS late_rate,
       CAST(rank() OVER (ORDER BY pay_cents DESC NULLS FIRST) AS BIGINT) AS rank_state_revenue,
       CAST(rank() OVER (ORDER BY rate_h ASC NULLS LAST) AS BIGINT) AS rank_late_by_state
FROM r"""
