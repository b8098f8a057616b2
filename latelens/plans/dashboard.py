"""Tables behind the delivery dashboard: KPIs with all subtotals, orders in
transit per day, and returning customers.

Each reduces orders to few rows before anything is compared across them, so no
task holds a month, a state or a person with very many orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.rounding import (
    cents_to_money, ratio_round2, sql_cents, sql_ratio_round2, to_cents)
from latelens.functions.timeparse import order_month
from latelens.plans.master import ORDERS_MASTER_SQL, UNKNOWN_CATEGORY, clean_products
from latelens.plans.order_level import ORDERS_SQL, delivered_orders, distinct_lines

#: What a slicer reads in the rows that sum over all of its values.
ALL = "All"


def delivery_kpi_cube(orders: DataFrame, customers: DataFrame, items: DataFrame,
                      products: DataFrame, translation: DataFrame) -> DataFrame:
    """Orders, lateness and goods value for every combination of purchase month,
    customer state and product category, with all subtotals.

    An order counts once in each row, whatever its number of lines; one with
    several categories counts in each of them and once in 'All'. Orders without
    a customer have a null state, which is a group of its own.
    """
    placed = (delivered_orders(orders)
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .select("order_id", order_month("order_purchase_timestamp").alias("order_month"),
                      "customer_state", "days_late"))
    named = (clean_products(products).join(translation, "product_category_name", "left")
             .select("product_id", F.col("product_category_name_english").alias("category")))
    lines = distinct_lines(items).join(named, "product_id", "left").select(
        "order_id", "category", to_cents("price").alias("goods"))
    rows = placed.join(lines, "order_id", "left").withColumn(
        "category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))

    # An order over its categories is no sum of counts, so it gets a row for each and one for all.
    order = ["order_id", "order_month", "customer_state"]
    per_order = rows.groupingSets([[*order, "category"], order], *order, "category").agg(
        F.grouping("category").alias("any_category"), F.first("days_late").alias("days_late"),
        F.sum("goods").alias("goods"))
    cells = per_order.groupBy("order_month", "customer_state", "category", "any_category").agg(
        F.count(F.lit(1)).alias("orders"), F.sum((F.col("days_late") > 0).cast("long")).alias("late"),
        F.sum("days_late").alias("days"), F.sum("goods").alias("goods"))

    # Over months and states the counts do add up: subtotals come from the few cells.
    kind = ["category", "any_category"]
    sums = cells.groupingSets(
        [["order_month", "customer_state", *kind], ["order_month", *kind], ["customer_state", *kind], kind],
        "order_month", "customer_state", *kind).agg(
        F.grouping("order_month").alias("any_month"), F.grouping("customer_state").alias("any_state"),
        *(F.sum(c).alias(c) for c in ("orders", "late", "days", "goods")))

    def slicer(name: str, summed: str) -> Column:
        return F.when(F.col(summed) == 1, ALL).otherwise(F.col(name)).alias(name)

    return sums.select(
        slicer("order_month", "any_month"), slicer("customer_state", "any_state"),
        slicer("category", "any_category"), F.col("orders").alias("total_orders"),
        F.col("late").alias("late_orders"), ratio_round2(F.col("late") * 100, "orders").alias("late_rate"),
        ratio_round2("days", "orders").alias("avg_days_late"), cents_to_money("goods").alias("goods_value"))


def daily_orders_in_transit(orders: DataFrame) -> DataFrame:
    """Orders picked up, delivered, still held by carriers and overdue at the end of every day.

    An order adds one to the day it enters transit and takes one off the day it
    leaves, so the running sum over the days counts it on every day between.
    Delivered orders without a pickup time are left out.
    """
    days = delivered_orders(orders).where("order_delivered_carrier_date IS NOT NULL").select(
        F.to_date("order_delivered_carrier_date").alias("pickup"),
        F.to_date("order_delivered_customer_date").alias("delivery"),
        F.to_date("order_estimated_delivery_date").alias("due"))
    counts = ("picked_up", "delivered", "in_transit", "overdue")

    def change(day: Column, *values: Column) -> Column:
        return F.struct(day.alias("day"), *(v.cast("long").alias(c) for c, v in zip(counts, values)))

    one, none = F.lit(1), F.lit(0)
    held = (F.col("pickup") < F.col("delivery")).cast("int")
    overdue_from = F.greatest("pickup", "due")
    overdue = (overdue_from < F.col("delivery")).cast("int")
    changes = days.select(F.inline(F.array(
        change(F.col("pickup"), one, none, held, none),
        change(overdue_from, none, none, none, overdue),
        # An order can be due after it was delivered; that day may lie beyond the calendar.
        change(F.col("delivery"), none, one, -held, -overdue))))
    known = changes.where(" OR ".join(f"{c} <> 0" for c in counts)).groupBy("day").agg(
        *(F.sum(c).alias(c) for c in counts))
    # One row for each day with events, whatever the number of orders. It stands for the days up
    # to the next one, which hold the same orders.
    by_day = Window.orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), "day")
    held_from = known.select(
        "day", until.alias("until"), "picked_up", "delivered",
        F.sum("in_transit").over(so_far).alias("in_transit"), F.sum("overdue").over(so_far).alias("overdue"))
    return held_from.withColumn("event_day", F.col("day")).withColumn(
        "day", F.explode(F.sequence("day", "until"))).select(
        "day", *(F.when(F.col("day") == F.col("event_day"), F.col(c)).otherwise(0).alias(c)
                 for c in ("picked_up", "delivered")), "in_transit", "overdue")


def customer_return_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons order again in later months, by the month of their first order and
    whether it arrived late.

    A person may have several customer ids. Of orders placed at the same time
    the one with the smaller id is first. Orders without a customer are left out.
    """
    month = (F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp")).cast("long")
    active = (delivered_orders(orders)
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .groupBy("customer_unique_id", month.alias("month"))
              .agg(F.min(F.struct("order_purchase_timestamp", "order_id", "days_late", month.alias("month")))
                   .alias("first")))
    # A person has at most one row for each calendar month.
    person = Window.partitionBy("customer_unique_id")
    rows = active.withColumn("first", F.min("first").over(person)).groupBy(
        order_month("first.order_purchase_timestamp").alias("first_month"),
        (F.col("first.days_late") > 0).alias("first_late"),
        (F.col("month") - F.col("first.month")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"))
    # Everyone of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(
        Window.partitionBy("first_month", "first_late"))
    return rows.withColumn("cohort_size", size).withColumn(
        "return_rate", ratio_round2(F.col("customers") * 100, "cohort_size"))


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables.

DELIVERY_KPI_CUBE_SQL = ORDERS_MASTER_SQL + f"""
, cells AS (
  SELECT CASE WHEN grouping(m) = 1 THEN 'All' ELSE m END AS order_month,
    CASE WHEN grouping(s) = 1 THEN 'All' ELSE s END AS customer_state,
    CASE WHEN grouping(c) = 1 THEN 'All' ELSE c END AS category,
    count(DISTINCT order_id) AS n, count(DISTINCT CASE WHEN days_late > 0 THEN order_id END) AS l,
    list_distinct(list({{'o': order_id, 'v': days_late}})) AS delays,
    list_distinct(list({{'o': order_id, 'i': order_item_id, 'v': cents}})) AS lines
  FROM (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS m, customer_state AS s,
          product_category_name_english AS c, {sql_cents('price')} AS cents FROM master)
  GROUP BY CUBE (m, s, c))
SELECT order_month, customer_state, category, n AS total_orders, l AS late_orders,
  {sql_ratio_round2('l * 100', 'n')} AS late_rate,
  {sql_ratio_round2('list_sum([x.v for x in delays])', 'n')} AS avg_days_late,
  list_sum([x.v for x in lines]) / 100.0 AS goods_value
FROM cells"""

DAILY_ORDERS_IN_TRANSIT_SQL = """
WITH o AS (
  SELECT DISTINCT order_id, CAST(order_delivered_carrier_date[:10] AS DATE) AS p,
    CAST(order_delivered_customer_date[:10] AS DATE) AS d,
    CAST(order_estimated_delivery_date[:10] AS DATE) AS e
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
    AND order_delivered_carrier_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(least(p, d)), max(greatest(p, d)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM o)
SELECT day, count(*) FILTER (p = day) AS picked_up, count(*) FILTER (d = day) AS delivered,
  count(*) FILTER (p <= day AND d > day) AS in_transit,
  count(*) FILTER (p <= day AND d > day AND e <= day) AS overdue
FROM days LEFT JOIN o ON least(p, d) <= day AND greatest(p, d) >= day GROUP BY day"""

CUSTOMER_RETURN_COHORTS_SQL = ORDERS_SQL + f"""
, p AS (SELECT o.*, c.customer_unique_id AS person, year(order_purchase_timestamp) * 12
        + month(order_purchase_timestamp) AS m FROM o JOIN shop_customers c ON o.customer_id = c.customer_id),
f AS (SELECT DISTINCT ON (person) person, m AS first_m, late > 0 AS first_late,
        strftime(order_purchase_timestamp, '%Y-%m') AS first_month
      FROM p ORDER BY person, order_purchase_timestamp, order_id),
n AS (SELECT first_month, first_late, count(*) AS cohort_size FROM f GROUP BY ALL),
r AS (SELECT first_month, first_late, m - first_m AS months_since, count(DISTINCT person) AS customers
      FROM p JOIN f USING (person) GROUP BY ALL)
SELECT first_month, first_late, months_since, customers, cohort_size,
  {sql_ratio_round2('customers * 100', 'cohort_size')} AS return_rate
FROM r JOIN n USING (first_month, first_late)"""
