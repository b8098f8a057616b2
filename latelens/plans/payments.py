"""What orders were charged against what was paid for them, line by line, and from which
value on an order carries its freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.rounding import (
    cents_to_money, ratio_round2, sql_cents, sql_ratio_round2, to_cents)
from latelens.plans.order_level import (
    ORDER_FACTS_SQL, ORDERS_SQL, delivered_orders, distinct_lines, distinct_payments)

BALANCED = "balanced"


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Charged and paid amount of every order that any of the three tables names, and how they compare.

    The tables are stacked instead of joined: an order missing from one of them
    needs no outer join, and all amounts are summed where they are read before
    they move. Repeated rows of a line or a payment count once.
    """
    def amounts(table: DataFrame, source: str, number, cents) -> DataFrame:
        return table.select("order_id", F.lit(source).alias("source"), number.cast("long").alias("number"),
                            cents.cast("long").alias("cents"))

    def given(column: str):
        return F.coalesce(to_cents(column), F.lit(0))

    rows = (amounts(orders, "order", F.lit(0), F.lit(0))
            .unionByName(amounts(items, "line", F.col("order_item_id"), given("price") + given("freight_value")))
            .unionByName(amounts(payments, "payment", F.col("payment_sequential"), given("payment_value"))))
    once = rows.groupBy("order_id", "source", "number").agg(F.first("cents").alias("cents"))

    def total(source: str):
        return F.sum(F.when(F.col("source") == source, F.col("cents")))

    sums = once.groupBy("order_id").agg(total("order").alias("known"), total("line").alias("charged"),
                                        total("payment").alias("paid"))
    difference = F.col("paid") - F.col("charged")
    result = (F.when(F.col("known").isNull(), "no_order").when(F.col("charged").isNull(), "no_lines")
              .when(F.col("paid").isNull(), "no_payment").when(difference == 0, BALANCED)
              .when(difference < 0, "underpaid").otherwise("overpaid"))
    return sums.select("order_id", cents_to_money("charged").alias("charged"), cents_to_money("paid").alias("paid"),
                       cents_to_money(difference).alias("difference"), result.alias("result"))


def line_revenue(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """What was paid for each delivered order, split over its lines to the cent.

    Lines share in proportion to what they were charged, or equally if that is
    nothing. Cents that rounding down leaves over go one each to the lines that
    lost most by it, so an order's revenue adds up to its payments. An order
    without lines is one row with all of it.
    """
    paid = distinct_payments(payments).groupBy("order_id").agg(
        F.sum(F.coalesce(to_cents("payment_value"), F.lit(0))).alias("paid"))
    lines = distinct_lines(items).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        (to_cents("price") + F.coalesce(to_cents("freight_value"), F.lit(0))).alias("charged"))
    rows = (delivered_orders(orders).select("order_id").join(lines, "order_id", "left")
            .join(paid, "order_id", "left"))
    order = Window.partitionBy("order_id")
    weight = F.when(F.sum("charged").over(order) > 0, F.col("charged")).otherwise(1)
    # Products of two amounts in cents need more than 64 bits.
    wide = rows.withColumn("weight", weight.cast("decimal(19,0)")).withColumn(
        "due", F.col("weight") * F.col("paid").cast("decimal(19,0)")).withColumn(
        "total", F.sum("weight").over(order).cast("decimal(38,0)"))
    cut = wide.withColumn("lost", F.col("due") % F.col("total")).withColumn(
        "share", F.call_function("div", F.col("due"), F.col("total")))
    place = F.row_number().over(order.orderBy(F.desc("lost"), "order_item_id"))
    extra = (place <= F.col("paid") - F.sum("share").over(order)).cast("long")
    return cut.select("order_id", "order_item_id", "product_id", "seller_id",
                      cents_to_money("charged").alias("charged"),
                      cents_to_money(F.col("share") + extra).alias("revenue"))


#: Percentage of goods value above which freight costs the margin.
FREIGHT_LIMIT = 15


def minimum_order_values(facts: DataFrame) -> DataFrame:
    """For each state the smallest order value from which on freight stays within 15% of goods value.

    ``facts`` are the rows of ``order_facts``; orders without goods are left out.
    The limit holds for all orders of that value or more together.
    """
    goods, freight = F.col("goods"), F.col("freight")
    # One row for each amount in cents that orders of a state have.
    amounts = (facts.where("goods_value IS NOT NULL")
               .groupBy("customer_state", to_cents("goods_value").alias("value"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum(to_cents("goods_value")).alias("goods"),
                    F.sum(F.coalesce(to_cents("freight_total"), F.lit(0))).alias("freight")))
    from_here = Window.partitionBy("customer_state").orderBy(F.desc("value"))
    fits = F.sum(freight).over(from_here) * 100 <= F.sum(goods).over(from_here) * FREIGHT_LIMIT
    least = F.min(F.when(F.col("fits"), F.col("value"))).over(Window.partitionBy("customer_state"))
    return (amounts.withColumn("fits", fits).withColumn("least", least).groupBy("customer_state")
            .agg(F.sum("orders").alias("total_orders"), F.sum(freight).alias("freight"), F.sum(goods).alias("goods"),
                 F.first("least").alias("least"),
                 F.sum(F.when(F.col("value") < F.col("least"), F.col("orders")).otherwise(0)).alias("below"))
            .select("customer_state", "total_orders",
                    F.coalesce(ratio_round2(freight * 100, "goods"), F.lit(0.0)).alias("freight_ratio"),
                    cents_to_money("least").alias("minimum_value"),
                    F.when(F.col("least").isNotNull(), F.col("below")).alias("orders_below")))


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables.

PAYMENT_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, sum({sql_cents('coalesce(price, 0)')} + {sql_cents('coalesce(freight_value, 0)')}) AS c
           FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1),
p AS (SELECT order_id, sum({sql_cents('coalesce(payment_value, 0)')}) AS c
      FROM (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments) GROUP BY 1)
SELECT order_id, l.c / 100.0 AS charged, p.c / 100.0 AS paid, (p.c - l.c) / 100.0 AS difference,
  CASE WHEN o.known IS NULL THEN 'no_order' WHEN l.c IS NULL THEN 'no_lines' WHEN p.c IS NULL THEN 'no_payment'
       WHEN p.c = l.c THEN 'balanced' WHEN p.c < l.c THEN 'underpaid' ELSE 'overpaid' END AS result
FROM (SELECT DISTINCT order_id, 1 AS known FROM shop_orders) o
FULL JOIN l USING (order_id) FULL JOIN p USING (order_id)"""


LINE_REVENUE_SQL = ORDERS_SQL + f"""
, p AS (SELECT order_id, sum({sql_cents('coalesce(payment_value, 0)')}) AS paid FROM pa GROUP BY 1),
c AS (SELECT o.order_id, order_item_id, product_id, seller_id, paid,
        {sql_cents('price')} + {sql_cents('coalesce(freight_value, 0)')} AS charged
      FROM o LEFT JOIN li ON o.order_id = li.order_id LEFT JOIN p ON o.order_id = p.order_id),
w AS (SELECT *, CASE WHEN sum(charged) OVER (PARTITION BY order_id) > 0 THEN charged ELSE 1 END AS weight FROM c),
s AS (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS total FROM w),
f AS (SELECT *, paid * weight // total AS share, paid * weight % total AS lost FROM s)
SELECT order_id, order_item_id, product_id, seller_id, charged / 100.0 AS charged,
  (share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY lost DESC, order_item_id)
     <= paid - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END) / 100.0 AS revenue
FROM f"""

MINIMUM_ORDER_VALUES_SQL = f"""
WITH f AS (SELECT customer_state AS s, {sql_cents('goods_value')} AS g, {sql_cents('coalesce(freight_total, 0)')} AS f
           FROM ({ORDER_FACTS_SQL}) WHERE goods_value IS NOT NULL),
v AS (SELECT a.s, a.g FROM (SELECT DISTINCT s, g FROM f) a JOIN f b ON a.s IS NOT DISTINCT FROM b.s AND b.g >= a.g
      GROUP BY a.s, a.g HAVING sum(b.f) * 100 <= sum(b.g) * 15),
m AS (SELECT s, min(g) AS least FROM v GROUP BY s)
SELECT f.s AS customer_state, count(*) AS total_orders,
  coalesce({sql_ratio_round2('sum(f) * 100', 'sum(g)')}, 0.0) AS freight_ratio,
  any_value(least) / 100.0 AS minimum_value,
  CASE WHEN any_value(least) IS NOT NULL THEN count(*) FILTER (g < least) END AS orders_below
FROM f LEFT JOIN m ON f.s IS NOT DISTINCT FROM m.s GROUP BY f.s"""
