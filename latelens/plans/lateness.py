"""Why deliveries are late, where, and by whose doing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.labels import breach_severity
from latelens.functions.rounding import (
    cents_to_money, ratio_round2, sql_cents, sql_ratio_round2, to_cents)
from latelens.functions.timeparse import floor_days_between, order_month, parse_time, seconds_between
from latelens.plans.models import SCORING_START
from latelens.plans.order_level import ORDERS_SQL, delivered_orders, distinct_lines

DAY = 86400

#: States of orders that nobody waits for, in lower case and without blanks around.
CLOSED = ("delivered", "canceled", "unavailable")


def late_order_causes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """For each late order, whether the seller's late handover, the carrier or both caused it.

    The seller has until the latest shipping limit of the order's lines. Its
    handover is the cause if the order would have been on time without that
    delay. Without a limit or a pickup time the cause is unknown.
    """
    late = delivered_orders(orders).where("days_late > 0")
    limits = items.groupBy("order_id").agg(F.max("shipping_limit_date").alias("limit"))
    late = late.join(limits, "order_id", "left")
    delay = seconds_between(parse_time("limit"), "order_delivered_carrier_date")
    delay = F.when(delay < 0, 0).otherwise(delay)
    overdue = seconds_between("order_estimated_delivery_date", "order_delivered_customer_date")
    cause = (F.when(delay.isNull(), "unknown").when(delay == 0, "carrier")
             .when(overdue - delay < DAY, "seller").otherwise("both"))
    return late.select("order_id", "days_late", (delay / F.lit(float(DAY))).alias("handover_delay"),
                       cause.alias("cause"))


def delivery_zone_performance(orders: DataFrame, customers: DataFrame, zones: DataFrame) -> DataFrame:
    """Orders and lateness of each delivery zone, ranked from the worst late rate.

    ``zones`` gives the zone and its center for ZIP prefixes. Orders whose
    customer or prefix has no zone form the zone null, which has no rank.
    """
    located = customers.join(
        zones, customers.customer_zip_code_prefix == zones.geolocation_zip_code_prefix).select("customer_id", "zone")
    scores = (delivered_orders(orders).join(located, "customer_id", "left").groupBy("zone")
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   F.sum((F.col("days_late") > 0).cast("long")).alias("late_orders"),
                   F.sum("days_late").alias("days"))
              .withColumn("late_rate", ratio_round2(F.col("late_orders") * 100, "total_orders")))
    centers = zones.groupBy("zone").agg(F.first("zone_lat").alias("zone_lat"), F.first("zone_lng").alias("zone_lng"))
    rank = F.rank().over(Window.partitionBy(F.col("zone").isNull()).orderBy(F.desc("late_rate")))
    return scores.join(centers, "zone", "left").select(
        "zone", "zone_lat", "zone_lng", "total_orders", "late_orders", "late_rate",
        ratio_round2("days", "total_orders").alias("avg_days_late"),
        F.when(F.col("zone").isNotNull(), rank).cast("long").alias("lateness_rank"))


def undelivered_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                       as_of: str | None = None) -> DataFrame:
    """Orders that should have reached the customer by ``as_of`` and have not, and where each is stuck.

    ``as_of`` is a time such as '2023-12-31 00:00:00', by default the latest purchase.
    """
    now = F.lit(as_of) if as_of else orders.agg(F.max("order_purchase_timestamp")).scalar()
    status = F.lower(F.regexp_replace("order_status", r"(?U)^\s+|\s+$", ""))
    overdue = floor_days_between(parse_time("order_estimated_delivery_date"), parse_time(now))
    stuck = (orders.where(F.col("order_delivered_customer_date").isNull() & ~status.isin(*CLOSED))
             .dropDuplicates(["order_id"]).withColumn("days_overdue", overdue).where("days_overdue > 0"))
    goods = distinct_lines(items).groupBy("order_id").agg(F.sum(to_cents("price")).alias("goods"))
    at = (F.when(F.col("order_delivered_carrier_date").isNotNull(), "carrier")
          .when(F.col("order_approved_at").isNotNull(), "seller").otherwise("payment"))
    return (stuck.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(goods, "order_id", "left")
            .select("order_id", "customer_state", at.alias("stuck_at"), "days_overdue",
                    breach_severity("days_overdue").alias("breach_severity"),
                    cents_to_money("goods").alias("goods_value")))


def seller_lateness_vs_expected(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Late orders of each seller against what its customers' states and the season let expect.

    An order's risk is the late share of all orders of its customer state and
    purchase month. ``deviation`` is the surplus of late orders in standard
    deviations, null where the risks leave no room for chance.
    """
    placed = (delivered_orders(orders)
              .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
              .select("order_id", F.struct("customer_state", order_month("order_purchase_timestamp").alias("month"))
                      .alias("cell"), (F.col("days_late") > 0).cast("long").alias("late")))
    counts = [F.count(F.lit(1)).alias("orders"), F.sum("late").alias("late")]
    # A handful of states and months.
    risks = placed.groupBy("cell").agg(*counts).select("cell", (F.col("late") / F.col("orders")).alias("risk"))
    sold = items.select("order_id", "seller_id").distinct()
    by_cell = placed.join(sold, "order_id").groupBy("seller_id", "cell").agg(*counts).join(risks, "cell")
    risk = F.col("risk")
    sellers = by_cell.groupBy("seller_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("late").alias("late_orders"),
        F.sum(F.col("orders") * risk).alias("expected_late"),
        F.sum(F.col("orders") * risk * (1 - risk)).alias("variance"))
    surplus = F.col("late_orders") - F.col("expected_late")
    return sellers.select(
        "seller_id", "total_orders", "late_orders", "expected_late",
        F.when(F.col("variance") > 0, F.round(surplus / F.sqrt("variance"), 2)).alias("deviation"))


#: Percentage of past orders that a promise must have held for.
KEPT = 95


def delivery_promise_backtest(orders: DataFrame, customers: DataFrame, items: DataFrame,
                              sellers: DataFrame, later_from: str = SCORING_START) -> DataFrame:
    """The delivery time that 95% of past orders kept on each lane, tested on later orders.

    A lane leads from a seller state to a customer state; an order counts once
    in each lane that its lines have. Past orders were bought before
    ``later_from``. The estimates given at the time are tested beside the promise.
    """
    bought = F.to_date("order_purchase_timestamp")
    placed = (delivered_orders(orders).join(customers.select("customer_id", "customer_state"), "customer_id")
              .where("customer_state IS NOT NULL")
              .select("order_id", "customer_state", (bought >= F.lit(later_from).cast("date")).alias("later"),
                      F.datediff(F.to_date("order_delivered_customer_date"), bought).alias("transit"),
                      F.datediff(F.to_date("order_estimated_delivery_date"), bought).alias("estimate"),
                      (F.col("days_late") > 0).cast("long").alias("late")))
    senders = (items.select("order_id", "seller_id").distinct().join(sellers.select("seller_id", "seller_state"), "seller_id")
               .where("seller_state IS NOT NULL").select("order_id", "seller_state").distinct())
    lane = ["seller_state", "customer_state"]
    # One row for each lane and transit time; all figures follow from these.
    days = placed.join(senders, "order_id").groupBy(*lane, "later", "transit").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("estimate").alias("estimate"), F.sum("late").alias("late"))
    past, later = (F.when(F.col("later") == flag, F.col("orders")).otherwise(0) for flag in (False, True))
    of_lane = Window.partitionBy(*lane)
    kept = F.sum(past).over(of_lane.orderBy("transit")) * 100 >= F.sum(past).over(of_lane) * KEPT
    promise = F.min(F.when(F.col("kept") & ~F.col("later"), F.col("transit"))).over(of_lane)
    sums = days.withColumn("kept", kept).withColumn("promise", promise).groupBy(*lane).agg(
        F.sum(past).alias("past_orders"), F.first("promise").cast("long").alias("promise_days"),
        F.sum(later).alias("later_orders"), *(F.sum(F.when(F.col("later"), F.col(c))).alias(c) for c in ("estimate", "late")),
        F.sum(F.when(F.col("later"), F.when(F.col("transit") > F.col("promise"), F.col("orders")).when(
            F.col("promise").isNotNull(), 0))).alias("broken"))
    return sums.select(*lane, "past_orders", "promise_days", "later_orders",
                       ratio_round2("estimate", "later_orders").alias("estimate_days"),
                       ratio_round2(F.col("late") * 100, "later_orders").alias("estimate_late_rate"),
                       ratio_round2(F.col("broken") * 100, "later_orders").alias("promise_late_rate"))


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables.

_TIME = "strptime({}, '%Y-%m-%d %H:%M:%S')"

LATE_ORDER_CAUSES_SQL = f"""
WITH l AS (SELECT order_id, {_TIME.format('max(shipping_limit_date)')} AS t FROM order_items GROUP BY 1),
o AS (SELECT DISTINCT order_id, {_TIME.format('order_delivered_carrier_date')} AS p,
        date_diff('second', {_TIME.format('order_estimated_delivery_date')},
                  {_TIME.format('order_delivered_customer_date')}) AS late
      FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
d AS (SELECT order_id, late, CASE WHEN t IS NOT NULL AND p IS NOT NULL
        THEN greatest(date_diff('second', t, p), 0) END AS delay
      FROM o LEFT JOIN l USING (order_id) WHERE late >= 86400)
SELECT order_id, late // 86400 AS days_late, delay / 86400.0 AS handover_delay,
  CASE WHEN delay IS NULL THEN 'unknown' WHEN delay = 0 THEN 'carrier'
       WHEN floor((late - delay) / 86400.0) <= 0 THEN 'seller' ELSE 'both' END AS cause
FROM d"""

UNDELIVERED_ORDERS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (order_id) *, floor(date_diff('second',
             {_TIME.format('order_estimated_delivery_date')},
             (SELECT max({_TIME.format('order_purchase_timestamp')}) FROM shop_orders)) / 86400.0) AS d
           FROM shop_orders WHERE order_delivered_customer_date IS NULL
             AND lower(trim(order_status)) NOT IN ('delivered', 'canceled', 'unavailable')),
g AS (SELECT order_id, sum({sql_cents('price')}) AS c
      FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY 1)
SELECT o.order_id, customer_state, CASE WHEN order_delivered_carrier_date IS NOT NULL THEN 'carrier'
    WHEN order_approved_at IS NOT NULL THEN 'seller' ELSE 'payment' END AS stuck_at,
  CAST(d AS BIGINT) AS days_overdue,
  CASE WHEN d > 7 THEN 'Critical' WHEN d > 3 THEN 'Moderate' ELSE 'Minor' END AS breach_severity,
  c / 100.0 AS goods_value
FROM o LEFT JOIN shop_customers USING (customer_id) LEFT JOIN g ON o.order_id = g.order_id WHERE d > 0"""

SELLER_LATENESS_VS_EXPECTED_SQL = ORDERS_SQL + """
, p AS (SELECT order_id, late, avg(late) OVER (PARTITION BY customer_state,
          strftime(order_purchase_timestamp, '%Y-%m')) AS risk
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id),
s AS (SELECT seller_id, count(*) AS n, sum(late) AS l, sum(risk) AS e, sum(risk * (1 - risk)) AS v
      FROM p JOIN (SELECT DISTINCT order_id, seller_id FROM order_items) i ON p.order_id = i.order_id GROUP BY 1)
SELECT seller_id, n AS total_orders, CAST(l AS BIGINT) AS late_orders, e AS expected_late,
  CASE WHEN v > 0 THEN round((l - e) / sqrt(v), 2) END AS deviation
FROM s"""


def zone_performance_sql(zones: str) -> str:
    """What ``delivery_zone_performance`` returns for the relation ``zones``."""
    return ORDERS_SQL + f"""
, g AS (SELECT zone, any_value(zone_lat) AS zone_lat, any_value(zone_lng) AS zone_lng, count(*) AS n,
          sum(late) AS l, sum(days_late) AS d
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
        LEFT JOIN {zones} z ON c.customer_zip_code_prefix = z.geolocation_zip_code_prefix GROUP BY zone),
r AS (SELECT *, {sql_ratio_round2('l * 100', 'n')} AS late_rate FROM g)
SELECT zone, zone_lat, zone_lng, n AS total_orders, CAST(l AS BIGINT) AS late_orders, late_rate,
  {sql_ratio_round2('d', 'n')} AS avg_days_late,
  CASE WHEN zone IS NOT NULL THEN 1 + (SELECT count(*) FROM r x WHERE x.zone IS NOT NULL
    AND x.late_rate > r.late_rate) END AS lateness_rank
FROM r"""


DELIVERY_PROMISE_BACKTEST_SQL = ORDERS_SQL + f"""
, e AS (SELECT DISTINCT order_id, CAST(order_estimated_delivery_date[:10] AS DATE) AS due FROM shop_orders),
r AS (SELECT DISTINCT o.order_id, s.seller_state, c.customer_state, late,
        date_diff('day', order_purchase_timestamp, delivered_at) AS transit,
        date_diff('day', order_purchase_timestamp, due) AS estimate,
        order_purchase_timestamp >= TIMESTAMP '2023-07-01' AS later
      FROM o JOIN e ON o.order_id = e.order_id JOIN shop_customers c ON o.customer_id = c.customer_id
      JOIN order_items i ON o.order_id = i.order_id JOIN sellers s ON i.seller_id = s.seller_id),
p AS (SELECT seller_state, customer_state, quantile_disc(transit, 0.95) AS promise
      FROM r WHERE NOT later GROUP BY ALL),
g AS (SELECT r.seller_state, r.customer_state, count(*) FILTER (NOT later) AS past, any_value(promise) AS promise,
        count(*) FILTER (later) AS n, sum(estimate) FILTER (later) AS est, sum(late) FILTER (later) AS l,
        count(*) FILTER (later AND transit > promise) AS b
      FROM r LEFT JOIN p ON r.seller_state = p.seller_state AND r.customer_state = p.customer_state GROUP BY 1, 2)
SELECT seller_state, customer_state, past AS past_orders, promise AS promise_days, n AS later_orders,
  {sql_ratio_round2('est', 'n')} AS estimate_days, {sql_ratio_round2('l * 100', 'n')} AS estimate_late_rate,
  CASE WHEN promise IS NOT NULL THEN {sql_ratio_round2('b * 100', 'n')} END AS promise_late_rate
FROM g"""
