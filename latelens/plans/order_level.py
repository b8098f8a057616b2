"""Order-grain facts and scorecards, free of the master's line-by-payment fan-out.

The master repeats each order once per (line, payment) pair, so sums over it
count a payment once per line and a line once per payment. The jobs here
count every order, line and payment exactly once:

* an order is one ``order_id`` of the cleaned (delivered) orders - repeated
  rows of the raw table are exact copies, so one survives;
* a line is one ``(order_id, order_item_id)`` pair, a payment one
  ``(order_id, payment_sequential)`` pair.

Partitioning: lines and payments are hash-partitioned on ``order_id`` once;
their de-duplication, their per-order aggregates and the join back to the
orders all reuse that partitioning instead of shuffling again. Aggregates
per seller, category or state then shuffle only pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.functions.labels import country_region
from latelens.functions.rounding import cents_to_money, ratio_round2, to_cents
from latelens.functions.timeparse import days_between, order_month, seconds_between
from latelens.plans.master import (
    DELIVERED, ORDERS_MASTER_SQL, UNKNOWN_CATEGORY, clean_orders, clean_products,
    validate_order_times)
from latelens.operators.quantiles import exact_quantiles

LATE = "Late"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Cleaned delivered orders, one row per order_id."""
    return clean_orders(orders).dropDuplicates(["order_id"])


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id), partitioned by order_id.

    Unlike ``dropDuplicates``, a plain aggregate is the same in each branch of a
    plan, so branches that read the lines share the shuffles above it.
    """
    keys = ["order_id", "order_item_id"]
    return (items.repartition("order_id").groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in items.columns if c not in keys])
            .select(*items.columns))


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential), partitioned by order_id."""
    return payments.repartition("order_id").dropDuplicates(["order_id", "payment_sequential"])


def _late_flag() -> Column:
    return (F.col("days_late") > 0).cast("long")


def _order_scores() -> list[Column]:
    """Aggregates over (keys, order) rows that carry ``late`` and ``days_late``."""
    return [F.count(F.lit(1)).alias("total_orders"),
            F.sum("late").alias("late_orders"),
            F.sum("days_late").alias("_days"),
            F.count("days_late").alias("_days_n")]


def _scored(df: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    return df.select(
        *keys, "total_orders", "late_orders",
        ratio_round2(F.col("late_orders") * 100, F.col("total_orders")).alias("late_rate"),
        ratio_round2("_days", "_days_n").alias("avg_days_late"), *extra)


def order_facts(orders: DataFrame, customers: DataFrame, items: DataFrame,
                payments: DataFrame) -> DataFrame:
    """One row per delivered order with line, payment and delay totals."""
    lines = distinct_lines(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(to_cents("price")).alias("_goods"),
        F.sum(to_cents("freight_value")).alias("_freight"))
    pays = distinct_payments(payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(to_cents("payment_value")).alias("_paid"))
    base = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left"))
    return (base.join(lines, "order_id", "left").join(pays, "order_id", "left")
            .select("order_id", "customer_state", "order_purchase_timestamp", "days_late",
                    F.when(F.col("days_late") > 0, "Late")
                    .when(F.col("days_late") == 0, "On Time").otherwise("Early")
                    .alias("delivery_status"),
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    cents_to_money("_goods").alias("goods_value"),
                    cents_to_money("_freight").alias("freight_total"),
                    F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    cents_to_money("_paid").alias("paid_value")))


def _delivered_late(orders: DataFrame) -> DataFrame:
    return delivered_orders(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp",
        "order_delivered_customer_date", "days_late", _late_flag().alias("late"))


def seller_delivery_scorecard(orders: DataFrame, items: DataFrame,
                              sellers: DataFrame) -> DataFrame:
    """Per seller: orders, late rate, mean delay, lines, goods value and freight."""
    lines = distinct_lines(items).join(
        _delivered_late(orders).select("order_id", "days_late", "late"), "order_id")
    per_order = lines.groupBy("seller_id", "order_id").agg(
        F.first("days_late").alias("days_late"), F.first("late").alias("late"),
        F.count(F.lit(1)).alias("_lines"), F.sum(to_cents("price")).alias("_goods"),
        F.sum(to_cents("freight_value")).alias("_freight"))
    per_seller = (per_order.filter(F.col("seller_id").isNotNull())
                  .groupBy("seller_id")
                  .agg(*_order_scores(),
                       F.sum("_lines").alias("lines"), F.sum("_goods").alias("_goods"),
                       F.sum("_freight").alias("_freight")))
    scored = _scored(per_seller, ["seller_id"], [
        F.col("lines").cast("long").alias("lines"),
        cents_to_money("_goods").alias("goods_value"),
        cents_to_money("_freight").alias("freight_total")])
    return (scored.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("seller_id", "seller_state", "total_orders", "late_orders", "late_rate",
                    "avg_days_late", "lines", "goods_value", "freight_total"))


def category_delivery_scorecard(orders: DataFrame, items: DataFrame, products: DataFrame,
                                translation: DataFrame) -> DataFrame:
    """Per English category ('Unknown' included): orders, late rate, mean delay,
    lines, goods value and freight."""
    named = (clean_products(products).select("product_id", "product_category_name")
             .join(translation, "product_category_name", "left")
             .select("product_id", "product_category_name_english"))
    lines = distinct_lines(items).join(named, "product_id", "left")
    rows = (_delivered_late(orders).select("order_id", "days_late", "late")
            .join(lines, "order_id", "left")
            .withColumn("product_category_name_english",
                        F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY))))
    key = "product_category_name_english"
    per_order = rows.groupBy(key, "order_id").agg(
        F.first("days_late").alias("days_late"), F.first("late").alias("late"),
        F.count("order_item_id").alias("_lines"), F.sum(to_cents("price")).alias("_goods"),
        F.sum(to_cents("freight_value")).alias("_freight"))
    per_cat = per_order.groupBy(key).agg(
        *_order_scores(), F.sum("_lines").alias("lines"),
        F.sum("_goods").alias("_goods"), F.sum("_freight").alias("_freight"))
    return _scored(per_cat, [key], [
        F.col("lines").cast("long").alias("lines"),
        cents_to_money("_goods").alias("goods_value"),
        cents_to_money("_freight").alias("freight_total")])


def _orders_with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return _delivered_late(orders).join(
        customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")


def city_delivery_scorecard(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (customer_state, customer_city), exact text: orders, late rate, mean delay."""
    keys = ["customer_state", "customer_city"]
    per = _orders_with_customer(orders, customers).groupBy(*keys).agg(*_order_scores())
    return _scored(per, keys)


def state_monthly_late_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Late-order rate per customer state and purchase month."""
    rows = _orders_with_customer(orders, customers).withColumn(
        "order_month", order_month("order_purchase_timestamp"))
    keys = ["customer_state", "order_month"]
    return (rows.groupBy(*keys).agg(*_order_scores())
            .select(*keys, "total_orders", "late_orders",
                    ratio_round2(F.col("late_orders") * 100, F.col("total_orders"))
                    .alias("late_rate")))


def seller_customer_lanes(orders: DataFrame, customers: DataFrame, items: DataFrame,
                          sellers: DataFrame) -> DataFrame:
    """Delivery performance per lane from seller state to customer state.

    An order with sellers in two states counts once in each lane.
    """
    order_rows = (_orders_with_customer(orders, customers)
                  .filter(F.col("customer_state").isNotNull())
                  .select("order_id", "customer_state", "days_late", "late"))
    seller_states = (distinct_lines(items).select("order_id", "seller_id")
                     .join(sellers.select("seller_id", "seller_state"), "seller_id")
                     .filter(F.col("seller_state").isNotNull())
                     .select("order_id", "seller_state").distinct())
    keys = ["seller_state", "customer_state"]
    lanes = order_rows.join(seller_states, "order_id")
    return _scored(lanes.groupBy(*keys).agg(*_order_scores()), keys)


def review_score_by_delivery_status(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score of delivered orders by late / on time / early."""
    status = delivered_orders(orders).select(
        "order_id", F.when(F.col("days_late") > 0, "Late").when(F.col("days_late") == 0, "On Time")
        .otherwise("Early").alias("delivery_status"))
    pairs = reviews.dropDuplicates(["review_id", "order_id"]).select("order_id", "review_score")
    per_order = (status.join(pairs, "order_id")
                 .groupBy("delivery_status", "order_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("review_score").alias("_s")))
    return (per_order.groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("reviewed_orders"), F.sum("_n").alias("reviews"),
                 F.sum("_s").alias("_s"))
            .select("delivery_status", "reviewed_orders", F.col("reviews").cast("long"),
                    ratio_round2("_s", "reviews").alias("avg_score")))


def state_delivery_time_quartiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Quartiles of purchase-to-delivery days per customer state."""
    rows = _orders_with_customer(orders, customers).withColumn(
        "delivery_days", days_between("order_purchase_timestamp", "order_delivered_customer_date"))
    q = exact_quantiles(rows, ["customer_state"], "delivery_days")
    return q.select("customer_state", F.col("_n").cast("long").alias("orders"),
                    "q25", "q50", "q75")


# Bounding box of the country's territory, in degrees.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)


def zip_prefix_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean location per ZIP prefix over distinct in-box observations."""
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = geolocation.filter(lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)).distinct()
    return (inside.groupBy("geolocation_zip_code_prefix")
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("points")))


def seller_lateness_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Late rate per seller and purchase month; ``rose_three_months`` marks the sellers
    whose rate rose from month to month over four consecutive months.

    An order counts once for every seller with a line of it.
    """
    sold = items.filter(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    monthly = (_delivered_late(orders).join(sold, "order_id")
               .groupBy("seller_id", order_month("order_purchase_timestamp").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("late").alias("late_orders"),
                    F.first(F.year("order_purchase_timestamp") * 12 + F.month("order_purchase_timestamp"))
                    .alias("_month")))
    # A seller has at most one row for each calendar month, so its window stays small.
    months = Window.partitionBy("seller_id").orderBy("_month")
    late, total = F.col("late_orders").cast("decimal(19,0)"), F.col("total_orders").cast("decimal(19,0)")
    rose = ((F.col("_month") == F.lag("_month").over(months) + 1)
            & (late * F.lag(total).over(months) > F.lag(late).over(months) * total))
    run = F.col("_rose") & F.lag("_rose", 1, False).over(months) & F.lag("_rose", 2, False).over(months)
    return (monthly.withColumn("_rose", F.coalesce(rose, F.lit(False))).withColumn("_run", run)
            .select("seller_id", "order_month", "total_orders", "late_orders",
                    ratio_round2(F.col("late_orders") * 100, F.col("total_orders")).alias("late_rate"),
                    F.max("_run").over(Window.partitionBy("seller_id")).alias("rose_three_months")))


def region_freight_ratio(facts: DataFrame) -> DataFrame:
    """Freight as a percentage of what customers paid, per region of the country.

    ``facts`` are the rows of ``order_facts``. It is the ratio of the sums.
    """
    sums = facts.groupBy(country_region("customer_state").alias("region")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(to_cents("freight_total")), F.lit(0)).alias("_freight"),
        F.coalesce(F.sum(to_cents("paid_value")), F.lit(0)).alias("_paid"))
    return sums.select(
        "region", "total_orders", cents_to_money("_freight").alias("freight_total"),
        cents_to_money("_paid").alias("paid_value"),
        F.coalesce(ratio_round2(F.col("_freight") * 100, "_paid"), F.lit(0.0)).alias("freight_ratio"))


def freight_outliers_by_category(orders: DataFrame, items: DataFrame, products: DataFrame,
                                 translation: DataFrame) -> DataFrame:
    """Lines whose freight share of the price is over q75 + 3 (q75 - q25) of their category.

    Lines of delivered orders count once; those without freight or a positive
    price are left out.
    """
    named = (clean_products(products).join(translation, "product_category_name", "left")
             .select("product_id", "product_category_name_english"))
    lines = (distinct_lines(items.filter(F.col("freight_value").isNotNull() & (F.col("price") > 0)))
             .join(delivered_orders(orders).select("order_id"), "order_id", "left_semi")
             .join(named, "product_id", "left")
             .select("order_id", "order_item_id",
                     F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY)).alias("category"),
                     "price", "freight_value",
                     (F.col("freight_value") * 100.0 / F.col("price")).alias("freight_share")))
    usual = exact_quantiles(lines, ["category"], "freight_share").select("category", "q25", "q50", "q75")
    # One row for each name in the fixed list of categories, however many lines there are.
    return (lines.join(F.broadcast(usual), "category")
            .filter(F.col("freight_share") > F.col("q75") + 3 * (F.col("q75") - F.col("q25")))
            .select("order_id", "order_item_id", "category", "price", "freight_value", "freight_share",
                    F.col("q50").alias("typical_share")))


def seller_state_revenue(master: DataFrame) -> DataFrame:
    """Orders, payment revenue and goods value per state that sellers ship from.

    Revenue follows the rows of the master, as the other revenue reports do;
    goods value counts every line once.
    """
    line = master.groupBy("order_id", "seller_state", "order_item_id").agg(
        F.sum(to_cents("payment_value")).alias("_paid"), F.max(to_cents("price")).alias("_goods"))
    order = line.groupBy("order_id", "seller_state").agg(
        F.sum("_paid").alias("_paid"), F.sum("_goods").alias("_goods"))
    return order.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("total_orders"), cents_to_money(F.sum("_paid")).alias("revenue"),
        cents_to_money(F.sum("_goods")).alias("goods_value"))


def quarantined_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows the cleaning drops, with the reason; repeated rows kept.

    Every row's times are validated first, so malformed text fails the job.
    """
    checked = validate_order_times(orders)
    bad_status = F.col("order_status").isNull() | (F.col("order_status") != DELIVERED)
    no_time = F.col("order_delivered_customer_date").isNull()
    return (checked.filter(bad_status | no_time)
            .select("order_id", "order_status",
                    F.when(bad_status, "status").otherwise("no_delivery_time").alias("reason")))



# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables.

ORDERS_SQL = """
WITH od AS (
  SELECT DISTINCT order_id, customer_id,
    strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
    strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered_at,
    CAST(floor(date_diff('second', strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'),
        strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) / 86400.0) AS BIGINT) AS days_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), o AS (SELECT *, CASE WHEN days_late > 0 THEN 1 ELSE 0 END AS late FROM od),
li AS (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items),
pa AS (SELECT DISTINCT ON (order_id, payment_sequential) * FROM order_payments)
"""

def _r(n: str, d: str) -> str:
    from latelens.functions.rounding import sql_ratio_round2
    return sql_ratio_round2(n, d)


SELLER_LATENESS_TREND_SQL = ORDERS_SQL + f"""
, g AS (SELECT seller_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
               any_value(year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp)) AS k,
               count(*) AS t, sum(late) AS l
        FROM o JOIN (SELECT DISTINCT order_id, seller_id FROM order_items WHERE seller_id IS NOT NULL) s
          ON o.order_id = s.order_id GROUP BY 1, 2),
up AS (SELECT b.seller_id, b.k FROM g a JOIN g b
       ON a.seller_id = b.seller_id AND b.k = a.k + 1 AND b.l * a.t > a.l * b.t),
rose AS (SELECT x.seller_id FROM up x JOIN up y ON x.seller_id = y.seller_id AND y.k = x.k + 1
         JOIN up z ON x.seller_id = z.seller_id AND z.k = x.k + 2)
SELECT seller_id, order_month, t AS total_orders, CAST(l AS BIGINT) AS late_orders,
  {_r('l * 100', 't')} AS late_rate, seller_id IN (SELECT seller_id FROM rose) AS rose_three_months
FROM g"""

FREIGHT_OUTLIERS_BY_CATEGORY_SQL = ORDERS_SQL + """
, l AS (SELECT li.order_id, li.order_item_id, coalesce(t.product_category_name_english, 'Unknown') AS category,
               li.price, li.freight_value, li.freight_value * 100.0 / li.price AS freight_share
        FROM li LEFT JOIN products p ON li.product_id = p.product_id
        LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
        WHERE li.price > 0 AND li.freight_value IS NOT NULL AND li.order_id IN (SELECT order_id FROM o)),
q AS (SELECT category, quantile_cont(freight_share, 0.25) AS a, quantile_cont(freight_share, 0.5) AS b,
             quantile_cont(freight_share, 0.75) AS c FROM l GROUP BY category)
SELECT l.*, q.b AS typical_share FROM l JOIN q ON l.category = q.category
WHERE freight_share > c + 3 * (c - a)"""

SELLER_STATE_REVENUE_SQL = ORDERS_MASTER_SQL + """
, r AS (SELECT seller_state, count(DISTINCT order_id) AS total_orders,
               sum(CAST(round(payment_value * 100) AS BIGINT)) / 100.0 AS revenue FROM master GROUP BY 1),
g AS (SELECT seller_state, sum(CAST(round(price * 100) AS BIGINT)) / 100.0 AS goods_value
      FROM (SELECT DISTINCT seller_state, order_id, order_item_id, price FROM master) GROUP BY 1)
SELECT r.*, g.goods_value FROM r JOIN g ON r.seller_state IS NOT DISTINCT FROM g.seller_state"""

ORDER_FACTS_SQL = ORDERS_SQL + """
, l AS (SELECT order_id, count(*) AS lines, sum(CAST(round(price * 100) AS BIGINT)) AS g,
               sum(CAST(round(freight_value * 100) AS BIGINT)) AS f FROM li GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payments, sum(CAST(round(payment_value * 100) AS BIGINT)) AS v
      FROM pa GROUP BY order_id)
SELECT o.order_id, c.customer_state, o.order_purchase_timestamp, o.days_late,
  CASE WHEN o.days_late > 0 THEN 'Late' WHEN o.days_late = 0 THEN 'On Time' ELSE 'Early' END
    AS delivery_status,
  CAST(coalesce(l.lines, 0) AS BIGINT) AS lines, l.g / 100.0 AS goods_value,
  l.f / 100.0 AS freight_total, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
  p.v / 100.0 AS paid_value
FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id"""

REGION_FREIGHT_RATIO_SQL = f"""
WITH f AS ({ORDER_FACTS_SQL}),
g AS (SELECT CASE WHEN customer_state IN ('AC', 'AM', 'AP', 'PA', 'RO', 'RR', 'TO') THEN 'North'
    WHEN customer_state IN ('AL', 'BA', 'CE', 'MA', 'PB', 'PE', 'PI', 'RN', 'SE') THEN 'Northeast'
    WHEN customer_state IN ('DF', 'GO', 'MS', 'MT') THEN 'Central-West'
    WHEN customer_state IN ('ES', 'MG', 'RJ', 'SP') THEN 'Southeast'
    WHEN customer_state IN ('PR', 'RS', 'SC') THEN 'South' ELSE 'Unknown' END AS region,
  count(*) AS n, coalesce(sum(CAST(round(freight_total * 100) AS BIGINT)), 0) AS fr,
  coalesce(sum(CAST(round(paid_value * 100) AS BIGINT)), 0) AS pd FROM f GROUP BY 1)
SELECT region, n AS total_orders, fr / 100.0 AS freight_total, pd / 100.0 AS paid_value,
  coalesce({_r('fr * 100', 'pd')}, 0) AS freight_ratio FROM g"""

SELLER_DELIVERY_SCORECARD_SQL = ORDERS_SQL + f"""
, po AS (SELECT li.seller_id, o.order_id, any_value(o.days_late) AS days_late, any_value(o.late) AS late,
                count(*) AS n, sum(CAST(round(price * 100) AS BIGINT)) AS g,
                sum(CAST(round(freight_value * 100) AS BIGINT)) AS f
         FROM li JOIN o ON li.order_id = o.order_id GROUP BY li.seller_id, o.order_id),
ps AS (SELECT seller_id, count(*) AS t, sum(late) AS lt, sum(days_late) AS ds, count(days_late) AS dn,
              sum(n) AS n, sum(g) AS g, sum(f) AS f FROM po WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT ps.seller_id, s.seller_state, CAST(t AS BIGINT) AS total_orders, CAST(lt AS BIGINT) AS late_orders,
  {_r('lt * 100', 't')} AS late_rate, {_r('ds', 'dn')} AS avg_days_late,
  CAST(n AS BIGINT) AS lines, g / 100.0 AS goods_value, f / 100.0 AS freight_total
FROM ps LEFT JOIN sellers s ON ps.seller_id = s.seller_id"""

CATEGORY_DELIVERY_SCORECARD_SQL = ORDERS_SQL + f"""
, named AS (SELECT pr.product_id, t.product_category_name_english FROM products pr
            LEFT JOIN category_translation t ON pr.product_category_name = t.product_category_name
            WHERE pr.product_category_name IS NOT NULL),
r AS (SELECT o.order_id, o.days_late, o.late, li.order_item_id, li.price, li.freight_value,
             coalesce(named.product_category_name_english, 'Unknown') AS cat
      FROM o LEFT JOIN li ON o.order_id = li.order_id
      LEFT JOIN named ON li.product_id = named.product_id),
po AS (SELECT cat, order_id, any_value(days_late) AS days_late, any_value(late) AS late,
              count(order_item_id) AS n, sum(CAST(round(price * 100) AS BIGINT)) AS g,
              sum(CAST(round(freight_value * 100) AS BIGINT)) AS f FROM r GROUP BY cat, order_id),
pc AS (SELECT cat, count(*) AS t, sum(late) AS lt, sum(days_late) AS ds, count(days_late) AS dn,
              sum(n) AS n, sum(g) AS g, sum(f) AS f FROM po GROUP BY cat)
SELECT cat AS product_category_name_english, CAST(t AS BIGINT) AS total_orders,
  CAST(lt AS BIGINT) AS late_orders, {_r('lt * 100', 't')} AS late_rate,
  {_r('ds', 'dn')} AS avg_days_late, CAST(n AS BIGINT) AS lines, g / 100.0 AS goods_value,
  f / 100.0 AS freight_total
FROM pc"""

CITY_DELIVERY_SCORECARD_SQL = ORDERS_SQL + f"""
, g AS (SELECT c.customer_state, c.customer_city, count(*) AS t, sum(late) AS lt,
               sum(days_late) AS ds, count(days_late) AS dn
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
        GROUP BY c.customer_state, c.customer_city)
SELECT customer_state, customer_city, CAST(t AS BIGINT) AS total_orders,
  CAST(lt AS BIGINT) AS late_orders, {_r('lt * 100', 't')} AS late_rate,
  {_r('ds', 'dn')} AS avg_days_late FROM g"""

STATE_MONTHLY_LATE_TREND_SQL = ORDERS_SQL + f"""
, g AS (SELECT c.customer_state, strftime(o.order_purchase_timestamp, '%Y-%m') AS order_month,
               count(*) AS t, sum(late) AS lt
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id GROUP BY 1, 2)
SELECT customer_state, order_month, CAST(t AS BIGINT) AS total_orders,
  CAST(lt AS BIGINT) AS late_orders, {_r('lt * 100', 't')} AS late_rate FROM g"""

SELLER_CUSTOMER_LANES_SQL = ORDERS_SQL + f"""
, lanes AS (SELECT DISTINCT s.seller_state, c.customer_state, o.order_id, o.days_late, o.late
            FROM o JOIN shop_customers c ON o.customer_id = c.customer_id
            JOIN li ON li.order_id = o.order_id JOIN sellers s ON li.seller_id = s.seller_id
            WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL),
g AS (SELECT seller_state, customer_state, count(*) AS t, sum(late) AS lt, sum(days_late) AS ds,
             count(days_late) AS dn FROM lanes GROUP BY 1, 2)
SELECT seller_state, customer_state, CAST(t AS BIGINT) AS total_orders,
  CAST(lt AS BIGINT) AS late_orders, {_r('lt * 100', 't')} AS late_rate,
  {_r('ds', 'dn')} AS avg_days_late FROM g"""

REVIEW_SCORE_BY_DELIVERY_STATUS_SQL = ORDERS_SQL + f"""
, rv AS (SELECT DISTINCT ON (review_id, order_id) order_id, review_score FROM order_reviews),
j AS (SELECT CASE WHEN o.days_late > 0 THEN 'Late' WHEN o.days_late = 0 THEN 'On Time'
                  ELSE 'Early' END AS delivery_status, o.order_id, rv.review_score
      FROM o JOIN rv ON o.order_id = rv.order_id)
SELECT delivery_status, CAST(count(DISTINCT order_id) AS BIGINT) AS reviewed_orders,
  CAST(count(*) AS BIGINT) AS reviews, {_r('sum(review_score)', 'count(*)')} AS avg_score
FROM j GROUP BY delivery_status"""

STATE_DELIVERY_TIME_QUARTILES_SQL = ORDERS_SQL + """
, d AS (SELECT c.customer_state,
               date_diff('second', o.order_purchase_timestamp, o.delivered_at) / 86400.0 AS dd
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id)
SELECT customer_state, CAST(count(*) AS BIGINT) AS orders, quantile_cont(dd, 0.25) AS q25,
  quantile_cont(dd, 0.5) AS q50, quantile_cont(dd, 0.75) AS q75
FROM d GROUP BY customer_state"""

ZIP_PREFIX_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng,
  CAST(count(*) AS BIGINT) AS points
FROM (SELECT DISTINCT * FROM geolocation
      WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
GROUP BY geolocation_zip_code_prefix"""

ORDERS_VALIDATION_SQL = """
SELECT order_id, order_status,
  CASE WHEN order_status IS NULL OR order_status <> 'delivered' THEN 'status'
       ELSE 'no_delivery_time' END AS reason
FROM shop_orders
WHERE order_status IS NULL OR order_status <> 'delivered' OR order_delivered_customer_date IS NULL"""


def payment_type_mix(orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Per (customer_state, payment_type) over delivered orders: orders using
    the type, payments, paid value and mean installments - each payment once."""
    base = delivered_orders(orders).join(
        customers.select("customer_id", "customer_state"), "customer_id", "left")
    pays = distinct_payments(payments).select(
        "order_id", "payment_type", "payment_installments", "payment_value")
    rows = base.select("order_id", "customer_state").join(pays, "order_id")
    per_order = rows.groupBy("customer_state", "payment_type", "order_id").agg(
        F.count(F.lit(1)).alias("_p"), F.sum(to_cents("payment_value")).alias("_v"),
        F.sum("payment_installments").alias("_i"), F.count("payment_installments").alias("_in"))
    return (per_order.groupBy("customer_state", "payment_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("_p").alias("payments"),
                 F.sum("_v").alias("_v"), F.sum("_i").alias("_i"), F.sum("_in").alias("_in"))
            .select("customer_state", "payment_type", "orders",
                    F.col("payments").cast("long").alias("payments"),
                    cents_to_money("_v").alias("paid_value"),
                    ratio_round2("_i", "_in").alias("avg_installments")))


def carrier_handoff_delay(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: delivered orders, mean days from approval to carrier
    pickup, mean days from pickup to the customer, and late orders, counting
    each (order, seller state) once. Orders without an approval or pickup time
    count in ``orders`` but not in the means."""
    timed = delivered_orders(orders).select(
        "order_id", "days_late",
        seconds_between("order_approved_at", "order_delivered_carrier_date").alias("_hand"),
        seconds_between("order_delivered_carrier_date", "order_delivered_customer_date")
        .alias("_ride"))
    states = (distinct_lines(items).select("order_id", "seller_id")
              .join(sellers.select("seller_id", "seller_state"), "seller_id")
              .filter(F.col("seller_state").isNotNull())
              .select("order_id", "seller_state").distinct())
    per = timed.join(states, "order_id").groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_hand").alias("_hs"), F.count("_hand").alias("_hn"),
        F.sum("_ride").alias("_rs"), F.count("_ride").alias("_rn"),
        F.count_if(F.col("days_late") > 0).alias("late_orders"))
    return per.select(
        "seller_state", "orders",
        ratio_round2("_hs", F.col("_hn") * 86400).alias("avg_handoff_days"),
        ratio_round2("_rs", F.col("_rn") * 86400).alias("avg_transit_days"),
        "late_orders")


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review score: distinct reviews and quartiles of hours from review
    creation to answer (a (review_id, order_id) pair counts once)."""
    from latelens.functions.timeparse import parse_time

    pairs = reviews.dropDuplicates(["review_id", "order_id"]).select(
        "review_score",
        (seconds_between(parse_time("review_creation_date"),
                         parse_time("review_answer_timestamp")) / F.lit(3600.0)).alias("hours"))
    q = exact_quantiles(pairs, ["review_score"], "hours")
    return q.select("review_score", F.col("_n").cast("long").alias("reviews"), "q25", "q50", "q75")


PAYMENT_TYPE_MIX_SQL = ORDERS_SQL + f"""
, j AS (SELECT c.customer_state, pa.payment_type, o.order_id, count(*) AS p,
               sum(CAST(round(pa.payment_value * 100) AS BIGINT)) AS v,
               sum(pa.payment_installments) AS i, count(pa.payment_installments) AS n
        FROM o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
        JOIN pa ON pa.order_id = o.order_id GROUP BY 1, 2, 3)
SELECT customer_state, payment_type, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(p) AS BIGINT) AS payments, sum(v) / 100.0 AS paid_value,
  {_r('sum(i)', 'sum(n)')} AS avg_installments
FROM j GROUP BY 1, 2"""

CARRIER_HANDOFF_DELAY_SQL = """
WITH od AS (
  SELECT DISTINCT order_id,
    strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS a,
    strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS c,
    strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS d,
    CAST(floor(date_diff('second', strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'),
        strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) / 86400.0) AS BIGINT) AS days_late
  FROM shop_orders WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), st AS (
  SELECT DISTINCT i.order_id, s.seller_state FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
  WHERE s.seller_state IS NOT NULL
), j AS (
  SELECT st.seller_state, od.days_late, date_diff('second', a, c) AS h, date_diff('second', c, d) AS r
  FROM od JOIN st ON od.order_id = st.order_id
)
SELECT seller_state, CAST(count(*) AS BIGINT) AS orders,
  """ + "{h}".format(h=_r('sum(h)', 'count(h) * 86400')) + """ AS avg_handoff_days,
  """ + "{r}".format(r=_r('sum(r)', 'count(r) * 86400')) + """ AS avg_transit_days,
  CAST(count_if(days_late > 0) AS BIGINT) AS late_orders
FROM j GROUP BY seller_state"""

REVIEW_RESPONSE_TIME_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id, order_id) review_score,
             date_diff('second', strptime(review_creation_date, '%Y-%m-%d %H:%M:%S'),
                       strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S')) / 3600.0 AS hours
           FROM order_reviews)
SELECT review_score, CAST(count(hours) AS BIGINT) AS reviews, quantile_cont(hours, 0.25) AS q25,
  quantile_cont(hours, 0.5) AS q50, quantile_cont(hours, 0.75) AS q75
FROM r GROUP BY review_score"""
