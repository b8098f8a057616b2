"""The master delivery table: cleaned orders joined with their customer, lines,
payments, products, sellers and English category names.

Grain: one row per (order, line, payment) as the left joins produce it. An
order with ``i`` lines and ``p`` payments yields ``max(1, i) * max(1, p)``
rows, so every payment repeats once per line. Reports that sum money over the
master therefore weight it by that fan-out; ``plans.order_level`` has the
fan-out-free alternatives.

Plan shape. The product, seller and translation lookups depend only on the
line, so they are joined to the line table *before* the lines meet the
payments: those shuffles then move one row per line instead of one per
(line, payment). Orders meet customers while still one row per order. The
final three-way join (orders, lines, payments) is on ``order_id`` alone, so
the three inputs are hash-partitioned once on that key and joined without
another exchange. Small lookups (the fixed category translation) are
broadcast by Spark's own size threshold; adaptive execution splits the
partitions of a hot seller or product instead of leaving them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latelens.functions.labels import (
    breach_severity, cap_ratio, delivery_status, freight_flag, payment_freight_ratio)
from latelens.functions.timeparse import floor_days_between, parse_time, parses_or_null
from latelens.sources.raw import RawTables

ORDER_TIMES = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)

# Product columns delivered with a misspelt header, and their corrected names.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

MASTER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
    "order_estimated_delivery_date", "days_late", "customer_unique_id",
    "customer_zip_code_prefix", "customer_city", "customer_state", "order_item_id",
    "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
    "payment_sequential", "payment_type", "payment_installments", "payment_value",
    "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm", "seller_zip_code_prefix", "seller_city", "seller_state",
    "product_category_name_english", "delivery_status", "breach_severity",
    "freight_ratio", "freight_flag",
)

# The reporting relation every delivery report reads.
SUMMARY_COLUMNS = (
    "order_id", "order_purchase_timestamp", "customer_state", "seller_id", "seller_city",
    "product_category_name_english", "payment_value", "freight_value", "days_late",
    "delivery_status", "breach_severity",
)

# Status text of a completed order; compared exactly (case and blanks matter).
DELIVERED = "delivered"
# English name given to a category without a translation.
UNKNOWN_CATEGORY = "Unknown"


def parse_order_times(orders: DataFrame) -> DataFrame:
    return orders.withColumns({c: parse_time(c) for c in ORDER_TIMES})


def times_parse() -> F.Column:
    """True when all five order times are null or well formed; raises otherwise."""
    check = None
    for c in ORDER_TIMES:
        cond = parses_or_null(c)
        check = cond if check is None else check & cond
    return check


def on_every_row(cond: F.Column) -> F.Column:
    """``cond`` as a filter that is evaluated for every row.

    Spark merges adjacent filters and evaluates null checks first, so a
    validation written next to a filter that drops rows would be skipped for
    those rows. The always-true partition-id test makes the condition
    non-deterministic, which keeps it a filter of its own below the others.
    """
    return cond & (F.spark_partition_id() >= 0)


def validate_order_times(orders: DataFrame) -> DataFrame:
    """Fail on malformed time text in any row, kept or not."""
    return orders.filter(on_every_row(times_parse()))


def is_kept_order() -> F.Column:
    return (F.col("order_status") == DELIVERED) & F.col("order_delivered_customer_date").isNotNull()


def clean_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders with a customer delivery time, times parsed, plus days_late.

    Repeated rows are kept. ``days_late`` is the floor of the delay in days.
    Malformed time text in a kept row fails the job. The status filter reaches
    the Parquet scan; rows it drops are validated by the quarantine job
    (``order_level.quarantined_orders``), which reads every row.
    """
    kept = orders.filter(is_kept_order())
    parsed = parse_order_times(kept)
    return parsed.withColumn("days_late", floor_days_between(
        "order_estimated_delivery_date", "order_delivered_customer_date"))


def clean_customers(customers: DataFrame) -> DataFrame:
    """ZIP prefix as decimal text (``01037`` arrives as 1037 and stays ``1037``)."""
    return customers.withColumn(
        "customer_zip_code_prefix", F.col("customer_zip_code_prefix").cast("string"))


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.withColumn(
        "seller_zip_code_prefix", F.col("seller_zip_code_prefix").cast("string"))


def clean_items(items: DataFrame) -> DataFrame:
    return items.withColumn("shipping_limit_date", parse_time("shipping_limit_date"))


def clean_products(products: DataFrame) -> DataFrame:
    """Products with a category, misspelt headers corrected."""
    return (products.filter(F.col("product_category_name").isNotNull())
            .withColumnsRenamed(PRODUCT_RENAMES))


def enrich_lines(items: DataFrame, products: DataFrame | None, sellers: DataFrame | None,
                 translation: DataFrame | None) -> DataFrame:
    """Lines with product attributes, seller location and English category.

    Joined at line grain: the same left joins as on the master, but before
    payments multiply the rows. A lookup passed as None is skipped.
    """
    lines = clean_items(items)
    if products is not None:
        named = products if translation is None else products.join(
            translation, "product_category_name", "left")
        lines = lines.join(named, "product_id", "left")
    if sellers is not None:
        lines = lines.join(clean_sellers(sellers), "seller_id", "left")
    return lines


def add_delivery_measures(df: DataFrame) -> DataFrame:
    """Status, severity, freight ratio (capped at 100) and its review flag."""
    ratio = payment_freight_ratio("freight_value", "payment_value")
    return (df.withColumn("_ratio", ratio)
            .withColumns({
                "delivery_status": delivery_status("days_late"),
                "breach_severity": breach_severity("days_late"),
                "freight_flag": freight_flag("_ratio"),
                "freight_ratio": cap_ratio("_ratio"),
            }).drop("_ratio"))


def master_from_lines(orders: DataFrame, customers: DataFrame | None, lines: DataFrame,
                      payments: DataFrame, with_products: bool = True) -> DataFrame:
    """The master from raw orders, customers and payments plus lines already
    enriched by ``enrich_lines``. ``with_products`` says whether the lines carry
    the product lookup (then a missing English name becomes 'Unknown')."""
    order_rows = clean_orders(orders)
    if customers is not None:
        order_rows = order_rows.join(clean_customers(customers), "customer_id", "left")
    joined = order_rows.join(lines, "order_id", "left").join(payments, "order_id", "left")
    if with_products:
        joined = joined.withColumn(
            "product_category_name_english",
            F.coalesce("product_category_name_english", F.lit(UNKNOWN_CATEGORY)))
    enriched = add_delivery_measures(joined)
    return enriched.select(*[c for c in MASTER_COLUMNS if c in enriched.columns])


def build_master(orders: DataFrame, customers: DataFrame | None, items: DataFrame,
                 payments: DataFrame, products: DataFrame | None, sellers: DataFrame | None,
                 translation: DataFrame | None) -> DataFrame:
    """Clean, join and enrich the seven raw tables into the master table.

    The row grain comes from orders, lines and payments. Customers,
    products, sellers and translations are lookups, unique on their keys, so
    they never add or remove rows; passing ``customers``, ``products`` (with
    ``translation``) or ``sellers`` as None skips that lookup and leaves its
    columns out, for plans that do not read them.
    """
    lines = enrich_lines(items, None if products is None else clean_products(products),
                         sellers, translation)
    return master_from_lines(orders, customers, lines, payments, products is not None)


def master_from_raw(raw: RawTables, products: bool = True, sellers: bool = True,
                    customers: bool = True) -> DataFrame:
    """The master over a folder of raw tables; the product (with translation),
    seller and customer lookups can be left out when their columns are not needed."""
    return build_master(raw.shop_orders, raw.shop_customers if customers else None, raw.order_items,
                        raw.order_payments, raw.products if products else None,
                        raw.sellers if sellers else None,
                        raw.category_translation if products else None)


def summary_of(master: DataFrame) -> DataFrame:
    """The eleven-column reporting relation, one row per master row (columns of
    skipped lookups are left out)."""
    return master.select(*[c for c in SUMMARY_COLUMNS if c in master.columns])


# Check query: the master table in DuckDB over the raw tables, for tests.
ORDERS_MASTER_SQL = """
WITH oc AS (
  SELECT order_id, customer_id, order_status,
    strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
    strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') AS order_approved_at,
    strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_carrier_date,
    strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS order_delivered_customer_date,
    strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS order_estimated_delivery_date
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
), od AS (
  SELECT *, CAST(floor(date_diff('second', order_estimated_delivery_date,
                                 order_delivered_customer_date) / 86400.0) AS BIGINT) AS days_late
  FROM oc
), j AS (
  SELECT od.*, c.customer_unique_id, CAST(c.customer_zip_code_prefix AS VARCHAR) AS customer_zip_code_prefix,
    c.customer_city, c.customer_state,
    i.order_item_id, i.product_id, i.seller_id,
    strptime(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S') AS shipping_limit_date, i.price, i.freight_value,
    p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
    pr.product_category_name, pr.product_name_lenght AS product_name_length,
    pr.product_description_lenght AS product_description_length, pr.product_photos_qty,
    pr.product_weight_g, pr.product_length_cm, pr.product_height_cm, pr.product_width_cm,
    CAST(s.seller_zip_code_prefix AS VARCHAR) AS seller_zip_code_prefix, s.seller_city, s.seller_state,
    coalesce(t.product_category_name_english, 'Unknown') AS product_category_name_english,
    CASE WHEN p.payment_value > 0
         THEN round_even(i.freight_value / p.payment_value * 100 * 100, 0) / 100
         ELSE 0.0 END AS raw_ratio
  FROM od
  LEFT JOIN shop_customers c ON od.customer_id = c.customer_id
  LEFT JOIN order_items i ON od.order_id = i.order_id
  LEFT JOIN order_payments p ON od.order_id = p.order_id
  LEFT JOIN (SELECT * FROM products WHERE product_category_name IS NOT NULL) pr
         ON i.product_id = pr.product_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN category_translation t ON pr.product_category_name = t.product_category_name
), master AS (
  SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
    days_late, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
    payment_sequential, payment_type, payment_installments, payment_value,
    product_category_name, product_name_length, product_description_length, product_photos_qty,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    seller_zip_code_prefix, seller_city, seller_state, product_category_name_english,
    CASE WHEN days_late > 0 THEN 'Late' WHEN days_late = 0 THEN 'On Time' ELSE 'Early' END
      AS delivery_status,
    CASE WHEN days_late > 7 THEN 'Critical' WHEN days_late > 3 THEN 'Moderate'
         WHEN days_late > 0 THEN 'Minor' ELSE 'None' END AS breach_severity,
    CASE WHEN raw_ratio > 100 THEN 100.0 ELSE raw_ratio END AS freight_ratio,
    CASE WHEN raw_ratio > 100 THEN 'Review' ELSE 'OK' END AS freight_flag
  FROM j
), orders_summary AS (
  SELECT order_id, order_purchase_timestamp, customer_state, seller_id, seller_city,
    product_category_name_english, payment_value, freight_value, days_late,
    delivery_status, breach_severity
  FROM master
)
"""

ORDERS_MASTER_CHECK_SQL = ORDERS_MASTER_SQL + "SELECT * FROM master"
ORDERS_SUMMARY_CHECK_SQL = ORDERS_MASTER_SQL + "SELECT * FROM orders_summary"
