"""Dashboard tables, places and payment checks, runnable over raw tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from latelens.plans import dashboard, payments, places
from latelens.queries.orders import order_facts
from latelens.session import job_dir
from latelens.sources.raw import RawTables


def delivery_kpi_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, lateness and goods value by month, state and category, with all subtotals."""
    r = RawTables(spark, raw_dir)
    return dashboard.delivery_kpi_cube(r.shop_orders, r.shop_customers, r.order_items, r.products,
                                       r.category_translation)


def daily_orders_in_transit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders picked up, delivered, in transit and overdue, for every calendar day."""
    return dashboard.daily_orders_in_transit(RawTables(spark, raw_dir).shop_orders)


def customer_return_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons who order again in later months, by first month and its lateness."""
    r = RawTables(spark, raw_dir)
    return dashboard.customer_return_cohorts(r.shop_orders, r.shop_customers)


def standard_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The standard name of every city spelling in the customer, seller and location tables."""
    r = RawTables(spark, raw_dir)
    return places.standard_city_names(r.shop_customers, r.sellers, r.geolocation)


def delivery_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late rate and mean freight by distance between seller and customer."""
    r = RawTables(spark, raw_dir)
    return places.delivery_by_distance(r.shop_orders, r.shop_customers, r.order_items, r.sellers,
                                       r.geolocation)


def payment_reconciliation(spark: SparkSession, raw_dir: str, output: str | None = None) -> DataFrame:
    """Compare charged and paid amounts of every order and write two tables: ``orders`` with all
    of them, which is returned, and ``unbalanced`` with those that need a look.

    They go to folders of ``output``, by default under ``spark.checkpoint.dir``;
    each run replaces them.
    """
    root = output or job_dir(spark, "payment_reconciliation", raw_dir)
    r = RawTables(spark, raw_dir)
    compared = payments.payment_reconciliation(r.shop_orders, r.order_items, r.order_payments)
    compared.write.mode("overwrite").parquet(posixpath.join(root, "orders"))
    stored = spark.read.parquet(posixpath.join(root, "orders"))
    stored.where(stored.result != payments.BALANCED).write.mode("overwrite").parquet(
        posixpath.join(root, "unbalanced"))
    return stored


def line_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What was paid for each delivered order, split over its lines to the cent."""
    r = RawTables(spark, raw_dir)
    return payments.line_revenue(r.shop_orders, r.order_items, r.order_payments)


def minimum_order_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The order value per state from which on freight stays within its limit."""
    return payments.minimum_order_values(order_facts(spark, raw_dir))
