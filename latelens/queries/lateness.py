"""Causes and consequences of late deliveries, runnable over raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelens.plans import lateness, reviews
from latelens.queries.models import delivery_zone_clusters
from latelens.sources.raw import RawTables


def late_order_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether the seller's handover, the carrier or both made each late order late."""
    r = RawTables(spark, raw_dir)
    return lateness.late_order_causes(r.shop_orders, r.order_items)


def delivery_zone_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late rate of each of the twenty delivery zones, with its center and rank."""
    r = RawTables(spark, raw_dir)
    return lateness.delivery_zone_performance(r.shop_orders, r.shop_customers,
                                              delivery_zone_clusters(spark, raw_dir))


def undelivered_orders(spark: SparkSession, raw_dir: str, as_of: str | None = None) -> DataFrame:
    """Overdue orders that have not reached the customer, and where they are stuck."""
    r = RawTables(spark, raw_dir)
    return lateness.undelivered_orders(r.shop_orders, r.shop_customers, r.order_items, as_of)


def seller_lateness_vs_expected(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late orders of each seller against what states and season let expect."""
    r = RawTables(spark, raw_dir)
    return lateness.seller_lateness_vs_expected(r.shop_orders, r.shop_customers, r.order_items)


def delivery_promise_backtest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery times that past orders kept on each lane, tested on later ones."""
    r = RawTables(spark, raw_dir)
    return lateness.delivery_promise_backtest(r.shop_orders, r.shop_customers, r.order_items, r.sellers)


def late_review_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words that set reviews of late orders apart from others."""
    r = RawTables(spark, raw_dir)
    return reviews.late_review_words(r.shop_orders, r.order_reviews)
