"""Sketches, clustering, classification and forecasting over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelens.plans import models
from latelens.sources.raw import RawTables


def approx_customer_count_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct persons per customer state (within a few percent)."""
    return models.approx_customer_count_by_state(RawTables(spark, raw_dir).shop_customers)


def approx_delivery_delay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days late per state."""
    r = RawTables(spark, raw_dir)
    return models.approx_delivery_delay_quantiles(r.shop_orders, r.shop_customers)


def delivery_zone_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Twenty delivery zones from weighted k-means over ZIP-prefix centroids."""
    return models.delivery_zone_clusters(RawTables(spark, raw_dir).geolocation)


def late_delivery_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late-arrival probability, at purchase time, of recent delivered orders."""
    r = RawTables(spark, raw_dir)
    return models.late_delivery_classifier(r.shop_orders, r.shop_customers, r.order_items,
                                           r.sellers)


def delivery_days_prediction(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days from purchase to delivery, as predicted at purchase time, of recent orders."""
    r = RawTables(spark, raw_dir)
    return models.delivery_days_prediction(r.shop_orders, r.shop_customers, r.order_items,
                                           r.sellers)


def order_volume_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered orders per customer state forecast for the coming months."""
    r = RawTables(spark, raw_dir)
    return models.order_volume_forecast(r.shop_orders, r.shop_customers)
