"""Order-grain facts and fan-out-free scorecards, runnable over raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelens.plans import order_level as ol
from latelens.plans.master import master_from_raw
from latelens.session import job_dir
from latelens.sources.raw import RawTables


def order_facts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per delivered order with line, payment and delay totals."""
    r = RawTables(spark, raw_dir)
    return ol.order_facts(r.shop_orders, r.shop_customers, r.order_items, r.order_payments)


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: orders, late rate, mean delay, lines, goods value and freight."""
    r = RawTables(spark, raw_dir)
    return ol.seller_delivery_scorecard(r.shop_orders, r.order_items, r.sellers)


def category_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per English category: orders, late rate, mean delay, lines, goods value and freight."""
    r = RawTables(spark, raw_dir)
    return ol.category_delivery_scorecard(r.shop_orders, r.order_items, r.products,
                                          r.category_translation)


def city_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer (state, city): orders, late orders, late rate and mean delay."""
    r = RawTables(spark, raw_dir)
    return ol.city_delivery_scorecard(r.shop_orders, r.shop_customers)


def state_monthly_late_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late-order rate per customer state and purchase month."""
    r = RawTables(spark, raw_dir)
    return ol.state_monthly_late_trend(r.shop_orders, r.shop_customers)


def seller_customer_lanes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery performance per seller-state to customer-state lane."""
    r = RawTables(spark, raw_dir)
    return ol.seller_customer_lanes(r.shop_orders, r.shop_customers, r.order_items, r.sellers)


def review_score_by_delivery_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score of delivered orders by delivery status."""
    r = RawTables(spark, raw_dir)
    return ol.review_score_by_delivery_status(r.shop_orders, r.order_reviews)


def state_delivery_time_quartiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quartiles of purchase-to-delivery days per customer state."""
    r = RawTables(spark, raw_dir)
    return ol.state_delivery_time_quartiles(r.shop_orders, r.shop_customers)


def zip_prefix_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean in-country location of every ZIP prefix."""
    return ol.zip_prefix_centroids(RawTables(spark, raw_dir).geolocation)


def orders_validation(spark: SparkSession, raw_dir: str, output: str | None = None) -> DataFrame:
    """Write the raw order rows the cleaning drops, with reasons, and return them.

    ``output`` defaults to a folder under ``spark.checkpoint.dir``; each run
    replaces it.
    """
    path = output or job_dir(spark, "orders_quarantine", raw_dir)
    ol.quarantined_orders(RawTables(spark, raw_dir).shop_orders).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, payments, paid value and installments per state and payment type."""
    r = RawTables(spark, raw_dir)
    return ol.payment_type_mix(r.shop_orders, r.shop_customers, r.order_payments)


def carrier_handoff_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approval-to-pickup and pickup-to-customer days per seller state."""
    r = RawTables(spark, raw_dir)
    return ol.carrier_handoff_delay(r.shop_orders, r.order_items, r.sellers)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quartiles of hours from review creation to answer, per review score."""
    return ol.review_response_time(RawTables(spark, raw_dir).order_reviews)


def seller_lateness_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly late rate per seller, with a mark for sellers that keep getting worse."""
    r = RawTables(spark, raw_dir)
    return ol.seller_lateness_trend(r.shop_orders, r.order_items)


def region_freight_ratio(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight as a percentage of what customers paid, per region of the country."""
    return ol.region_freight_ratio(order_facts(spark, raw_dir))


def freight_outliers_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order lines whose freight share of the price is far above their category's."""
    r = RawTables(spark, raw_dir)
    return ol.freight_outliers_by_category(r.shop_orders, r.order_items, r.products,
                                           r.category_translation)


def seller_state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and goods value by the state that sellers ship from."""
    return ol.seller_state_revenue(master_from_raw(RawTables(spark, raw_dir), products=False,
                                                   customers=False))
