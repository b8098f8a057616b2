"""Shipment scorecards and zone KPIs, each runnable over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelens.plans import scorecards, zones
from latelens.sources.raw import read_raw


def _enriched(spark: SparkSession, raw_dir: str) -> DataFrame:
    return scorecards.enrich_shipments(read_raw(spark, raw_dir, "shipments"))


def _zones(spark: SparkSession, raw_dir: str) -> DataFrame:
    return read_raw(spark, raw_dir, "zone_orders")


def shipments_enrich(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every shipment with status, severity, freight ratio, cost category, region,
    taxed value and cost per kilogram."""
    return _enriched(spark, raw_dir)


def city_mean_cost(spark, raw_dir):
    """Mean delivery cost per shipment city."""
    return scorecards.city_mean_cost(_enriched(spark, raw_dir))


def courier_mean_delay(spark, raw_dir):
    """Mean days late per courier in whole days."""
    return scorecards.courier_mean_delay(_enriched(spark, raw_dir))


def state_order_value(spark, raw_dir):
    """Total order value per shipment state."""
    return scorecards.state_order_value(_enriched(spark, raw_dir))


def status_order_count(spark, raw_dir):
    """Shipment rows per derived delivery status."""
    return scorecards.status_order_count(_enriched(spark, raw_dir))


def state_courier_delay(spark, raw_dir):
    """Mean days late per (state, courier)."""
    return scorecards.state_courier_delay(_enriched(spark, raw_dir))


def courier_scorecard(spark, raw_dir):
    """Volume, mean delay and late count per courier."""
    return scorecards.courier_scorecard(_enriched(spark, raw_dir))


def region_scorecard(spark, raw_dir):
    """Six delivery metrics per sales region."""
    return scorecards.region_scorecard(_enriched(spark, raw_dir))


def courier_scorecard_midwest_south(spark, raw_dir):
    """Courier scorecard for the Midwest and South regions."""
    return scorecards.courier_scorecard_for_regions(_enriched(spark, raw_dir),
                                                    scorecards.MIDWEST_SOUTH)


def courier_scorecard_northeast_west(spark, raw_dir):
    """Courier scorecard for the Northeast and West regions."""
    return scorecards.courier_scorecard_for_regions(_enriched(spark, raw_dir),
                                                    scorecards.NORTHEAST_WEST)


def region_courier_report(spark, raw_dir):
    """Scorecard with revenue per (region, courier)."""
    return scorecards.region_courier_report(_enriched(spark, raw_dir))


def mean_cost_all_orders(spark, raw_dir):
    """Mean delivery cost over all zone orders."""
    return zones.mean_cost_all_orders(_zones(spark, raw_dir))


def mean_cost_delivered(spark, raw_dir):
    """Mean delivery cost of delivered zone orders (0 when none)."""
    return zones.mean_cost_delivered(_zones(spark, raw_dir))


def delivered_late_rate(spark, raw_dir):
    """Percentage of delivered zone orders that were late."""
    return zones.delivered_late_rate(_zones(spark, raw_dir))


def delivered_freight_ratio(spark, raw_dir):
    """Freight as a percentage of order value over delivered zone orders."""
    return zones.delivered_freight_ratio(_zones(spark, raw_dir))


def zone_summary(spark, raw_dir, city: str | None = None):
    """Per-city KPI report (one city if ``city`` is given)."""
    return zones.zone_summary(_zones(spark, raw_dir), city)


def costly_orders(spark, raw_dir):
    """Zone orders costing more than 500."""
    return zones.costly_orders(_zones(spark, raw_dir))


def costly_delivered_orders(spark, raw_dir):
    """Delivered zone orders costing more than 500."""
    return zones.costly_delivered_orders(_zones(spark, raw_dir))


def zone_cost_bands(spark, raw_dir):
    """Every zone order with its cost band."""
    return zones.zone_cost_bands(_zones(spark, raw_dir))


def distinct_zones(spark, raw_dir):
    """Distinct cities of the zone orders."""
    return zones.distinct_zones(_zones(spark, raw_dir))
