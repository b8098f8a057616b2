"""Where orders come from and go to: standard city names and distances."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from latelens.functions.rounding import ratio_round2, sql_cents, sql_ratio_round2, to_cents
from latelens.operators.frames import join_with_suffixes
from latelens.plans.order_level import (
    ORDERS_SQL, ZIP_PREFIX_CENTROIDS_SQL, delivered_orders, distinct_lines, zip_prefix_centroids)

EARTH_RADIUS_KM = 6371.0
BAND_KM = 250


def plain_city(city: str) -> Column:
    """City text before its first '/', in lower case and with single blanks between words."""
    name = F.lower(F.substring_index(city, "/", 1))
    return F.btrim(F.regexp_replace(name, r"(?U)\s+", " "))


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Text without combining marks, after canonical decomposition."""
    def bare(text: str) -> str:
        return "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c)[0] != "M")

    return texts.map(bare, na_action="ignore")


def standard_city_names(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """One standard name for every spelling of a city, within its state.

    Spellings that differ in case, accents, white space or what follows a '/' name
    the same city; its standard name is the most frequent of their plain forms.
    """
    tables = ((customers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))
    counted = [table.where(f"{prefix}_city IS NOT NULL")
               .groupBy(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("spelling"))
               .agg(F.count(F.lit(1)).alias("uses")) for table, prefix in tables]
    spellings = (counted[0].unionByName(counted[1]).unionByName(counted[2])
                 .groupBy("state", "spelling").agg(F.sum("uses").alias("uses")))
    # From here on there is one row for each spelling; only these pass through Python.
    named = (spellings.withColumn("plain", plain_city("spelling"))
             .withColumn("city", without_accents("plain")))
    form_uses = F.sum("uses").over(Window.partitionBy("state", "city", "plain"))
    best = F.min(F.struct(-F.col("form_uses"), "plain")).over(Window.partitionBy("state", "city"))
    return named.withColumn("form_uses", form_uses).select(
        "state", "spelling", best["plain"].alias("standard_name"), "uses")


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between two places in degrees."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)

    chord = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lng1, lng2)
    return F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord))) * (2 * EARTH_RADIUS_KM)


def delivery_by_distance(orders: DataFrame, customers: DataFrame, items: DataFrame,
                         sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Late rate and mean freight by the distance between seller and customer, in bands of 250 km.

    Places are the centers of ZIP prefixes. Lines for which either is unknown form the
    band null; an order with lines in several bands counts in each.
    """
    places = zip_prefix_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("prefix"), "lat", "lng")

    def located(table: DataFrame, key: str, prefix: str) -> DataFrame:
        return table.join(places, table[prefix] == places.prefix, "left").select(key, "lat", "lng")

    placed = delivered_orders(orders).select("order_id", "customer_id", "days_late").join(
        located(customers, "customer_id", "customer_zip_code_prefix"), "customer_id", "left")
    lines = (distinct_lines(items).select("order_id", "seller_id", to_cents("freight_value").alias("freight"))
             .join(placed, "order_id"))
    lines = join_with_suffixes(lines, located(sellers, "seller_id", "seller_zip_code_prefix"),
                               "seller_id", "seller_id", suffixes=("_to", "_from"))
    km = distance_km(*map(F.col, ("lat_from", "lng_from", "lat_to", "lng_to")))
    per_order = (lines.groupBy((F.floor(km / BAND_KM) * BAND_KM).alias("from_km"), "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.first("days_late").alias("days_late"),
                      F.sum("freight").alias("freight"), F.count("freight").alias("priced")))
    bands = per_order.groupBy("from_km").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("total_orders"),
        F.sum((F.col("days_late") > 0).cast("long")).alias("late_orders"),
        F.sum("freight").alias("freight"), F.sum("priced").alias("priced"))
    return bands.select(
        "from_km", "lines", "total_orders", "late_orders",
        ratio_round2(F.col("late_orders") * 100, "total_orders").alias("late_rate"),
        ratio_round2("freight", F.col("priced") * 100).alias("avg_freight"))


# ---------------------------------------------------------------------------
# Check queries in DuckDB over the raw tables.

STANDARD_CITY_NAMES_SQL = r"""
WITH u AS (
  SELECT customer_state AS state, customer_city AS spelling FROM shop_customers
  UNION ALL SELECT seller_state, seller_city FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
p AS (SELECT *, trim(regexp_replace(lower(split_part(spelling, '/', 1)), '\s+', ' ', 'g')) AS plain
      FROM u WHERE spelling IS NOT NULL),
best AS (SELECT DISTINCT ON (state, city) state, city, plain AS standard_name
         FROM (SELECT state, strip_accents(plain) AS city, plain, count(*) AS n FROM p GROUP BY ALL)
         ORDER BY state, city, n DESC, plain)
SELECT p.state, p.spelling, any_value(standard_name) AS standard_name, count(*) AS uses
FROM p JOIN best ON p.state IS NOT DISTINCT FROM best.state AND strip_accents(p.plain) = best.city
GROUP BY p.state, p.spelling"""

DELIVERY_BY_DISTANCE_SQL = ORDERS_SQL + f"""
, z AS ({ZIP_PREFIX_CENTROIDS_SQL}),
l AS (SELECT li.order_id, o.late, {sql_cents('li.freight_value')} AS freight, 2 * 6371 * asin(sqrt(
          pow(sin(radians(b.lat - a.lat) / 2), 2)
          + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2))) AS km
      FROM li JOIN o ON li.order_id = o.order_id
      LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
      LEFT JOIN sellers s ON li.seller_id = s.seller_id
      LEFT JOIN z a ON s.seller_zip_code_prefix = a.geolocation_zip_code_prefix
      LEFT JOIN z b ON c.customer_zip_code_prefix = b.geolocation_zip_code_prefix),
g AS (SELECT CAST(floor(km / 250) * 250 AS BIGINT) AS from_km, count(*) AS lines,
        count(DISTINCT order_id) AS t, count(DISTINCT CASE WHEN late = 1 THEN order_id END) AS late,
        sum(freight) AS f, count(freight) AS n FROM l GROUP BY 1)
SELECT from_km, lines, t AS total_orders, late AS late_orders, {sql_ratio_round2('late * 100', 't')} AS late_rate,
  {sql_ratio_round2('f', 'n * 100')} AS avg_freight
FROM g"""
