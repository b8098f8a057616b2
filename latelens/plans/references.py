"""Keys of the raw tables that find no row in the table they name."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Reference(NamedTuple):
    source_table: str
    source_column: str
    target_table: str
    target_column: str


REFERENCES = (
    Reference("shop_orders", "customer_id", "shop_customers", "customer_id"),
    Reference("order_items", "order_id", "shop_orders", "order_id"),
    Reference("order_payments", "order_id", "shop_orders", "order_id"),
    Reference("order_reviews", "order_id", "shop_orders", "order_id"),
    Reference("order_items", "product_id", "products", "product_id"),
    Reference("order_items", "seller_id", "sellers", "seller_id"),
    Reference("products", "product_category_name", "category_translation", "product_category_name"),
    Reference("shop_customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    Reference("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
)


def broken_rows(source: DataFrame, target: DataFrame, reference: Reference) -> DataFrame:
    """Rows of ``source`` whose key is given and equals no value of the target column."""
    known = target.select(F.col(reference.target_column).alias("_known")).distinct()
    key = F.col(reference.source_column)
    return source.where(key.isNotNull()).join(known, key == F.col("_known"), "left_anti")


def reference_summary(source: DataFrame, broken: DataFrame, reference: Reference) -> DataFrame:
    """One row: how many keys of ``source`` are null and how many, of how many values, are ``broken``."""
    key = F.col(reference.source_column)
    # Both sides are one row of sums; they are stacked and added up.
    values = broken.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    counts = source.agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(key.isNull()).alias("null_rows"))
    found = values.agg(F.sum("rows").alias("broken_rows"), F.count(F.lit(1)).alias("broken_values"))
    both = counts.unionByName(found, allowMissingColumns=True)
    return both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in both.columns)).select(
        *(F.lit(getattr(reference, c)).alias(c) for c in ("source_table", "source_column", "target_table")),
        *both.columns)


# ---------------------------------------------------------------------------
# Check query in DuckDB over the raw tables.

BROKEN_REFERENCES_SQL = " UNION ALL ".join(f"""
SELECT '{r.source_table}' AS source_table, '{r.source_column}' AS source_column, '{r.target_table}' AS target_table,
  count(*) AS total_rows, count(*) FILTER (k IS NULL) AS null_rows, count(*) FILTER (broken) AS broken_rows,
  count(DISTINCT k) FILTER (broken) AS broken_values
FROM (SELECT {r.source_column} AS k, k IS NOT NULL AND k NOT IN (
        SELECT {r.target_column} FROM {r.target_table} WHERE {r.target_column} IS NOT NULL) AS broken
      FROM {r.source_table})""" for r in REFERENCES)
