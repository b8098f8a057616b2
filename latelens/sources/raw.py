"""Declared schemas and readers for the raw marketplace extracts.

Each raw table is one Parquet file (or folder) named ``<table>.parquet``
under a raw-data folder. Reading with a declared schema binds columns by
name, prunes the rest at the scan and keeps times as the text the exports
deliver; ``functions.timeparse`` turns them into timestamps.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
        ("seller_state", S)),
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "shipments": _schema(
        ("order_id", S), ("customer_id", S), ("city", S), ("state", S), ("zip", S),
        ("status", S), ("delivery_cost", D), ("freight", D), ("order_value", D),
        ("days_late", L), ("courier", S), ("category", S), ("weight_kg", D)),
    "zone_orders": _schema(
        ("order_id", S), ("city", S), ("delivery_cost", D), ("days_late", L),
        ("status", S), ("freight", D), ("order_value", D)),
}

# The nine tables of the marketplace export, in the order they are loaded.
MARKETPLACE_TABLES = (
    "shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
    "products", "sellers", "geolocation", "category_translation",
)

# The two flat per-order extracts used by the courier and zone analyses.
FLAT_TABLES = ("shipments", "zone_orders")


def table_path(raw_dir: str, table: str) -> str:
    return posixpath.join(raw_dir.rstrip("/"), f"{table}.parquet")


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """Read one raw table with its declared column types."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(raw_dir, table))


class RawTables:
    """Lazy accessors for the raw tables of one folder."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.raw_dir = raw_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.raw_dir, table)

    def __getattr__(self, table: str) -> DataFrame:
        if table in RAW_SCHEMAS:
            return read_raw(self.spark, self.raw_dir, table)
        raise AttributeError(table)


def read_raw_csv(spark: SparkSession, path: str, table: str,
                 missing: tuple[str, ...] = ("",), multiline: bool = False) -> DataFrame:
    """Read a headed CSV export of ``table`` and give it the declared column types.

    Every field is read as text and cast by column name, so the file's column
    order does not matter and unknown extra columns are dropped. Fields equal
    to one of ``missing`` become null (always the empty unquoted field; add
    tokens such as 'NA' only for inputs known to use them). ``multiline``
    allows quoted line breaks, which keeps each file in one split - use it for
    free-text tables such as reviews.
    """
    from pyspark.sql import functions as F

    from latelens.sources.files import CSV_OPTIONS, READ_NULL_MARK

    reader = (spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARK)
              .option("inferSchema", "false").option("multiLine", str(multiline).lower()))
    text = reader.csv(path)
    columns = []
    for field in RAW_SCHEMAS[table].fields:
        c = F.col(field.name)
        extra = [t for t in missing if t != ""]
        if extra:
            c = F.when(c.isin(*extra), F.lit(None).cast("string")).otherwise(c)
        columns.append(c.cast(field.dataType).alias(field.name))
    return text.select(*columns)
