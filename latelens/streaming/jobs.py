"""The streaming jobs. Each processes every file available in the source
(``trigger(availableNow=True)``) and returns the resulting table; run on a
schedule, or with a processing-time trigger, it keeps the table current.

State and output folders default to stable places under
``spark.checkpoint.dir`` keyed by the source folder, so a rerun resumes
instead of starting over.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.functions.rounding import cents_to_money, ratio_round2, to_cents
from latelens.functions.timeparse import order_month
from latelens.operators.versioned import read_current
from latelens.plans.master import build_master, clean_orders
from latelens.session import job_dir
from latelens.sources.raw import RawTables
from latelens.streaming.io import keyed_merge, run_to_end, stream_raw

# Layout version of the streaming plans. Saved progress and state only fit the
# plan that wrote them, so a changed plan starts from folders of its own.
STATE_VERSION = "v3"


def _dirs(spark: SparkSession, job: str, source: str, state_dir: str | None):
    root = state_dir or job_dir(spark, f"{job}_{STATE_VERSION}", source)
    return posixpath.join(root, "checkpoint"), posixpath.join(root, "table")


def streaming_master_build(spark: SparkSession, raw_dir: str, source_dir: str | None = None,
                           pattern: str | None = None, state_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append enriched master rows for every raw order row that arrives.

    Orders stream in (late and repeated rows included); customers, lines,
    payments, products, sellers and translations are the static tables of
    ``raw_dir``. The job is stateless - each order row's master rows depend
    only on that row and the static tables - so nothing waits for late data
    and nothing is dropped.

    The first batch over ``raw_dir`` itself, taken without a file limit, is the
    whole order table and joins the static tables as they are. Any other
    micro-batch first picks the lines and payments of its own orders. Each
    writes to a folder of its own, which a replay after a stop replaces; so a
    restart neither loses nor doubles rows, and a run without new orders
    writes nothing.
    """
    source = source_dir or raw_dir
    checkpoint, table = _dirs(spark, "streaming_master", source, state_dir)
    static = RawTables(spark, raw_dir)
    whole_first = source == raw_dir and not max_files_per_trigger

    def write(orders: DataFrame, items: DataFrame, payments: DataFrame, batch_id: int) -> None:
        master = build_master(orders, static.shop_customers, items, payments, static.products,
                              static.sellers, static.category_translation)
        master.write.mode("overwrite").parquet(posixpath.join(table, f"batch={batch_id}"))

    def append(batch: DataFrame, batch_id: int) -> None:
        if whole_first and batch_id == 0:
            write(batch, static.order_items, static.order_payments, batch_id)
            return
        batch = batch.persist()
        try:
            # Fills the cache; the three readers below would else each read the source.
            batch.count()
            ids = batch.select("order_id").distinct()
            write(batch, static.order_items.join(ids, "order_id", "left_semi"),
                  static.order_payments.join(ids, "order_id", "left_semi"), batch_id)
        finally:
            batch.unpersist()

    orders = stream_raw(spark, source, "shop_orders", pattern, max_files_per_trigger)
    query = (orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
             .trigger(availableNow=True).start())
    run_to_end(query)
    return spark.read.parquet(table).drop("batch")


def _delivered_stream(spark, source, pattern, max_files):
    orders = stream_raw(spark, source, "shop_orders", pattern, max_files)
    return clean_orders(orders).select(
        "order_id", "customer_id", "order_purchase_timestamp", "days_late",
        (F.col("days_late") > 0).cast("long").alias("late"))


def streaming_state_late_rates(spark: SparkSession, raw_dir: str, source_dir: str | None = None,
                               pattern: str | None = None, state_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered and late orders per customer state, kept current as orders arrive.

    Each order counts once however often or late it arrives: exact
    de-duplication on ``order_id`` keeps every seen id in the state store
    (spread over the state partitions, on disk with RocksDB). The per-state
    counts are emitted in ``update`` mode and merged into a versioned table.
    """
    source = source_dir or raw_dir
    checkpoint, table = _dirs(spark, "streaming_state_late", source, state_dir)
    customers = RawTables(spark, raw_dir).shop_customers.select("customer_id", "customer_state")
    counts = (_delivered_stream(spark, source, pattern, max_files_per_trigger)
              .dropDuplicates(["order_id"])
              .join(customers, "customer_id", "left")
              .groupBy("customer_state")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("late").alias("late_orders"))
              .select("customer_state", "total_orders", F.col("late_orders").cast("long"),
                      ratio_round2(F.col("late_orders") * 100, F.col("total_orders"))
                      .alias("late_rate")))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(keyed_merge(table, ["customer_state"]))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_current(spark, table)


def streaming_monthly_orders(spark: SparkSession, raw_dir: str, source_dir: str | None = None,
                             pattern: str | None = None, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered and late orders per purchase month from a stream of raw orders.

    An order counts once, in the month of its purchase, however late or often
    it arrives: every id seen stays in the state store, and no watermark drops
    orders. Month counts are merged into a versioned table.
    """
    source = source_dir or raw_dir
    checkpoint, table = _dirs(spark, "streaming_monthly", source, state_dir)
    counts = (_delivered_stream(spark, source, pattern, max_files_per_trigger)
              .dropDuplicates(["order_id"])
              .groupBy(order_month("order_purchase_timestamp").alias("order_month"))
              .agg(F.count(F.lit(1)).alias("delivered_orders"),
                   F.sum("late").cast("long").alias("late_orders")))
    query = (counts.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(keyed_merge(table, ["order_month"]))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_current(spark, table)


def streaming_seller_revenue(spark: SparkSession, raw_dir: str, source_dir: str | None = None,
                             pattern: str | None = None, state_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running goods value and freight per seller from a stream of order lines.

    A line - one (order_id, order_item_id) - counts once however often it
    arrives (exact de-duplication state). Money is summed as integral cents.
    """
    source = source_dir or raw_dir
    checkpoint, table = _dirs(spark, "streaming_seller_revenue", source, state_dir)
    lines = (stream_raw(spark, source, "order_items", pattern, max_files_per_trigger)
             .dropDuplicates(["order_id", "order_item_id"]))
    totals = (lines.groupBy("seller_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(to_cents("price")).alias("_goods"),
                   F.sum(to_cents("freight_value")).alias("_freight"))
              .select("seller_id", "lines", cents_to_money("_goods").alias("goods_value"),
                      cents_to_money("_freight").alias("freight_total")))
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", checkpoint)
             .foreachBatch(keyed_merge(table, ["seller_id"]))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return read_current(spark, table)


# ---------------------------------------------------------------------------
# Check queries in DuckDB: once every row has arrived, each streaming result
# equals the same computation in batch.

_DELIVERED_SQL = """
WITH od AS (
  SELECT DISTINCT order_id, customer_id,
    strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS order_purchase_timestamp,
    CAST(floor(date_diff('second', strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S'),
        strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S')) / 86400.0) AS BIGINT) AS days_late
  FROM shop_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL)
"""

STREAMING_STATE_LATE_RATES_SQL = _DELIVERED_SQL + """
, g AS (SELECT c.customer_state, count(*) AS t, count_if(days_late > 0) AS lt
        FROM od LEFT JOIN shop_customers c ON od.customer_id = c.customer_id GROUP BY 1)
SELECT customer_state, CAST(t AS BIGINT) AS total_orders, CAST(lt AS BIGINT) AS late_orders,
  (200 * lt * 100 + t) // (2 * t) / 100.0 + 0.0 AS late_rate FROM g"""

STREAMING_MONTHLY_ORDERS_SQL = _DELIVERED_SQL + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
  CAST(count(*) AS BIGINT) AS delivered_orders, CAST(count_if(days_late > 0) AS BIGINT) AS late_orders
FROM od GROUP BY 1"""

STREAMING_SELLER_REVENUE_SQL = """
SELECT seller_id, CAST(count(*) AS BIGINT) AS lines,
  sum(CAST(round(price * 100) AS BIGINT)) / 100.0 AS goods_value,
  sum(CAST(round(freight_value * 100) AS BIGINT)) / 100.0 AS freight_total
FROM (SELECT DISTINCT ON (order_id, order_item_id) * FROM order_items) GROUP BY seller_id"""
