"""Invariants of the master and the reports on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from latelens.plans import reports
from latelens.plans.master import clean_orders, summary_of
from latelens.queries import delivery
from latelens.sources.raw import RawTables


def test_rows_per_order_are_lines_times_payments(spark, mid_dir):
    r = RawTables(spark, mid_dir)
    master = delivery.orders_master(spark, mid_dir)
    copies = clean_orders(r.shop_orders).groupBy("order_id").agg(F.count(F.lit(1)).alias("k"))
    lines = r.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("i"))
    pays = r.order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
    want = (copies.join(lines, "order_id", "left").join(pays, "order_id", "left")
            .select("order_id", (F.col("k") * F.greatest(F.coalesce("i", F.lit(0)), F.lit(1))
                                 * F.greatest(F.coalesce("p", F.lit(0)), F.lit(1))).alias("n")))
    got = master.groupBy("order_id").agg(F.count(F.lit(1)).alias("m"))
    diff = want.join(got, "order_id", "full").filter(
        F.col("n").isNull() | F.col("m").isNull() | (F.col("n") != F.col("m")))
    assert diff.count() == 0


def test_status_counts_sum_to_cleaned_orders(spark, mid_dir):
    r = RawTables(spark, mid_dir)
    total = delivery.orders_by_delivery_status(spark, mid_dir).agg(F.sum("total_orders")).first()[0]
    assert total == clean_orders(r.shop_orders).select("order_id").distinct().count()


def test_last_running_total_is_the_sum_of_payments(spark, mid_dir):
    summary = summary_of(delivery.orders_master(spark, mid_dir))
    out = reports.running_revenue(summary)
    last = out.agg(F.max_by("running_total", "order_purchase_timestamp")).first()[0]
    cents = summary.agg(F.sum(F.round(F.col("payment_value") * 100).cast("long"))).first()[0]
    assert last == cents / 100
    assert out.count() == summary.filter(F.col("payment_value").isNotNull()).count()
