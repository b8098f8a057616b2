"""Streaming jobs: restart without loss or double counting, late and repeated rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latelens.plans.master import build_master
from latelens.plans.order_level import delivered_orders
from latelens.queries import delivery
from latelens.sources.raw import RAW_SCHEMAS, read_raw, table_path
from latelens.streaming import jobs as sj

from .compare import rows_of_spark


def _split(spark, raw_dir, table, folder, parts):
    """Write ``table`` as ``parts`` files in arrival order, copies included."""
    df = read_raw(spark, raw_dir, table).withColumn("_n", F.monotonically_increasing_id())
    bounds = df.select(F.percentile_approx("_n", [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    files = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col("_n") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("_n") <= edges[i + 1])
        path = os.path.join(folder, f"part{i}")
        part.drop("_n").coalesce(1).write.mode("overwrite").parquet(path)
        files.append(path)
    return files


def _land(spark, staged, landing, index, turn=0):
    name = [f for f in os.listdir(staged[index]) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged[index], name),
            os.path.join(landing, f"batch{index:03d}-{turn}.parquet"))


def test_master_stream_restarts_without_loss_or_doubles(spark, small_dir, tmp_out):
    staged = _split(spark, small_dir, "shop_orders", os.path.join(tmp_out, "staged"), 3)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    state = os.path.join(tmp_out, "state")
    for i in range(3):
        _land(spark, staged, landing, i)
        result = sj.streaming_master_build(spark, small_dir, source_dir=landing,
                                           pattern="*.parquet", state_dir=state)
    again = sj.streaming_master_build(spark, small_dir, source_dir=landing, pattern="*.parquet",
                                      state_dir=state)
    want = Counter(rows_of_spark(delivery.orders_master(spark, small_dir)))
    assert Counter(rows_of_spark(result)) == want == Counter(rows_of_spark(again))


def test_master_stream_picks_lines_only_for_part_of_the_orders(spark, small_dir, tmp_out, monkeypatch):
    for table in RAW_SCHEMAS:
        if table != "shop_orders":
            os.symlink(table_path(small_dir, table), table_path(tmp_out, table))
    # Made up for the test: an order that comes twice, one without lines, one never delivered.
    orders = read_raw(spark, small_dir, "shop_orders")
    delivered = orders.where("order_status = 'delivered' and order_delivered_customer_date is not null")
    odd = (delivered.limit(1).unionByName(delivered.limit(1).withColumn("order_id", F.lit("no lines")))
           .unionByName(delivered.limit(1).withColumn("order_delivered_customer_date", F.lit(None).cast("string"))))
    orders.unionByName(odd).write.parquet(table_path(tmp_out, "shop_orders"))
    plans = []

    def build(*tables):
        plans.append([df._jdf.queryExecution().optimizedPlan().toString() for df in tables[:4]])
        return build_master(*tables)

    monkeypatch.setattr(sj, "build_master", build)

    def stream():
        found = sj.streaming_master_build(spark, tmp_out, state_dir=os.path.join(tmp_out, "state"))
        assert Counter(rows_of_spark(found)) == Counter(rows_of_spark(delivery.orders_master(spark, tmp_out)))

    stream()
    # Nothing is joined or kept beforehand, so the only scan of the orders is the master's own.
    assert not re.search("Join|InMemoryRelation", "".join(plans.pop()))
    delivered.limit(3).withColumn("order_status", F.lit("delivered")).write.mode("append").parquet(
        table_path(tmp_out, "shop_orders"))
    stream()
    batch, _, items, payments = plans.pop()
    assert "InMemoryRelation" in batch and "LeftSemi" in items and "LeftSemi" in payments
    assert not plans


def test_counting_streams_match_batch_after_restarts(spark, small_dir, tmp_out):
    staged = _split(spark, small_dir, "shop_orders", os.path.join(tmp_out, "staged"), 3)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    state_a, state_b = os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b")
    for i in range(3):
        _land(spark, staged, landing, i)
        rates = sj.streaming_state_late_rates(spark, small_dir, source_dir=landing,
                                              pattern="*.parquet", state_dir=state_a)
        months = sj.streaming_monthly_orders(spark, small_dir, source_dir=landing,
                                             pattern="*.parquet", state_dir=state_b)
    orders = delivered_orders(read_raw(spark, small_dir, "shop_orders"))
    assert rates.agg(F.sum("total_orders")).first()[0] == orders.count()
    late = orders.filter("days_late > 0").count()
    assert rates.agg(F.sum("late_orders")).first()[0] == late
    assert months.agg(F.sum("delivered_orders"), F.sum("late_orders")).first() == \
        (orders.count(), late)


def test_seller_revenue_stream_counts_each_line_once(spark, small_dir, tmp_out):
    staged = _split(spark, small_dir, "order_items", os.path.join(tmp_out, "staged"), 2)
    landing = os.path.join(tmp_out, "landing")
    os.makedirs(landing)
    state = os.path.join(tmp_out, "state")
    for i in range(2):
        # The same file lands under two names: every line arrives twice.
        _land(spark, staged, landing, i)
        _land(spark, staged, landing, i, turn=1)
        out = sj.streaming_seller_revenue(spark, small_dir, source_dir=landing,
                                          pattern="*.parquet", state_dir=state)
    lines = read_raw(spark, small_dir, "order_items").select("order_id", "order_item_id").distinct()
    assert out.agg(F.sum("lines")).first()[0] == lines.count()


def test_folder_tables_stream_and_late_orders_count(spark, small_dir, tmp_out):
    orders = read_raw(spark, small_dir, "shop_orders")
    table = os.path.join(tmp_out, "shop_orders.parquet")
    orders.repartition(3).write.parquet(table)
    state = os.path.join(tmp_out, "state")

    def months():
        out = sj.streaming_monthly_orders(spark, tmp_out, state_dir=state)
        return {r["order_month"]: r["delivered_orders"] for r in out.collect()}

    first = months()
    assert sum(first.values()) == delivered_orders(orders).count()
    # Made up for the test: an order bought long before all others, arriving last and twice.
    late = orders.where("order_status = 'delivered' and order_delivered_customer_date is not null").limit(1)
    late.withColumns({"order_id": F.lit("late"), "order_purchase_timestamp": F.lit("2001-01-05 10:00:00")}
                     ).select(*orders.columns).write.mode("append").parquet(table)
    assert months() == {**first, "2001-01": 1}
    spark.read.parquet(table).where("order_id = 'late'").coalesce(1).write.mode("append").parquet(table)
    assert months() == {**first, "2001-01": 1}


def test_a_missing_table_is_an_error(spark, tmp_out):
    with pytest.raises(FileNotFoundError):
        sj.streaming_monthly_orders(spark, tmp_out, state_dir=os.path.join(tmp_out, "state"))
