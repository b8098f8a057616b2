"""Assertions on physical plans: what must never appear at scale."""

from __future__ import annotations

import re

import pytest

from latelens.plans.order_level import distinct_lines
from latelens.plans.reports import REPORTS
from latelens.queries import delivery, orders, shipments


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_QUERIES = {
    **{name: getattr(delivery, name) for name in REPORTS},
    "orders_master": delivery.orders_master,
    **{name: getattr(orders, name) for name in (
        "order_facts", "seller_delivery_scorecard", "category_delivery_scorecard",
        "city_delivery_scorecard", "state_monthly_late_trend", "seller_customer_lanes",
        "review_score_by_delivery_status", "state_delivery_time_quartiles",
        "zip_prefix_centroids")},
    "region_courier_report": shipments.region_courier_report,
    "zone_summary": shipments.zone_summary,
}


@pytest.mark.parametrize("name", sorted(LAZY_QUERIES))
def test_no_python_udf_and_no_pair_joins(spark, small_dir, name):
    plan = plan_of(LAZY_QUERIES[name](spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_status_filter_reaches_the_scan(spark, small_dir):
    plan = plan_of(delivery.orders_master(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan


def test_running_total_has_no_unpartitioned_window_over_rows(spark, small_dir):
    plan = plan_of(delivery.running_revenue(spark, small_dir))
    windows = [ln.split("Window ", 1)[1] for ln in plan.splitlines() if "Window [" in ln]
    partitioned = [w for w in windows if re.search(r"\], \[_b#\d+\], \[", w)]
    unpartitioned = [w for w in windows if w not in partitioned]
    assert partitioned, windows
    # The only window without a partition key runs over one row per day.
    assert all("sum(_bt#" in w for w in unpartitioned), unpartitioned


@pytest.mark.parametrize("name", ["state_scorecard", "running_revenue", "top_sellers",
                                  "state_freight_vs_national"])
def test_results_do_not_depend_on_partition_count(spark, small_dir, name):
    from .compare import rows_of_spark

    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(rows_of_spark(getattr(delivery, name)(spark, small_dir)),
                                  key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def test_outliers_share_the_shuffle_of_shares_and_keep_lines_in_place(spark, small_dir):
    found = orders.freight_outliers_by_category(spark, small_dir)
    found.collect()
    final = plan_of(found).split("== Initial Plan ==")[0]
    shares = re.findall(r"hashpartitioning\(category#\d+, freight_share#\d+, \d+\).*?plan_id=(\d+)", final)
    assert len(shares) > 1 and len(set(shares)) == 1
    assert not re.search(r"hashpartitioning\(category#\d+, \d+\)", final)


def test_one_row_of_each_line_is_kept_whole(spark):
    # Made up for the test: a line that comes twice, lines with null keys, and null values.
    rows = [("a", 1, "p", None), ("a", 1, "p", None), ("a", 2, None, 3.0), ("a", None, "q", 4.0),
            ("a", None, "q", 4.0), (None, 1, "r", 5.0), (None, None, None, None)]
    items = spark.createDataFrame(rows, "order_id string, order_item_id long, product_id string, price double")
    lines = distinct_lines(items.select("price", "order_id", "order_item_id", "product_id"))
    assert lines.columns == ["price", "order_id", "order_item_id", "product_id"]
    kept = [(r.order_id, r.order_item_id, r.product_id, r.price) for r in lines.collect()]
    assert sorted(kept, key=repr) == sorted(set(rows), key=repr)
