"""Sketches and models: bounds against exact answers, k-means against a plain
NumPy run, the classifier's held-out quality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from latelens.plans import models
from latelens.plans.order_level import delivered_orders, zip_prefix_centroids
from latelens.queries import models as q
from latelens.sources.raw import RawTables


def test_approx_customer_counts_within_five_percent(spark, mid_dir):
    r = RawTables(spark, mid_dir)
    exact = r.shop_customers.groupBy("customer_state").agg(
        F.count_distinct("customer_unique_id").alias("exact"))
    got = q.approx_customer_count_by_state(spark, mid_dir).join(exact, "customer_state")
    for row in got.collect():
        assert abs(row.approx_customers - row.exact) <= 0.05 * row.exact


def test_approx_quantiles_are_values_at_nearby_ranks(spark, mid_dir):
    r = RawTables(spark, mid_dir)
    per_state = (delivered_orders(r.shop_orders)
                 .join(r.shop_customers.select("customer_id", "customer_state"), "customer_id", "left")
                 .groupBy("customer_state").agg(F.sort_array(F.collect_list("days_late")).alias("v"))
                 .collect())
    exact = {row.customer_state: row.v for row in per_state}
    for row in q.approx_delivery_delay_quantiles(spark, mid_dir).collect():
        values = exact[row.customer_state]
        n = len(values)
        assert row.orders == n
        for p, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = int(np.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "value must occur"
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def _numpy_kmeans(points, weights, k, rounds):
    order = sorted(range(len(points)), key=lambda i: (-weights[i][0], weights[i][1]))[:k]
    centers = points[order].copy()
    zone = None
    for _ in range(rounds):
        d = ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        zone = d.argmin(axis=1)
        for z in range(len(centers)):
            mask = zone == z
            if mask.any():
                w = weights[mask][:, 0]
                centers[z] = (points[mask] * w[:, None]).sum(axis=0) / w.sum()
    return zone, centers


def test_zone_clusters_match_numpy(spark, small_dir):
    r = RawTables(spark, small_dir)
    pts = zip_prefix_centroids(r.geolocation).orderBy("geolocation_zip_code_prefix").toPandas()
    coords = pts[["lat", "lng"]].to_numpy()
    weights = pts[["points", "geolocation_zip_code_prefix"]].to_numpy()
    zone, centers = _numpy_kmeans(coords, weights, 20, 30)
    got = (q.delivery_zone_clusters(spark, small_dir).orderBy("geolocation_zip_code_prefix")
           .toPandas())
    assert list(got.geolocation_zip_code_prefix) == list(pts.geolocation_zip_code_prefix)
    assert list(got.zone) == list(zone)
    assert np.allclose(got[["zone_lat", "zone_lng"]].to_numpy(), centers[zone], atol=1e-9)


def test_few_prefixes_give_one_zone_each(spark):
    rows = [(1, -23.0, -46.0, "a", "SP"), (2, -22.0, -43.0, "b", "RJ"),
            (2, -22.0, -43.0, "b", "RJ"), (3, 50.0, 10.0, "far", "XX")]
    geo = spark.createDataFrame(rows, "geolocation_zip_code_prefix long, geolocation_lat double, "
                                "geolocation_lng double, geolocation_city string, "
                                "geolocation_state string")
    out = models.delivery_zone_clusters(geo).orderBy("geolocation_zip_code_prefix").collect()
    assert [(r.geolocation_zip_code_prefix, r.zone) for r in out] == [(1, 0), (2, 1)]


def _auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_ranks_late_orders(spark, big_dir):
    r = RawTables(spark, big_dir)
    pred = q.late_delivery_classifier(spark, big_dir)
    labels = delivered_orders(r.shop_orders).select(
        "order_id", (F.col("days_late") > 0).cast("int").alias("label"))
    both = pred.join(labels, "order_id").toPandas()
    assert both.late_probability.between(0, 1).all()
    assert pred.count() == both.shape[0]
    assert _auc(both.late_probability.to_numpy(), both.label.to_numpy()) >= 0.62


def test_forecast_covers_every_state_and_horizon(spark, mid_dir):
    out = q.order_volume_forecast(spark, mid_dir)
    states = RawTables(spark, mid_dir).shop_customers.select("customer_state").distinct().count()
    assert out.count() <= states * models.FORECAST_HORIZON
    assert out.filter(F.col("forecast_orders") < 0).count() == 0
    assert out.select("order_month").distinct().count() == models.FORECAST_HORIZON


def test_classifier_after_an_observed_write(spark, small_dir, mid_dir, tmp_out):
    import os

    from latelens.queries import jobs

    jobs.master_csv_export(spark, small_dir, output=os.path.join(tmp_out, "csv"))
    assert q.late_delivery_classifier(spark, mid_dir).count() > 0


def test_forecast_counts_orders_without_a_state(spark):
    """Five orders a month, none with a known customer: the forecast stays at five."""
    from latelens.plans import models

    orders = [(f"o{m}-{i}", "nobody", "delivered", f"2022-{m:02d}-05 10:00:00") for m in range(1, 13)
              for i in range(5)]
    given = spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, "
                                          "order_purchase_timestamp string")
    for column in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
                   "order_estimated_delivery_date"):
        given = given.withColumn(column, given.order_purchase_timestamp)
    customers = spark.createDataFrame([("somebody", "SP")], "customer_id string, customer_state string")
    got = models.order_volume_forecast(given, customers).collect()
    assert got and all(row.customer_state is None and abs(row.forecast_orders - 5) < 1e-6 for row in got)
