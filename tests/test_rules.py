"""Hand-computed cases for the semantic rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from latelens.functions import labels, rounding, timeparse
from latelens.plans import master as m
from latelens.plans import reports, zones
from latelens.plans.scorecards import city_mean_cost, enrich_shipments
from latelens.sources.raw import RAW_SCHEMAS

SUMMARY_SCHEMA = (
    "order_id string, order_purchase_timestamp timestamp_ntz, customer_state string, "
    "seller_id string, seller_city string, product_category_name_english string, "
    "payment_value double, freight_value double, days_late bigint, delivery_status string, "
    "breach_severity string")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def summary_rows(spark, rows):
    """Summary rows from (order, time, state, seller, city, category, pay, freight, days)."""
    full = []
    for r in rows:
        days = r[8]
        status = "Late" if days > 0 else ("On Time" if days == 0 else "Early")
        full.append((*r, status, "None"))
    return spark.createDataFrame(full, SUMMARY_SCHEMA)


def values(df, col):
    return [row[col] for row in df.collect()]


def test_three_rounding_rules(spark):
    df = spark.createDataFrame([(0.125, 125), (2.675, 2675), (1.015, 1015)], "x double, n long")
    out = df.select(
        rounding.ratio_round2("n", F.lit(1000)).alias("away"),
        rounding.round_scaled_half_even("x", 2).alias("scaled"),
        rounding.round_binary_half_even("x", 2).alias("binary")).collect()
    assert [r.away for r in out] == [0.13, 2.68, 1.02]
    assert [r.scaled for r in out] == [0.12, 2.68, 1.01]
    assert [r.binary for r in out] == [0.12, 2.67, 1.01]


def test_ratio_round2_is_exact_and_signed(spark):
    df = spark.createDataFrame([(100, 20001), (-1, 8), (-5, 1000), (7, 0)], "n long, d long")
    assert values(df.select(rounding.ratio_round2("n", "d").alias("r")), "r") == \
        [0.0, -0.13, -0.01, None]


def test_days_late_is_floored(spark):
    est = "2022-05-10 00:00:00"
    df = spark.createDataFrame(
        [(est, "2022-05-09 18:00:00"), (est, est), (est, "2022-05-10 23:59:59"),
         (est, "2022-05-11 00:00:00"), ("2022-05-10 12:00:00", "2022-05-11 06:00:00")],
        "e string, d string")
    out = df.select(timeparse.floor_days_between(timeparse.parse_time("e"),
                                                 timeparse.parse_time("d")).alias("x"))
    assert values(out, "x") == [-1, 0, 0, 1, 0]


def test_day_difference_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # The clocks moved forward on 2022-03-13 in this zone.
        df = spark.createDataFrame([("2022-03-13 00:00:00", "2022-03-14 00:00:00")], "a string, b string")
        out = df.select(timeparse.floor_days_between(timeparse.parse_time("a"),
                                                     timeparse.parse_time("b")).alias("x"))
        assert values(out, "x") == [1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_malformed_time_fails(spark):
    df = spark.createDataFrame([("2022-01-01 10:00:00",), ("01/02/2022",)], "t string")
    with pytest.raises(Exception):
        df.select(timeparse.parse_time("t")).collect()


def test_status_and_severity_labels(spark):
    df = spark.createDataFrame([(d,) for d in (0, 1, 3, 4, 7, 8, None)], "d long")
    out = df.select(labels.delivery_status("d").alias("s"), labels.breach_severity("d").alias("b"))
    assert values(out, "b") == ["None", "Minor", "Minor", "Moderate", "Moderate", "Critical", "None"]
    assert values(out, "s")[-1] == "Early"


def test_freight_ratio_cap_and_flag(spark):
    df = spark.createDataFrame(
        [(5.0, 0.0), (5.0, None), (None, 10.0), (10.0, 10.0), (1000.04, 1000.0), (20.0, 0.01)],
        "f double, p double")
    ratio = labels.payment_freight_ratio("f", "p")
    out = df.select(labels.cap_ratio(ratio).alias("r"), labels.freight_flag(ratio).alias("flag"))
    assert values(out, "r") == [0.0, 0.0, None, 100.0, 100.0, 100.0]
    assert values(out, "flag") == ["OK", "OK", "OK", "OK", "OK", "Review"]


def test_cost_bands_and_regions(spark):
    df = spark.createDataFrame([(400.0, "AZ"), (401.0, "CA"), (800.0, "NY"), (801.0, None)],
                               "c double, s string")
    out = df.select(labels.cost_band("c").alias("band"), labels.sales_region("s").alias("region"))
    assert values(out, "band") == ["Low Cost", "Medium Cost", "Low Cost", "High Cost"]
    assert values(out, "region") == ["Midwest", "West", "Northeast", "Midwest"]


def test_cost_per_kilogram_of_zero_weight_is_null(spark):
    rows = [("S1", "C1", "X", "TX", "00001", "delivered", 10.0, 1.0, 25.0, 0, "A", "c", 0.0)]
    out = enrich_shipments(spark.createDataFrame(rows, RAW_SCHEMAS["shipments"]))
    row = out.first()
    assert row.delivery_cost_per_kilogram is None
    assert row.order_value_with_tax == 27.12  # 25 + 2.125 = 27.125 -> 27.12 (half to even)


def test_fan_out_of_one_order(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2022-01-01 10:00:00", None, None, "2022-01-05 10:00:00",
          "2022-01-04 00:00:00"),
         ("o2", "c1", "delivered", "2022-01-01 10:00:00", None, None, "2022-01-03 10:00:00",
          "2022-01-04 00:00:00")], RAW_SCHEMAS["shop_orders"])
    customers = spark.createDataFrame([("c1", "u1", 1037, "x", "SP")], RAW_SCHEMAS["shop_customers"])
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", "2022-01-02 00:00:00", 10.0, 5.0),
         ("o1", 2, "p1", "s1", "2022-01-02 00:00:00", 10.0, 5.0)], RAW_SCHEMAS["order_items"])
    pays = spark.createDataFrame([("o1", 1, "voucher", 1, 30.0), ("o1", 2, "voucher", 1, 70.0)],
                                 RAW_SCHEMAS["order_payments"])
    products = spark.createDataFrame([("p1", "cat", *[1.0] * 7)], RAW_SCHEMAS["products"])
    sellers = spark.createDataFrame([("s1", 1037, "city", "SP")], RAW_SCHEMAS["sellers"])
    trans = spark.createDataFrame([("other", "Other")], RAW_SCHEMAS["category_translation"])
    master = m.build_master(orders, customers, items, pays, products, sellers, trans)
    o1 = master.filter("order_id = 'o1'").collect()
    assert len(o1) == 4 and sum(r.payment_value for r in o1) == 200.0
    assert {r.customer_zip_code_prefix for r in o1} == {"1037"}
    (o2,) = master.filter("order_id = 'o2'").collect()
    assert (o2.product_category_name_english, o2.freight_ratio, o2.freight_flag) == \
        ("Unknown", 0.0, "OK")
    assert o2.days_late == -1 and o1[0].days_late == 1


def test_running_total_shares_equal_times(spark):
    s = summary_rows(spark, [
        ("a", ts("2022-01-01 10:00:00"), "SP", None, None, "x", 10.0, 1.0, 0),
        ("b", ts("2022-01-01 10:00:00"), "SP", None, None, "x", 20.0, 1.0, 0),
        ("c", ts("2022-01-03 09:00:00"), "SP", None, None, "x", 5.0, 1.0, 0),
        ("d", ts("2022-01-03 09:00:00"), "SP", None, None, "x", None, 1.0, 0)])
    out = reports.running_revenue(s).orderBy("order_id")
    assert values(out, "running_total") == [30.0, 30.0, 35.0]


def test_top_categories_keep_ties(spark):
    rows = []
    for cat, n in (("a", 9), ("b", 7), ("c", 5), ("d", 5), ("e", 1)):
        rows += [(f"{cat}{i}", ts("2022-01-01 00:00:00"), "SP", None, None, cat, 1.0, 1.0, 0)
                 for i in range(n)]
    out = reports.top_categories_per_state(summary_rows(spark, rows)).orderBy("state_rank", "product_category_name_english")
    assert values(out, "state_rank") == [1, 2, 3, 3]


def test_null_revenue_seller_ranks_first(spark):
    s = summary_rows(spark, [
        ("a", ts("2022-01-01 00:00:00"), "SP", "s1", "x", "c", 100.0, 1.0, 0),
        ("b", ts("2022-01-01 00:00:00"), "SP", "s2", "y", "c", None, 1.0, 0)])
    assert values(reports.top_sellers(s), "seller_id") == ["s2", "s1"]


def test_national_means_weigh_states_equally(spark):
    s = summary_rows(spark, [
        ("a", ts("2022-01-01 00:00:00"), "SP", None, None, "c", 1.0, 10.0, 0),
        ("b", ts("2022-01-01 00:00:00"), "SP", None, None, "c", 1.0, 10.0, 0),
        ("c", ts("2022-01-01 00:00:00"), "SP", None, None, "c", 1.0, 10.0, 0),
        ("d", ts("2022-01-01 00:00:00"), "RJ", None, None, "c", 1.0, 30.0, 0)])
    assert set(values(reports.state_freight_vs_national(s), "national_avg")) == {20.0}
    assert set(values(reports.rows_above_mean_freight(s), "avg_freight")) == {15.0}


def test_null_state_is_a_group_in_reports_but_not_in_scorecards(spark):
    s = summary_rows(spark, [("a", ts("2022-01-01 00:00:00"), None, None, None, "c", 1.0, 1.0, 3)])
    assert values(reports.state_mean_days_late(s), "customer_state") == [None]
    rows = [("S1", "C1", None, "TX", "00001", "delivered", 10.0, 1.0, 25.0, 0, "A", "c", 1.0)]
    shipments = enrich_shipments(spark.createDataFrame(rows, RAW_SCHEMAS["shipments"]))
    assert city_mean_cost(shipments).count() == 0


def test_growth_against_previous_observed_month(spark):
    rows = [(f"j{i}", ts("2022-01-05 00:00:00"), "SP", None, None, "c", 1.0, 1.0, 0) for i in range(4)]
    rows += [(f"m{i}", ts("2022-03-05 00:00:00"), "SP", None, None, "c", 1.0, 1.0, 0) for i in range(6)]
    out = reports.monthly_order_growth(summary_rows(spark, rows)).collect()
    assert [(r.order_month, r.prev_month_orders, r.pct_growth) for r in out] == \
        [("2022-01", None, None), ("2022-03", 4, 50.0)]


def test_delivered_mean_cost_ignores_row_order(spark):
    df = spark.createDataFrame([("1", "X", 50.0, 0, "cancelled", 1.0, 1.0),
                                ("2", "X", 100.0, 0, "delivered", 1.0, 1.0)],
                               RAW_SCHEMAS["zone_orders"])
    assert zones.mean_cost_delivered(df).first().mean_cost == 100.0
    assert zones.mean_cost_delivered(df.limit(0)).first().mean_cost == 0.0


def test_malformed_times_fail_the_cleaning_and_the_quarantine(spark):
    from latelens.plans.order_level import quarantined_orders

    # Made-up rows: o2 is not delivered and o3 is delivered; both carry broken time text.
    rows = [("o1", "c1", "delivered", "2022-01-01 10:00:00", None, None, "2022-01-05 10:00:00",
             "2022-01-04 00:00:00"),
            ("o2", "c1", "canceled", "2022-01-01 10:00:00", "not a time", None, None,
             "2022-01-04 00:00:00"),
            ("o3", "c1", "delivered", "2022-01-01 10:00:00", "01/02/2022", None,
             "2022-01-05 10:00:00", "2022-01-04 00:00:00")]
    orders = spark.createDataFrame(rows, RAW_SCHEMAS["shop_orders"])
    with pytest.raises(Exception):
        quarantined_orders(orders.filter("order_id <> 'o3'")).collect()
    with pytest.raises(Exception):
        m.clean_orders(orders.filter("order_id <> 'o2'")).collect()
    assert m.clean_orders(orders.filter("order_id = 'o1'")).count() == 1


def test_ratio_rounding_is_exact_for_sums_beyond_doubles(spark):
    import random

    from latelens.functions.rounding import ratio_hundredths

    r = random.Random(8)
    pairs = [(r.randint(2**55, 2**62), r.randint(10**10, 10**13)) for _ in range(300)]
    pairs += [(-5, 1000), (5, 1000), (0, 7), (2**62, 2**62), (3, 0), (-(2**60) - 1, 2**20)]
    rows = spark.createDataFrame(pairs, "n long, d long").select("n", "d", ratio_hundredths("n", "d").alias("q"))
    for n, d, q in rows.collect():
        want = None if d == 0 else (abs(n) * 200 + d) // (2 * d) * (-1 if n < 0 else 1)
        assert q == want
