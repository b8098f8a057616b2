"""Dashboard tables, places and payment checks on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from latelens.plans import dashboard, lateness, models, payments, places, reviews
from latelens.plans.order_level import delivered_orders
from latelens.queries import dashboard as queries
from latelens.queries.models import delivery_days_prediction, delivery_zone_clusters
from latelens.sources.raw import RAW_SCHEMAS, RawTables

from .compare import assert_same_bag
from .conftest import duck


def table(spark, name: str, *rows: dict):
    """Rows of a raw table; columns that are not given are null."""
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def order(order_id: str, bought: str, delivered: str | None, due: str, pickup: str | None = None,
          customer: str = "c", status: str = "delivered") -> dict:
    def time(day):
        return day and f"{day} 12:00:00"

    return {"order_id": order_id, "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": time(bought), "order_delivered_carrier_date": time(pickup),
            "order_delivered_customer_date": time(delivered), "order_estimated_delivery_date": f"{due} 00:00:00"}


def line(order_id: str, number: int = 1, product: str = "p", price: float = 1.0, freight: float | None = 0.5,
         seller: str = "s") -> dict:
    return {"order_id": order_id, "order_item_id": number, "product_id": product, "seller_id": seller,
            "price": price, "freight_value": freight, "shipping_limit_date": "2022-01-01 00:00:00"}


def as_dict(df, *keys: str) -> dict:
    found = df.collect()
    rows = {tuple(r[k] for k in keys): tuple(v for c, v in r.asDict().items() if c not in keys) for r in found}
    assert len(rows) == len(found), "a key occurs twice"
    return rows


@pytest.fixture(scope="module")
def cube(spark):
    orders = table(
        spark, "shop_orders",
        order("two", "2022-01-05", "2022-01-20", "2022-01-10", customer="sp"),
        order("two", "2022-01-05", "2022-01-20", "2022-01-10", customer="sp"),
        order("bare", "2022-01-07", "2022-01-08", "2022-01-10", customer="nobody"),
        order("feb", "2022-02-07", "2022-02-09", "2022-02-10", customer="sp"),
        order("open", "2022-02-07", None, "2022-02-10", customer="sp"))
    items = table(spark, "order_items", line("two", 1, "toy", 10.0), line("two", 1, "toy", 10.0),
                  line("two", 2, "toy", 2.5), line("two", 3, "pen", 1.25), line("feb", 1, "new", 4.0),
                  line("open", 1, "toy", 99.0))
    products = table(spark, "products", {"product_id": "toy", "product_category_name": "b"},
                     {"product_id": "pen", "product_category_name": "l"},
                     {"product_id": "new", "product_category_name": "untold"})
    names = table(spark, "category_translation",
                  {"product_category_name": "b", "product_category_name_english": "toys"},
                  {"product_category_name": "l", "product_category_name_english": "pens"})
    customers = table(spark, "shop_customers", {"customer_id": "sp", "customer_state": "SP"})
    return as_dict(dashboard.delivery_kpi_cube(orders, customers, items, products, names),
                   "order_month", "customer_state", "category")


def test_cube_counts_an_order_once_in_each_subtotal(cube):
    # Columns: orders, late orders, late rate, mean days late, goods value.
    assert cube["2022-01", "SP", "toys"] == (1, 1, 100.0, 10.0, 12.5)
    assert cube["2022-01", "SP", "pens"] == (1, 1, 100.0, 10.0, 1.25)
    assert cube["2022-01", "SP", "All"] == (1, 1, 100.0, 10.0, 13.75)
    assert cube["All", "All", "All"] == (3, 1, 33.33, 2.33, 17.75)


def test_cube_keeps_a_null_state_apart_from_the_total(cube):
    assert cube["2022-01", None, "All"] == (1, 0, 0.0, -2.0, None)
    assert cube["All", None, "Unknown"] == (1, 0, 0.0, -2.0, None)
    assert cube["2022-01", "All", "All"][0] == 2
    assert cube["All", "All", "Unknown"] == (2, 0, 0.0, -1.5, 4.0)
    # Rows by month, state and category; by two of them; by one; and the total.
    assert len(cube) == 4 + (3 + 4 + 4) + (2 + 2 + 3) + 1


def test_orders_in_transit_on_every_day(spark):
    orders = table(
        spark, "shop_orders",
        order("a", "2022-01-01", "2022-01-05", "2022-01-03", pickup="2022-01-02"),
        order("a", "2022-01-01", "2022-01-05", "2022-01-03", pickup="2022-01-02"),
        order("early", "2022-01-01", "2022-01-03", "2022-02-20", pickup="2022-01-02"),
        order("same day", "2022-01-01", "2022-01-08", "2022-01-01", pickup="2022-01-08"),
        order("before pickup", "2022-01-01", "2022-01-03", "2022-01-01", pickup="2022-01-04"),
        order("no pickup", "2021-01-01", "2021-01-03", "2021-01-01"),
        order("open", "2020-01-01", None, "2020-01-01", pickup="2020-01-04"))
    days = as_dict(dashboard.daily_orders_in_transit(orders), "day")
    # Columns: picked up, delivered, in transit, overdue.
    assert days == {(dt.date(2022, 1, day),): counts for day, counts in {
        2: (2, 0, 2, 0), 3: (0, 2, 1, 1), 4: (1, 0, 1, 1), 5: (0, 1, 0, 0), 6: (0, 0, 0, 0), 7: (0, 0, 0, 0),
        8: (1, 1, 0, 0)}.items()}
    assert dashboard.daily_orders_in_transit(orders.limit(0)).count() == 0


def test_cohorts_follow_persons_not_customer_ids(spark):
    orders = table(
        spark, "shop_orders",
        order("b", "2021-11-05", "2021-11-20", "2021-11-10", customer="ann-1"),
        order("a", "2021-11-05", "2021-11-06", "2021-11-10", customer="ann-2"),
        order("c", "2022-02-01", "2022-02-20", "2022-02-10", customer="ann-1"),
        order("c", "2022-02-01", "2022-02-20", "2022-02-10", customer="ann-1"),
        order("d", "2022-02-09", "2022-02-10", "2022-02-20", customer="ann-2"),
        order("e", "2021-11-30", "2021-12-01", "2021-12-20", customer="bob"),
        order("f", "2021-11-30", "2021-12-25", "2021-12-20", customer="eve"),
        order("g", "2021-11-30", "2021-12-01", "2021-12-20", customer="unknown"))
    customers = table(spark, "shop_customers", *(
        {"customer_id": c, "customer_unique_id": c.split("-")[0]} for c in ("ann-1", "ann-2", "bob", "eve")))
    found = as_dict(dashboard.customer_return_cohorts(orders, customers), "first_month", "first_late", "months_since")
    assert found == {("2021-11", False, 0): (2, 2, 100.0), ("2021-11", False, 3): (1, 2, 50.0),
                     ("2021-11", True, 0): (1, 1, 100.0)}


def test_city_spellings_share_a_name_within_their_state(spark):
    spellings = ["São Paulo", "São Paulo", "sao paulo", "SAO  PAULO ", "São Paulo / sp", "são paulo/SP/x",
                 "Osasco", None]
    customers = table(spark, "shop_customers", *({"customer_state": "SP", "customer_city": c} for c in spellings))
    sellers = table(spark, "sellers", {"seller_state": "RJ", "seller_city": "sao paulo"},
                    {"seller_state": None, "seller_city": "OSASCO"})
    places_seen = table(spark, "geolocation", {"geolocation_state": "SP", "geolocation_city": "sao paulo"},
                        {"geolocation_state": "SP", "geolocation_city": "osaço"})
    names = as_dict(places.standard_city_names(customers, sellers, places_seen), "state", "spelling")
    # The accented form occurs three times in one encoding and once in another, the bare form three times.
    assert {n for (state, s), (n, _) in names.items() if state == "SP" and s.lower()[:1] == "s"} == {"sao paulo"}
    assert names["SP", "São Paulo"] == ("sao paulo", 2) and names["SP", "sao paulo"] == ("sao paulo", 2)
    assert names["RJ", "sao paulo"] == ("sao paulo", 1) and names[None, "OSASCO"] == ("osasco", 1)
    assert names["SP", "osaço"] == ("osaço", 1) and names["SP", "Osasco"] == ("osasco", 1)
    assert sum(uses for _, uses in names.values()) == 11


def test_distance_of_known_places(spark):
    ends = spark.createDataFrame([(-23.5505, -46.6333, -22.9068, -43.1729), (10.0, 0.0, 10.0, 0.0),
                                  (0.0, 0.0, 0.0, 180.0), (1.0, None, 0.0, 0.0)], "a double, b double, c double, d double")
    km = [r.km for r in ends.select(places.distance_km(*map(F.col, "abcd")).alias("km")).collect()]
    assert km[0] == pytest.approx(360.7, abs=0.5) and km[1] == 0 and km[3] is None
    assert km[2] == pytest.approx(math.pi * 6371)


def test_lines_of_unknown_places_form_their_own_band(spark):
    orders = table(spark, "shop_orders", order("x", "2022-01-05", "2022-01-20", "2022-01-10", customer="near"),
                   order("y", "2022-01-05", "2022-01-06", "2022-01-10", customer="lost"))
    items = table(spark, "order_items", line("x", 1, seller="here", freight=1.0), line("x", 2, seller="far", freight=None),
                  line("x", 3, seller="here", freight=1.01), line("y", 1, seller="here"), line("x", 4, seller="gone"))
    customers = table(spark, "shop_customers", {"customer_id": "near", "customer_zip_code_prefix": 1},
                      {"customer_id": "lost", "customer_zip_code_prefix": 9})
    sellers = table(spark, "sellers", {"seller_id": "here", "seller_zip_code_prefix": 1},
                    {"seller_id": "far", "seller_zip_code_prefix": 2})
    seen = table(spark, "geolocation", *({"geolocation_zip_code_prefix": p, "geolocation_lat": lat,
                                          "geolocation_lng": -46.0} for p, lat in ((1, -23.0), (2, -20.0))))
    bands = as_dict(places.delivery_by_distance(orders, customers, items, sellers, seen), "from_km")
    # Columns: lines, orders, late orders, late rate, mean freight.
    assert bands == {(0,): (2, 1, 1, 100.0, 1.01), (250,): (1, 1, 1, 100.0, None), (None,): (2, 2, 1, 50.0, 0.5)}


def test_reconciliation_sets_unbalanced_orders_aside(spark, tmp_out):
    raw = os.path.join(tmp_out, "raw")
    day = ("2022-01-05", None, "2022-01-10")
    paid = [("even", 1, 1.5), ("even", 1, 1.5), ("low", 1, 0.7), ("low", 2, 0.79), ("high", 1, 1.51),
            ("unbilled", 1, 3.0), ("stray", 1, None)]
    tables = {
        "shop_orders": [order(o, *day, status="created") for o in ("even", "even", "low", "high", "unbilled", "unpaid", "none")],
        "order_items": [line(o) for o in ("even", "even", "low", "high", "unpaid", "lost")],
        "order_payments": [{"order_id": o, "payment_sequential": n, "payment_value": v} for o, n, v in paid]}
    for name, rows in tables.items():
        table(spark, name, *rows).write.parquet(f"{raw}/{name}.parquet")
    want = {("even",): (1.5, 1.5, 0.0, "balanced"), ("low",): (1.5, 1.49, -0.01, "underpaid"),
            ("high",): (1.5, 1.51, 0.01, "overpaid"), ("unbilled",): (None, 3.0, None, "no_lines"),
            ("unpaid",): (1.5, None, None, "no_payment"), ("none",): (None, None, None, "no_lines"),
            ("lost",): (1.5, None, None, "no_order"), ("stray",): (None, 0.0, None, "no_order")}
    assert as_dict(queries.payment_reconciliation(spark, raw, tmp_out), "order_id") == want
    aside = as_dict(spark.read.parquet(os.path.join(tmp_out, "unbalanced")), "order_id")
    assert aside == {k: v for k, v in want.items() if v[3] != payments.BALANCED}


def test_causes_of_late_orders(spark):
    def late(order_id: str, pickup: str | None) -> dict:
        return order(order_id, "2022-01-01", "2022-01-20", "2022-01-15", pickup=pickup)

    orders = table(spark, "shop_orders", late("carrier", "2022-01-04"), late("both", "2022-01-06"),
                   late("seller", "2022-01-11"), late("no pickup", None), late("no lines", "2022-01-06"),
                   order("on time", "2022-01-01", "2022-01-15", "2022-01-15", pickup="2022-01-11"))
    limits = [("carrier", 5), ("both", 1), ("both", 5), ("seller", 5), ("no pickup", 5), ("on time", 5)]
    items = table(spark, "order_items", *({"order_id": o, "order_item_id": i, "shipping_limit_date":
                                           f"2022-01-{day:02d} 00:00:00"} for i, (o, day) in enumerate(limits)))
    # Five and a half days late; the deadline is midnight of the fifth, pickups are at noon.
    assert as_dict(lateness.late_order_causes(orders, items), "order_id") == {
        ("carrier",): (5, 0.0, "carrier"), ("both",): (5, 1.5, "both"), ("seller",): (5, 6.5, "seller"),
        ("no pickup",): (5, None, "unknown"), ("no lines",): (5, None, "unknown")}


def test_zones_rank_from_the_worst_late_rate(spark):
    orders, customers, zones = [], [], []
    for zone, (late, total) in enumerate([(1, 2), (2, 4), (3, 4), (0, 1)]):
        zones.append((zone + 100, zone, float(zone), 1.0))
        for i in range(total):
            orders.append(order(f"{zone}-{i}", "2022-01-01", "2022-01-20" if i < late else "2022-01-05",
                                "2022-01-10", customer=f"{zone}-{i}"))
            customers.append({"customer_id": f"{zone}-{i}", "customer_zip_code_prefix": zone + 100})
    orders += [order("lost", "2022-01-01", "2022-01-20", "2022-01-10", customer="nobody"),
               order("far", "2022-01-01", "2022-01-20", "2022-01-10", customer="far")]
    customers.append({"customer_id": "far", "customer_zip_code_prefix": 999})
    centers = spark.createDataFrame(
        zones, "geolocation_zip_code_prefix long, zone long, zone_lat double, zone_lng double")
    found = as_dict(lateness.delivery_zone_performance(
        table(spark, "shop_orders", *orders), table(spark, "shop_customers", *customers), centers), "zone")
    assert {k[0]: (v[2], v[4], v[6]) for k, v in found.items()} == {
        0: (2, 50.0, 2), 1: (4, 50.0, 2), 2: (4, 75.0, 1), 3: (1, 0.0, 4), None: (2, 100.0, None)}
    assert found[None,][:2] == (None, None) and found[2,][:2] == (2.0, 1.0)


def test_zone_performance_matches_its_sql(spark, small_dir):
    zones = delivery_zone_clusters(spark, small_dir)
    r, con = RawTables(spark, small_dir), duck(small_dir)
    con.register("zones", zones.toPandas())
    assert_same_bag(lateness.delivery_zone_performance(r.shop_orders, r.shop_customers, zones), con,
                    lateness.zone_performance_sql("zones"), digits=6)


def test_overdue_orders_and_where_they_are_stuck(spark):
    def open_order(order_id: str, due: str, status: str = "shipped", **times) -> dict:
        return order(order_id, "2022-01-01", None, due, status=status) | times

    noon = "2022-01-02 12:00:00"
    orders = table(
        spark, "shop_orders", open_order("x", "2022-01-10", order_delivered_carrier_date=noon),
        open_order("x", "2022-01-10", order_delivered_carrier_date=noon),
        open_order("y", "2022-01-16", order_approved_at=noon), open_order("z", "2022-01-19"),
        open_order("due today", "2022-01-20"), open_order("gone", "2022-01-10", status=" Canceled\t"),
        order("there", "2022-01-20", "2022-01-21", "2022-01-10", status="shipped"))
    customers = table(spark, "shop_customers", {"customer_id": "c", "customer_state": "SP"})
    items = table(spark, "order_items", line("x", 1, price=1.5), line("x", 1, price=1.5), line("x", 2, price=2.0))
    assert as_dict(lateness.undelivered_orders(orders, customers, items), "order_id") == {
        ("x",): ("SP", "carrier", 10, "Critical", 3.5), ("y",): ("SP", "seller", 4, "Moderate", None),
        ("z",): ("SP", "payment", 1, "Minor", None)}
    assert lateness.undelivered_orders(orders, customers, items, as_of="2022-01-12 00:00:00").count() == 1


def test_revenue_of_lines_adds_up_to_the_payments(spark):
    day = ("2022-01-01", "2022-01-05", "2022-01-10")
    orders = table(spark, "shop_orders", *(order(o, *day) for o in ("thirds", "free", "bare", "unpaid")),
                   order("open", "2022-01-01", None, "2022-01-10"))
    items = table(spark, "order_items", *(line("thirds", i, price=1.0, freight=None) for i in (1, 2, 3, 3)),
                  *(line("free", i, price=0.0, freight=0.0) for i in (1, 2)), line("unpaid"), line("open"))
    paid = [("thirds", 1, 0.75), ("thirds", 2, 0.25), ("thirds", 2, 0.25), ("free", 1, 0.05), ("bare", 1, 7.0)]
    payments_made = table(spark, "order_payments", *(
        {"order_id": o, "payment_sequential": n, "payment_value": v} for o, n, v in paid))
    found = as_dict(payments.line_revenue(orders, items, payments_made), "order_id", "order_item_id")
    assert {k: v[2:] for k, v in found.items()} == {
        ("thirds", 1): (1.0, 0.34), ("thirds", 2): (1.0, 0.33), ("thirds", 3): (1.0, 0.33),
        ("free", 1): (0.0, 0.03), ("free", 2): (0.0, 0.02), ("bare", None): (None, 7.0), ("unpaid", 1): (1.5, None)}


def test_smallest_order_value_that_carries_its_freight(spark):
    facts = spark.createDataFrame(
        [("SP", 10.0, 3.0), ("SP", 20.0, 3.5), ("SP", 20.0, 3.5), ("SP", 100.0, 10.0), ("SP", None, 1.0),
         ("RJ", 10.0, 5.0), (None, 10.0, None)], "customer_state string, goods_value double, freight_total double")
    # Freight is 20 of 150 in SP, which is within 15% for all of its orders.
    assert as_dict(payments.minimum_order_values(facts), "customer_state") == {
        ("SP",): (4, 13.33, 10.0, 0), ("RJ",): (1, 50.0, None, None), (None,): (1, 0.0, 10.0, 0)}
    dearer = facts.where("customer_state = 'SP' AND goods_value < 100")
    assert as_dict(payments.minimum_order_values(dearer), "customer_state") == {("SP",): (3, 20.0, None, None)}
    with_large = dearer.unionByName(spark.createDataFrame([("SP", 50.0, 6.5)], facts.schema))
    assert as_dict(payments.minimum_order_values(with_large), "customer_state") == {("SP",): (4, 16.5, 20.0, 1)}


def test_promise_holds_for_95_percent_of_past_orders(spark):
    def taking(days: int, order_id: str, bought: str = "2023-01-01") -> dict:
        start = dt.date.fromisoformat(bought)
        return order(order_id, bought, str(start + dt.timedelta(days)), str(start + dt.timedelta(10)))

    orders = [taking(3 if i < 19 else 30, f"past{i}") for i in range(20)]
    orders += [taking(days, f"later{days}", "2023-07-01") for days in (2, 4, 12)]
    sellers = table(spark, "sellers", {"seller_id": "s", "seller_state": "SP"}, {"seller_id": "t", "seller_state": "RJ"})
    items = table(spark, "order_items", *(line(o["order_id"], n) for o in orders for n in (1, 2)), line("later4", 3, seller="t"))
    customers = table(spark, "shop_customers", {"customer_id": "c", "customer_state": "BA"})
    lanes = as_dict(lateness.delivery_promise_backtest(table(spark, "shop_orders", *orders), customers, items, sellers),
                    "seller_state")
    # One of three later orders missed its estimate, two the promise of three days.
    assert lanes == {("SP",): ("BA", 20, 3, 3, 10.0, 33.33, 66.67), ("RJ",): ("BA", 0, None, 1, 10.0, 0.0, None)}


def test_words_of_late_reviews(spark):
    orders = table(spark, "shop_orders", order("late", "2022-01-01", "2022-01-20", "2022-01-10"),
                   order("fine", "2022-01-01", "2022-01-05", "2022-01-10"))
    written = [("a", "late", "Não chegou!", "nao CHEGOU 2x"), ("a", "late", "Não chegou!", "nao CHEGOU 2x"),
               ("b", "late", None, "chegou"), ("c", "fine", "ok", None), ("d", "fine", None, "chegou"), ("e", "fine", None, "10/10")]
    given = table(spark, "order_reviews", *({"review_id": r, "order_id": o, "review_comment_title": t,
                                             "review_comment_message": m} for r, o, t, m in written))
    found = as_dict(reviews.late_review_words(orders, given), "word")
    assert {word: v[:4] for (word,), v in found.items()} == {
        "nao": (1, 0, 50.0, 0.0), "x": (1, 0, 50.0, 0.0), "chegou": (2, 1, 100.0, 50.0), "ok": (0, 1, 0.0, 50.0)}
    assert found["nao",][4] == round(2 * (math.log(2) + math.log(2 / 3) + 2 * math.log(4 / 3)), 2)


def test_predicted_days_beat_the_median(spark, mid_dir):
    days = delivered_orders(RawTables(spark, mid_dir).shop_orders).toPandas()
    days["took"] = (days.order_delivered_customer_date - days.order_purchase_timestamp).dt.total_seconds() / 86400
    later = days.order_purchase_timestamp >= models.SCORING_START
    found = delivery_days_prediction(spark, mid_dir).toPandas()
    assert sorted(found.order_id) == sorted(days.order_id[later]) and (found.predicted_days >= 0).all()
    both = found.merge(days, on="order_id")
    error = (both.predicted_days - both.took).abs().mean()
    assert error <= 0.9 * (both.took - days.took[~later].median()).abs().mean()
