"""Sketches and models over the delivery data: approximate distinct counts and
quantiles, delivery-zone clustering, a late-delivery classifier, a regression of
delivery times and an order volume forecast."""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.functions.timeparse import days_between, order_month
from latelens.operators.kmeans import weighted_kmeans
from latelens.plans.order_level import delivered_orders, distinct_lines, zip_prefix_centroids
from latelens.session import materialize, shared_dir

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_customer_count_by_state(customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons per customer state, in one pass.

    Each task keeps a fixed-size HyperLogLog++ sketch per state and only the
    sketches are shuffled, so memory does not grow with the number of persons.
    """
    return (customers.groupBy("customer_state")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_customers")))


def approx_delivery_delay_quantiles(orders: DataFrame, customers: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of days late per customer state.

    A mergeable quantile sketch per state returns actual days_late values
    whose rank is within n / accuracy of the exact one.
    """
    rows = delivered_orders(orders).join(
        customers.select("customer_id", "customer_state"), "customer_id", "left")
    q = F.percentile_approx("days_late", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders",
                    *[F.col("_q")[i].cast("long").alias(n)
                      for i, n in enumerate(("p50", "p90", "p99"))]))


# Number of delivery zones and Lloyd rounds of the zone clustering.
ZONES = 20
ZONE_ROUNDS = 30
# Points assigned per task in each clustering round.
PREFIXES_PER_TASK = 50_000


def delivery_zone_clusters(geolocation: DataFrame, k: int = ZONES,
                           rounds: int = ZONE_ROUNDS) -> DataFrame:
    """Group ZIP-prefix centroids into ``k`` zones by point-weighted k-means.

    Start centers are the ``k`` prefixes with most points (ties to the smaller
    prefix), numbered in that order; fewer prefixes give one zone each.
    """
    spark = geolocation.sparkSession
    cached = zip_prefix_centroids(geolocation).persist()
    try:
        # ZIP prefixes are a bounded domain (at most 10^5 five-digit prefixes), so
        # the rounds read a few partitions of at most PREFIXES_PER_TASK points
        # each instead of paying for many near-empty tasks per round.
        parts = max(1, math.ceil(cached.count() / PREFIXES_PER_TASK))
        prefixes = cached.coalesce(parts)
        seeds = (prefixes.orderBy(F.desc("points"), F.asc("geolocation_zip_code_prefix"))
                 .limit(k).select("lat", "lng").collect())
        assigned, centers = weighted_kmeans(prefixes, "lat", "lng", "points",
                                            [(r["lat"], r["lng"]) for r in seeds], rounds)
        table = spark.createDataFrame([(i, cx, cy) for i, (cx, cy) in enumerate(centers)],
                                      "zone long, zone_lat double, zone_lng double")
        result = (assigned.join(F.broadcast(table), "zone")
                  .select("geolocation_zip_code_prefix", "zone", "zone_lat", "zone_lng"))
        # Materialise in the shared folder before the cache goes.
        return materialize(result, "delivery_zones")
    finally:
        cached.unpersist()


# ---------------------------------------------------------------------------
# Late-delivery classifier.

# Orders purchased before this day train the model; later ones are scored.
SCORING_START = "2023-07-01"


def order_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                   sellers: DataFrame) -> DataFrame:
    """Features known at purchase time, one row per delivered order, plus what models learn:
    ``label`` (1 if it arrived late) and ``delivery_days`` (purchase to delivery).

    Customer state, purchase month and weekday, the promised delivery window,
    the order's lines, goods value, freight and its sellers' states. Delivery
    and carrier times are never used.
    """
    base = (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .select("order_id", "customer_state", "order_purchase_timestamp",
                    F.month("order_purchase_timestamp").alias("purchase_month"),
                    F.dayofweek("order_purchase_timestamp").alias("purchase_weekday"),
                    days_between("order_purchase_timestamp", "order_estimated_delivery_date")
                    .alias("promised_days"),
                    (F.col("days_late") > 0).cast("double").alias("label"),
                    days_between("order_purchase_timestamp", "order_delivered_customer_date")
                    .alias("delivery_days")))
    lines = (distinct_lines(items)
             .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
             .join(base.select("order_id", "customer_state"), "order_id")
             .groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum("price").alias("goods_value"),
                  F.sum(F.coalesce("freight_value", F.lit(0.0))).alias("freight"),
                  F.count_distinct("seller_state").alias("seller_states"),
                  F.avg((F.col("seller_state") == F.col("customer_state")).cast("double"))
                  .alias("same_state_share"),
                  F.min("seller_state").alias("seller_state")))
    return (base.join(lines, "order_id", "left")
            .fillna({"lines": 0, "goods_value": 0.0, "freight": 0.0, "seller_states": 0,
                     "same_state_share": 0.0})
            .fillna({"customer_state": "?", "seller_state": "?"}))


def _on_features(model):
    """``model`` behind the steps that turn order features into its ``features`` vector."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    cats = ["customer_state", "seller_state", "purchase_month", "purchase_weekday"]
    nums = ["promised_days", "lines", "goods_value", "freight", "seller_states",
            "same_state_share"]
    indexer = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in cats],
                            outputCols=[f"{c}_v" for c in cats], handleInvalid="keep")
    numeric = VectorAssembler(inputCols=nums, outputCol="_num", handleInvalid="keep")
    scaler = StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["_num_s"],
                               outputCol="features")
    return Pipeline(stages=[indexer, encoder, numeric, scaler, features, model])


def _saved_and_loaded(pipeline_model, spark, name):
    """Save the fitted pipeline in the shared folder and load it back.

    The saved model is an artifact that can be reused for later scoring; the
    loaded copy carries no training summary, which holds the session and must
    not travel inside tasks.
    """
    import uuid

    from pyspark.ml import PipelineModel

    path = posixpath.join(shared_dir(spark), "latelens", "models",
                          f"{name}-{uuid.uuid4().hex}")
    pipeline_model.write().save(path)
    return PipelineModel.load(path)


def _scored_orders(orders: DataFrame, customers: DataFrame, items: DataFrame, sellers: DataFrame,
                   scoring_start: str, model, name: str, output: Column) -> DataFrame:
    """(order_id, ``output``) for the delivered orders bought from ``scoring_start`` on, by ``model``
    fitted to those bought before."""
    # Every fitting stage and the scoring pass read the features: compute them once.
    feats = order_features(orders, customers, items, sellers).persist()
    try:
        cut = F.to_timestamp_ntz(F.lit(f"{scoring_start} 00:00:00"))
        train = feats.filter(F.col("order_purchase_timestamp") < cut)
        score = feats.filter(F.col("order_purchase_timestamp") >= cut)
        fitted = _saved_and_loaded(_on_features(model).fit(train), orders.sparkSession, name)
        return materialize(fitted.transform(score).select("order_id", output), f"{name}_scores")
    finally:
        feats.unpersist()


def late_delivery_classifier(orders: DataFrame, customers: DataFrame, items: DataFrame,
                             sellers: DataFrame, scoring_start: str = SCORING_START) -> DataFrame:
    """Train on delivered orders bought before ``scoring_start`` and return
    (order_id, late_probability) for those bought from then on.

    A distributed logistic regression over one-hot state, seller-state, month
    and weekday indicators and standardised numeric features.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    model = LogisticRegression(labelCol="label", maxIter=50, regParam=0.03, elasticNetParam=0.0)
    return _scored_orders(orders, customers, items, sellers, scoring_start, model, "late_delivery",
                          vector_to_array("probability")[1].alias("late_probability"))


def delivery_days_prediction(orders: DataFrame, customers: DataFrame, items: DataFrame,
                             sellers: DataFrame, scoring_start: str = SCORING_START) -> DataFrame:
    """Predict, from what is known at purchase, how many days an order takes to reach the customer.

    Learns from delivered orders bought before ``scoring_start`` and returns
    (order_id, predicted_days) for those bought from then on. A linear
    regression over the features of the late-delivery classifier; no prediction
    is below 0.
    """
    from pyspark.ml.regression import LinearRegression

    model = LinearRegression(labelCol="delivery_days", regParam=0.01, elasticNetParam=0.0)
    return _scored_orders(orders, customers, items, sellers, scoring_start, model, "delivery_days",
                          F.greatest("prediction", F.lit(0.0)).alias("predicted_days"))


# ---------------------------------------------------------------------------
# Order volume forecast.

# Months forecast beyond the last month with orders.
FORECAST_HORIZON = 6


def monthly_delivered_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_state, order_month, orders) for delivered orders."""
    return (delivered_orders(orders)
            .join(customers.select("customer_id", "customer_state"), "customer_id", "left")
            .groupBy("customer_state", order_month("order_purchase_timestamp").alias("order_month"))
            .agg(F.count(F.lit(1)).alias("orders")))


def order_volume_forecast(orders: DataFrame, customers: DataFrame,
                          horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Forecast delivered orders per customer state for the next ``horizon`` months.

    Per state a least-squares trend over the month index (closed form from
    five sums, so one aggregate fits every state at once) times a calendar
    month factor pooled over all states (actual / trend). Months without
    orders count as zero from a state's first month on.
    """
    monthly = monthly_delivered_orders(orders, customers).withColumn(
        "t", F.months_between(F.to_date(F.concat("order_month", F.lit("-01"))),
                              F.lit("2000-01-01").cast("date")).cast("long"))
    states = monthly.groupBy("customer_state").agg(F.min("t").alias("t0"))
    last = monthly.agg(F.max("t").alias("t1"))
    grid = states.withColumn("t1", last.select("t1").scalar())
    filled = (grid.select("customer_state", F.explode(F.sequence("t0", "t1")).alias("t"))
              .join(monthly.select(F.col("customer_state").alias("of_state"), F.col("t").alias("of_t"),
                                   "orders"),
                    F.col("customer_state").eqNullSafe(F.col("of_state"))
                    & (F.col("t") == F.col("of_t")), "left")
              .select("customer_state", "t", F.coalesce("orders", F.lit(0)).alias("orders")))
    fit = filled.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("t").alias("st"), F.sum("orders").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("orders")).alias("sty"),
        F.max("t").alias("t1"))
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den) \
        .otherwise(F.lit(0.0))
    model = fit.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st"))
                                                  / F.col("n"))
    trend = F.col("a") + F.col("b") * F.col("t")
    moy = F.pmod(F.col("t"), F.lit(12))
    seasonal = (filled.join(model.select(F.col("customer_state").alias("of_state"), "a", "b"),
                            F.col("customer_state").eqNullSafe(F.col("of_state")))
                .groupBy(moy.alias("moy"))
                .agg((F.sum("orders") / F.sum(F.greatest(trend, F.lit(1e-9)))).alias("factor")))
    future = model.select("customer_state", "a", "b",
                          F.explode(F.sequence(F.col("t1") + 1, F.col("t1") + horizon)).alias("t"))
    return (future.join(F.broadcast(seasonal), moy == F.col("moy"), "left")
            .select("customer_state",
                    F.date_format(F.add_months(F.lit("2000-01-01").cast("date"),
                                               F.col("t").cast("int")), "yyyy-MM")
                    .alias("order_month"),
                    F.greatest(trend * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
                    .alias("forecast_orders")))

