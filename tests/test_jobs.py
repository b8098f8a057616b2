"""Write jobs: export round trips, replacement on rerun, the report run and the
laws of the master merge."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from latelens.operators.versioned import (
    commit_new_version, current_parts, current_version, read_current, replace_parts)
from latelens.plans.jobs import etl_transform
from latelens.plans.master import MASTER_COLUMNS, SUMMARY_COLUMNS
from latelens.plans.reports import REPORTS
from latelens.queries import delivery, jobs
from latelens.sources.files import read_csv_typed, write_csv
from latelens.sources.raw import read_raw

from .compare import rows_of_spark


def bag(df):
    return Counter(rows_of_spark(df))


def test_master_csv_round_trip(spark, mid_dir, tmp_out):
    out = os.path.join(tmp_out, "csv")
    first = jobs.master_csv_export(spark, mid_dir, output=out).first()
    again = jobs.master_csv_export(spark, mid_dir, output=out).first()
    master = delivery.orders_master(spark, mid_dir)
    assert first.columns_written == len(MASTER_COLUMNS) == 39
    assert first.rows_written == again.rows_written == master.count()
    back = read_csv_typed(spark, out, master.schema)
    assert bag(back) == bag(master)
    assert back.filter(F.col("breach_severity") == "None").count() > 0


def test_csv_keeps_awkward_text(spark, tmp_out):
    # Made-up text with quotes, commas, line breaks, blanks and an empty string.
    rows = [("a,b", 'say "hi"', "line1\nline2", "  padded  ", ""), (None, "None", None, "x", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = os.path.join(tmp_out, "awkward")
    assert write_csv(df, path) == 2
    assert bag(read_csv_typed(spark, path, df.schema)) == bag(df)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_csv_values_of_another_type_fail(spark, tmp_out, ansi):
    write_csv(spark.createDataFrame([("a", "1"), ("b", None), ("c", "1.5")], "k string, n string"), tmp_out)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        numbers = read_csv_typed(spark, tmp_out, spark.createDataFrame([], "k string, n double").schema)
        assert sorted(rows_of_spark(numbers)) == [("a", 1.0), ("b", None), ("c", 1.5)]
        with pytest.raises(Exception, match="no bigint for n: 1.5"):
            read_csv_typed(spark, tmp_out, spark.createDataFrame([], "n long").schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_scorecard_export_replaces_content(spark, mid_dir, tmp_out):
    out = os.path.join(tmp_out, "report")
    first = bag(jobs.scorecard_export(spark, mid_dir, output=out))
    assert bag(jobs.scorecard_export(spark, mid_dir, output=out)) == first
    assert bag(jobs.scorecard_export(spark, mid_dir, output=out + "_csv", fmt="csv")) == first


def test_etl_fills_and_flags(spark):
    df = spark.createDataFrame([("o", 1, None, None, None), ("o", 2, "boleto", 3, 0.0),
                                ("p", 1, "voucher", 1, 12.5)],
                               "order_id string, payment_sequential long, payment_type string, "
                               "payment_installments long, payment_value double")
    out = etl_transform(df, (), ["payment_type"], ["payment_value", "payment_installments"],
                        "payment_value", "has_value").orderBy("order_id", "payment_sequential")
    assert [tuple(r) for r in out.collect()] == [
        ("o", 1, "Unknown", 0, 0.0, "No"), ("o", 2, "boleto", 3, 0.0, "No"),
        ("p", 1, "voucher", 1, 12.5, "Yes")]


def test_reports_run_reads_the_published_relation(spark, small_dir, mid_dir, tmp_out):
    published, out = os.path.join(tmp_out, "summary"), os.path.join(tmp_out, "reports")
    with pytest.raises(LookupError, match="nothing is published"):
        jobs.delivery_reports_run(spark, small_dir, summary_root=published, output=out)
    delivery.orders_summary(spark, mid_dir, output=published)
    delivery.orders_summary(spark, small_dir, output=published)
    # The raw tables named here are not those that were published, so the run can't have read them.
    written = {r.report_name: r.rows_written for r in jobs.delivery_reports_run(
        spark, mid_dir, summary_root=published, output=out).collect()}
    assert set(written) == set(REPORTS)
    for name, rows in written.items():
        found = bag(spark.read.parquet(os.path.join(out, name)))
        assert found == bag(getattr(delivery, name)(spark, small_dir)), name
        assert sum(found.values()) == rows


def test_published_relation_keeps_two_versions(spark, small_dir, tmp_out):
    master_path, published = os.path.join(tmp_out, "master"), os.path.join(tmp_out, "summary")
    delivery.orders_master_build(spark, small_dir, output=master_path)
    for _ in range(4):
        summary = delivery.orders_summary(spark, small_dir, master_path, published)
    assert current_version(spark, published) == 3
    assert len([f for f in os.listdir(published) if "=" in f]) == 2
    assert bag(summary) == bag(spark.table("orders_summary")) == bag(
        spark.read.parquet(master_path).select(*SUMMARY_COLUMNS))


def _write_batch(spark, raw_dir, folder, order_ids):
    """Copy the rows of the given orders from three raw tables into ``folder``."""
    for table in ("shop_orders", "order_items", "order_payments"):
        (read_raw(spark, raw_dir, table).join(order_ids, "order_id", "left_semi")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{table}.parquet")))


def test_master_merge_laws(spark, small_dir, tmp_out):
    ids = read_raw(spark, small_dir, "shop_orders").select("order_id").distinct()
    first = ids.filter(F.substring("order_id", 1, 1) < "8")
    second = ids.filter(F.substring("order_id", 1, 1) >= "4")
    b1, b2 = os.path.join(tmp_out, "b1"), os.path.join(tmp_out, "b2")
    _write_batch(spark, small_dir, b1, first)
    _write_batch(spark, small_dir, b2, second)
    table = os.path.join(tmp_out, "merged")
    jobs.master_upsert(spark, small_dir, batch_dir=b1, table_root=table)
    once = bag(jobs.master_upsert(spark, small_dir, batch_dir=b2, table_root=table))
    twice = bag(jobs.master_upsert(spark, small_dir, batch_dir=b2, table_root=table))
    full = bag(delivery.orders_master(spark, small_dir))
    assert once == twice == full
    assert current_version(spark, table) == 1, "the same batch again writes nothing"


def test_merge_writes_only_months_that_change(spark, small_dir, tmp_out):
    table, batch = os.path.join(tmp_out, "merged"), os.path.join(tmp_out, "batch")
    jobs.master_upsert(spark, small_dir, table_root=table)
    before = current_parts(spark, table).folders
    bought = F.substring("order_purchase_timestamp", 1, 7)
    march = (read_raw(spark, small_dir, "shop_orders")
             .where((bought == "2022-03") & (F.col("order_status") == "delivered")
                    & F.col("order_delivered_customer_date").isNotNull()).select("order_id").distinct())
    moved, gone, same = sorted(r.order_id for r in march.collect())[:3]
    _write_batch(spark, small_dir, batch, march.where(F.col("order_id").isin(moved, gone, same)))
    # One order is bought in May after all, one is canceled, one is sent again as it was.
    path = os.path.join(batch, "shop_orders.parquet")
    changed = read_raw(spark, batch, "shop_orders").withColumns({
        "order_purchase_timestamp": F.when(F.col("order_id") == moved, "2022-05-01 00:00:00")
        .otherwise(F.col("order_purchase_timestamp")),
        "order_status": F.when(F.col("order_id") == gone, "canceled").otherwise(F.col("order_status"))}).toPandas()
    spark.createDataFrame(changed, read_raw(spark, batch, "shop_orders").schema).write.mode("overwrite").parquet(path)
    merged = jobs.master_upsert(spark, small_dir, batch_dir=batch, table_root=table)
    after = current_parts(spark, table).folders
    assert {month for month in after if after[month] != before.get(month)} == {"2022-03", "2022-05"}
    assert merged.where(F.col("order_id") == gone).count() == 0
    assert {r.m for r in merged.where(F.col("order_id") == moved).select(
        F.date_format("order_purchase_timestamp", "yyyy-MM").alias("m")).collect()} == {"2022-05"}
    others = ~F.col("order_id").isin(moved, gone)
    assert bag(merged.where(others)) == bag(delivery.orders_master(spark, small_dir).where(others))


def test_partitioned_table_without_rows(spark, tmp_out):
    root = os.path.join(tmp_out, "parts")
    replace_parts(spark.range(0).toDF("x"), root, F.lit("a"))
    assert current_parts(spark, root).read(spark).columns == ["x"]
    replace_parts(spark.range(3).toDF("x"), root, F.col("x").cast("string"))
    replace_parts(spark.range(0).toDF("x"), root, F.lit("a"), ["0", "2", "none"])
    assert [r.x for r in current_parts(spark, root).read(spark).collect()] == [1]


def test_versioned_table_keeps_old_version_until_commit(spark, tmp_out):
    root = os.path.join(tmp_out, "versions")
    assert read_current(spark, root) is None
    commit_new_version(spark.range(3).toDF("x"), root)
    commit_new_version(spark.range(5).toDF("x"), root)
    assert read_current(spark, root).count() == 5


def test_csv_ingest_round_trip(spark, small_dir, tmp_out):
    from latelens.sources.raw import MARKETPLACE_TABLES, FLAT_TABLES

    csv_paths = {}
    for table in MARKETPLACE_TABLES + FLAT_TABLES:
        path = os.path.join(tmp_out, "csv", table)
        write_csv(read_raw(spark, small_dir, table), path)
        csv_paths[table] = path
    landed = os.path.join(tmp_out, "raw")
    counts = {r.table_name: r.rows for r in jobs.ingest_csv(spark, csv_paths, landed).collect()}
    for table in csv_paths:
        original = read_raw(spark, small_dir, table)
        assert counts[table] == original.count()
        assert bag(read_raw(spark, landed, table)) == bag(original), table


def test_csv_missing_tokens(spark, tmp_out):
    from latelens.sources.raw import read_raw_csv

    path = os.path.join(tmp_out, "payments.csv")
    with open(path, "w") as fh:
        fh.write("payment_value,order_id,payment_sequential,payment_type,payment_installments\n")
        fh.write("12.5,o1,1,voucher,1\nNA,o2,1,,2\n")
    out = read_raw_csv(spark, path, "order_payments", missing=("", "NA")).orderBy("order_id").collect()
    assert [(r.order_id, r.payment_value, r.payment_type) for r in out] == \
        [("o1", 12.5, "voucher"), ("o2", None, None)]


def test_job_folders_are_stable_across_applications(spark):
    from latelens.session import job_dir, shared_dir

    def bare(path):
        return path.split(":", 1)[1] if path.startswith("file:") else path

    base = bare(shared_dir(spark))
    per_app = bare(spark.sparkContext.getCheckpointDir())
    assert per_app.startswith(base)
    assert job_dir(spark, "x", "/data/raw") == job_dir(spark, "x", "/data/raw/")
    assert not bare(job_dir(spark, "x", "/data/raw")).startswith(per_app)
