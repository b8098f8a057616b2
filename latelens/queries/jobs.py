"""Write jobs: exports, the generic ETL job, the report run and the master merge.

Each takes ``(spark, raw_dir)`` plus keyword options for its output
locations, which default to stable folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.functions.timeparse import order_month
from latelens.operators.versioned import current_parts, read_current, replace_parts
from latelens.plans import reports
from latelens.plans.jobs import differing_groups, etl_transform
from latelens.plans.master import build_master
from latelens.plans.scorecards import enrich_shipments, region_courier_report
from latelens.queries.delivery import orders_master, orders_summary, summary_dir
from latelens.session import Rounds, job_dir
from latelens.sources import jdbc
from latelens.sources.files import read_csv_typed, write_counted, write_csv
from latelens.sources.raw import RawTables, read_raw

log = logging.getLogger(__name__)


def master_csv_export(spark: SparkSession, raw_dir: str, output: str | None = None) -> DataFrame:
    """Write the master as a folder of headed CSV files, replacing any earlier
    export; return (rows_written, columns_written)."""
    path = output or job_dir(spark, "orders_master_csv", raw_dir)
    master = orders_master(spark, raw_dir)
    rows = write_csv(master, path)
    return spark.createDataFrame([(rows, len(master.columns))],
                                 "rows_written bigint, columns_written bigint")


def master_csv_reload(spark: SparkSession, raw_dir: str, output: str | None = None) -> DataFrame:
    """Export the master as CSV and return the files read back with declared column types.

    The result equals the master. A value that does not fit its type fails the job.
    """
    path = output or job_dir(spark, "orders_master_reload", raw_dir)
    master_csv_export(spark, raw_dir, path)
    return read_csv_typed(spark, path, orders_master(spark, raw_dir).schema)


def master_table_load(spark: SparkSession, raw_dir: str, url: str,
                      properties: dict[str, str], table: str = "orders_master") -> DataFrame:
    """Replace ``table`` in an external database with the master rows; return
    (table_name, rows_loaded). Connection settings come from the caller."""
    rows = jdbc.replace_table(orders_master(spark, raw_dir), url, table, properties)
    return spark.createDataFrame([(table, rows)], "table_name string, rows_loaded bigint")


def scorecard_export(spark: SparkSession, raw_dir: str, output: str | None = None,
                     fmt: str = "parquet") -> DataFrame:
    """Publish the region and courier scorecard to a folder (Parquet or headed
    CSV), replacing earlier content, and return the published rows."""
    path = output or job_dir(spark, f"courier_report_{fmt}", raw_dir)
    report = region_courier_report(enrich_shipments(read_raw(spark, raw_dir, "shipments")))
    if fmt == "csv":
        write_csv(report, path)
        return read_csv_typed(spark, path, report.schema)
    write_counted(report, path, fmt)
    return spark.read.format(fmt).load(path)


# Settings of the generic ETL job as first used: payments, no time columns,
# the payment type filled with text, value and installments with 0, and a
# has_value flag.
ETL_DEFAULTS = {
    "source": "order_payments",
    "time_cols": (),
    "text_fill": ("payment_type",),
    "number_fill": ("payment_value", "payment_installments"),
    "flag_source": "payment_value",
    "flag_name": "has_value",
}


def etl_job(spark: SparkSession, raw_dir: str, target: str | None = None,
            **settings) -> DataFrame:
    """Extract one raw table, parse listed times, fill listed nulls, add a
    yes/no flag and replace the target table; returns the loaded table.

    Settings (keyword arguments) override ``ETL_DEFAULTS``.
    """
    cfg = {**ETL_DEFAULTS, **settings}
    source = cfg["source"]
    path = target or job_dir(spark, f"etl_{source}", raw_dir)
    out = etl_transform(read_raw(spark, raw_dir, source), cfg["time_cols"], cfg["text_fill"],
                        cfg["number_fill"], cfg["flag_source"], cfg["flag_name"])
    rows = write_counted(out, path)
    log.info("etl_job: %d rows of %s loaded into %s", rows, source, path)
    return spark.read.parquet(path)


def delivery_reports_run(spark: SparkSession, raw_dir: str, summary_root: str | None = None,
                         output: str | None = None, parallelism: int = 4) -> DataFrame:
    """Run the twenty reports over the published reporting relation and write
    each to its own folder ``<output>/<report>``, replacing the previous run.

    The relation is read from ``summary_root`` (by default where
    ``orders_summary`` publishes it); the run fails if there is none and never
    builds it. All reports read the version that was current when the run
    began. They are independent jobs and are submitted from a small thread
    pool, so the cluster works on several at once; the eleven per-state reports
    share one per-state aggregate. Returns (report_name, rows_written).
    """
    root = output or job_dir(spark, "delivery_reports", raw_dir)
    published = summary_root or summary_dir(spark, raw_dir)
    summary = read_current(spark, published)
    if summary is None:
        raise LookupError(f"nothing is published at {published}; run orders_summary first")
    # Eleven reports are functions of one per-state aggregate (a row per state):
    # scan the relation for it once and keep it, instead of once per report.
    stats = reports.order_stats(summary, [reports.STATE]).persist()

    def run(name: str) -> tuple[str, int]:
        transform = reports.REPORTS[name]
        result = (transform(summary, stats=stats) if name in reports.STATE_REPORTS
                  else transform(summary))
        return name, write_counted(result, posixpath.join(root, name))

    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            written = list(pool.map(run, reports.REPORTS))
    finally:
        stats.unpersist()
    return spark.createDataFrame(written, "report_name string, rows_written bigint")


def publish_and_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the reporting relation of the current raw tables, then run all reports over it."""
    orders_summary(spark, raw_dir)
    return delivery_reports_run(spark, raw_dir)


def master_upsert(spark: SparkSession, raw_dir: str, batch_dir: str | None = None,
                  table_root: str | None = None) -> DataFrame:
    """Merge a batch of raw orders (with their lines and payments) into the
    stored master and return the table after the merge.

    The batch's ``shop_orders``, ``order_items`` and ``order_payments`` are
    read from ``batch_dir`` (default: ``raw_dir`` itself, i.e. everything as
    one batch); customers, products, sellers and translations are the current
    full tables of ``raw_dir``. A batch order that is no longer delivered, or
    lost its delivery time, leaves the table.

    The table lives at ``table_root`` by purchase month. Only months whose rows
    change are written anew, so merging a batch again writes nothing, and a
    stopped merge leaves the previous version in place.
    """
    root = table_root or job_dir(spark, "orders_master_by_month", raw_dir)
    full, batch = RawTables(spark, raw_dir), RawTables(spark, batch_dir or raw_dir)
    fresh = build_master(batch.shop_orders, full.shop_customers, batch.order_items,
                         batch.order_payments, full.products, full.sellers,
                         full.category_translation)
    month = F.coalesce(order_month("order_purchase_timestamp"), F.lit("none"))
    stored = current_parts(spark, root)
    if stored is None:
        replace_parts(fresh, root, month)
        return current_parts(spark, root).read(spark)

    scratch = Rounds("master_batch")
    fresh = scratch.keep(fresh)
    merged = batch.shop_orders.select("order_id").distinct()
    # Where the batch's orders are stored now: a scan of two columns.
    held = (stored.read(spark).select("order_id", month.alias("month"))
            .join(merged, "order_id", "left_semi").select("month").distinct())
    replaced = differing_groups(
        stored.read(spark, [row.month for row in held.collect()]).join(merged, "order_id", "left_semi"),
        fresh, month)
    if replaced:
        others = stored.read(spark, replaced).join(merged, "order_id", "left_anti")
        version = replace_parts(others.unionByName(fresh.where(month.isin(replaced))), root, month, replaced)
        log.info("master_upsert: version %d at %s replaces %d months", version, root, len(replaced))
    scratch.remove(spark)
    return current_parts(spark, root).read(spark)


def ingest_csv(spark: SparkSession, csv_paths: dict[str, str], raw_dir: str,
               multiline_tables: tuple[str, ...] = ("order_reviews",)) -> DataFrame:
    """Land headed CSV exports as the typed Parquet raw tables every other job
    reads; ``csv_paths`` maps a raw table name to its CSV file or folder.
    Returns (table_name, rows) for what was written."""
    from latelens.sources.raw import read_raw_csv, table_path

    written = []
    for table, path in csv_paths.items():
        df = read_raw_csv(spark, path, table, multiline=table in multiline_tables)
        written.append((table, write_counted(df, table_path(raw_dir, table))))
    return spark.createDataFrame(written, "table_name string, rows bigint")
