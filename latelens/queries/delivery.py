"""The master build, the reporting relation and the twenty delivery reports,
each runnable over a folder of raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from latelens.operators.versioned import commit_new_version, read_current
from latelens.plans import reports
from latelens.plans.master import master_from_raw, summary_of
from latelens.session import job_dir
from latelens.sources.files import write_counted
from latelens.sources.raw import RawTables

log = logging.getLogger(__name__)

# Name under which the reporting relation is published for SQL users.
SUMMARY_VIEW = "orders_summary"


def orders_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The master table as a lazy plan over the raw tables (nothing written)."""
    return master_from_raw(RawTables(spark, raw_dir))


def write_master(master: DataFrame, path: str) -> int:
    """Write the master as Parquet, replacing an earlier table; return its row count.

    The count comes from the written files' footers, not from a second pass
    over the joins.
    """
    rows = write_counted(master, path)
    log.info("orders_master: %d rows written to %s", rows, path)
    return rows


def orders_master_build(spark: SparkSession, raw_dir: str, output: str | None = None) -> DataFrame:
    """Build the master from the raw tables, write it and return the stored table.

    ``output`` defaults to a folder under ``spark.checkpoint.dir`` keyed by the
    input folder, so reruns replace the same table.
    """
    path = output or job_dir(spark, "orders_master", raw_dir)
    write_master(orders_master(spark, raw_dir), path)
    return spark.read.parquet(path)


def summary_dir(spark: SparkSession, raw_dir: str) -> str:
    """Where the reporting relation of ``raw_dir`` is published by default."""
    return job_dir(spark, SUMMARY_VIEW, raw_dir)


def orders_summary(spark: SparkSession, raw_dir: str, master_path: str | None = None,
                   output: str | None = None) -> DataFrame:
    """Publish the reporting relation and return it as stored.

    It is projected from the master table at ``master_path``, or from the raw
    tables where none is given, and replaces the relation at ``output`` in one
    step: readers see the old or the new one. SQL users of the session find it
    as the view ``orders_summary``.
    """
    root = output or summary_dir(spark, raw_dir)
    master = spark.read.parquet(master_path) if master_path else orders_master(spark, raw_dir)
    version = commit_new_version(summary_of(master), root, keep=2)
    log.info("orders_summary: version %d published at %s", version, root)
    summary = read_current(spark, root)
    summary.createOrReplaceTempView(SUMMARY_VIEW)
    return summary


def _report(name: str):
    transform = reports.REPORTS[name]

    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        master = master_from_raw(RawTables(spark, raw_dir),
                                 products=name in reports.NEEDS_PRODUCTS,
                                 sellers=name in reports.NEEDS_SELLERS,
                                 customers=name not in reports.NEEDS_NO_CUSTOMERS)
        return transform(summary_of(master))

    run.__name__ = name
    run.__qualname__ = name
    run.__doc__ = (f"{transform.__doc__.strip().splitlines()[0]}\n\n"
                   "Runs over the master built lazily from the raw tables in ``raw_dir``,\n"
                   "joining only the lookups whose columns the report reads.")
    return run


orders_by_delivery_status = _report("orders_by_delivery_status")
state_mean_days_late = _report("state_mean_days_late")
top_late_states = _report("top_late_states")
states_over_late_threshold = _report("states_over_late_threshold")
severity_mean_days_late = _report("severity_mean_days_late")
top_freight_categories = _report("top_freight_categories")
state_business_summary = _report("state_business_summary")
busy_slow_states = _report("busy_slow_states")
top_sellers = _report("top_sellers")
busy_state_late_rates = _report("busy_state_late_rates")
state_revenue_rank = _report("state_revenue_rank")
running_revenue = _report("running_revenue")
state_freight_vs_national = _report("state_freight_vs_national")
top_categories_per_state = _report("top_categories_per_state")
states_above_mean_late_rate = _report("states_above_mean_late_rate")
rows_above_mean_freight = _report("rows_above_mean_freight")
states_above_mean_orders = _report("states_above_mean_orders")
monthly_order_growth = _report("monthly_order_growth")
category_revenue_rank = _report("category_revenue_rank")
state_scorecard = _report("state_scorecard")
