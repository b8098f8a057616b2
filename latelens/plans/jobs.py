"""Building blocks of the write jobs: the generic ETL transform and the
comparison of stored rows with new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.functions.timeparse import cast_timestamps
from latelens.plans.master import ORDERS_MASTER_CHECK_SQL

# Fill values of the ETL job: text and numbers.
UNKNOWN_TEXT = "Unknown"


def fill_defaults(df: DataFrame, text_cols: Sequence[str] = (),
                  number_cols: Sequence[str] = ()) -> DataFrame:
    """Null text -> 'Unknown' and null numbers -> 0, in the listed columns only."""
    fills = {c: F.coalesce(F.col(c), F.lit(UNKNOWN_TEXT)) for c in text_cols}
    fills.update({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                  for c in number_cols})
    return df.withColumns(fills)


def add_yes_no_flag(df: DataFrame, source: str, name: str) -> DataFrame:
    """``name`` = 'Yes' where ``source`` > 0, otherwise 'No'."""
    return df.withColumn(name, F.when(F.col(source) > 0, "Yes").otherwise("No"))


def etl_transform(df: DataFrame, time_cols: Sequence[str] = (), text_fill: Sequence[str] = (),
                  number_fill: Sequence[str] = (), flag_source: str | None = None,
                  flag_name: str = "flag") -> DataFrame:
    """Parse listed times, fill listed nulls, then add the yes/no flag."""
    out = fill_defaults(cast_timestamps(df, time_cols), text_fill, number_fill)
    if flag_source:
        out = add_yes_no_flag(out, flag_source, flag_name)
    return out


def differing_groups(left: DataFrame, right: DataFrame, group: Column) -> list[str]:
    """The values of ``group`` for which the two tables do not hold the same rows.

    Rows are compared by their number and the sum of their hashes.
    """
    def summed(df: DataFrame, sign: int) -> DataFrame:
        row = F.xxhash64(*sorted(df.columns)).cast("decimal(38,0)")
        return df.groupBy(group.alias("group")).agg(
            F.sum(F.lit(sign)).alias("rows"), F.sum(row * sign).alias("hashes"))

    both = summed(left, 1).unionByName(summed(right, -1)).groupBy("group").agg(
        F.sum("rows").alias("rows"), F.sum("hashes").alias("hashes"))
    return [row.group for row in both.where("rows <> 0 OR hashes <> 0").collect()]


# Check query in DuckDB: the ETL job with its default settings over payments.
ETL_PAYMENTS_SQL = """
SELECT order_id, payment_sequential, coalesce(payment_type, 'Unknown') AS payment_type,
  coalesce(payment_installments, 0) AS payment_installments,
  coalesce(payment_value, 0.0) AS payment_value,
  CASE WHEN coalesce(payment_value, 0.0) > 0 THEN 'Yes' ELSE 'No' END AS has_value
FROM order_payments"""


def _reports_run_sql() -> str:
    from latelens.plans import reports

    counts = [f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS rows_written "
              f"FROM ({getattr(reports, name.upper() + '_SQL')})" for name in reports.REPORTS]
    return " UNION ALL ".join(counts)


# Check queries in DuckDB: rows written by the CSV export and by the report run.
MASTER_CSV_EXPORT_SQL = ("SELECT CAST(count(*) AS BIGINT) AS rows_written, "
                         "CAST(39 AS BIGINT) AS columns_written FROM ("
                         + ORDERS_MASTER_CHECK_SQL + ")")
DELIVERY_REPORTS_RUN_SQL = _reports_run_sql()
