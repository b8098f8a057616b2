"""Running totals over time without a single-partition window.

A SQL running sum ``sum(v) OVER (ORDER BY t)`` has no partition key, so Spark
moves every row into one task. Here the total is assembled in three
distributed steps:

1. pre-aggregate to one row per distinct time (map-side combine);
2. total each time bucket (a day by default) and take an exclusive running
   sum over the bucket totals - a table with one row per bucket;
3. within each bucket, a running sum over its distinct times, plus the
   bucket's offset.

Each row then looks up the total of its time. Rows with equal times share
one total, as with the SQL ``RANGE`` frame. Step 3's largest task holds the
distinct times of one bucket, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sum_by_time(df: DataFrame, time_col: str, value_col: str, out_col: str,
                        bucket: str = "day") -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows with time <= this row's."""
    per_time = df.groupBy(time_col).agg(F.sum(value_col).alias("_v"))
    bucketed = per_time.withColumn("_b", F.date_trunc(bucket, F.col(time_col)))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (bucketed.groupBy("_b").agg(F.sum("_v").alias("_bt"))
               .select("_b", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_off")))
    within = bucketed.withColumn(
        "_in", F.sum("_v").over(Window.partitionBy("_b").orderBy(time_col)))
    totals = (within.join(offsets, "_b")
              .select(time_col, (F.col("_in") + F.col("_off")).alias(out_col)))
    return df.join(totals, time_col, "left")
