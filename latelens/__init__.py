"""Delivery-performance analytics for a marketplace, built on Spark DataFrames.

The package cleans raw order extracts, joins them into one wide delivery table
(the *master*), derives lateness, breach-severity and freight measures, and
produces reports, scorecards, profiles, streaming aggregates and models over
it. Every job is a lazy DataFrame plan: Catalyst prunes columns and pushes
filters into the Parquet scans, and shuffles happen only on grouping and join
keys.

Layout:

* ``sources``   - raw table schemas and readers, CSV and JDBC sinks.
* ``functions`` - Column-level helpers: time parsing, rounding, labels.
* ``operators`` - reusable distributed operators (quantiles, running sums,
  weighted k-means, versioned table writes).
* ``plans``     - DataFrame -> DataFrame transforms for each report and job.
* ``streaming`` - Structured Streaming versions of the master build and counts.
* ``queries``   - named runnable queries, each ``fn(spark, raw_dir)``.
"""

__version__ = "0.1.0"
