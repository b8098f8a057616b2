"""Atomic replacement of a Parquet table by versioned folders.

A plain ``mode("overwrite")`` deletes the old files before the new ones are
complete, so a job that stops half-way leaves neither table. Here every
write goes to a fresh folder ``<root>/v=<n>``; only when that write has
committed is a one-row entry appended to ``<root>/_commits``. Readers take
the highest committed version, so they see either the old table or the new
one, never a mix. The commit log is itself written through Spark's commit
protocol, one small file per version.

A table that changes a little at a time is stored by partitions instead: its
log lists the folders that make up each version, so a change writes only the
partitions it touches and names the others where they are.
"""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from latelens.session import matching, path_exists


def _commits(root: str) -> str:
    return posixpath.join(root, "_commits")


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version under ``root``, or None for a new table."""
    current = _current_commit(spark, root)
    return None if current is None else int(current["version"])


def _current_commit(spark: SparkSession, root: str):
    if not path_exists(spark, _commits(root)):
        return None
    return (spark.read.schema("version long, folder string").json(_commits(root))
            .orderBy(F.desc("version")).first())


def version_path(root: str, version: int) -> str:
    return posixpath.join(root, f"v={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    current = _current_commit(spark, root)
    if current is None:
        return None
    return spark.read.parquet(posixpath.join(root, current["folder"] or f"v={current['version']}"))


def _next_version(spark: SparkSession, root: str) -> int:
    previous = current_version(spark, root)
    return 0 if previous is None else previous + 1


def commit_new_version(df: DataFrame, root: str, keep: int | None = None) -> int:
    """Write ``df`` as the next version of the table at ``root`` and commit it.

    With ``keep``, the table has that many folders, which its versions fill in
    turn; readers of a version must be done before it is replaced.
    """
    spark = df.sparkSession
    version = _next_version(spark, root)
    folder = f"v={version}" if keep is None else f"slot={version % keep}"
    df.write.mode("overwrite").parquet(posixpath.join(root, folder))
    (spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1)
     .write.mode("append").json(_commits(root)))
    return version


class Parts(NamedTuple):
    """A committed version of a partitioned table: its columns, and the folder of each partition."""

    root: str
    schema: StructType
    folders: dict[str, str]

    def read(self, spark: SparkSession, names: Iterable[str] | None = None) -> DataFrame:
        """The rows of the partitions ``names``, by default of all."""
        wanted = self.folders if names is None else [n for n in names if n in self.folders]
        paths = [posixpath.join(self.root, self.folders[n]) for n in wanted]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)


PART = "_part"
PART_LOG = "version long, part string, folder string, schema string"


def current_parts(spark: SparkSession, root: str) -> Parts | None:
    """The latest version of the partitioned table at ``root``, or None for a new table."""
    version = current_version(spark, root)
    if version is None:
        return None
    # One line for each partition of the version.
    entries = spark.read.schema(PART_LOG).json(_commits(root)).where(F.col("version") == version).collect()
    schema = next(e.schema for e in entries if e.schema)
    return Parts(root, StructType.fromJson(json.loads(schema)), {e.part: e.folder for e in entries if e.part})


def replace_parts(df: DataFrame, root: str, part: Column, replaced: Iterable[str] = ()) -> int:
    """Commit a version in which ``df``, partitioned by the text ``part``, stands in place of the
    partitions ``replaced``; the others keep their files."""
    spark = df.sparkSession
    before, version = current_parts(spark, root), _next_version(spark, root)
    # Adaptive execution splits large partitions among tasks and puts small ones together.
    (df.withColumn(PART, part).hint("rebalance", F.col(PART))
     .write.mode("overwrite").partitionBy(PART).parquet(version_path(root, version)))
    folders = {} if before is None else {k: v for k, v in before.folders.items() if k not in set(replaced)}
    for found in matching(spark, posixpath.join(version_path(root, version), f"{PART}=*")):
        name = found.getPath().getName()
        folders[name.partition("=")[2]] = posixpath.join(f"v={version}", name)
    entries = [(version, None, None, df.schema.json()), *((version, k, v, None) for k, v in folders.items())]
    spark.createDataFrame(entries, PART_LOG).coalesce(1).write.mode("append").json(_commits(root))
    return version
