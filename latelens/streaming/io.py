"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from latelens.operators.versioned import commit_new_version, read_current
from latelens.session import matching
from latelens.sources.raw import RAW_SCHEMAS


def stream_raw(spark: SparkSession, source_dir: str, table: str, pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` that appear in ``source_dir``.

    The table is ``<table>.parquet``, one file or a folder of files. With
    ``pattern``, it is every file of ``source_dir`` with such a name instead,
    e.g. ``*.parquet`` for a landing folder. Files are picked up oldest first,
    ``max_files_per_trigger`` at a time. Fails if there is no file to begin with.
    """
    name = pattern or f"{table}.parquet"
    path = posixpath.join(source_dir, name)
    found = matching(spark, path)
    if not found:
        raise FileNotFoundError(f"nothing to stream at {path}")
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if pattern is None and found[0].isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", name).parquet(source_dir)


def keyed_merge(root: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for ``update`` output mode.

    Each micro-batch carries the new values of the keys it changed; they
    replace the same keys in the table at ``root`` and the result is
    committed as a new version (``operators.versioned``). Replaying a batch
    after a failure replaces the same keys with the same values, so the sink
    is idempotent.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The batch is read twice below; compute it (and touch its state) once.
        batch = batch.persist()
        try:
            if batch.count() == 0 and read_current(spark, root) is not None:
                return  # nothing changed (e.g. a batch that only moved the watermark)
            current = read_current(spark, root)
            if current is None:
                merged = batch
            else:
                merged = (current.join(batch.select(*keys), list(keys), "left_anti")
                          .unionByName(batch))
            commit_new_version(merged, root)
        finally:
            batch.unpersist()

    return merge


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
