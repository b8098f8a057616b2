"""Exact deduplication of texts.

Equal texts are combined in three steps, each of which compares whole texts and
not only their digests: within the task that reads them, among the tasks of one
salt, and over all salts. A text that fills a third of the corpus thus leaves
each task once and no reducer gets more than a share of its copies.

All steps are DataFrame aggregations and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.session import materialize

#: Groups of tasks that combine their texts apart.
SALTS = 16


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def equal_texts(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """(``digest``, ``text``, ``keep``, ``copies``) for each distinct text of ``docs`` (key, text, digest)."""
    best = [F.max("key").alias("keep"), F.count(F.lit(1)).alias("copies")]
    # Each task combines its own rows before they leave it.
    salted = (docs.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("salt", "digest", "text").agg(*best))
    return (salted.repartition("digest").groupBy("digest", "text")
            .agg(F.max("keep").alias("keep"), F.sum("copies").alias("copies")))


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(key, ``keep_id``, ``group_size``, ``kept``, ``digest``) for every row of ``docs``.

    Of equal texts the row with the largest key stays. A null text counts as
    empty. Rows with the same key and text are all kept if their key is; a
    null key stays only where no equal text has a key. Other columns are ignored.

    ``digest`` only brings equal texts together: different texts with the same
    digest stay apart.
    """
    rows = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    groups = equal_texts(rows)
    # How many texts share a digest; texts are needed further only if that is more than one.
    shared = F.count(F.lit(1)).over(Window.partitionBy("digest")) > 1
    groups = materialize(groups.select("digest", "keep", "copies",
                                       F.when(shared, F.col("text")).alias("other")), "equal_texts")
    found = _members(rows.select("key", "digest"), groups.where("other IS NULL").drop("other"), ["digest"])
    clashing = groups.where("other IS NOT NULL").withColumnRenamed("other", "text")
    if not clashing.isEmpty():
        found = found.unionByName(_members(rows, clashing, ["digest", "text"]))
    return found.select(F.col("key").alias(key), F.col("keep").alias("keep_id"),
                        F.col("copies").alias("group_size"),
                        F.col("key").eqNullSafe(F.col("keep")).alias("kept"), "digest")


def _members(rows: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    return rows.join(groups, on).select("key", "keep", "copies", "digest")


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text another row keeps; all columns stay as they are.

    A row that is repeated with its key stays repeated.
    """
    dropped = exact_copies(docs, key, text).where("NOT kept").select(
        F.col(key).alias("_key"), F.col("digest").alias("_digest")).distinct()
    same_text = sha256(F.coalesce(docs[text], F.lit(""))) == F.col("_digest")
    return docs.join(dropped, docs[key].eqNullSafe(F.col("_key")) & same_text, "left_anti")
