"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Rows are the leaves of one tree for each group, in the order of their keys; the
roots of these trees, in the order of their groups, are the leaves of the tree
above. Neighbouring nodes, ``FAN_OUT`` at a time, share a parent whose digest is
that of their concatenated digests.

A level is built by joins of its nodes with themselves: the index of each
sibling follows from a node's own, so siblings meet by equality, and the first
node of every run emits the parent. Each level is stored with its siblings. Proofs are
then handed down from the roots, one join for each level. A group of any
size is spread by index; no task holds a tree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.session import materialize

#: Neighbouring nodes with one parent.
FAN_OUT = 3

PROOF = "array<struct<left:string,right:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike; null is ``-``."""
    texts = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def numbered(leaves: DataFrame, tree: str, *order: str) -> DataFrame:
    """``leaves``, stored, with their ``idx`` from 0 within ``tree`` and its size ``n``.

    Rows are range-partitioned, so even a tree with most of the rows is sorted
    in many tasks; the rows before a task's share are counted per task and tree.
    """
    bits = 33  # monotonically_increasing_id: task number above, row number within the task below
    stored = materialize(leaves.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                         .withColumn("place", F.monotonically_increasing_id())
                         .withColumn("task", F.shiftright("place", bits)), "leaves")
    shares = stored.groupBy(tree, "task").agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    of_tree = Window.partitionBy(tree)
    before = of_tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.select(tree, "task", F.sum("rows").over(of_tree).alias("n"),
                           (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (stored.join(shares, [tree, "task"])
            .withColumn("idx", F.col("place") + F.col("shift")).drop("task", "place", "shift"))


def with_siblings(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, idx, digest) with the concatenated digests of the siblings to the ``left`` and ``right``."""
    slot = F.col("idx") % FAN_OUT
    found = nodes
    for step in range(1, FAN_OUT):
        sibling = nodes.select("tree", F.col("idx").alias("_idx"), F.col("digest").alias(f"_digest{step}"))
        found = (found.withColumn("_idx", F.col("idx") - slot + (slot + step) % FAN_OUT)
                 .join(sibling, ["tree", "_idx"], "left").drop("_idx"))
    # Siblings of higher slots come first, then those that the step carried round to the start.
    right = [F.when(slot + step < FAN_OUT, F.col(f"_digest{step}")) for step in range(1, FAN_OUT)]
    left = [F.when(slot + step >= FAN_OUT, F.col(f"_digest{step}")) for step in range(1, FAN_OUT)]
    return found.select(*nodes.columns, F.concat_ws("", *left).alias("left"),
                        F.concat_ws("", *right).alias("right"))


def _parents(level: DataFrame) -> DataFrame:
    first = level.where((F.col("idx") % FAN_OUT == 0) & (F.col("n") > 1))
    return first.select("tree", F.floor(F.col("idx") / FAN_OUT).alias("idx"),
                        F.ceil(F.col("n") / FAN_OUT).alias("n"),
                        F.sha2(F.concat("digest", "right"), 256).alias("digest"))


def grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trees over ``leaves`` (tree, idx, n, digest and other columns).

    Returns the leaves with their ``proof``, the siblings at each level of their
    tree from the leaf up, and the roots (``tree``, ``digest``).
    """
    size = leaves.agg(F.max("n")).first()[0] or 0
    levels, roots = [materialize(with_siblings(leaves), "level")], []
    while True:
        level = levels[-1]
        roots.append(level.where("n = 1").select("tree", "digest"))
        if size <= 1:
            break
        size = -(-size // FAN_OUT)
        levels.append(materialize(with_siblings(_parents(level)), "level"))

    own = F.when(F.col("n") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PROOF))
    above = None
    for level in reversed(levels):
        proven = level.withColumn("proof", own)
        if above is not None:
            up = above.select("tree", F.col("idx").alias("_idx"), F.col("proof").alias("_above"))
            proven = (proven.withColumn("_idx", F.floor(F.col("idx") / FAN_OUT))
                      .join(up, ["tree", "_idx"], "left")
                      .withColumn("proof", F.when(F.col("n") > 1, F.concat("proof", "_above"))
                                  .otherwise(F.col("proof"))).drop("_idx", "_above"))
        above = proven.drop("left", "right")
    return above, reduce(DataFrame.unionByName, roots)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def manifest(rows: DataFrame, digest: str = "leaf", group: str = "source", key: str = "doc_id") -> DataFrame:
    """Every row of ``rows`` as ``row`` (all input columns) with the ``subroot`` of its group, the
    ``root`` of all and the ``proof`` that leads from the row's ``digest`` to the root.

    All columns of ``rows`` travel with the leaves, so select digests in place
    of long texts. Rows without a group form the first group, rows without a
    key come first in theirs. Rows with equal keys are ordered by their digest;
    repeated rows are leaves of their own. An empty table has an empty result.
    """
    # A group name starts with a mark, so no group and the empty name stay apart, in byte order.
    tree = F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), tree.alias("tree"),
                         rows[key].alias("key"), rows[digest].alias("digest"))
    proven, subroots = grow(numbered(leaves, "tree", "key", "digest"))
    tops, root = grow(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"),
                               "tree", "group"))
    tops = materialize(tops.join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root",
        F.col("proof").alias("_above")), "subroots")
    return proven.join(tops, "tree").select("row", "subroot", "root", F.concat("proof", "_above").alias("proof"))
