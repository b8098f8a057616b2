"""Groups of near copies among embeddings, found through a graph of nearest neighbours.

Equal vectors count as one node with a number of copies. Every node has a list
of its nearest neighbours so far. Each round adds neighbours that random orders
put side by side, then refines the lists by comparing the neighbours of each
node with one another. Pairs above the threshold join their groups. A list
holds members of other groups only: where all of its neighbours were linked, it
gets as many new places, so a dense group never crowds out its links to others.

An audit tells when to stop. It plants a twin of some nodes whose cosine is just
above the threshold and asks how many twins the search linked with their node.
Those are the links that are hardest to find, and there are enough of them
however rare links are in the data. While too many are missed, another round
follows with twice as many random orders. Links are then counted within the
groups, block by block.
"""

from __future__ import annotations

import logging
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.llm.components import connected_components
from latelens.session import materialize

log = logging.getLogger(__name__)

#: Random orders that are sorted together, and rows compared at once.
ORDERS = 6
BLOCK = 512

#: Neighbours in a list, neighbours that one comparison may add to it, rows of one comparison.
LISTED = 5
ADDED = 2
COMPARED = 128

#: Twins in an audit, the share of them to be linked, rounds at most.
AUDITED = 1000
RECALL = 0.97
ROUNDS = 8

_PAIRS = "u bigint, v bigint, cosine double, linked boolean"


def unit_vector(vector: Column) -> Column:
    """The vector scaled to length 1, as bytes of doubles; null if it has no direction.

    That is so for null, empty and zero vectors, and for those with null or
    non-finite components.
    """

    @F.arrow_udf("binary")
    def scale(vectors: pa.Array) -> pa.Array:
        out: list = [None] * len(vectors)
        for i, vector in enumerate(vectors):
            if vector.is_valid and len(vector.values):
                values = vector.values.to_numpy(zero_copy_only=False).astype(float)
                largest = np.abs(values).max()
                if np.isfinite(largest) and largest > 0:
                    values = values / largest
                    out[i] = (values / np.sqrt(values @ values)).tobytes()
        return pa.array(out, pa.binary())

    return scale(vector)


def _matrices(vectors: list[bytes], kind: str):
    """Row numbers and matrix for each length among the vectors; only equal lengths compare."""
    sizes = np.array([len(v) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(vectors[i] for i in rows), kind).reshape(len(rows), -1)


def _twins(threshold: float):
    """For every node a vector in a random direction from it, with a cosine just above ``threshold``."""

    def plant(batches):
        for batch in batches:
            ids, units = batch.column(0).to_numpy(), []
            for unit in batch.column(1).to_pylist():
                x = np.frombuffer(unit, "<f8")
                aside = np.random.default_rng(zlib.crc32(unit)).normal(size=len(x))
                aside -= (aside @ x) * x
                size, cosine = np.sqrt(aside @ aside), min(threshold + 1e-6, 1.0)
                if len(x) > 1 and size > 0:
                    x = cosine * x + np.sqrt(1 - cosine ** 2) / size * aside
                units.append(x.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(-1 - ids), pa.array(-1 - ids), pa.array(units, pa.binary())],
                                             names=["id", "component", "unit"])

    return plant


def _signs(first: int, count: int):
    """Each vector once per random order, with the signs of its projections as one number."""

    def place(batches):
        for batch in batches:
            vectors = batch.column(2).to_pylist()
            for rows, x in _matrices(vectors, "<f8") if vectors else []:
                held = batch.take(pa.array(rows))
                for order in range(first, first + count):
                    planes = np.random.default_rng([order, x.shape[1]]).normal(size=(x.shape[1], 32))
                    signs = ((x @ planes > 0) @ (1 << np.arange(31, -1, -1))).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), order, np.int32)), pa.array(signs), *held.columns],
                        names=["order", "place", "id", "component", "unit"])

    return place


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that links lead to."""
    least = np.arange(len(linked))
    while True:
        lower = np.minimum(np.where(linked, least, len(linked)).min(1), least)
        lower = lower[lower]
        if (lower == least).all():
            return least
        least = lower


def _compare(ids: np.ndarray, groups: np.ndarray, vectors: list[bytes], threshold: float,
             added: int) -> pa.RecordBatch:
    """What a comparison of some rows of different groups finds.

    That is an edge from every linked row to the first row that links lead to,
    and the nearest ``added`` others of each row. Twins (negative ids) link
    with their own node only, so they never join groups.
    """
    found: list[tuple] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), False)]
    for rows, x in _matrices(vectors, "<f8") if len(vectors) > 1 else []:
        own, group = ids[rows], groups[rows]
        cosine = x @ x.T
        cosine[group[:, None] == group] = -2
        linked = cosine >= threshold
        cosine[linked] = -2
        twin = np.flatnonzero(own < 0)
        if len(twin):
            i, j = np.nonzero(linked[twin] & (own == -1 - own[twin][:, None]))
            found.append((own[twin[i]], own[j], np.ones(len(i)), True))
            linked[twin] = linked[:, twin] = False
        some = np.flatnonzero(linked.any(1))
        if len(some):
            first = own[some][_least_linked(linked[np.ix_(some, some)])]
            found.append((own[some], first, np.ones(len(some)), True))
        n = min(added, len(rows) - 1)
        if n:
            near = np.argpartition(-cosine, n - 1, axis=1)[:, :n]
            i, j = np.repeat(np.arange(len(rows)), n), near.ravel()
            good = cosine[i, j] > -2
            found.append((own[i[good]], own[j[good]], cosine[i, j][good], False))
    u, v, cosine = (np.concatenate([f[c] for f in found]) for c in range(3))
    return pa.RecordBatch.from_pydict({
        "u": u, "v": v, "cosine": cosine, "linked": np.repeat([f[3] for f in found], [len(f[0]) for f in found])})


def _compare_blocks(threshold: float):
    """Compare blocks of consecutive rows; blocks overlap by a quarter."""

    def compare(batches):
        ids, groups, vectors = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            ids = np.concatenate([ids, batch.column(0).to_numpy()])
            groups = np.concatenate([groups, batch.column(1).to_numpy()])
            vectors += batch.column(2).to_pylist()
            at = 0
            while len(ids) - at >= 2 * BLOCK:
                upto = at + BLOCK
                yield _compare(ids[at:upto], groups[at:upto], vectors[at:upto], threshold, LISTED)
                at += BLOCK * 3 // 4
            ids, groups, vectors = ids[at:], groups[at:], vectors[at:]
        yield _compare(ids, groups, vectors, threshold, LISTED)

    return compare


def side_by_side(nodes: DataFrame, threshold: float, first: int, count: int) -> DataFrame:
    """Links and near neighbours among nodes that ``count`` random orders put side by side."""
    placed = nodes.select("id", "component", "unit").mapInArrow(
        _signs(first, count), "order int, place bigint, id bigint, component bigint, unit binary")
    # Nodes with the same signs are shuffled anew in every order, and may go to several tasks.
    by = ["order", "place", F.xxhash64("order", "id")]
    return (placed.repartitionByRange(*by).sortWithinPartitions(*by).select("id", "component", "unit")
            .mapInArrow(_compare_blocks(threshold), _PAIRS))


def _whole_groups(batches, names: tuple[str, ...]):
    """Tables of whole groups with the bounds of each; rows with equal ``names`` come together."""

    def bounds(table: pa.Table) -> np.ndarray:
        values = np.stack([table[c].to_numpy() for c in names])
        return np.concatenate([[0], np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1,
                               [table.num_rows]])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        ends = bounds(table)
        yield table, ends[:-1]
        held = table.slice(ends[-2])
    if held is not None:
        yield held, bounds(held)


def _compare_neighbours(threshold: float):
    def compare(batches):
        for table, ends in _whole_groups(batches, ("centre", "lane")):
            ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
            vectors = table["unit"].to_pylist()
            found = [_compare(ids[a:b], groups[a:b], vectors[a:b], threshold, ADDED)
                     for a, b in zip(ends[:-1], ends[1:]) if b - a > 1]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return compare


def neighbours_of_neighbours(nodes: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """Links and near neighbours among the nodes that have a neighbour in common.

    ``lists`` counts in both directions. The neighbours of a node that very many
    lists name are compared in parts.
    """
    members = lists.select(F.col("u").alias("centre"), F.col("v").alias("id")).unionByName(
        lists.select(F.col("v").alias("centre"), F.col("u").alias("id"))).distinct()
    lanes = members.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / COMPARED).cast("int").alias("lanes"))
    by = ["centre", "lane"]
    return (members.join(lanes, "centre")
            .select("centre", F.pmod(F.xxhash64("id"), F.col("lanes")).cast("int").alias("lane"), "id")
            .join(nodes.select("id", "component", "unit"), "id")
            .repartition(*by).sortWithinPartitions(*by)
            .mapInArrow(_compare_neighbours(threshold), _PAIRS))


def _shorten(pairs: DataFrame) -> DataFrame:
    """The nearest neighbours (u, v, cosine) of every node among ``pairs``."""
    nearest = Window.partitionBy("u").orderBy(F.desc("cosine"), "v")
    return (pairs.groupBy("u", "v").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= LISTED).drop("place"))


def _between_groups(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """The entries of ``lists`` whose two nodes are in different groups."""
    return (lists.join(nodes.select(F.col("id").alias("u"), F.col("component").alias("of_u")), "u")
            .join(nodes.select(F.col("id").alias("v"), F.col("component").alias("of_v")), "v")
            .where("of_u != of_v").select("u", "v", "cosine"))


def group_nodes(nodes: DataFrame, threshold: float) -> DataFrame:
    """``nodes`` (id, unit and others) with the ``component`` that links join them to."""
    # A fixed number of twins, whatever the size of the data.
    twins = materialize(nodes.orderBy(F.xxhash64("id")).limit(AUDITED).select("id", "unit").mapInArrow(
        _twins(threshold), "id bigint, component bigint, unit binary"), "twins")
    planted = twins.count()
    placed = nodes.withColumn("component", F.col("id"))
    edges = lists = linked_twins = None
    first = 0
    for done in range(ROUNDS):
        searched = placed.select("id", "component", "unit").unionByName(twins)
        count = ORDERS * 2 ** done
        near = materialize(side_by_side(searched, threshold, first, count), "near")
        first += count
        pairs = near.where("not linked").select("u", "v", "cosine")
        lists = materialize(_shorten(pairs if lists is None else pairs.unionByName(
            _between_groups(lists, searched))), "lists")
        further = materialize(neighbours_of_neighbours(searched, lists, threshold), "further")
        lists = lists.unionByName(further.where("not linked").select("u", "v", "cosine"))

        links = near.unionByName(further).where("linked").select("u", "v")
        found = links.where("u < 0").select("u").distinct()
        linked_twins = materialize(found if linked_twins is None else found.unionByName(linked_twins).distinct(),
                                   "linked_twins")
        joined = links.where("u >= 0 and u != v")
        groups = connected_components(joined if edges is None else edges.unionByName(joined))
        edges = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
        placed = materialize(nodes.join(groups, F.col("id") == F.col("node"), "left").select(
            *nodes.columns, F.coalesce("component", "id").alias("component")), "groups")
        recall = linked_twins.count() / planted if planted else 1.0
        log.info("%d random orders: %.4f of the planted links found", first, recall)
        if recall >= RECALL:
            return placed
    raise RuntimeError(f"only {recall:.4f} of the planted links found after {first} random orders")


def _count_links(threshold: float):
    """Links of the left rows of each pair of blocks, copies included; rows of a pair come together."""

    def count(batches):
        for table, ends in _whole_groups(batches, ("component", "a", "b")):
            yield from compare(table, ends)

    def compare(table: pa.Table, ends: np.ndarray):
        a, b, ids, copies = (table[c].to_numpy() for c in ("a", "b", "id", "copies"))
        right, units = table["right"].to_numpy(), table["unit"].to_pylist()
        found, links = [], []
        for low, high in zip(ends[:-1], ends[1:]):
            if low == high:
                continue
            x = np.frombuffer(b"".join(units[low:high]), "<f8").reshape(high - low, -1)
            side = right[low:high]
            other = ~side if a[low] == b[low] else side
            found.append(ids[low:high][~side])
            links.append((x[~side] @ x[other].T >= threshold) @ copies[low:high][other])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)),
                                              pa.array(np.concatenate(links))], names=["id", "links"])

    return count


def _links(placed: DataFrame, threshold: float) -> DataFrame:
    """(``id``, ``links``) of nodes in groups; a node counts as linked with itself."""
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select(
        "component", F.ceil(F.col("size") / (4 * BLOCK)).cast("int").alias("blocks"))
    members = (placed.join(sizes, "component")
               .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    left = members.select("component", F.col("own").alias("a"), F.col("other").alias("b"), "id", "copies",
                          "unit", F.lit(False).alias("right"))
    right = members.where("own != other").select(
        "component", F.col("other").alias("a"), F.col("own").alias("b"), "id", "copies", "unit",
        F.lit(True).alias("right"))
    pair = ["component", "a", "b"]
    return (left.unionByName(right).repartition(*pair).sortWithinPartitions(*pair)
            .mapInArrow(_count_links(threshold), "id bigint, links bigint")
            .groupBy("id").agg(F.sum("links").alias("links")))


def near_copies(vectors: DataFrame, threshold: float = 0.9, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: the key, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine of their vectors, in double precision, is
    at least ``threshold``; vectors of different length, or without a
    direction, never are. The component is the smallest key that links lead to
    and ``kept`` tells whether it is the row's own. Repeated rows are rows of
    their own that link with each other. Other columns are not read. If links
    are still missing after all rounds, the job fails instead of returning
    groups that are too small.
    """
    rows = materialize(vectors.select(
        F.monotonically_increasing_id().alias("id"), vectors[key].alias("key"),
        unit_vector(vectors[vector]).alias("unit")), "vectors")
    nodes = materialize(rows.where("unit is not null").groupBy("unit").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("least")), "nodes")

    placed = group_nodes(nodes, threshold)
    smallest = placed.groupBy("component").agg(F.min("least").alias("smallest"))
    answers = (placed.join(smallest, "component").join(_links(placed, threshold), "id", "left")
               .select("unit", "smallest", (F.coalesce("links", "copies") - 1).alias("n_links")))
    answered = rows.where("unit is not null").join(answers, "unit").select("key", "n_links", "smallest")
    alone = rows.where("unit is null").select("key", F.lit(0).cast("bigint").alias("n_links"),
                                              F.col("key").alias("smallest"))
    return answered.unionByName(alone).select(
        F.col("key").alias(key), "n_links", F.coalesce("smallest", "key").alias("component_id")
    ).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
