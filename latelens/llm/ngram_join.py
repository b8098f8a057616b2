"""Groups of documents whose sets of word n-grams have a high Jaccard similarity.

Two similar sets share n-grams among the rarest of each. Every set publishes a
prefix: its rarest n-grams in an order common to all sets. If a prefix is one
n-gram longer than it must be, similar sets share two n-grams in it, and so
on. Each set picks the length that promises the least work: a longer prefix is
more to look up, but fewer pairs share that many n-grams and have to be
verified.

Equal sets are one set throughout. First every set is verified against few
promising partners and groups are formed; then only pairs across groups are
looked at, all of them. Large groups of near copies thus cost about one
comparison for each member, and no link that joins two groups is missed.

Families of texts from one template share most n-grams even where they are not
similar enough to link. The members of a family are compared with one of them,
its hub, and from then on by what they have more or less than the hub: two
members that both differ from it can only be similar if they differ in the same
way. So the members are joined on the rarest of these differences.

Whole sets are large, so pairs are first judged by short sketches: the parity of
the number of n-grams in each of some buckets. Every bucket whose parity differs
holds an n-gram that only one set has. Pairs with too many of these cannot be
similar, and their sets stay where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latelens.llm.components import connected_components
from latelens.llm.words import Words, by_bytes, document_of, mix, window_hashes
from latelens.session import materialize

#: Counters for how common n-grams are. They only order them: any number gives right results.
COUNTERS = 1 << 21
_BLOCKS = 64

#: Prefixes share at least 1 to this many n-grams.
MOST_SHARED = 4
#: Cost of verifying a pair, in looked-up n-grams, and pairs that share an n-gram by chance.
VERIFY_COST = 20.0
CHANCE = 1.0

#: Bytes of text whose n-grams a task holds at once; a longer text is held alone.
SLICE_BYTES = 1 << 19

#: Rounds that verify a few partners of every set before all pairs across groups are looked at.
PARTNER_ROUNDS = 1

#: N-grams that at least so many prefixes hold make families. Any number gives the same results.
CROWD = 8

#: Similarity in per cent from which on a set belongs to the family of its hub.
FAMILY_PERCENT = 50

#: 64-bit words of a set's sketch. Any number gives the same results.
SKETCH_WORDS = 16

#: Bits of the filter that spares most other texts the way to their sets.
_FILTER_BITS = 1 << 23


def ngram_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes, ascending within each text, and the texts' ranges.

    A text with fewer words than ``words`` has its whole sequence as its one
    n-gram; a text without words has none. A to Z count as lower case.
    """
    found = Words(texts, lower=True)
    docs, counts = document_of(found.first), found.counts
    grams = window_hashes(found.hashes, words)
    inside = docs[:len(grams)] == docs[len(docs) - len(grams):]
    of, keys = docs[:len(grams)][inside], grams[inside]
    short = np.flatnonzero((counts > 0) & (counts < words))
    whole = np.array([_whole(found.hashes[found.first[i]:found.first[i + 1]]) for i in short],
                     np.uint64)
    of, keys = np.concatenate([of, short]), np.concatenate([keys, whole])
    order = np.lexsort((keys, of))
    of, keys = of[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])
    return keys[fresh], np.searchsorted(of[fresh], np.arange(len(texts) + 1))


def _whole(hashes: np.ndarray) -> int:
    return int(window_hashes(hashes, len(hashes))[0] ^ np.uint64(len(hashes)))


def _set_ids(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5BD1E995)))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketches(grams: np.ndarray, first: np.ndarray) -> pa.Array:
    """For every set, whether the n-grams in each bucket are odd in number, as bits."""
    bucket = (grams >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS)
    word = np.repeat(np.arange(len(first) - 1) * SKETCH_WORDS, np.diff(first)) + (bucket >> np.uint64(6)).astype(np.int64)
    bits = np.zeros((len(first) - 1) * SKETCH_WORDS, np.uint64)
    np.bitwise_xor.at(bits, word, np.uint64(1) << (bucket & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(first)) * SKETCH_WORDS, pa.int32()),
                                    pa.array(bits.view(np.int64)))


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams % np.uint64(COUNTERS)).astype(np.int64)


def _summarise(words: int):
    """Size, id and sketch of every text's set, and each task's n-gram counts by block of counters."""

    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        names = ["key", "row", "n", "id", "sketch", "block", "counts"]
        kind = None
        for batch in batches:
            kind, at = batch.column(0).type, 0
            for part in by_bytes(batch.column(2), SLICE_BYTES):
                grams, first = ngram_sets(part, words)
                counts += np.bincount(_counter(grams), minlength=COUNTERS)
                sizes, none = np.diff(first), pa.nulls(len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                     pa.array(sizes, pa.int64()), pa.array(_set_ids(grams, first), mask=sizes == 0),
                     _sketches(grams, first), none.cast(pa.int32()), none.cast(pa.binary())], names=names)
                at += len(part)
        if kind is not None:
            blocks = np.minimum(counts, 65_535).astype("<u2").reshape(_BLOCKS, -1)
            none = pa.nulls(_BLOCKS)
            yield pa.RecordBatch.from_arrays(
                [none.cast(kind), *[none.cast(pa.int64())] * 3, none.cast(pa.list_(pa.int64())), pa.array(range(_BLOCKS), pa.int32()),
                 pa.array([b.tobytes() for b in blocks], pa.binary())], names=names)

    return run


def _add_counts(batches):
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, raw in zip(*(c.to_pylist() for c in batch.columns)):
            own = np.frombuffer(raw, "<u2").astype(np.int64)
            total[block] = total.get(block, 0) + own
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()),
         pa.array([np.minimum(v, 2**32 - 1).astype("<u4").tobytes() for v in total.values()],
                  pa.binary())], names=["block", "counts"])


def _prefixes(words: int, percent: int, common: np.ndarray):
    """The prefix of every set as (gram, id, size, level, shared).

    ``shared`` n-grams have to be in common; ``level`` is the least number for
    which the n-gram belongs to the prefix.
    """
    usual = float(np.median(common))

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for part in by_bytes(batch.column(0), SLICE_BYTES):
                grams, first = ngram_sets(part, words)
                ids, size = _set_ids(grams, first), np.diff(first)
                of = np.repeat(np.arange(len(size)), size)
                rank = common[_counter(grams)]
                order = np.lexsort((grams, rank, of))
                grams, rank = grams[order], rank[order]
                place = np.arange(len(grams)) - first[:-1][of]
                base = size - -(-percent * size // 100)  # the prefix for one shared n-gram less 1
                # Work of each choice: looking the prefix up, and verifying what shares enough.
                extra = np.concatenate([[0.0], np.cumsum(np.maximum(rank - 2 * usual, 0.0))])
                shared, least = np.ones(len(size), np.int64), np.full(len(size), np.inf)
                for level in range(1, MOST_SHARED + 1):
                    length = np.minimum(base + level, size)
                    met = extra[first[:-1] + length] - extra[first[:-1]]
                    work = length + met + VERIFY_COST * (CHANCE + met) / level
                    better = (work < least) & ((level <= size - base) | (level == 1))
                    shared[better], least[better] = level, work[better]
                fresh = np.zeros(len(size), bool)  # copies within a task publish their set once
                for i, name in enumerate(ids.tolist()):
                    if name not in seen:
                        fresh[i] = True
                        seen.add(name)
                if len(seen) > 1_000_000:
                    seen.clear()
                keep = (place < (base + shared)[of]) & fresh[of]
                of, place = of[keep], place[keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[keep].view(np.int64)), pa.array(ids[of]),
                     pa.array(size[of].astype(np.int32)),
                     pa.array(np.maximum(place - base[of] + 1, 1).astype(np.int32)),
                     pa.array(shared[of].astype(np.int32))],
                    names=["gram", "id", "n", "level", "shared"])

    return run


def _cut_sets(words: int, bits: np.ndarray):
    """The sets of texts whose place is marked in ``bits``."""

    def run(batches):
        for batch in batches:
            at = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            at = 0
            for part in by_bytes(batch.column(3), SLICE_BYTES):
                grams, first = ngram_sets(part, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)),
                     pa.array(_set_ids(grams, first)),
                     pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(grams.view(np.int64)))],
                    names=["key", "row", "id", "grams"])
                at += len(part)

    return run


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) whose sets are similar, by comparing them whole."""

    left = sets.select(F.col("id").alias("u"), F.col("grams").alias("left"))
    right = sets.select(F.col("id").alias("v"), F.col("grams").alias("right"))
    apart = F.size("left") + F.size("right") - 2 * F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "u").join(right, "v")
            .where(_close_enough(apart, F.size("left") + F.size("right"), percent)).select("u", "v"))


def _promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (u, v) that may be similar by the sizes and sketches of their sets."""
    named = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    # Equal sets have equal sketches; copies are combined before they move.
    own = materialize(sketches.join(named, "id", "left_semi").groupBy("id").agg(
        F.first("n").alias("n"), F.first("sketch").alias("sketch")), "sketches")
    left = own.select(F.col("id").alias("u"), F.struct("n", "sketch").alias("a"))
    right = own.select(F.col("id").alias("v"), F.struct("n", "sketch").alias("b"))
    odd = F.aggregate(F.zip_with("a.sketch", "b.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                      F.lit(0), lambda total, bits: total + bits)
    apart = F.greatest(odd.cast("bigint"), F.abs(F.col("a.n") - F.col("b.n")))
    return materialize(pairs.join(left, "u").join(right, "v")
                       .where(_close_enough(apart, F.col("a.n") + F.col("b.n"), percent)).select("u", "v"), "promising")


def _hubs(met: DataFrame) -> DataFrame:
    """Sets with n-grams that many prefixes hold, each with the ``hub`` that it meets most.

    The hub of an n-gram is the one of its sets that meets most others.
    """
    held = met.groupBy("gram").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") >= CROWD)
    entries = met.select("gram", "id").join(held, "gram")
    weights = entries.groupBy("id").agg(F.sum("held").alias("weight"))
    entries = entries.select("gram", "id").join(weights, "id")
    hubs = entries.groupBy("gram").agg(F.max(F.struct("weight", "id")).alias("hub"))
    return (entries.join(hubs, "gram").groupBy("id", "hub").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("id").agg(F.max(F.struct("times", "hub")).alias("best"))
            .select("id", F.col("best.hub.id").alias("hub")))


def _close_enough(apart: Column, sizes: Column, percent: int) -> Column:
    """Whether sets of ``sizes`` together, with ``apart`` n-grams in only one of them, are similar."""
    return (100 + percent) * apart <= (100 - percent) * sizes


def _families(hubs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The sets near their hub: ``id``, ``hub``, both sizes and the n-grams that only one has."""
    least = min(percent, FAMILY_PERCENT)
    own = sets.select("id", F.col("grams").alias("own"))
    # Few sets are hubs: only those go to the members.
    other = sets.join(hubs.select(F.col("hub").alias("id")).distinct(), "id", "left_semi").select(
        F.col("id").alias("hub"), F.col("grams").alias("other"))
    apart = F.col("n") + F.col("hub_n") - 2 * F.size(F.array_intersect("own", "other"))
    return (hubs.join(own, "id").join(other, "hub")
            .withColumns({"n": F.size("own").cast("bigint"), "hub_n": F.size("other").cast("bigint")})
            .where(_close_enough(apart, F.col("n") + F.col("hub_n"), least))
            .select("id", "hub", "n", "hub_n", F.concat(
                F.array_except("own", "other"), F.array_except("other", "own")).alias("apart")))


def _within_families(families: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (u, v) of sets that have the same hub but are in different groups.

    The hub itself is in the group of all that is similar to it, so of such a
    pair at least one set is not, and both must differ from the hub in the same
    n-grams: the more, the more they differ from it.
    """
    placed = families.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("hub").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    placed = materialize(placed.join(mixed.where("a != b").select("hub"), "hub")
                         .withColumn("d", F.size("apart")), "families")
    entries = placed.select("hub", "id", "component", "n", "d", F.explode("apart").alias("gram"))
    held = entries.groupBy("hub", "gram").agg(F.count(F.lit(1)).alias("held"))
    rarest = Window.partitionBy("id").orderBy("held", "gram")
    # ``rest`` counts the differences from this one on: a pair can't share more if it is the first.
    entries = (entries.join(held, ["hub", "gram"])
               .withColumn("rest", F.col("d") - F.row_number().over(rarest) + 1)
               .where((F.col("held") > 1) & (percent * (F.col("d") - F.col("rest")) <= (100 - percent) * F.col("n"))))
    a, b = entries.alias("a"), entries.alias("b")
    pairs = (a.join(b, (F.col("a.hub") == F.col("b.hub")) & (F.col("a.gram") == F.col("b.gram"))
                    & (F.col("a.component") < F.col("b.component"))
                    & _close_enough(F.col("a.d") + F.col("b.d") - 2 * F.least("a.rest", "b.rest"),
                                    F.col("a.n") + F.col("b.n"), percent))
             .select(F.col("a.id").alias("u"), F.col("b.id").alias("v")).distinct())
    left = placed.select(F.col("id").alias("u"), F.struct("n", "d", "apart").alias("a"))
    right = placed.select(F.col("id").alias("v"), F.struct("n", "d", "apart").alias("b"))
    both = F.size(F.array_intersect("a.apart", "b.apart"))
    return (pairs.join(left, "u").join(right, "v")
            .where(_close_enough(F.col("a.d") + F.col("b.d") - 2 * both, F.col("a.n") + F.col("b.n"), percent))
            .select("u", "v"))


def _open(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix entries of n-grams that different groups share, with each set's group."""
    placed = met.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    shared = placed.groupBy("gram").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    return materialize(placed.join(shared.where("a != b").select("gram"), "gram"), "open")


def _partners(placed: DataFrame, turn: int) -> DataFrame:
    """For every set the ones before it, in two random orders of all sets, that share enough.

    Near copies share most n-grams and so meet the same partner under each.
    """
    group = F.col("component") if "component" in placed.columns else F.col("id")
    entry = F.struct("id", "shared", group.alias("component"))

    def before(order: int) -> Column:
        window = Window.partitionBy("gram").orderBy(F.xxhash64("id", F.lit(order)), "id")
        return F.struct(F.lag(entry).over(window).alias("b"), F.lit(order).alias("order"))

    # Both orders sort the same partitions, so the entries move once.
    return (placed.repartition("gram").select(entry.alias("a"), before(2 * turn).alias("x"), before(2 * turn + 1).alias("y"))
            .select("a", F.inline(F.array("x", "y"))).where("a.component != b.component")
            .groupBy(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v"), "order")
            .agg(F.count(F.lit(1)).alias("times"), F.min(F.least("a.shared", "b.shared")).alias("needed"))
            .where("times >= needed").select("u", "v").distinct())


def _across(placed: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets from different groups and families whose prefixes have enough in common."""
    placed = placed.join(families.select("id", "hub"), "id", "left").withColumn("hub", F.coalesce("hub", "id"))
    mixed = placed.groupBy("gram").agg(F.min("hub").alias("x"), F.max("hub").alias("y"))
    placed = placed.join(mixed.where("x != y").select("gram"), "gram")
    a, b = placed.alias("a"), placed.alias("b")
    return (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") < F.col("b.component"))
                   & (F.col("a.hub") != F.col("b.hub"))
                   & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n"))
                   & (F.greatest("a.level", "b.level") <= F.least("a.shared", "b.shared")))
            .groupBy(F.least("a.id", "b.id").alias("u"), F.greatest("a.id", "b.id").alias("v"))
            .agg(F.count(F.lit(1)).alias("times"), F.first(F.least("a.shared", "b.shared")).alias("needed"))
            .where("times >= needed").select("u", "v"))


def _sets_of(pairs: DataFrame, members: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """The whole sets named in ``pairs``, from the text of one member each."""
    named = pairs.select(F.col("u").alias("id")).unionByName(pairs.select(F.col("v").alias("id"))).distinct()
    chosen = materialize(members.join(named, "id").groupBy("id").agg(F.min(F.struct("key", "row")).alias("of"))
                         .select(F.col("of.key").alias("of"), F.col("of.row").alias("of_row")).distinct(), "chosen")
    # A filter of fixed size spares most other texts this step; the join then decides.
    bits = np.zeros(_FILTER_BITS // 8, np.uint8)
    place = f"pmod(xxhash64(of, of_row), {_FILTER_BITS})"
    for row in (chosen.groupBy(F.expr(f"shiftright({place}, 3)").alias("byte"))
                .agg(F.bit_or(F.expr(f"shiftleft(1, cast({place} & 7 as int))")).alias("value"))
                .toLocalIterator()):
        bits[row["byte"]] = row["value"]
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.select("key", "row", F.pmod(F.xxhash64("key", "row"), F.lit(_FILTER_BITS)).alias("place"),
                        "text").mapInArrow(_cut_sets(words, bits), f"key {kind}, row bigint, id bigint, grams array<bigint>")
    return materialize(found.join(chosen, F.col("key").eqNullSafe(F.col("of")) & (F.col("row") == F.col("of_row")))
                       .select("id", "grams"), "grams")


def similar_groups(docs: DataFrame, words: int = 3, percent: int = 90, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``n_shingles`` and ``component_id``.

    Two texts are linked if their sets of ``words``-word sequences have a
    Jaccard similarity of at least ``percent`` per cent; the component is the
    smallest key that links lead to. Texts without words, and nulls, are linked
    with nothing. Keys may repeat or be null: every row is judged by its own
    text, and null is no smallest key. Other columns are not read.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("row"),
                       docs[text].alias("text"))
    summary = materialize(rows.mapInArrow(
        _summarise(words), f"key {kind}, row bigint, n bigint, id bigint, sketch array<bigint>, block int, counts binary"),
        "sets")
    members = summary.where("block is null").select("key", "row", "n", "id")
    sketches = summary.where("id is not null").select("id", "n", "sketch")
    # One number per counter, a fixed amount however many documents there are.
    blocks = (summary.where("block is not null").select("block", "counts").repartition("block")
              .mapInArrow(_add_counts, "block int, counts binary").collect())
    common = np.zeros((_BLOCKS, COUNTERS // _BLOCKS))
    for block in blocks:
        common[block["block"]] = np.frombuffer(block["counts"], "<u4")
    common = common.ravel().astype(np.float32)

    prefixes = rows.select("text").mapInArrow(
        _prefixes(words, percent, common), "gram bigint, id bigint, n int, level int, shared int"
    ).repartition("gram").distinct()
    gram = Window.partitionBy("gram").orderBy("id")
    met = materialize(prefixes.select("*", F.lag("id").over(gram).alias("before"),
                                      F.lead("id").over(gram).alias("after"))
                      .where("before is not null or after is not null").drop("before", "after"), "prefixes")

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links).select(F.col("node").alias("id"), "component")

    hubs = materialize(_hubs(met), "hubs")
    done = hubs.where("id != hub").select(F.least("id", "hub").alias("u"), F.greatest("id", "hub").alias("v"))
    near = _promising(done, sketches, min(percent, FAMILY_PERCENT))
    families = materialize(_families(hubs, _sets_of(near, members, rows, words), percent), "families")
    links = families.where(_close_enough(F.size("apart"), F.col("n") + F.col("hub_n"), percent)).select(
        F.col("id").alias("u"), F.col("hub").alias("v"))
    groups = components(links)

    def verified(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The pairs that have not been verified yet, and the similar ones of them."""
        fresh = materialize(pairs.join(done, ["u", "v"], "left_anti"), "pairs")
        near = _promising(fresh, sketches, percent)
        return fresh, materialize(_similar(near, _sets_of(near, members, rows, words), percent), "links")

    for turn in range(PARTNER_ROUNDS):
        tried, found = verified(_partners(_open(met, groups), turn))
        done, links = done.unionByName(tried), links.unionByName(found)
        groups = components(links)
    links = links.unionByName(_within_families(families, groups, percent)).unionByName(
        verified(_across(_open(met, groups), families, percent))[1])
    groups = components(links).withColumnRenamed("id", "of")

    joined = members.join(groups, F.col("id") == F.col("of"), "left").withColumn(
        "component", F.coalesce("component", "id"))
    smallest = joined.where("component is not null").groupBy(F.col("component").alias("group")).agg(
        F.min("key").alias("smallest"))
    return joined.join(smallest, F.col("component") == F.col("group"), "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "key").alias("component_id"))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """``docs`` without the rows whose key isn't the smallest of its group; all columns stay."""
    groups = similar_groups(docs, words, percent, key, text)
    # Stored, so that Spark knows its size and can spare the documents a shuffle.
    others = materialize(groups.where(F.col(key) != F.col("component_id"))
                         .select(F.col(key).alias("_other")).distinct(), "others")
    return docs.join(others, docs[key] == F.col("_other"), "left_anti")
