"""Removal of passages that an earlier document already contains.

A window is a fixed number of consecutive words. It is covered if the same
words also stand in a document with a smaller key, and all words of covered
windows are removed.

Every window belongs to the shard named by the smallest hash among its short
word sequences, so equal windows always meet, and neighbouring windows mostly
share a shard and travel as one segment. Segments that occur in one document
only are dropped by their hashes, and equal segments count once. Those left
are cut down to the windows that several of them share. Each such window goes
once, from its first document, into the reference text of the shard, so a
passage is held once however many documents repeat it. Suffix automata of the
reference texts are then sent to the segments of their shard; the segments
stream through, and the matching statistics tell which windows occurred
before. Long reference texts are spread over several automata and shards with
many segments over several tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.words import Words, by_bytes, document_of, mix, window_hashes
from latelens.session import materialize

#: Words in the sequences whose hashes name a shard.
SHARD_WORDS = 8

#: Words of reference text in one automaton, and segments that stream through it in one task.
AUTOMATON_WORDS = 50_000
STREAMED = 2_000

_ODD = 0xD6E8FEB86659FD93
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


class SuffixAutomaton:
    """All substrings of the sequences added so far, each with the owner of one sequence that holds it."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length, self.owner = [-1], [0], [None]

    def _state(self, length: int, following: dict, link: int, owner) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.owner.append(owner)
        return len(self.length) - 1

    def _split(self, at: int, symbol: int, target: int) -> int:
        """A copy of ``target`` for the shorter strings that end in ``at`` and ``symbol``."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target], self.owner[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(symbol) == target:
            self.next[at][symbol] = copy
            at = self.link[at]
        return copy

    def add(self, sequence: list[int], owner=None) -> None:
        last = 0
        for symbol in sequence:
            known = self.next[last].get(symbol)
            if known is not None:
                last = (known if self.length[known] == self.length[last] + 1
                        else self._split(last, symbol, known))
                continue
            new, at = self._state(self.length[last] + 1, {}, 0, owner), last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = new
                at = self.link[at]
            if at >= 0:
                target = self.next[at][symbol]
                self.link[new] = (target if self.length[target] == self.length[at] + 1
                                  else self._split(at, symbol, target))
            last = new

    def matches(self, sequence: list[int]) -> tuple[np.ndarray, list]:
        """For every position, the length of the longest known string that ends there, and its owner."""
        lengths, owners, at, length = np.zeros(len(sequence), np.int64), [], 0, 0
        for i, symbol in enumerate(sequence):
            while at and symbol not in self.next[at]:
                at = self.link[at]
                length = self.length[at]
            following = self.next[at].get(symbol)
            at, length = (0, 0) if following is None else (following, length + 1)
            lengths[i] = length
            owners.append(self.owner[at])
        return lengths, owners


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from block-wise running minima."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    fill = np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)
    blocks = np.concatenate([values, fill]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def _segments(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same shard: shard, document, first word, windows, hash."""
    docs, hashes = document_of(words.first), words.hashes
    n = max(len(hashes) - window + 1, 0)
    shard = _sliding_min(window_hashes(hashes, SHARD_WORDS), window - SHARD_WORDS + 1)[:n]
    inside = docs[:n] == docs[len(docs) - n:]
    fresh = np.ones(n, bool)
    fresh[1:] = (shard[1:] != shard[:-1]) | (docs[1:n] != docs[:max(n - 1, 0)])
    last = np.ones(n, bool)
    last[:-1] = fresh[1:] | ~inside[1:]
    begin, end = np.flatnonzero(inside & fresh), np.flatnonzero(inside & last)
    up = np.full(len(hashes) + 1, _ODD, np.uint64)
    down = np.full(len(hashes) + 1, _ODD_INVERSE, np.uint64)
    up[0] = down[0] = 1
    up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1])])
    count = end - begin + 1
    digest = mix((sums[end + window] - sums[begin]) * down[begin] + count.astype(np.uint64))
    return shard[begin], docs[begin], begin - words.first[docs[begin]], count, digest


def _find_segments(window: int):
    def find(batches):
        for batch in batches:
            at = 0
            for part in by_bytes(batch.column(2)):
                shard, docs, start, count, digest = _segments(Words(part), window)
                where = pa.array(docs + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(where), batch.column(1).take(where),
                     pa.array(shard.view(np.int64)), pa.array(digest.view(np.int64)),
                     pa.array(start), pa.array(count)],
                    names=["key", "row", "shard", "segment", "start", "n"])
                at += len(part)

    return find


def _cut_segments(window: int):
    """The word hashes of the wanted segments of every text."""

    def cut(batches):
        for batch in batches:
            wanted, at = batch.column(2), 0
            for part in by_bytes(batch.column(1)):
                words = Words(part)
                rows: dict[str, list] = {c: [] for c in ("key", "shard", "segment", "words")}
                for i in range(len(part)):
                    for place in wanted[at + i].as_py():
                        first = words.first[i] + place["start"]
                        rows["key"].append(at + i)
                        rows["shard"].append(place["shard"])
                        rows["segment"].append(place["segment"])
                        rows["words"].append(words.hashes[first:first + place["n"] + window - 1].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows["key"], pa.int64())),
                     pa.array(rows["shard"], pa.int64()), pa.array(rows["segment"], pa.int64()),
                     pa.array(rows["words"], pa.binary())], names=list(rows))
                at += len(part)

    return cut


def _windows(window: int):
    """One row per window of every segment, with the hash of its words."""

    def find(batches):
        for batch in batches:
            raw = batch.column(3).to_pylist()
            if not raw:
                continue
            count = np.array([len(r) // 8 - window + 1 for r in raw])
            first = np.concatenate([[0], np.cumsum(count + window - 1)[:-1]])
            start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes = window_hashes(np.frombuffer(b"".join(raw), np.uint64), window)
            where = pa.array(np.repeat(np.arange(len(raw)), count))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(where) for c in range(3)), pa.array(start.astype(np.int32)),
                 pa.array(hashes[np.repeat(first, count) + start].view(np.int64))],
                names=["key", "shard", "segment", "start", "hash"])

    return find


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(first, count) of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return [(int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]


def _match_segments(window: int):
    """Which windows of each segment an earlier document has.

    Rows of one ``shard``, ``part`` and ``lane`` come together, reference texts
    (with the windows to take from them) before the segments that stream through.
    """

    def match(batches):
        group = automaton = None
        for batch in batches:
            rows: dict[str, list] = {"shard": [], "segment": [], "start": [], "n": []}
            for shard, part, lane, taken, key, segment, raw in zip(*(c.to_pylist() for c in batch.columns)):
                if (shard, part, lane) != group:
                    group, automaton = (shard, part, lane), SuffixAutomaton()
                words = np.frombuffer(raw, np.uint64).tolist()
                if taken is not None:
                    flags = np.zeros(len(words), bool)
                    flags[taken] = True
                    for first, count in _runs(flags):
                        automaton.add(words[first:first + count + window - 1], key)
                    continue
                lengths, owners = automaton.matches(words)
                # A window stands in the reference text once, under the first document that has it.
                earlier = np.array([n >= window and owner != key for n, owner in zip(lengths, owners)])
                for first, count in _runs(earlier[window - 1:]):
                    for column, value in zip(rows.values(), (shard, segment, first, count)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in rows.values()],
                                             names=list(rows))

    return match


def _earlier_windows(sequences: DataFrame, window: int) -> DataFrame:
    """Runs (shard, segment, start, n) of windows that a segment with a smaller key has too.

    ``sequences`` holds distinct segments: key, shard, segment and the hashes of its words.
    A repeated row may bring its segments again, which changes nothing.
    """
    kind = sequences.schema["key"].dataType.simpleString()
    shared = (sequences.mapInArrow(
        _windows(window), f"key {kind}, shard bigint, segment bigint, start int, hash bigint")
        .groupBy("shard", "hash").agg(F.min(F.struct("key", "segment", "start")).alias("first"),
                                      F.max("key").alias("last"))
        .where("first.key < last"))
    taken = materialize(shared.groupBy("shard", F.col("first.segment").alias("segment")).agg(
        F.collect_list("first.start").alias("taken")), "references")
    # The windows of a run share their words, so this is the most that the text can have.
    parts = taken.groupBy("shard").agg(
        F.ceil(F.sum(F.size("taken") + window - 1) / AUTOMATON_WORDS).cast("int").alias("parts"))
    lanes = sequences.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / STREAMED).cast("int").alias("lanes"))
    sizes = parts.join(lanes, "shard")

    def numbers(upto: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(upto) - 1))

    def own(upto: str) -> Column:
        return F.pmod("segment", F.col(upto)).cast("int")

    references = (sequences.join(taken, ["shard", "segment"]).join(sizes, "shard")
                  .select("shard", own("parts").alias("part"), numbers("lanes").alias("lane"), "taken", "key",
                          "segment", "words"))
    streamed = (sequences.join(sizes, "shard")
                .select("shard", numbers("parts").alias("part"), own("lanes").alias("lane"),
                        F.lit(None).cast("array<int>").alias("taken"), "key", "segment", "words"))
    group = ["shard", "part", "lane"]
    return (references.unionByName(streamed).repartition(*group)
            .sortWithinPartitions(*group, F.col("taken").isNull())
            .mapInArrow(_match_segments(window), "shard bigint, segment bigint, start bigint, n bigint"))


def covered_ranges(docs: DataFrame, window: int = 50) -> DataFrame:
    """Covered windows of ``docs`` (key, row, text) as ``ranges`` of (start, n) per key and row.

    ``row`` tells apart texts with the same key, none of which covers another.
    """
    kind = docs.schema["key"].dataType.simpleString()
    segments = docs.mapInArrow(
        _find_segments(window),
        f"key {kind}, row bigint, shard bigint, segment bigint, start bigint, n bigint")
    shared = (segments.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high"),
                                            (F.min("segment") != F.max("segment")).alias("varied"))
              .where("low != high").select("shard", "varied"))
    found = materialize(segments.join(shared, "shard"), "segments")
    owners = found.groupBy("shard", "segment").agg(
        F.min(F.struct("key", "row", "start", "n")).alias("first"), F.bool_or("varied").alias("varied"))
    wanted = (owners.where("varied").select("first.*", "shard", "segment")
              .groupBy(F.col("key").alias("of"), F.col("row").alias("of_row"))
              .agg(F.collect_list(F.struct("shard", "segment", "start", "n")).alias("wanted")))
    sequences = materialize(
        docs.join(wanted, (F.col("key") == F.col("of")) & (F.col("row") == F.col("of_row")))
        .select("key", "text", "wanted")
        .mapInArrow(_cut_segments(window), f"key {kind}, shard bigint, segment bigint, words binary"),
        "sequences")
    matched = (_earlier_windows(sequences, window).groupBy("shard", "segment")
               .agg(F.collect_list(F.struct("start", "n")).alias("earlier")))
    first = owners.select("shard", "segment", F.col("first.key").alias("owner"))
    ranges = (found.join(first, ["shard", "segment"]).join(matched, ["shard", "segment"], "left")
              .select("key", "row", F.when(
                  F.col("key") > F.col("owner"), F.array(F.struct("start", "n"))).otherwise(
                  F.transform("earlier", lambda r: F.struct((F.col("start") + r["start"]).alias("start"),
                                                            r["n"].alias("n")))).alias("ranges")))
    return (ranges.where("ranges is not null").groupBy("key", "row")
            .agg(F.flatten(F.collect_list("ranges")).alias("ranges")))


def kept_words(text: Column, ranges: Column, window: int = 50) -> Column:
    """``n_words``, ``n_removed`` and the ``kept`` words, joined by one space, of each text."""

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def keep(texts: pa.Array, places: pa.Array) -> pa.Array:
        counts, removed, kept, at = [], [], [], 0
        for part in by_bytes(texts):
            for raw, own in zip(part.to_pylist(), places.slice(at, len(part)).to_pylist()):
                words = (raw or "").encode().split()
                counts.append(len(words))
                if own:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["start"] for r in own], 1)
                    np.add.at(change, [r["start"] + r["n"] + window - 1 for r in own], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            at += len(part)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            names=["n_words", "n_removed", "kept"])

    return keep(text, ranges)


def remove_passages(docs: DataFrame, window: int = 50, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``n_words``, ``n_removed`` and the ``kept`` words.

    Null texts have no words. Rows without a key neither cover others nor lose
    words, and rows with the same key don't cover each other. Other columns
    are not read.
    """
    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("row"),
                       docs[text].alias("text"))
    ranges = covered_ranges(rows.where("key is not null and text is not null"), window).select(
        F.col("key").alias("of"), F.col("row").alias("of_row"), "ranges")
    joined = rows.join(ranges, (F.col("key") == F.col("of")) & (F.col("row") == F.col("of_row")), "left")
    return (joined.select(F.col("key").alias(key), kept_words(F.col("text"), F.col("ranges"), window)
                          .alias("_words")).select(key, "_words.*"))
