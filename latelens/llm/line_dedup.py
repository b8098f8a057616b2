"""Removal of line runs that occur in more than one place of a corpus.

A run of at least two lines and ``MIN_BYTES`` bytes that also stands in an
earlier place is removed as a whole. Every line begins and ends
a window: the fewest lines that reach this size. A run repeats exactly if its
windows do, and they cover it from the first to the last line. Places are
ordered by document key and line, so of every removed line an earlier copy
stays.

All steps are column functions and joins. Only hashes are compared at first;
texts move once, by document, and windows whose hash repeats compare by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter runs, such as two closing brackets or blank lines, stay where nothing around them repeats.
MIN_BYTES = 32


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda v: body(v)), 1)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _reach(sizes: Column) -> Column:
    """How many of the first lines make a window; null if all of them are too few."""

    def full(acc: Column) -> Column:
        return (acc["n"] > 1) & (acc["bytes"] > MIN_BYTES)

    return F.aggregate(
        sizes, F.struct(F.lit(0).alias("n"), F.lit(0).alias("bytes")),
        lambda acc, size: F.when(full(acc), acc).otherwise(
            F.struct((acc["n"] + 1).alias("n"), (acc["bytes"] + size).alias("bytes"))),
        lambda acc: F.when(full(acc), acc["n"]))


def line_windows(text: Column) -> Column:
    """The windows of a text as an array of (``first`` line from 1, ``n`` lines, ``hash``)."""
    # Sizes count the line end, so no window has more lines than this.
    most = MIN_BYTES + 1
    code = F.lit(2 * most).cast("bigint")

    def places(sizes: Column) -> Column:
        def pair(i: Column) -> Column:
            return F.get(sizes, i - 1) + F.get(sizes, i) > MIN_BYTES

        def begun(i: Column) -> Column:
            return i * code + F.when(pair(i), 2).otherwise(_reach(F.slice(sizes, i, most)))

        def ended(i: Column) -> Column:
            # Two lines that suffice are a window that the first of them begins.
            before = F.slice(sizes, F.greatest(i - most + 1, F.lit(1)), F.least(i, F.lit(most)))
            n = F.when((i > 1) & ~pair(i - 1), _reach(F.reverse(before)))
            return (i - n + 1) * code + n

        every = F.sequence(F.lit(1), F.size(sizes))
        return F.array_distinct(F.array_compact(F.concat(F.transform(every, begun),
                                                         F.transform(every, ended))))

    def windows(hashes: Column, found: Column) -> Column:
        def window(place: Column) -> Column:
            first, n = F.floor(place / code).cast("int"), (place % code).cast("int")
            return F.struct(first.alias("first"), n.alias("n"),
                            F.xxhash64(F.slice(hashes, first, n)).alias("hash"))

        return F.transform(found, window)

    return _let(_lines(text), lambda lines: _let(
        F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: windows(
            hashes, _let(F.transform(lines, lambda line: F.octet_length(line) + 1), places))))


def _window_text(lines: Column, window: Column) -> Column:
    return F.array_join(F.slice(lines, window["first"], window["n"]), "\n")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (key, text) reduced to one row per key with the numbers of its ``removed`` lines."""
    places = docs.select("key", F.explode(line_windows(F.col("text"))).alias("window")).select(
        "key", "window.*")
    repeated = places.groupBy("hash").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Which windows of a document need their SHA-256 compared; only then do texts move.
    wanted = (places.join(repeated, "hash", "left_semi")
              .groupBy("key").agg(F.collect_set(F.struct("first", "n", "hash")).alias("wanted")))
    texts = (docs.join(wanted.withColumnRenamed("key", "of"), F.col("key").eqNullSafe(F.col("of")))
             .select("key", F.explode(_let(_lines(F.col("text")), lambda lines: F.transform(
                 "wanted", lambda c: F.struct(c["first"].alias("first"), c["n"].alias("n"),
                                              c["hash"].alias("hash"),
                                              F.unhex(F.sha2(_window_text(lines, c), 256)).alias("digest"))))).alias("window"))
             .select("key", "window.*"))
    place = F.struct("key", "first")
    firsts = texts.groupBy("hash").agg(F.min_by("digest", place).alias("kept"),
                                       F.min(place).alias("place"))
    # Within a document, a window that overlaps its first occurrence is part of it.
    apart = ~F.col("key").eqNullSafe(F.col("place.key")) | (F.col("first") >= F.col("place.first") + F.col("n"))
    return (texts.join(firsts, "hash").where((F.col("digest") == F.col("kept")) & apart)
            .groupBy("key").agg(F.collect_set(F.struct("first", "n")).alias("windows"))
            .select("key", F.array_distinct(F.flatten(F.transform("windows", lambda w: F.sequence(
                w["first"], w["first"] + w["n"] - 1)))).alias("removed")))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``docs`` as ``row`` (all input columns), ``left``, ``n_lines`` and ``n_removed``.

    ``left`` is the text without its repeated lines. A null text stays null
    and has no lines. Rows with the same key count as one document, so exact
    repetitions of a row stay; rows without a key are one document too.
    """
    removed = repeated_lines(docs.where(docs[text].isNotNull())
                              .select(docs[key].alias("key"), docs[text].alias("text")))
    whole = docs.select(docs[key].alias("key"), docs[text].alias("text"),
                        F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    joined = whole.join(removed.withColumnRenamed("key", "of"),
                        F.col("key").eqNullSafe(F.col("of")), "left")
    left = _let(_lines(F.col("text")), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(1), F.size(lines)), F.col("removed")),
        lambda i: F.get(lines, i - 1)), "\n"))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(_lines(F.col("text"))))
    return joined.select(
        "row", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("left"),
        lines.cast("bigint").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("bigint").alias("n_removed"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of their texts.

    A document that consisted of nothing else is dropped; all columns stay as
    they are, whatever their names.
    """
    cleaned = remove_repeated_lines(docs, key, text)
    some = cleaned.where((F.col("n_removed") == 0) | F.col("left").rlike(r"[^\x20\x09-\x0D]"))
    return some.select(*(F.col("left").alias(c) if c == text else F.col("row")[c].alias(c)
                         for c in docs.columns))
