"""Secrets in texts: known forms, and strings that look random.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal runs. Other long strings are candidates: a window slides over each
and its Shannon entropy is kept up to date from the counts of the one character
that leaves and the one that enters. A candidate is reported when a window
passes the limit of its character class, unless it overlaps a known form or is
on the allow-list. Everything is built from column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in the order in which spans with the same start are listed.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

#: Random-looking strings that are no secrets: UUIDs, paths and hyphenated or underscored
#: words, and times. Each pattern covers the whole string.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^/?([A-Za-z]+|[0-9]+)([/_=-]+([A-Za-z]+|[0-9]+))+/?$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T_-][0-9]{2}-?[0-9]{2}(-?[0-9]{2})?(Z|[+-][0-9]{4})?)?$",
)


@dataclass(frozen=True)
class CharacterClass:
    """Candidates made of ``characters`` are reported from ``bits`` of entropy in a window."""

    name: str
    characters: str
    bits: float


#: The first class that a candidate fits counts; 20 characters hold at most 4.32 bits.
CLASSES = (
    CharacterClass("hexadecimal", r"^[0-9A-Fa-f]+$", 3.0),
    CharacterClass("alphanumeric", r"^[0-9A-Za-z]+$", 3.6),
    CharacterClass("base64", r"^[0-9A-Za-z+/_=-]+$", 3.8),
)

WINDOW = 20
_MARK, _OTHER = "\u0001", "\u0002"


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, evaluated once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), lambda v: body(v)), 1)


#: Matches are listed and compared in blocks of this many, so that work grows with their number.
BLOCK = 128


def _block_starts(size: Column, block: int) -> Column:
    """The places, from 1, at which blocks of ``block`` elements begin."""
    return F.when(size > 0, F.sequence(F.lit(1), size, F.lit(block))).otherwise(F.expr("cast(array() as array<int>)"))


def _matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first and without overlap, as (start, end, value) in code points.

    Each match is put between marks; lengths of the parts then add up to
    positions. The text must be free of the mark.
    """
    spans = "array<struct<start: int, end: int, value: string>>"

    def add(acc: Column, part: Column) -> Column:
        end = acc["at"] + F.length(part)
        found = F.struct(acc["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(end.alias("at"), (~acc["inside"]).alias("inside"),
                        F.when(acc["inside"], F.concat(acc["found"], F.array(found)))
                        .otherwise(acc["found"]).alias("found"))

    def listed(parts: Column) -> Column:
        def add_block(acc: Column, first: Column) -> Column:
            # Every second part is a match, so each block begins outside of one.
            start = F.struct(acc["at"].alias("at"), F.lit(False).alias("inside"),
                             F.expr(f"cast(array() as {spans})").alias("found"))
            block = F.aggregate(F.slice(parts, first, 2 * BLOCK), start, add)
            return _let(block, lambda done: F.struct(
                done["at"].alias("at"), F.concat(acc["blocks"], F.array(done["found"])).alias("blocks")))

        none = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{spans}>)").alias("blocks"))
        return F.aggregate(_block_starts(F.size(parts), 2 * BLOCK), none, add_block,
                           lambda acc: F.flatten(acc["blocks"]))

    marked = F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return F.when(text.rlike(pattern), _let(marked, listed)).otherwise(F.expr(f"cast(array() as {spans})"))


def _blocks(spans: Column) -> Column:
    """Spans in blocks with the range that each block lies in."""
    def block(first: Column) -> Column:
        return _let(F.slice(spans, first, BLOCK), lambda own: F.struct(
            F.array_min(F.transform(own, lambda s: s["start"])).alias("start"),
            F.array_max(F.transform(own, lambda s: s["end"])).alias("end"), own.alias("spans")))

    return F.transform(_block_starts(F.size(spans), BLOCK), block)


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _term(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of ``window`` consecutive characters."""
    return _let(F.split(value, ""), lambda chars: _highest_entropy(chars, window))


def _highest_entropy(chars: Column, window: int) -> Column:
    def step(acc: Column, i: Column) -> Column:
        # The last ``window`` characters before the one at position i.
        held = F.slice(chars, F.greatest(i - window, F.lit(1)), F.least(i - 1, F.lit(window)))
        leaves, enters = F.element_at(chars, F.greatest(i - window, F.lit(1))), F.element_at(chars, i)
        full = i > window
        out = F.size(F.filter(held, lambda c: c == leaves))
        into = F.size(F.filter(held, lambda c: c == enters)) - F.when(
            full & (leaves == enters), 1).otherwise(0)
        total = (acc["total"] + F.when(full, _term(out - 1) - _term(out)).otherwise(0.0)
                 + _term(into + 1) - _term(into))
        bits = F.log2(F.lit(float(window))) - total / window
        return F.struct(total.alias("total"), F.when(i >= window, F.greatest(acc["best"], bits))
                        .otherwise(acc["best"]).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.size(chars)),
                       F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best")), step,
                       lambda acc: acc["best"])


def _looks_random(value: Column) -> Column:
    limit = F.lit(99.0)
    for kind in reversed(CLASSES):
        limit = F.when(value.rlike(kind.characters), F.lit(kind.bits)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    # Nested so that only mixed strings off the allow-list cost a pass with the window.
    return F.when(mixed, F.when(~allowed, highest_entropy(value) >= limit).otherwise(False)
                  ).otherwise(False)


def _spans(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
        F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: the key, ``known`` and ``random`` spans.

    A span has ``start``, ``rank``, ``end`` and ``kind``; positions count code
    points and the end is exclusive. Null and empty texts have no spans;
    other columns are not read.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    plain = F.when(plain.contains(_MARK), F.translate(plain, _MARK, _OTHER)).otherwise(plain)
    assigned = F.filter(_matches(F.col("text"), ASSIGN),
                        lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    access = F.filter(_matches(F.col("text"), ACCESS), lambda m: F.length(m["value"]) >= 20)
    known = F.array_sort(F.concat(_spans(assigned, "assign", 0), _spans(access, "access", 1),
                                  _spans(_matches(F.col("text"), HEX), "hex", 2)))
    found = docs.select(F.col(key).alias("key"), plain.alias("text")).select(
        "key", known.alias("known"), _matches(F.col("text"), CANDIDATE).alias("candidates"))
    # Most blocks of known spans lie elsewhere, so a candidate is compared with few spans.
    fresh = _let(_blocks(F.col("known")), lambda blocks: F.filter("candidates", lambda m: ~F.exists(
        blocks, lambda b: F.when(_overlap(b, m), F.exists(b["spans"], lambda k: _overlap(k, m))).otherwise(False))))
    random = F.filter(fresh, lambda m: _looks_random(m["value"]))
    return found.select(F.col("key").alias(key), "known", _spans(random, "random", 3).alias("random"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
