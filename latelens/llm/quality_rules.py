"""Quality rules as a short-circuit cascade.

Each rule rejects a document when a number measured on its text passes a
limit. A sample tells what every rule costs per document and how many
documents it rejects; rules then run in the order of rejections per second,
and a document leaves the cascade at the first rule that rejects it. The order
changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latelens.llm.words import Words, by_bytes, document_of, mix, window_hashes

BLANKS = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))


@dataclass
class Document:
    """What rules may look at: the UTF-8 text and its basic counts."""

    raw: bytes
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``measure`` returns more than ``limit``."""

    name: str
    measure: Callable[[Document], float]
    limit: float


def _count(raw: bytes, of: bytes) -> int:
    return len(raw) - len(raw.translate(None, of))


def _share(part: float, whole: float) -> float:
    return part / whole if whole else 0.0


def symbol_share(doc: Document) -> float:
    return _share(doc.n_symbols, doc.n_words)


def duplicate_line_share(doc: Document) -> float:
    return _share(doc.n_dup_lines, doc.raw.count(b"\n") + 1)


def upper_case_share(doc: Document) -> float:
    """Capital letters among ASCII letters, for texts of some length."""
    upper = _count(doc.raw, UPPER)
    return _share(upper, upper + _count(doc.raw, LOWER))


def shouted_word_share(doc: Document) -> float:
    return _share(doc.raw.count(b"!!"), doc.n_words)


def mean_word_length(doc: Document) -> float:
    return _share(doc.word_chars, doc.n_words)


def ellipsis_share(doc: Document) -> float:
    return _share(doc.raw.count(b"...") + doc.raw.count("…".encode()), doc.n_words)


def digit_share(doc: Document) -> float:
    return _share(_count(doc.raw, b"0123456789"), doc.word_chars)


#: Rules of common web-text filters with their usual limits.
DEFAULT_RULES = (
    Rule("symbols", symbol_share, 0.1),
    Rule("duplicate_lines", duplicate_line_share, 0.3),
    Rule("upper_case", upper_case_share, 0.3),
    Rule("shouting", shouted_word_share, 0.1),
    Rule("long_words", mean_word_length, 15.0),
    Rule("ellipses", ellipsis_share, 0.1),
    Rule("digits", digit_share, 0.3),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = ", ".join(f"{name}: bigint" for name in _COUNTS)


def _repeated_words(words: Words) -> np.ndarray:
    """Per document, the words inside three-word windows that occur at least twice in it."""
    docs = document_of(words.first)
    windows = window_hashes(words.hashes, 3)
    inside = docs[:len(windows)] == docs[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    keys = mix(windows[at] + docs[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(keys), bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = at[order[twice]]
    covered = np.zeros(len(docs), bool)
    for shift in range(3):
        covered[at + shift] = True
    return np.bincount(docs[covered], minlength=len(words.first) - 1)


def _duplicate_lines(raw: bytes) -> int:
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def read_documents(texts: pa.Array):
    """The documents of a text column, measured; null counts as empty."""
    for part in by_bytes(texts):
        words = Words(part)
        repeated = _repeated_words(words)
        counts = words.counts
        data = words.data.tobytes()
        for i in range(len(part)):
            raw = data[words.offsets[i]:words.offsets[i + 1]]
            yield Document(raw, int(counts[i]), len(raw.translate(None, BLANKS + CONTINUATION)),
                           _count(raw, SYMBOLS), _duplicate_lines(raw), int(repeated[i]))


def base_failed(doc: Document) -> bool:
    return (doc.n_words < MIN_WORDS
            or 100 * doc.n_repeat_words > MAX_REPEATED_PERCENT * doc.n_words)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text: str = "text",
                fraction: float = 0.01, seed: int = 7) -> list[Rule]:
    """Order ``rules`` by rejections per second on a sample of ``docs``.

    Every rule runs on every sampled document; tasks return one row of totals
    per rule. Without sampled documents the given order stays.
    """
    rules = list(rules)

    def measure(batches):
        spent, hits = [0.0] * len(rules), [0] * len(rules)
        for batch in batches:
            for doc in read_documents(batch.column(0)):
                if base_failed(doc):
                    continue
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    hits[i] += rule.measure(doc) > rule.limit
                    spent[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict({"rule": pa.array(range(len(rules)), pa.int32()),
                                          "spent": spent, "hits": pa.array(hits, pa.int64())})

    totals = (docs.select(F.col(text)).sample(fraction, seed)
              .mapInArrow(measure, "rule int, spent double, hits bigint")
              .groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("hits").alias("hits")))
    gain = {row["rule"]: row["hits"] / max(row["spent"], 1e-9) for row in totals.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def quality(text: Column, rules: Sequence[Rule]) -> Column:
    """A struct of the basic counts, ``base_failed``, ``kept`` and the rejecting ``rule``.

    Documents of under 50 words, or with over half of their words in repeated
    three-word windows, fail the base; the others run through ``rules`` in the
    given order. Null and empty texts have no words and fail the base.
    """
    rules = list(rules)

    @F.arrow_udf(f"struct<{_RESULT}, base_failed: boolean, kept: boolean, rule: string>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for doc in read_documents(texts):
            failed = base_failed(doc)
            why = "base" if failed else next(
                (rule.name for rule in rules if rule.measure(doc) > rule.limit), None)
            rows.append((*(getattr(doc, name) for name in _COUNTS), failed, why is None, why))
        columns = list(zip(*rows)) or [()] * (len(_COUNTS) + 3)
        kinds = [pa.int64()] * len(_COUNTS) + [pa.bool_(), pa.bool_(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            names=[*_COUNTS, "base_failed", "kept", "rule"])

    return measure(text)


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per row of ``docs``: the key, the counts, ``base_failed`` and ``kept``.

    Repeated rows give repeated results, an empty table an empty one, and
    other columns of ``docs`` are not read.
    """
    ordered = order_rules(docs, rules, text)
    return (docs.select(F.col(key), quality(F.col(text), ordered).alias("_quality"))
            .select(key, *(f"_quality.{name}" for name in (*_COUNTS, "base_failed", "kept"))))


def keep_good(docs: DataFrame, text: str = "text",
              rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with all their columns."""
    return docs.where(quality(F.col(text), order_rules(docs, rules, text))["kept"])
