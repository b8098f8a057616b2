"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that
its predecessor kept and the folder of tables, and its result is stored before
the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latelens.llm import queries
from latelens.llm.line_dedup import drop_repeated_lines
from latelens.llm.mixing import mix_sources
from latelens.llm.ngram_join import keep_one_per_group
from latelens.llm.packing import pack
from latelens.llm.quality_rules import keep_good
from latelens.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove runs of lines that an earlier document already has."""
    return drop_repeated_lines(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word sequences."""
    return keep_one_per_group(docs, words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 tokens."""
    return pack(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_copies", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
