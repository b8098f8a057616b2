"""The corpus operators applied to the tables of one folder, each ``fn(spark, sf_dir)``."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latelens.llm.centroids import cluster_vectors, with_inertia
from latelens.llm.exact_dedup import exact_copies
from latelens.llm.line_dedup import remove_repeated_lines
from latelens.llm.manifest import folded, manifest, proof_digest, row_digest
from latelens.llm.mixing import mix_sources
from latelens.llm.neighbours import near_copies
from latelens.llm.ngram_join import similar_groups
from latelens.llm.packing import pack
from latelens.llm.passages import remove_passages
from latelens.llm.quality_classifier import fit, quality_score
from latelens.llm.quality_rules import score_documents
from latelens.llm.secret_scan import find_secrets, span_text
from latelens.llm.tokens import Vocabulary, count_tokens


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(sf_dir.rstrip("/"), f"{table}.parquet"))


def vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Basic counts of every document and whether it passes the quality rules."""
    return score_documents(read_table(spark, sf_dir, "documents"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, in random order."""
    return mix_sources(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    return pack(read_table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"),
                with_ids=False)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4,096 tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), vocabulary("piece_bpe_32k.model"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known form, and the places of all."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("known")), 256).alias("base_sha256"),
                        span_text(F.array_sort(F.concat("known", "random"))).alias("spans"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the line runs that a document before it already has."""
    cleaned = remove_repeated_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("row.doc_id", "n_lines", "n_removed", F.col("left").alias("text"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels.

    The other quarter, told by a checksum of the id, is marked as held out.
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = fit(docs, labels.where(~held_out))
    return docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       quality_score(F.col("text"), weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages of documents before it."""
    kept = remove_passages(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of every document under a Jaccard similarity of 0.9 of three-word sequences."""
    return similar_groups(read_table(spark, sf_dir, "documents"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_copies(read_table(spark, sf_dir, "embeddings"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether it still holds after a change.

    The change takes the line ends out of half of the texts, told by a checksum
    of the id; only documents without any pass as unchanged.
    """
    docs = read_table(spark, sf_dir, "documents")

    def leaf(text: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proven = manifest(docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                                  leaf(text).alias("found")))
    return proven.select("row.doc_id", "row.leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded(F.col("row.found"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group with the same text, and whether it is this one."""
    return exact_copies(read_table(spark, sf_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding after three moves of sixteen centroids."""
    return with_inertia(cluster_vectors(read_table(spark, sf_dir, "embeddings")))
