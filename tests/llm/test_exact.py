"""Exact deduplication, the dataset manifest and centroid clustering against plain Python
versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from latelens.llm import queries
from latelens.llm.centroids import cluster_vectors, with_inertia
from latelens.llm.exact_dedup import drop_copies, exact_copies
from latelens.llm.manifest import folded, manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row int, key string, idx int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def made_up_rows() -> list[tuple]:
    r = random.Random(5)
    texts = ["same"] * 40 + [None, "", None, "Same", "same ", "é\n\n", "a\nb" * 3, "x" * 3_000_000]
    texts += [f"text {r.randrange(30)}\n{'line ' * r.randrange(4)}" for _ in range(150)]
    rows = [(i * 7 % 1009, t, r.choice(["en", None]), r.choice([None, "", "ä", "b", "b", "b", "b"]),
             None if i % 9 == 0 else len(t or ""), 1, "k", i) for i, t in enumerate(texts)]
    return [*rows, (5000, "alone", "en", "only one", 5, 1, "k", 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), DOCS).repartition(5)


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


def expected_copies(rows) -> dict:
    groups: dict[str, list] = {}
    for row in rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    return {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}


def test_equal_texts_match_plain_grouping(spark, stored):
    found = {r.doc_id: tuple(r)[1:] for r in queries.equal_documents(spark, stored).collect()}
    assert found == expected_copies(made_up_rows())


def test_texts_with_one_digest_stay_apart(docs):
    found = exact_copies(docs, digest=lambda text: F.substring(text, 1, 1)).collect()
    assert {r.doc_id: tuple(r)[1:4] for r in found} == {
        i: want[:3] for i, want in expected_copies(made_up_rows()).items()}


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(docs):
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(ids) == sorted(i for i, want in expected_copies(made_up_rows()).items() if want[2])


def test_copies_without_keys_and_repeated_rows(spark):
    rows = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = sorted(exact_copies(rows).drop("digest").collect(), key=str)
    assert [tuple(r) for r in found] == [
        (3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 1, True)]


def runs(nodes: list) -> list:
    return [nodes[i:i + 3] for i in range(0, len(nodes), 3)]


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, for each leaf, what stands left and right of its ancestors."""
    if len(leaves) == 1:
        return leaves[0], [[]]
    root, above = plain_tree([sha(*run) for run in runs(leaves)])
    return root, [[("".join(run[:at]), "".join(run[at + 1:])), *above[parent]]
                  for parent, run in enumerate(runs(leaves)) for at in range(len(run))]


def leaf(doc_id, text, lang, source, n_chars) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def test_manifest_matches_a_recursive_tree(spark, stored):
    rows = made_up_rows()
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[3] == s), key=lambda r: r[0]) for s in sources}
    subroots = {s: plain_tree([leaf(*r[:5]) for r in trees[s]]) for s in sources}
    root, tops = plain_tree([subroots[s][0] for s in sources])
    want = {}
    for top, s in zip(tops, sources):
        for r, proof in zip(trees[s], subroots[s][1]):
            changed = zlib.crc32(str(r[0]).encode()) % 2 == 0 and r[1] is not None
            node = leaf(r[0], r[1].replace("\n", "") if changed else r[1], *r[2:5])
            for left, right in proof + top:
                node = sha(left, node, right)
            siblings = sha(*(part for level in proof + top for part in level))
            want[r[0]] = (leaf(*r[:5]), subroots[s][0], root, siblings, node, node == root)
    found = {r.doc_id: tuple(r)[1:] for r in queries.dataset_manifest(spark, stored).collect()}
    assert found == want
    assert {w[5] for w in want.values()} == {True, False}


def test_manifest_of_repeated_keys_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "s", sha("a")), (1, "s", sha("a")), (None, "s", sha("b"))],
                                 "doc_id long, source string, leaf string")
    proven = manifest(rows)
    assert proven.where(folded(F.col("row.leaf"), F.col("proof")) == F.col("root")).count() == 3
    assert proven.first().root == sha(sha("b"), sha("a"), sha("a"))
    assert manifest(rows.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<double>, label int, cluster string, x int"


def made_up_vectors(dims: int) -> list[tuple]:
    r = random.Random(2)
    centers = [[r.uniform(-1, 1) for _ in range(dims)] for _ in range(5)]
    found = [(i, [c + r.gauss(0, 0.2) for c in r.choice(centers)]) for i in range(300)]
    found += [(i, [0.25] * dims) for i in range(300, 330)]
    odd = [None, [], [0.1], [0.1] * (dims + 1), [0.1] * (dims - 1) + [None], [0.1] * (dims - 1) + [math.nan],
           [0.1] * (dims - 1) + [math.inf]]
    found += [(400 + i, v) for i, v in enumerate(odd)]
    return [(i, v, 1, "c", 2) for i, v in found]


def plain_clusters(rows, k: int, dims: int) -> dict:
    points = {i: [math.floor(64 * c) for c in v] for i, v, *_ in rows
              if v is not None and len(v) == dims and all(c is not None and math.isfinite(c) for c in v)}
    centroids = [points[i] for i in sorted(points, key=lambda i: sha(f"1:{i}"))[:k]]

    def nearest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), n) for n, c in enumerate(centroids))

    for _ in range(3):
        groups: dict[int, list] = {}
        for x in points.values():
            groups.setdefault(nearest(x)[1], []).append(x)
        for n, group in groups.items():
            centroids[n] = [sum(c) // len(group) for c in zip(*group)]
    found = {i: nearest(x) for i, x in points.items()}
    inertia = [sum(d for d, n in found.values() if n == cluster) for cluster in range(len(centroids))]
    return {i: (n, d, inertia[n], sum(inertia), sha(",".join(map(str, centroids[n]))))
            for i, (d, n) in found.items()}


@pytest.mark.parametrize("k", [16, 4000])
def test_clusters_match_plain_rounds(spark, k):
    rows = made_up_vectors(6)[:330 if k == 16 else 60] + made_up_vectors(6)[330:]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(4)
    found = with_inertia(cluster_vectors(vectors, k=k, dims=6)).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(rows, k, 6)


def test_embedding_clusters_of_stored_vectors(spark, tmp_path):
    rows = made_up_vectors(64)
    spark.createDataFrame(rows, VECTORS.replace("double", "float")).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.embedding_clusters(spark, str(tmp_path)).collect()
    as_float = [(i, None if v is None else [c if c is None else float(F32(c)) for c in v]) for i, v, *_ in rows]
    assert {r.vec_id: tuple(r)[1:] for r in found} == plain_clusters(as_float, 16, 64)


def F32(value: float) -> float:
    import struct

    return struct.unpack("f", struct.pack("f", value))[0]


def test_no_vectors_and_too_large_components(spark):
    none = spark.createDataFrame([(1, None, 1, "c", 2)], VECTORS)
    assert with_inertia(cluster_vectors(none)).count() == 0
    large = spark.createDataFrame([(1, [1e9] * 64, 1, "c", 2)], VECTORS)
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(large)
