"""The manifest, the clusters and the exact search against plain Python versions.
All rows here are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cinechrono.llm import centroids, manifest


def _sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Top node, and per node all siblings on the way there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place - place % 16
            ways[i].append((nodes[run:place], nodes[place + 1 : run + 16]))
            at[i] = place // 16
        nodes = [_sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def _leaf(row: dict) -> str:
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row.values()))


def _expected(rows: list[dict]) -> dict[int, tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: r["doc_id"]):
        trees.setdefault(row["source"], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: _tree([_leaf(r) for r in trees[s]]) for s in names}
    root, above = _tree([built[s][0] for s in names])
    out = {}
    for s, last in zip(names, above):
        subroot, ways = built[s]
        for row, way in zip(trees[s], ways):
            steps = [*way, *last]
            node = _leaf(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"]:
                node = _leaf(row | {"text": "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row["text"])})
            for left, right in steps:
                node = _sha("".join([*left, node, *right]))
            proof = _sha("".join("".join(left + right) for left, right in steps))
            out[row["doc_id"]] = (_leaf(row), subroot, root, proof, node, node == root)
    return out


@pytest.mark.parametrize("height", [manifest.HEIGHT, 1])
def test_manifest(spark, height):
    """Also with superblocks of 16 leaves, so that trees have blocks above blocks."""
    draw = random.Random(1)
    sources = ["hot"] * 300 + ["b"] * 17 + ["one", None, None, "", "Öl"] + ["c"] * 16
    texts = ["Some Text", "plain", "", None, "É only", "X" * 5000]
    rows = [
        {"doc_id": 3 * i - 50, "source": s, "lang": draw.choice(["en", None]), "n_chars": draw.choice([1, None]), "text": draw.choice(texts)}
        for i, s in enumerate(draw.sample(sources, len(sources)))
    ]
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    table = spark.createDataFrame([tuple(r.values()) for r in rows], schema).withColumn("node", F.lit("clash")).withColumn("tree", F.lit(1))
    got = {r.doc_id: tuple(r)[1:] for r in manifest.tamper_check(table.repartition(5), height).collect()}
    want = _expected(rows)
    assert got == want
    assert 0 < sum(not w[-1] for w in want.values()) < len(rows) / 3


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars int, text string"
    assert manifest.manifest(spark.createDataFrame([], schema), F.lit(None).cast("string")).count() == 0
    rows = [(None, None, None, None, None), (1, "a", None, 2, "xy"), (1, "a", None, 2, "xy"), (1, "a", None, 2, "other")]
    found = manifest.manifest(spark.createDataFrame(rows, schema), F.lit(None).cast("string")).collect()
    assert len(found) == 4
    assert all(r.folded_root == r.root for r in found)
    assert len({r.root for r in found}) == 1


def _clusters(vectors: dict[int, list[float]], clusters: int, rounds: int) -> tuple[dict, list]:
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    first = sorted(whole, key=lambda i: _sha(f"3:{i}"))[:clusters]
    at = [whole[i] for i in first]
    near = lambda v: min((sum((x - c) ** 2 for x, c in zip(v, centre)), j) for j, centre in enumerate(at))
    for _ in range(rounds):
        groups: dict = {}
        for v in whole.values():
            groups.setdefault(near(v)[1], []).append(v)
        at = [[sum(col) // len(groups[j]) for col in zip(*groups[j])] if j in groups else c for j, c in enumerate(at)]
    return {i: near(v)[::-1] for i, v in whole.items()}, at


def test_clusters(spark):
    draw = random.Random(2)
    vectors = {i: [draw.gauss(i % 3, 0.8) for _ in range(4)] for i in range(120)}
    vectors |= {i: [0.5, -0.25, 1.0, 0.0] for i in range(120, 200)}
    odd = {200: None, 201: [1.0, 2.0], 202: [1.0, None, 1.0, 1.0], 203: [1.0, math.nan, 1.0, 1.0], 204: [1.0, math.inf, 1.0, 1.0], 205: []}
    rows = [(i, v, "x") for i, v in {**vectors, **odd}.items()]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(4)
    found, centres = centroids.clustered(table, dimensions=4, clusters=5, rounds=4)
    want, at = _clusters(vectors, 5, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want
    assert centres == at


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    few = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [5.0, 5.0])], schema)
    found, centres = centroids.clustered(few, dimensions=2)
    assert found.count() == 3
    assert len(centres) == 3
    none, centres = centroids.clustered(spark.createDataFrame([], schema), dimensions=2)
    assert none.count() == 0
    assert centres == []


def test_cluster_figures(spark, tmp_path):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(0, 1) for _ in range(64)] for i in range(60)}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    stored = {r.vec_id: list(r.embedding) for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    want, at = _clusters(stored, 8, 10)
    for r in centroids.vector_clusters(spark, str(tmp_path)).collect():
        assert (r.cluster, r.distance) == want[r.vec_id]
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == _sha(",".join(map(str, at[r.cluster])))
