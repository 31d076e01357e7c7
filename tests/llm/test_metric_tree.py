"""The exact search against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from cinechrono.llm import metric_tree

SCHEMA = "vec_id long, embedding array<double>, score string, shard string"


def _brute(vectors: dict[int, list], queries: list[int], k: int) -> dict:
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def _vectors() -> dict[int, list]:
    draw = random.Random(5)
    centres = [[draw.gauss(0, 3) for _ in range(6)] for _ in range(12)]
    out = {i: [x + draw.gauss(0, 0.2) for x in draw.choice(centres)] for i in range(1500)}
    out |= {i: [1.0, 1.0, 0.0, 0.0, 0.0, 0.0] for i in range(1500, 2300)}
    return out | {3000: [0.0] * 6, 3001: [500.0] * 6, 3002: [1.0, 2.0], 3003: [], 3004: [0.5] * 9}


@pytest.mark.parametrize("sizes", [(8192, 4096), (300, 20)])
def test_search(spark, monkeypatch, sizes):
    """In one shard, and with several shards on several routes and blocks of queries."""
    monkeypatch.setattr(metric_tree, "SHARD", sizes[0])
    monkeypatch.setattr(metric_tree, "QUERIES", sizes[1])
    vectors = _vectors()
    odd = {4000: None, 4050: [1.0, None], 4100: [math.nan], 4150: [math.inf], None: [9.0] * 6}
    rows = [(i, v, "x", "y") for i, v in [*vectors.items(), *odd.items()]]
    table = spark.createDataFrame([*rows, *rows[1490:1510]], SCHEMA).repartition(5)
    found = metric_tree.most_similar(table, table.where("vec_id % 50 = 0"), 5)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()}
    assert got == _brute(vectors, [i for i in vectors if i % 50 == 0], 5)


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0], "", ""), (2, [2.0], "", "")], SCHEMA)
    assert [tuple(r) for r in metric_tree.most_similar(few, few.where("vec_id = 1")).collect()] == [(1, 1, 2, 256 * 512)]
    assert metric_tree.most_similar(few.where("vec_id = 1"), few.where("vec_id = 1")).count() == 0
    assert metric_tree.most_similar(few.limit(0), few).count() == 0
    assert metric_tree.most_similar(few, few.limit(0)).count() == 0


def test_bounds_save_work():
    """In well-separated groups, a search opens few of the pages."""
    draw = np.random.default_rng(6)
    vectors = np.floor(256 * (10 * draw.normal(size=(40, 1, 8)) + draw.normal(size=(40, 500, 8)) / 10).reshape(-1, 8))
    tree = metric_tree.Tree(metric_tree.build_pages(np.arange(len(vectors)), vectors))
    pages, opened = tree.pages, []

    class Counted(dict):
        def __getitem__(self, page):
            opened.append(page)
            return pages[page]

    tree.pages = Counted()
    longest = int(np.argmax(np.square(vectors).sum(axis=1)))
    scores, ids = tree.search(longest, vectors[longest], 5)
    products = vectors @ vectors[longest]
    products[longest] = -np.inf
    assert scores.tolist() == sorted(products, reverse=True)[:5]
    assert len(opened) < len(pages) / 4
