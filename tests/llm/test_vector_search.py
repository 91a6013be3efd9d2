"""Vector search against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcounts.llm import vector_search as search

SCHEMA = "vec_id long, embedding array<double>, shard string"


@pytest.fixture(scope="module")
def table():
    pick = np.random.default_rng(1)
    centres = pick.normal(size=(30, 12))
    rows = [(i, (centres[i % 30] + pick.normal(size=12) / 4).tolist()) for i in range(1500)]
    return rows + [(2000 + i, rows[7][1]) for i in range(300)]  # a vector with many copies


def nearest(rows, asked, k=5):
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    ids = np.array([i for i, _ in rows])
    found = {}
    for i, v in rows:
        if i in asked:
            score = np.round(units @ (np.array(v) / np.linalg.norm(v)), 9)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            found[i] = [(int(ids[j]), score[j]) for j in order]
    return found


def collect(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        assert r["rank"] == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    return found


def test_exact_search_equals_brute_force_and_relaxed_search_finds_most(spark, table):
    df = spark.createDataFrame([(i, v, "x") for i, v in table], SCHEMA).repartition(6)
    asked = df.where("vec_id % 20 = 0")
    want = nearest(table, {i for i, _ in table if i % 20 == 0})
    assert collect(search.nearest_neighbours(df, asked, relax=1, batch=17)) == want
    found = collect(search.nearest_neighbours(df, asked, relax=2))
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in w}) for q, w in want.items())
    assert hits >= 0.9 * 5 * len(want)


def test_relaxed_bounds_skip_branches(table):
    ids, vectors = np.arange(1500), np.array([v for _, v in table[:1500]])
    tree, products = search.VantageTree(ids, vectors), []
    tree.units = tree.units.view(type("Counted", (np.ndarray,), {
        "__getitem__": lambda self, at: (products.append(len(at)) if isinstance(at, np.ndarray)
                                         else None, np.asarray(self)[at])[1]}))
    work = []
    for relax in (1, 4):
        products.clear()
        for row in range(40):
            tree.search(ids[:1] + 5000, vectors[row:row + 1] + 0.3 * vectors[-1], 5, relax)
        work.append(sum(products))
    assert work[1] < work[0] < 40 * len(ids)


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0], "x"), (20, [2.0, 0.0], None), (1, [0.0, 3.0], "x"), (2, None, "x"),
            (3, [0.0, 0.0], "x"), (4, [math.nan, 1.0], "x"), (5, [None, 1.0], "x"), (6, [], "x"),
            (7, [1.0], "x"), (None, [1.0, 0.0], "x"), (1, [0.0, 3.0], "x"), (40, [1.0] * 3, "x")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert collect(search.nearest_neighbours(df, df.where("vec_id % 20 = 0"))) == {
        0: [(20, 1.0), (1, 0.0)], 20: [(0, 1.0), (1, 0.0)]}
    empty = df.where(F.lit(False))
    assert search.nearest_neighbours(empty, df).count() == 0
    assert search.nearest_neighbours(df, empty).count() == 0
