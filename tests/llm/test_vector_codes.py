"""Vector codes against plain k-means over all entries, in whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcounts.llm import vector_codes as codes


def plain(rows, parts=8, entries=16, rounds=6):
    """vec_id -> code and error by comparing every part with every entry."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for v in cut.values():
                groups[nearest(v[p], books[p])[1]].append(v[p])
            for k, members in groups.items():
                books[p][k] = [sum(c) // len(members) for c in zip(*members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    text = ",".join(str(c) for book in books for e in book for c in e)
    return ({i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f))
             for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("count", [5, 300])
def test_codes_equal_plain_k_means(spark, tmp_path, count):
    pick = np.random.default_rng(count)
    centres = pick.normal(size=(6, 16))
    rows = [(i * 3, (np.round(centres[i % 6] + pick.normal(size=16) / 3, 1) / 4).tolist())
            for i in range(count)]
    rows += [(i * 3 + 1, v) for i, v in rows[:40]]
    odd = [(1000001, None), (1000002, [None] * 16), (1000003, [math.nan] * 16),
           (1000004, [math.inf] * 16), (1000005, []), (1000006, [1.0])]
    table = [(i, v, i % 4 if i % 5 else None) for i, v in rows + odd]
    (spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
     .repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet"))
    want, digest = plain(rows)
    found = {r.vec_id: r for r in codes.vector_codes(spark, str(tmp_path)).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == want
    assert {r.codebooks_sha256 for r in found.values()} == {digest}
    totals = defaultdict(int)
    for i, _, label in table:
        totals[label] += want[i][1] if i in want else 0
    assert all(found[i].label_error == totals[label] for i, _, label in table if i in want)


def test_balls_restrict_comparisons_without_changing_the_result():
    pick = np.random.default_rng(3)
    rows, entries = pick.integers(-9, 9, (4000, 3)), pick.integers(-9, 9, (16, 3))
    apart = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
    found, error = codes.ball_assign(rows, entries, pick.integers(0, 16, 4000))
    assert (found == apart.argmin(axis=1)).all() and (error == apart.min(axis=1)).all()


def test_empty_table_and_uneven_length(spark):
    df = spark.createDataFrame([(1, [0.5] * 9, 1), (1, [0.5] * 9, 1), (2, [1e30] * 9, 1)],
                               "vec_id long, embedding array<float>, label int")
    coded, books = codes.learn_codes(df)
    assert books.shape == (8, 3, 2) and coded.count() == 3
    assert codes.learn_codes(df.where(F.lit(False)))[0].count() == 0
