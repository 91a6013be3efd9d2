"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and the first letters of longer words, which catch inflected
forms. Beside a weight for each term, the machine learns a weight for every pair of terms
through low-rank factors, so an insult beside a mention of a group can score more than the sum
of both.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcounts.llm.common import keep_texts, map_slices, read_columns

WORD = re.compile(r"\w+")
BUCKETS = 1 << 20
#: Lengths of the word beginnings that count as terms.
STEMS = (4, 5, 6)
THRESHOLD = 0.3


def word_terms(word: str) -> list[int]:
    """Hashed terms of one lower-case word: the word and its beginnings."""
    stems = [f"{word[:n]}*" for n in STEMS if len(word) >= n]
    return [crc32(t.encode()) % BUCKETS for t in (word, *stems)]


def text_terms(text: str | None) -> list[int]:
    """The distinct hashed terms of a whole text."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found.update(word_terms(word))
    return sorted(found)


@dataclass
class FactorizationMachine:
    """P(toxic) = sigmoid(bias + sum of weights + sum over term pairs of factor products)."""

    columns: dict[int, int]  # hashed term -> row of weights and factors
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[int]) -> float:
        v = self.factors[rows]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v * v).sum(axis=0)).sum())
        z = self.bias + float(self.weights[rows].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(docs: list[np.ndarray], toxic: np.ndarray, terms: int = 1000, rank: int = 4,
        steps: int = 150, rate: float = 0.03, l2: float = 1e-3) -> FactorizationMachine:
    """Fits a machine to the distinct hashed terms of each document by Adam steps.

    Only the ``terms`` terms that depend most on the label (chi-squared, at least 10) get
    weights. Without both labels, the score is the share of toxic documents for any text.
    """
    y = np.asarray(toxic, np.float32)
    n, ones = len(y), float(y.sum())
    bias = float(np.log((ones + 0.5) / (n - ones + 0.5)))
    if not 0 < ones < n:
        return FactorizationMachine({}, bias, np.zeros(0), np.zeros((0, rank)))
    term = np.concatenate(docs).astype(np.int64)
    row = np.repeat(np.arange(n), [len(d) for d in docs])
    seen = np.bincount(term, minlength=BUCKETS).astype(float)
    hits = np.bincount(term, weights=y[row], minlength=BUCKETS)
    with np.errstate(divide="ignore", invalid="ignore"):
        chi = n * (hits * n - seen * ones) ** 2 / (seen * (n - seen) * ones * (n - ones))
    chi[~np.isfinite(chi) | (seen < 3)] = 0
    best = np.argsort(-chi, kind="stable")[:terms]
    best = best[chi[best] >= 10]
    columns = {int(t): i for i, t in enumerate(best)}
    at = np.full(BUCKETS, -1)
    at[best] = np.arange(len(best))
    x = np.zeros((n, len(best)), np.float32)
    use = at[term] >= 0
    x[row[use], at[term[use]]] = 1

    rng = np.random.default_rng(0)
    params = [np.array([bias], np.float32), np.zeros(len(best), np.float32),
              rng.normal(0, 0.01, (len(best), rank)).astype(np.float32)]
    first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
    for step in range(1, steps + 1):
        b, w, v = params
        xv = x @ v
        z = b + x @ w + 0.5 * ((xv ** 2).sum(axis=1) - x @ (v * v).sum(axis=1))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / n
        sums = x.T @ error
        grads = [error.sum(keepdims=True), sums + l2 * w / 10,
                 x.T @ (error[:, None] * xv) - v * sums[:, None] + l2 * v]
        for p, g, m, s in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    b, w, v = (p.astype(float) for p in params)
    return FactorizationMachine(columns, float(b[0]), w, v)


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 6000) -> FactorizationMachine:
    """Fits a machine to at most ``max_rows`` labelled documents outside the held-out quarter.

    The rows are chosen by a hash of their id. A document labelled more than once counts as
    toxic if any label says so; null ids and labels are ignored.
    """
    chosen = (labels.where(~held_out() & F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", "text")
    table = map_slices(rows, lambda y, texts: (y, [text_terms(t) for t in texts]),
                       "toxic int, terms array<int>").toArrow().combine_chunks()
    terms = [np.asarray(t.values) for t in table["terms"]]
    return fit(terms, table["toxic"].to_numpy())


def text_scores(model: FactorizationMachine) -> Callable[[list], list[float]]:
    """A function that scores whole texts; a null text counts as empty."""

    def run(texts):
        known: dict[str, list[int]] = {}
        scores = []
        for text in texts:
            rows: set[int] = set()
            for word in set(WORD.findall((text or "").lower())):
                if word not in known:
                    known[word] = [model.columns[t] for t in word_terms(word)
                                   if t in model.columns]
                rows.update(known[word])
            scores.append(model.score(sorted(rows)))
        return scores

    return run


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """doc_id and score of every row; null and empty texts and repeated rows have one each."""
    scores = text_scores(model)
    return map_slices(docs.select("doc_id", "text"), lambda ids, texts: (ids, scores(texts)),
                      f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double",
                      rows=2048)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a machine that never saw the held-out quarter's labels."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    model = train(docs, read_columns(spark, folder, "labels", "doc_id", "toxic"))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores THRESHOLD or more."""
    scores = text_scores(train(docs, labels))
    return keep_texts(docs, lambda texts: [s < THRESHOLD for s in scores(texts)], rows=2048)
