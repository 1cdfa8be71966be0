"""Tests for top-k inner product search against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_by_columns
from tillworks.llm import top_k


def brute_force_top_k(rows, k):
    def clamp(value):
        return max(-(2**63), min(value, 2**63 - 1))

    vectors = [
        (vec_id, [clamp(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = Counter()
    for row_index, (query_id, query) in enumerate(vectors):
        if query_id % 10 == 0:
            candidates = vectors[:row_index] + vectors[row_index + 1 :]
            scored = sorted(
                (-clamp(sum(a * b for a, b in zip(query, v))), i) for i, v in candidates
            )
            results.update(
                (query_id, r, i, -s) for r, (s, i) in enumerate(scored[:k], start=1)
            )
    return results


def search(spark, rows, k, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.withColumns(
        dict.fromkeys(["vector", "score", "row_key", "is_query"], F.lit("x"))
    )
    vector = top_k.quantize("embedding", 1024)
    is_query = F.col("vec_id") % 10 == 0
    return count_by_columns(
        top_k.find_top_inner_products(df, vector, is_query, k, **options), "*"
    )


@pytest.mark.parametrize(
    "blocks", [{}, {"queries_per_block": 30, "values_per_block": 2500}]
)
def test_search_matches_brute_force_with_ties_and_varying_norms(spark, blocks):
    rng = np.random.default_rng(0)
    scaled = (
        rng.normal(size=(700, 8)) * rng.lognormal(size=(700, 1)) * 0.6 ** np.arange(8)
    )
    tied = rng.integers(-1, 2, (150, 8)).repeat(2, axis=0) * 3.0
    rows = list(zip(rng.permutation(1000).tolist(), np.vstack([scaled, tied]).tolist()))
    assert search(spark, rows, 10, **blocks) == brute_force_top_k(rows, 10)


EDGE_CASE_VECTORS = [
    *[
        (0, [1.0, -2.0]),
        (0, [1.0, -2.0]),
        (10, [0.0, 0.0]),
        (20, []),
        (3, [-0.0001, 5.0, 1.0]),
    ],
    *[
        (30, None),
        (40, [None, 1.0]),
        (50, [math.nan, 1.0]),
        (6, [math.inf, 1.0]),
        (None, [1.0]),
    ],
    *[(60, [1e30, 1e9]), (7, [-1e30, 0.0]), (8, [3e6, 3e6])],
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:1], EDGE_CASE_VECTORS[5:10], []]
)
def test_search_matches_brute_force_on_edge_cases(spark, rows):
    assert search(spark, rows, 5, values_per_block=6) == brute_force_top_k(rows, 5)


def test_bounds_prune_most_candidates_before_exact_scoring(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(20_000, 32)) * rng.lognormal(5, 0.3, (20_000, 1))
    vectors = (vectors * 0.8 ** np.arange(32)).astype(np.int64)
    pair_counts = []
    original_exact_scores = top_k._exact_scores

    def spy_exact_scores(queries, candidates, query, *args):
        pair_counts.append(len(query))
        return original_exact_scores(queries, candidates, query, *args)

    monkeypatch.setattr(top_k, "_exact_scores", spy_exact_scores)
    basis = top_k.Basis(np.eye(32), leading=8)
    top_matches = top_k.search_block(
        vectors[:50], vectors, np.full(50, -1), basis, k=10
    )
    expected = -np.sort(-vectors[:50] @ vectors.T)[:, :10]
    assert np.array_equal(top_matches[2].reshape(50, 10), expected)
    assert sum(pair_counts) < 0.05 * 50 * len(vectors)
