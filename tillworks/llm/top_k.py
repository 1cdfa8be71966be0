"""Exact top-k inner product search, based on LEMP and FEXIPRO (Teflioudi 2015, Li 2017).

Vectors are rotated onto their right singular vectors, which preserves inner products and
concentrates their norm in the leading coordinates. Each task then scans its candidates by
descending norm. By Cauchy-Schwarz, a query can stop once its norm times the candidate's is below
its k-th best score. A pair is pruned if its partial inner product over the leading coordinates
plus the product of the residual norms is below that score. Exact integer scores are computed only
for the remaining pairs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Batches,
    Columns,
    map_partitions,
    concat_ranges,
    find_run_starts,
)
from tillworks.llm.tables import row_key, store, ensure_materialized
from tillworks.operators.ordering import top_per_group

# Use the fewest leading coordinates that capture this fraction of the total squared norm.
_LEADING_ENERGY = 0.8
# Bounds are widened by this fraction of the product of the norms to allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_CANDIDATES_PER_STEP = 256
_PAIRS_PER_PASS = 1 << 13

_SCORE_SCHEMA = "query_key long, query_id long, vec_id long, score long"


class Basis(NamedTuple):
    """Singular vectors as columns, by descending singular value, and the number of leading ones."""

    rotation: np.ndarray
    leading: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    is_finite = F.forall(doubles, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def find_top_inner_products(
    vectors: DataFrame,
    vector: Column,
    is_query: Column,
    k: int = 10,
    queries_per_block: int = 8192,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """For each row matching ``is_query``, find the ``k`` other rows with the highest scores.

    ``vector`` is an array of integers. Returns query_id, rank (1-based), vec_id and score; ties go
    to the smaller ``vec_id``. Rows with a null id, vector or component are excluded. Short
    vectors are zero-padded, scores are clamped to 64 bits, and rows with duplicate ids are separate
    queries and candidates. Each task compares about ``queries_per_block`` queries against
    candidates totalling about ``values_per_block`` components.
    """
    vectors = ensure_materialized(vectors)
    rows = vectors.select(
        row_key(vectors),
        F.col("vec_id").cast("long"),
        is_query.alias("is_query"),
        vector.cast("array<long>").alias("vector"),
    )
    is_valid = F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = store(rows, "vectors").filter(is_valid)
    row_count, query_count, size = rows.select(
        F.count("*"),
        F.count_if("is_query"),
        F.greatest(F.max(F.size("vector")), F.lit(1)),
    ).first()
    basis = _compute_svd_basis(rows, size)

    num_query_blocks = query_count // queries_per_block + 1
    num_candidate_blocks = row_count * size // values_per_block + 1
    queries = rows.filter("is_query").withColumns(
        {
            "query_block": _hash_block_id(num_query_blocks),
            "candidate_block": _explode_block_ids(num_candidate_blocks),
        }
    )
    candidates = rows.withColumns(
        {
            "query_block": _explode_block_ids(num_query_blocks),
            "candidate_block": _hash_block_id(num_candidate_blocks),
        }
    )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by("vec_id")
        self_indices = pc.index_in(
            query_table["row_key"], candidate_table["row_key"].combine_chunks()
        )
        query, candidate, score = search_block(
            _to_matrix(query_table["vector"].combine_chunks(), size),
            _to_matrix(candidate_table["vector"].combine_chunks(), size),
            self_indices.fill_null(-1).to_numpy(),
            basis,
            k,
        )
        matched_queries = query_table.select(["row_key", "vec_id"]).take(query)
        columns = [
            *matched_queries.columns,
            candidate_table["vec_id"].take(candidate),
            score,
        ]
        return pa.table(columns, ["query_key", "query_id", "vec_id", "score"])

    block_keys = ["query_block", "candidate_block"]
    tiles = queries.groupBy(*block_keys).cogroup(candidates.groupBy(*block_keys))
    scores = tiles.applyInArrow(search_tile, _SCORE_SCHEMA)
    top_k = top_per_group(scores, ["query_key"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def search_block(
    queries: np.ndarray,
    candidates: np.ndarray,
    self_indices: np.ndarray,
    basis: Basis,
    k: int,
) -> np.ndarray:
    """Return each query's top ``k`` pairs as three rows: query index, candidate index and score.

    Ties go to the earlier candidate. ``self_indices`` gives each query's self-match to exclude.
    """
    query_norms, query_leading, query_residual_norms = _project_onto_basis(
        queries, basis
    )
    candidate_norms, candidate_leading, candidate_residual_norms = _project_onto_basis(
        candidates, basis
    )
    scan_order = np.argsort(-candidate_norms, kind="stable")
    top_k = np.zeros((3, 0), np.int64)
    kth_scores = np.full(len(queries), -np.inf)
    for batch in _iter_growing_batches(scan_order, k + 1):
        norm_bounds = query_norms * candidate_norms[batch[0]]
        thresholds = kth_scores - _ROUNDING_TOLERANCE * norm_bounds
        active_queries = np.flatnonzero(norm_bounds >= thresholds)
        if not len(active_queries):
            break
        pair_bounds = query_leading[active_queries] @ candidate_leading[
            batch
        ].T + np.outer(
            query_residual_norms[active_queries], candidate_residual_norms[batch]
        )
        query, candidate = np.nonzero(pair_bounds >= thresholds[active_queries, None])
        query = active_queries[query]
        candidate = batch[candidate]
        score = _exact_scores(
            queries, candidates, query, candidate, norm_bounds.max() >= 2.0**62
        )
        is_eligible = (score >= kth_scores[query]) & (candidate != self_indices[query])

        top_k = np.concatenate(
            [top_k, np.stack([query, candidate, score])[:, is_eligible]], axis=1
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = concat_ranges(
            0, np.diff(find_run_starts(top_k[0]), append=top_k.shape[1])
        )
        # A score clamped to the int64 minimum is unsafe for pruning: lower true scores tie with it.
        is_kth = (rank == k - 1) & (top_k[2] > np.iinfo(np.int64).min)
        kth_scores[top_k[0, is_kth]] = top_k[2, is_kth]
        top_k = top_k[:, rank < k]
    return top_k


def _iter_growing_batches(items: np.ndarray, first: int) -> Iterator[np.ndarray]:
    """Yield growing batches of ``items``, starting small because pruning needs k scores first."""
    start, size = 0, first
    while start < len(items):
        yield items[start : start + size]
        start = start + size
        size = min(2 * size, _CANDIDATES_PER_STEP)


def _project_onto_basis(
    vectors: np.ndarray, basis: Basis
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the norm, leading coordinates and residual norm of each rotated vector."""
    rotated = vectors.astype(np.float64) @ basis.rotation
    leading = rotated[:, : basis.leading]
    residual = rotated[:, basis.leading :]
    return np.linalg.norm(rotated, axis=1), leading, np.linalg.norm(residual, axis=1)


def _exact_scores(
    queries: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    candidate: np.ndarray,
    may_overflow: bool,
) -> np.ndarray:
    scores = np.empty(len(query), np.int64)
    limits = np.iinfo(np.int64)
    for start in range(0, len(query), _PAIRS_PER_PASS):
        batch = slice(start, start + _PAIRS_PER_PASS)
        query_vectors = queries[query[batch]]
        candidate_vectors = candidates[candidate[batch]]
        if may_overflow:
            scores[batch] = (
                (query_vectors.astype(object) * candidate_vectors)
                .sum(axis=1)
                .clip(limits.min, limits.max)
            )
        else:
            scores[batch] = np.einsum("ij,ij->i", query_vectors, candidate_vectors)
    return scores


def _compute_svd_basis(rows: DataFrame, size: int) -> Basis:
    """Compute the SVD basis of all vectors, collecting only their small Gram matrix."""

    def compute_partial_gram(batches: Batches) -> Iterator[Columns]:
        gram = np.zeros((size, size))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], size).astype(np.float64)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield cells, gram.take(cells)

    cells = map_partitions(
        rows.select("vector"), compute_partial_gram, "cell long, value double"
    )
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((size, size))
    gram.put(sums["cell"].to_numpy(), sums["value"].to_numpy())
    rotation, energy, _ = np.linalg.svd(gram)
    num_leading = np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum()) + 1
    return Basis(rotation, int(num_leading))


def _to_matrix(vectors: pa.ListArray, size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size), np.int64)
    has_value = np.arange(size) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _hash_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))
