"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

The bits are split into ``m`` segments arranged in a ring. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments has at
most ``l * d / m`` differing bits (Qin and Xiao, 2018). With ``m = 2 * (d + 1)``, the shortest
prefixes of that chain allow no differences and the next allow one, so at most one of their segments
differs. The bits of the equal segments form the shuffle key. Longer chains prune a bucket's
candidate pairs before the full distance check.

All members of a bucket share its key bits, so an oversized bucket is the same problem on fewer
bits. It is split recursively until the buckets are small, which is guaranteed once few enough bits
remain.
"""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    columns_to_numpy,
    find_run_starts,
)
from tillworks.llm.tables import store
from tillworks.operators.frames import spread

# The ring's bitmask, the chain's index on the ring, and the fingerprint bits under its key mask.
_BUCKET_COLUMNS = ["ring", "chain", "key"]
_MEMBER_SCHEMA = "ring long, chain int, key long, fingerprint long, free long"

_EDGES_PER_MERGE = 1 << 20


class Chain(NamedTuple):
    """One way for a pair to satisfy the distance thresholds from a given starting segment."""

    # Mask of the bits that must be equal in both fingerprints.
    key: int
    # Masks of the longer chains, and the maximum number of differing bits allowed in each.
    masks: tuple[int, ...]
    budgets: tuple[int, ...]


@lru_cache(maxsize=4096)
def chains(ring: int, max_distance: int) -> list[Chain]:
    """Build chains over the bits set in ``ring``. Any pair within ``max_distance`` satisfies one."""
    n_segments = _segment_count(max_distance)
    bits = [1 << bit for bit in range(64) if ring >> bit & 1]
    offsets = [len(bits) * i // n_segments for i in range(n_segments + 1)]
    segments = [sum(bits[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    budgets = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]
    n_exact = budgets.count(0)
    n_keyed = budgets.count(0) + budgets.count(1)
    # Only check the longest chain for each budget, since it implies the shorter ones.
    longest_by_budget = {budget: i for i, budget in enumerate(budgets[:-1])}
    result = []
    for start in range(n_segments):
        rotated = segments[start:] + segments[:start]
        prefix_masks = list(accumulate(rotated))
        filter_masks = tuple(prefix_masks[i] for i in longest_by_budget.values())
        for differing_segment in rotated[n_exact:n_keyed] or [0]:
            result.append(
                Chain(
                    prefix_masks[n_keyed - 1] - differing_segment,
                    filter_masks,
                    tuple(longest_by_budget),
                )
            )
    return result


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges (item, other) spanning the connected components of distinct ``fingerprint`` values.

    Two values are adjacent if they differ in at most ``max_distance`` bits. Each task returns a
    spanning forest of the edges it finds, so a dense cluster's edge count is linear in its size.
    Buckets with more than ``max_bucket_size`` members are split further without losing any links.
    """
    pending = fingerprints.select("fingerprint", F.lit(-1).cast("long").alias("free"))
    assign_buckets = partial(_assign_buckets, max_distance=max_distance)
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    can_split = F.bit_count("free") >= _segment_count(max_distance)
    edge_dfs = []
    while True:
        members = map_partitions(
            spread(pending, "fingerprint"), assign_buckets, _MEMBER_SCHEMA
        )
        bucket_sizes = members.groupBy(*_BUCKET_COLUMNS, "free").count()
        oversized = bucket_sizes.filter(
            (F.col("count") > max_bucket_size) & can_split
        ).select(*_BUCKET_COLUMNS)
        oversized = store(oversized, "crowded-buckets")
        small_bucket_members = members.join(oversized, _BUCKET_COLUMNS, "anti").drop(
            "free"
        )
        forest = map_groups(
            small_bucket_members,
            _BUCKET_COLUMNS,
            [],
            find_edges,
            "item long, other long",
        )
        edge_dfs.append(store(forest.distinct(), "links"))
        if oversized.isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        pending = (
            members.join(oversized, _BUCKET_COLUMNS, "semi")
            .select("fingerprint", "free")
            .distinct()
        )
        pending = store(pending, "crowded-members")


def _segment_count(max_distance: int) -> int:
    return 2 * (max_distance + 1)


def _assign_buckets(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Assign each fingerprint to one bucket per chain over its ``free`` bits."""
    for batch in batches:
        fingerprints, rings = columns_to_numpy(batch, "fingerprint", "free")
        for ring in np.unique(rings).tolist():
            ring_fingerprints = fingerprints[rings == ring]
            key_masks = np.array(
                [chain.key for chain in chains(ring, max_distance)], np.uint64
            )
            chain_ids = np.repeat(np.arange(len(key_masks)), len(ring_fingerprints))
            members = np.tile(ring_fingerprints, len(key_masks))
            key_mask = key_masks.view(np.int64)[chain_ids]
            yield np.full(len(chain_ids), ring), chain_ids, members & (
                key_mask | ~ring
            ), members, ring & ~key_mask


def _find_spanning_edges(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Columns:
    fingerprints, node_ids = np.unique(
        batch["fingerprint"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    edge_buffer = []
    n_buffered = 0
    for pairs in _find_close_pairs(batch, bounds, max_distance):
        edge_buffer.append(node_ids[pairs])
        n_buffered += pairs.shape[1]
        if n_buffered > _EDGES_PER_MERGE:
            roots = _merge(roots, edge_buffer)
            edge_buffer = []
            n_buffered = 0
    roots = _merge(roots, edge_buffer)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]


def _find_close_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield row pairs in the same bucket that pass its chain filter and the full distance check."""
    fingerprints, rings, chain_ids = columns_to_numpy(
        batch, "fingerprint", "ring", "chain"
    )
    fingerprints = fingerprints.view(np.uint64)
    run_starts = find_run_starts(rings, chain_ids)
    run_chains = [
        chains(int(rings[row]), max_distance)[chain_ids[row]] for row in run_starts
    ]
    masks = np.array([chain.masks for chain in run_chains], np.uint64)
    masks = np.repeat(masks, np.diff(run_starts, append=len(rings)), axis=0).T
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))

    rows, offset = np.arange(len(fingerprints)), 1
    while len(rows := rows[rows + offset < bucket_end[rows]]):
        candidates = rows
        diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
        for mask, budget in zip(masks, run_chains[0].budgets):
            within_budget = np.bitwise_count(diff_bits & mask[candidates]) <= budget
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        yield np.stack([candidates, candidates + offset])
        offset += 1


def _merge(roots: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Run vectorized union-find: attach each edge's larger root to the smaller and compress paths."""
    edge_roots = (
        roots[np.concatenate(edges, axis=1)] if edges else np.zeros((2, 0), np.int64)
    )
    while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edge_roots = roots[edge_roots]
    return roots
