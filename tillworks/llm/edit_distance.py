"""Blocking keys and match verification for lines within a small edit distance.

A line is a list of tokens. An edit inserts, deletes or substitutes one token.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import combinations

import numpy as np
import xxhash

from tillworks.llm.hashing import BASE, PrefixHashes, powers


def is_within_edit_distance(
    left: Sequence[bytes], right: Sequence[bytes], max_edits: int
) -> bool:
    """Check whether the edit distance between ``left`` and ``right`` is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if not max_edits:
        return left == right
    mismatch = next((i for i, (a, b) in enumerate(zip(left, right)) if a != b), None)
    return mismatch is None or any(
        is_within_edit_distance(
            left[mismatch + left_skip :], right[mismatch + right_skip :], max_edits - 1
        )
        for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
    )


def compute_segment_keys(tokens: Sequence[bytes], max_edits: int) -> list[int]:
    """Compute blocking keys such that any two lines within ``max_edits`` share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, at least one is unedited and
    appears at nearly the same position in the longer line (Li et al., "Pass-Join", 2011).
    """
    return [
        xxhash.xxh3_64_intdigest(b" ".join(tokens[start:stop]), segment_id)
        for segment_id, start, stop in _get_segment_positions(len(tokens), max_edits)
    ]


def hash_deletion_variants(
    tokens: Sequence[bytes], max_edits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes and deletion markers for all variants with up to ``max_edits`` tokens deleted.

    Each variant has a row of ``max_edits`` markers, one per deleted token, padded with -1. A marker
    encodes the position of the gap and the token's index within that gap. If two lines share a
    variant, their edit distance is at most the size of the union of their markers, since a shared
    marker is a single substitution (Bocek et al., "FastSS", 2007).
    """
    size = len(tokens)
    hashes = PrefixHashes(
        np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, size)
    )
    starts, stops, multipliers, markers = _build_deletion_tables(size, max_edits)
    return (hashes.of(starts, stops) * multipliers).sum(axis=1), markers


@lru_cache(maxsize=1024)
def _get_segment_positions(size: int, max_edits: int) -> list[tuple[int, int, int]]:
    """Return candidate ``(segment_id, start, stop)`` spans in a line of ``size`` tokens.

    Each span may match a segment of a line of equal or shorter length.
    """
    num_segments, positions = max_edits + 1, []
    for size_diff in range(min(max_edits, size) + 1):
        shorter_size = size - size_diff
        for i in range(num_segments):
            start = shorter_size * i // num_segments
            stop = shorter_size * (i + 1) // num_segments
            remaining = max_edits - i
            for shift in range(
                max(-i, -start, size_diff - remaining),
                min(i, size_diff + remaining) + 1,
            ):
                positions.append(
                    (shorter_size * num_segments + i, start + shift, stop + shift)
                )
    return positions


@lru_cache(maxsize=256)
def _build_deletion_tables(size: int, max_edits: int) -> tuple[np.ndarray, ...]:
    """Return each variant's retained spans, multipliers to combine their hashes, and markers."""
    deleted = np.array(
        [
            (-1, *positions, *[size] * (max_edits + 1 - num_deletions))
            for num_deletions in range(max_edits + 1)
            for positions in combinations(range(size), num_deletions)
        ]
    )
    starts = np.minimum(deleted[:, :-1] + 1, size)
    stops = deleted[:, 1:]
    prior_deletions = np.arange(max_edits + 1)
    multipliers = powers(BASE, size + 1)[np.maximum(starts - prior_deletions, 0)]
    gaps = (stops - prior_deletions)[:, :-1]
    index_in_gap = np.tril(gaps[:, :, None] == gaps[:, None, :], -1).sum(axis=2)
    markers = np.where(stops[:, :-1] < size, gaps * max_edits + index_in_gap, -1)
    return starts, stops, multipliers, markers.astype(np.int32)
