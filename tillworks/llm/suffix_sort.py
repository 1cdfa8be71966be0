"""Sort selected suffixes of a text with mergesort, comparing them by prefix hashes.

Two suffixes are ordered by the byte after their longest common prefix (LCP). A binary search over
hashes finds the LCP in logarithmic time. Comparisons are batched into vectorized operations.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillworks.llm.batches import concat_ranges
from tillworks.llm.hashing import BASE, PrefixHashes

# Takes two arrays of suffix indices and returns one value per pair.
Pairwise = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Suffixes:
    """The substrings ``data[start:start + length]`` defined by ``starts`` and ``lengths``."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int = BASE,
    ):
        self._longest = int(lengths.max(initial=0))
        self._data = np.pad(data, (0, self._longest + 1))
        self._starts, self._lengths = starts, lengths
        self._hashes = PrefixHashes(data, base)

    def sort(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group delimited by ``bounds`` and return the suffix array and LCP array.

        The LCP array holds each suffix's common prefix length with its predecessor, or -1 at the
        start of a group. The order is verified by comparing adjacent suffixes byte by byte. If that
        reveals a hash collision, the sort is retried without hashes, so the result is always exact.
        """
        non_first_idx = np.flatnonzero(concat_ranges(0, np.diff(bounds)))
        for lcp_fn in (self.hashed_extension, self.exact_extension):
            order = _mergesort(lambda a, b: self._precedes(a, b, lcp_fn(a, b)), bounds)
            previous = order[non_first_idx - 1]
            current = order[non_first_idx]
            common_len = self.exact_extension(previous, current)
            if not self._precedes(current, previous, common_len).any():
                break
        lcp = np.full(len(order), -1)
        lcp[non_first_idx] = common_len
        return order, lcp

    def hashed_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's LCP length by binary search on hashes. Collisions overestimate it."""
        a, b = self._starts[left], self._starts[right]
        max_len = np.minimum(self._lengths[left], self._lengths[right])
        common_len = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._longest.bit_length())):
            probe_len = np.minimum(common_len + (1 << bit), max_len)
            is_equal = self._hashes.of(a, a + probe_len) == self._hashes.of(
                b, b + probe_len
            )
            common_len = np.where(is_equal, probe_len, common_len)
        return common_len

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's exact LCP length by comparing all bytes."""
        strings = sliding_window_view(self._data, self._longest + 1)
        mismatches = strings[self._starts[left]] != strings[self._starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self._lengths[left], self._lengths[right])
        ] = True
        return mismatches.argmax(axis=1)

    def _precedes(
        self, left: np.ndarray, right: np.ndarray, common_len: np.ndarray
    ) -> np.ndarray:
        return self._byte_after(left, common_len) < self._byte_after(right, common_len)

    def _byte_after(self, suffix_idx: np.ndarray, common_len: np.ndarray) -> np.ndarray:
        byte = self._data[self._starts[suffix_idx] + common_len].astype(np.int16)
        return np.where(common_len < self._lengths[suffix_idx], byte, -1)


def _mergesort(precedes: Pairwise, bounds: np.ndarray) -> np.ndarray:
    """Sort each group with a stable bottom-up mergesort, batching all merges of equal width."""
    sizes = np.diff(bounds)
    order = np.arange(bounds[-1])
    pos_in_group = concat_ranges(0, sizes)
    width = 1
    while width < sizes.max(initial=0):
        in_right_run = (pos_in_group & width) > 0
        right_idx = np.flatnonzero(in_right_run)
        pos_in_run = pos_in_group[right_idx] & (width - 1)
        # Binary-search the left run for each right item's position; left items fill the gaps.
        low = right_idx - pos_in_run - width
        high = right_idx - pos_in_run
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) >> 1
            is_less = precedes(order[right_idx[active]], order[mid])
            high[active[is_less]] = mid[is_less]
            low[active[~is_less]] = mid[~is_less] + 1
        # Hash collisions can misorder positions. Force them to ascend to keep a valid permutation.
        merged = np.full(len(order), -1)
        merged[np.maximum.accumulate(low) + pos_in_run] = order[right_idx]
        merged[merged < 0] = order[~in_right_run]
        order, width = merged, 2 * width
    return order
