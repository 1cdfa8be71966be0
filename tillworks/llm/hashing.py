"""Polynomial hashes of substrings, modulo 2**64."""

from functools import lru_cache

import numpy as np

# 2**64 divided by the golden ratio. It is odd, so it is invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15

_CACHED_POWERS = 1 << 18


class PrefixHashes:
    """Hashes any substring of ``symbols`` in constant time using prefix sums."""

    def __init__(self, symbols: np.ndarray, base: int = BASE):
        size = len(symbols)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(symbols * powers(base, size), out=self._sums[1:])
        self._unshift = powers(pow(base, -1, 1 << 64), size + 1)

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Hash ``symbols[start:stop]`` for each pair. Equal substrings have equal hashes."""
        return (self._sums[stops] - self._sums[starts]) * self._unshift[starts]


def powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, starting with 1."""
    return (
        _get_cached_powers(base)[:count]
        if count <= _CACHED_POWERS
        else _compute_powers(base, count)
    )


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix ``hashes`` bijectively so that every input bit affects the high bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(BASE)


@lru_cache(maxsize=4)
def _get_cached_powers(base: int) -> np.ndarray:
    return _compute_powers(base, _CACHED_POWERS)


def _compute_powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, out=factors)
