"""Compress blocks of token ids with a range coder and an adaptive context-mixing model.

A block is split into lanes: contiguous slices of its ids, each with its own coder. All lanes
share one model and advance one id per step, so a step takes only a few vectorized operations.
The model is reset for every block, so blocks decode independently.

Layout (little-endian): header; alphabet (uint32 ids, most frequent first); code word count per
lane (uint16); code words (uint32); CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib

import numpy as np

_MAGIC = b"TWC2"
# Magic, number of ids, alphabet size, number of lanes, CRC-32 of the ids.
_HEADER = struct.Struct("<4sIIII")

_ROW_BITS = 22
_WEIGHT_BITS = 8
_TOTAL_BITS = _ROW_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD = 1 << _WORD_BITS

_MAX_ALPHABET = 1 << (_ROW_BITS - 1)
_ROW_MASK = (1 << _ROW_BITS) - 1
_ORDER0_BITS = 26
_ORDER2_SLOTS = 1 << 16
# Weight of the order-0 prior, as a pseudocount of observations per context.
_ORDER0_EVIDENCE = 32
_MAX_REFRESH_INTERVAL = 64
_CONFIDENCE_STATES = 32

# Pairs of symbols ranked below this limit are looked up in a bitmap; others use binary search.
_BITMAP_SYMBOLS = 4096
_QUANTILE_BITS = 16
_FAN_BITS = 4


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress one or more unsigned 32-bit ``ids``."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet, symbols = _rank_by_frequency(ids)
    # More lanes mean fewer steps, but each adds about four bytes to the block.
    num_lanes = math.isqrt(16 * len(ids))
    steps = -(-len(ids) // num_lanes)
    grid = (
        np.pad(symbols, (0, num_lanes * steps - len(ids)))
        .reshape(num_lanes, steps)
        .T.copy()
    )
    model = _Model(len(alphabet), num_lanes)
    encoder = _Encoder(num_lanes, steps)
    for row in grid:
        encoder.put(*model.observe(*model.locate(row)))
    word_counts, words = encoder.finish()
    header = _HEADER.pack(_MAGIC, len(ids), len(alphabet), num_lanes, zlib.crc32(ids))
    body = b"".join([header, alphabet, word_counts.astype("<u2"), words.astype("<u4")])
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises :class:`CorruptBlockError` on a checksum mismatch."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum"
        )
    _, num_ids, alphabet_size, num_lanes, ids_checksum = _HEADER.unpack_from(body)
    alphabet = np.frombuffer(body, "<u4", alphabet_size, _HEADER.size)
    word_counts = np.frombuffer(body, "<u2", num_lanes, _HEADER.size + alphabet.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=_HEADER.size + alphabet.nbytes + word_counts.nbytes
    )

    grid = np.empty((-(-num_ids // num_lanes), num_lanes), "<u4")
    model = _Model(alphabet_size, num_lanes)
    decoder = _Decoder(word_counts, words)
    for row in grid:
        symbols, low, high = model.symbols_at(decoder.positions())
        decoder.take(*model.observe(symbols, low, high))
        row[:] = _gather(alphabet, symbols)
    ids = grid.T.ravel()[:num_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("The ids of a token block do not match their checksum")
    return ids


def _rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids by descending frequency, and the rank of each input id."""
    unique_ids, counts = np.unique(ids, return_counts=True)
    if not 0 < len(unique_ids) <= _MAX_ALPHABET:
        raise ValueError(f"A block holds 1 to {_MAX_ALPHABET} distinct ids")
    order = np.argsort(-counts, kind="stable")
    ranks = np.argsort(order).astype(np.int32)
    if unique_ids[-1] >= _MAX_ALPHABET:
        return unique_ids[order], ranks[np.searchsorted(unique_ids, ids)]
    rank_by_id = np.zeros(unique_ids[-1] + 1, np.int32)
    rank_by_id[unique_ids] = ranks
    return unique_ids[order], rank_by_id[ids]


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]``, clipping out-of-range indices to avoid bounds-check overhead."""
    return table.take(indices, mode="clip")


def _last_at_most(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the last value <= each key in the sorted ``table``."""
    # Sort the keys first for better CPU cache locality.
    index_bits = len(keys).bit_length()
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    indices = np.empty(len(keys), np.intp)
    indices[packed & ((1 << index_bits) - 1)] = (
        table.searchsorted(packed >> index_bits, side="right") - 1
    )
    return indices


class _PairIndex:
    """Bitmap rank index that locates a pair in a sorted array by counting preceding set bits."""

    def __init__(self, symbols: int):
        self._size = min(symbols, _BITMAP_SYMBOLS)
        self._is_whole = symbols == self._size
        self._row_words = -(-self._size // 64)
        self._bits = np.zeros(self._size * self._row_words, np.uint64)

    def update(
        self, pairs: np.ndarray, row_starts: np.ndarray, added: np.ndarray
    ) -> None:
        """Reindex ``pairs``, whose rows begin at ``row_starts``, after ``added`` was inserted."""
        if not self._is_whole:
            added = added[
                np.maximum(added >> _ROW_BITS, added & _ROW_MASK) < self._size
            ]
        word_idx = (added >> _ROW_BITS) * self._row_words + ((added & _ROW_MASK) >> 6)
        np.add.at(self._bits, word_idx, (1 << (~added & 63)).view(np.uint64))
        counts = np.bitwise_count(self._bits).reshape(self._size, -1)
        ranks = (
            counts.cumsum(axis=1, dtype=np.int64)
            - counts
            + row_starts[: self._size, None]
        )
        self._pairs, self._last_before = pairs, ranks.ravel() - 1

    def last_up_to(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index of the last pair <= each query pair, and whether it matches exactly."""
        word_idx = contexts * self._row_words + (symbols >> 6)
        bits = _gather(self._bits, word_idx) >> (~symbols & 63).view(np.uint64)
        indices = _gather(self._last_before, word_idx) + np.bitwise_count(bits)
        is_match = bits.view(np.int64) & 1
        if not self._is_whole:
            rare_idx = np.flatnonzero(np.maximum(contexts, symbols) >= self._size)
            pairs = contexts[rare_idx] << _ROW_BITS | symbols[rare_idx]
            indices[rare_idx] = found_idx = _last_at_most(self._pairs, pairs)
            is_match[rare_idx] = _gather(self._pairs, found_idx) == pairs
        return indices, is_match


class _Frequencies:
    """Mixed order-0 and order-1 frequencies, with a row of width ``2**_ROW_BITS`` per context.

    The context is the previous symbol. Rows are sparse: they hold only observed pairs, plus a
    leading entry for symbol 0. A symbol's interval width is 1, plus its part of the row's order-0
    share, plus the probability mass of its entry.
    """

    def __init__(self, symbols: int):
        self._symbols = symbols
        self._pairs = np.arange(symbols, dtype=np.int64) << _ROW_BITS
        self._counts = np.zeros(symbols, np.int64)
        # Symbols are ranked by frequency, so start from a Zipf prior until there are counts.
        self._order0 = 4096 // np.arange(8, symbols + 8, dtype=np.int64) + 1
        self._index = _PairIndex(symbols)
        self._mix(self._pairs)

    def learn(self, pairs: np.ndarray) -> None:
        """Update the counts from ``pairs``, each packed as ``context << _ROW_BITS | symbol``."""
        pairs, counts = np.unique(pairs, return_counts=True)
        symbols = pairs & _ROW_MASK
        np.add.at(self._order0, symbols, 16 * counts)
        indices, is_known = self._index.last_up_to(pairs >> _ROW_BITS, symbols)
        new_idx = np.flatnonzero(is_known == 0)
        # Shift each index by the number of new pairs inserted at or before it.
        indices += np.cumsum(1 - is_known)
        is_old = np.ones(len(self._pairs) + len(new_idx), bool)
        is_old[indices[new_idx]] = False
        old_idx = np.flatnonzero(is_old)
        merged = np.zeros((2, len(is_old)), np.int64)
        merged[0][old_idx], merged[1][old_idx] = self._pairs, self._counts
        self._pairs, self._counts = merged
        self._pairs[indices] = pairs
        np.add.at(self._counts, indices, counts)
        self._mix(pairs[new_idx])

    def starts(self, contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the lower bound of each symbol's interval in its context row."""
        entries, is_match = self._index.last_up_to(contexts, symbols)
        cum_masses = _gather(self._through, entries + contexts + (1 - is_match))
        return self._below(_gather(self._shares, contexts), symbols) + cum_masses

    def intervals(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper bounds of each symbol's interval in its context row."""
        entries, is_match = self._index.last_up_to(contexts, symbols)
        shares = _gather(self._shares, contexts)
        mass_idx = entries + contexts + 1
        low = self._below(shares, symbols) + _gather(self._through, mass_idx - is_match)
        return low, self._below(shares, symbols + 1) + _gather(self._through, mass_idx)

    def find(
        self, contexts: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the symbol at each position in a context row, with its interval bounds."""
        if self._starts is None:
            self._prepare_search()
        row_offsets = contexts << _ROW_BITS
        entries = _last_at_most(self._starts, row_offsets | positions)
        symbols = _gather(self._pairs, entries) - row_offsets
        shares = _gather(self._shares, contexts)
        cum_masses = _gather(self._through, entries + contexts + 1)
        low = _gather(self._starts, entries) - row_offsets
        high = self._below(shares, symbols + 1) + cum_masses
        # Positions between two entries are resolved from the order-0 distribution alone.
        unseen = np.flatnonzero(high <= positions)
        shares = shares[unseen]
        cum_masses = cum_masses[unseen]
        symbols[unseen] = found = self._by_order0(
            shares, positions[unseen] - cum_masses
        )
        low[unseen] = self._below(shares, found) + cum_masses
        high[unseen] = self._below(shares, found + 1) + cum_masses
        return symbols, low, high

    def _by_order0(self, shares: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return the last symbol for which ``_below`` does not exceed each of ``widths``.

        The order-0 quantile table resolves most lookups. Misses fall back to an exact search.
        """
        symbols, scale = 0, (1 << _QUANTILE_BITS) / shares
        for _ in range(3):
            symbols = _gather(
                self._quantiles, ((widths - symbols) * scale).astype(np.intp)
            )
        is_too_low = self._below(shares, symbols + 1) <= widths
        misses = np.flatnonzero(is_too_low | (self._below(shares, symbols) > widths))
        shares = shares[misses]
        widths = widths[misses]
        exact = np.zeros(len(misses), np.int64)
        branches = np.arange(1, 1 << _FAN_BITS)[:, None]
        for bit in reversed(range(0, (self._symbols - 1).bit_length(), _FAN_BITS)):
            candidates = np.minimum(exact + (branches << bit), self._symbols)
            exact += (self._below(shares, candidates) <= widths).sum(axis=0) << bit
        symbols[misses] = exact
        return symbols

    def _below(self, shares: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the total width of all lower symbols given ``shares``, excluding entry masses."""
        width = _gather(self._running, symbols)
        width *= shares
        width >>= _ORDER0_BITS
        width += symbols
        return width

    def _prepare_search(self) -> None:
        symbols = self._pairs & _ROW_MASK
        self._starts = self._below(np.repeat(self._shares, self._lengths), symbols)
        self._starts += self._pairs
        self._starts -= symbols
        self._starts += np.delete(self._through, np.cumsum(self._lengths + 1) - 1)
        bounds = (self._running >> (_ORDER0_BITS - _QUANTILE_BITS - 1)) + 1 >> 1
        self._quantiles = np.repeat(np.arange(self._symbols), np.diff(bounds))

    def _mix(self, added: np.ndarray) -> None:
        cum_counts = np.concatenate([[0], np.cumsum(self._order0)])
        self._running = (cum_counts << _ORDER0_BITS) // cum_counts[-1]
        row_starts = self._pairs.searchsorted(np.arange(self._symbols) << _ROW_BITS)
        self._lengths = np.diff(row_starts, append=len(self._pairs))
        available_mass = (1 << _ROW_BITS) - self._symbols
        mass_scale = (available_mass << 30) // (
            np.add.reduceat(self._counts, row_starts) + _ORDER0_EVIDENCE
        )
        # Absolute discounting: move 0.75 of each count to order 0, as singletons are weak evidence.
        masses = 4 * self._counts - 3
        masses[row_starts] = np.maximum(masses[row_starts], 0)
        masses *= np.repeat(mass_scale, self._lengths)
        masses >>= 32
        row_masses = np.add.reduceat(masses, row_starts)
        # Per-row cumulative masses with a leading zero, indexed by entry + context + 1.
        deltas = np.insert(
            masses.astype(np.int32), row_starts, np.append(0, -row_masses[:-1])
        )
        self._through = np.cumsum(deltas, out=deltas)
        self._shares = available_mass - row_masses
        self._index.update(self._pairs, row_starts, added)
        self._starts = None


class _Model:
    """Adaptive model that assigns each lane's next symbol an interval within ``2**_TOTAL_BITS``.

    Three predictions are mixed. Order 0 is the frequency of each symbol so far. Order 1 is its
    frequency given the previous symbol, and gains weight over order 0 as that context recurs.
    Order 2 predicts the symbol that last followed the previous two. Its weight is its average
    share of the coded probability in the same confidence state, which combines its hit streak in
    this context with its last three hit/miss outcomes in this lane.

    Order-2 predictions are updated at every step. Frequencies and weights are refreshed whenever
    the step count doubles, and at least every ``_MAX_REFRESH_INTERVAL`` steps, throughout the
    block. All arithmetic is exact, so decoding is deterministic across machines.
    """

    def __init__(self, symbols: int, num_lanes: int):
        self._frequencies = _Frequencies(symbols)
        self._new_pairs = []
        self._guesses = np.zeros(_ORDER2_SLOTS, np.int32)
        self._earned = np.full(_CONFIDENCE_STATES, 1 << (_WEIGHT_BITS - 2))
        self._uses = np.ones(_CONFIDENCE_STATES, np.int64)
        self._weights = self._earned.copy()
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        self._recent_hits = np.zeros(num_lanes, np.int32)
        self._step, self._next_refresh = 0, 4
        self._predict()

    def locate(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return ``symbols`` and their interval bounds in their context rows, for ``observe``."""
        symbols = symbols.astype(np.int64)
        return symbols, *self._frequencies.intervals(self._last, symbols)

    def symbols_at(self, positions: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``locate``, but for the symbol whose interval contains each lane's position."""
        predicted_start = (
            self._frequencies.starts(self._last, self._guess) * self._scale
        )
        unboosted = np.minimum(
            positions, np.maximum(positions - self._boost, predicted_start)
        )
        return self._frequencies.find(
            self._last, (unboosted / self._scale).astype(np.int64)
        )

    def observe(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's coding interval, then update the model."""
        is_hit = symbols == self._guess
        hit_idx = np.flatnonzero(is_hit)
        start = low * self._scale + self._boost * (self._guess < symbols)
        size = (high - low) * self._scale
        size[hit_idx] += self._boost[hit_idx]

        self._tally(symbols, hit_idx, size)
        predictions = symbols.astype(np.int32) << 2 | 1
        predictions[hit_idx] += np.minimum(self._streak[hit_idx], 2)
        self._guesses[self._slot] = predictions
        self._recent_hits = (self._recent_hits << 1 | is_hit) & 7
        self._before_last, self._last = self._last, symbols
        self._step += 1
        if self._step == self._next_refresh:
            self._refresh()
        self._predict()
        return start.view(np.uint64), size.view(np.uint64)

    def _predict(self) -> None:
        self._slot = (self._before_last * 40503 + self._last) & (_ORDER2_SLOTS - 1)
        entry = _gather(self._guesses, self._slot)
        self._guess, self._streak = (entry >> 2).astype(np.int64), entry & 3
        self._state = (self._recent_hits << 2 | self._streak).astype(np.intp)
        weight = _gather(self._weights, self._state)
        self._scale, self._boost = (1 << _WEIGHT_BITS) - weight, weight << _ROW_BITS

    def _tally(
        self, symbols: np.ndarray, hit_idx: np.ndarray, size: np.ndarray
    ) -> None:
        self._new_pairs.append(self._last << _ROW_BITS | symbols)
        shares = (self._boost[hit_idx] << _WEIGHT_BITS) // size[hit_idx]
        np.add.at(self._earned, self._state[hit_idx], shares)
        self._uses += np.bincount(self._state, minlength=_CONFIDENCE_STATES)

    def _refresh(self) -> None:
        self._frequencies.learn(np.concatenate(self._new_pairs))
        self._new_pairs = []
        self._weights = np.clip(self._earned // self._uses, 1, (1 << _WEIGHT_BITS) - 1)
        self._next_refresh += min(self._step, _MAX_REFRESH_INTERVAL)


class _Encoder:
    """Per-lane 64-bit range encoder. Carries are stored in the code words until :meth:`finish`."""

    def __init__(self, num_lanes: int, steps: int):
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, 2**64 - 1, np.uint64)
        self._carry = np.zeros(num_lanes, bool)
        self._words = np.zeros((steps + 1, num_lanes), np.uint64)
        self._next = np.arange(num_lanes)

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to the given interval."""
        unit = self._range >> _TOTAL_BITS
        self._raise_low(unit * start)
        self._range = unit * size
        self._emit(np.flatnonzero(self._range < _WORD))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the per-lane word counts and the words in lane order."""
        num_lanes = len(self._next)
        # Every range contains a code whose last word is zero, so that word is not stored.
        self._raise_low(np.uint64(_WORD - 1))
        self._emit(np.arange(num_lanes))
        word_counts = self._next // num_lanes
        words = self._words[: word_counts.max()]
        for i in range(len(words) - 1, 0, -1):
            words[i - 1] += words[i] >> _WORD_BITS
        return word_counts, words.T[np.arange(len(words)) < word_counts[:, None]] & (
            _WORD - 1
        )

    def _raise_low(self, amount: np.ndarray) -> None:
        self._low += amount
        self._carry |= self._low < amount

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        word_idx = self._next[lanes]
        self._words.ravel()[word_idx] = (low >> _WORD_BITS) + self._carry[
            lanes
        ] * np.uint64(_WORD)
        self._next[lanes] = word_idx + len(self._next)
        self._carry[lanes] = False
        self._low[lanes] = low << _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _Decoder:
    """Range decoder matching :class:`_Encoder`. Tracks the code's offset from the lower bound."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray):
        lane_ends = np.cumsum(word_counts, dtype=np.int64)
        self._words = np.insert(words.astype(np.uint64), lane_ends, 0)
        lane_starts = lane_ends - word_counts + np.arange(len(word_counts))
        self._code = (
            self._words[lane_starts] << _WORD_BITS | self._words[lane_starts + 1]
        )
        self._range = np.full(len(word_counts), 2**64 - 1, np.uint64)
        self._next = lane_starts + 2

    def positions(self) -> np.ndarray:
        """Return the position of each lane's code within ``2**_TOTAL_BITS``."""
        return (self._code // (self._range >> _TOTAL_BITS)).view(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to the interval of the decoded symbol."""
        unit = self._range >> _TOTAL_BITS
        self._code -= unit * start
        self._range = unit * size
        lanes = np.flatnonzero(self._range < _WORD)
        word_idx = self._next[lanes]
        self._code[lanes] = self._code[lanes] << _WORD_BITS | self._words[word_idx]
        self._next[lanes] = word_idx + 1
        self._range[lanes] <<= _WORD_BITS
