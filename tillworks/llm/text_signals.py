"""Inputs to the text quality classifier: heuristic labeller votes and hashed features."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillworks.llm.batches import byte_view, find_run_starts, sum_segments
from tillworks.llm.hashing import PrefixHashes, mix_hash_bits
from tillworks.llm.weak_labels import ABSTAIN, BAD, GOOD

FEATURE_BITS = 18

# Character class bit flags. A word's shape is the bitwise OR of the classes of its bytes.
_LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _NON_ASCII = (
    1 << bit for bit in range(6)
)
_PUNCTUATION_OR_SYMBOL = _PUNCTUATION | _SYMBOL
_ASCII_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, 0),
    **dict.fromkeys(string.ascii_lowercase, _LOWER),
    **dict.fromkeys(string.ascii_uppercase, _UPPER),
    **dict.fromkeys(string.digits, _DIGIT),
    **dict.fromkeys(".,;:!?'\"()-", _PUNCTUATION),
}
_CHAR_CLASS_BY_BYTE = np.array(
    [_ASCII_CHAR_CLASSES.get(chr(byte), _SYMBOL) for byte in range(128)]
    + [_NON_ASCII] * 128,
    np.uint8,
)


class Labeller(NamedTuple):
    """Vote thresholds: good if the metric is at most ``good``, bad if it is at least ``bad``."""

    good: float
    bad: float


# Each metric is a fraction of the text's word count; higher means lower quality.
LABELLERS = {
    "symbols": Labeller(good=0.05, bad=0.2),
    "shouting": Labeller(good=0.1, bad=0.4),
    "piled_marks": Labeller(good=0.05, bad=0.25),
    "not_plain_words": Labeller(good=0.15, bad=0.3),
    "no_short_words": Labeller(good=0.8, bad=0.92),
    "stutter": Labeller(good=0.08, bad=0.25),
    "echo": Labeller(good=0.1, bad=0.25),
    "repeated_phrases": Labeller(good=0.15, bad=0.4),
    "one_word_dominates": Labeller(good=0.18, bad=0.3),
}

# Labellers abstain on texts with fewer words, where the ratios are unreliable.
_MIN_WORDS = 8


class Words:
    """The flattened words of a batch of texts. ``bounds`` holds the word offset of each text."""

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        data = np.insert(data, offsets, ord(" "))
        char_classes = _CHAR_CLASS_BY_BYTE.take(data)
        boundaries = find_run_starts(char_classes > 0)[1:]
        starts, stops = boundaries[::2], boundaries[1::2]
        self.bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        self.counts = np.diff(self.bounds)
        self._text = np.repeat(np.arange(len(texts)), self.counts)
        self._lengths = stops - starts
        self._shapes = np.bitwise_or.reduceat(char_classes, starts)
        self._is_piled = _has_any_flag(
            char_classes[stops - 1], _PUNCTUATION_OR_SYMBOL
        ) & _has_any_flag(char_classes[stops - 2], _PUNCTUATION_OR_SYMBOL)
        self._hashes = mix_hash_bits(PrefixHashes(data).of(starts, stops))

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per ``LABELLERS`` entry."""
        metrics = self._measures()
        ratios = np.stack([metrics[name] for name in LABELLERS], axis=1)
        ratios = ratios / np.maximum(self.counts, 1)[:, None]
        good_thresholds, bad_thresholds = np.array(list(LABELLERS.values())).T
        votes = np.select(
            [ratios <= good_thresholds, ratios >= bad_thresholds], [GOOD, BAD], ABSTAIN
        )
        votes[self.counts < _MIN_WORDS] = ABSTAIN
        return votes.astype(np.uint8)

    def features(self) -> np.ndarray:
        """Hash two features per word: the word, and its form plus the previous word's shape."""
        length_bucket = np.minimum(self._lengths // 2, 7)
        form = (
            self._shapes
            | length_bucket << 6
            | self._repeats(1) << 9
            | self._repeats(2) << 10
        )
        previous_shape = np.roll(self._shapes, 1).astype(np.int64) * self._follows(1)
        form |= self._is_piled << 11 | previous_shape << 12
        hashes = np.stack([self._hashes, mix_hash_bits(form.view(np.uint64))], axis=1)
        return (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)

    def _measures(self) -> dict[str, np.ndarray]:
        """Count the flagged words in each text, keyed by labeller name."""
        shapes = self._shapes
        is_all_caps = (
            _has_any_flag(shapes, _UPPER)
            & ~_has_any_flag(shapes, _LOWER)
            & (self._lengths > 2)
        )
        is_plain = _has_any_flag(shapes, _LOWER | _UPPER | _NON_ASCII) & ~_has_any_flag(
            shapes, _DIGIT | _SYMBOL
        )
        is_plain &= ~is_all_caps & ~self._is_piled
        flags = {
            "symbols": _has_any_flag(shapes, _SYMBOL),
            "shouting": is_all_caps,
            "piled_marks": self._is_piled,
            "not_plain_words": ~is_plain,
            "no_short_words": ~is_plain | (self._lengths > 4) | self._repeats(1),
            "stutter": self._repeats(1),
            "echo": self._repeats(2),
        }
        metrics = {
            name: sum_segments(flag, self.bounds) for name, flag in flags.items()
        }

        trigram_hashes = self._hashes
        for lag in (1, 2):
            trigram_hashes = mix_hash_bits(trigram_hashes) + np.roll(
                self._hashes, lag
            ) * self._follows(lag)
        text_indices, _ = self._tally(trigram_hashes)
        metrics["repeated_phrases"] = self.counts - np.bincount(
            text_indices, minlength=len(self.counts)
        )
        metrics["one_word_dominates"] = np.zeros(len(self.counts), np.int64)
        np.maximum.at(metrics["one_word_dominates"], *self._tally(self._hashes))
        return metrics

    def _follows(self, lag: int) -> np.ndarray:
        """Return a mask of the words preceded by at least ``lag`` words in the same text."""
        return np.arange(len(self._text)) - lag >= self.bounds[self._text]

    def _repeats(self, lag: int) -> np.ndarray:
        return (self._hashes == np.roll(self._hashes, lag)) & self._follows(lag)

    def _tally(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys = np.sort(self._text << 40 | (hashes >> np.uint64(24)).view(np.int64))
        run_starts = find_run_starts(keys)
        return keys[run_starts] >> 40, np.diff(run_starts, append=len(keys))


def _has_any_flag(char_classes: np.ndarray, flags: int) -> np.ndarray:
    return (char_classes & flags) > 0
