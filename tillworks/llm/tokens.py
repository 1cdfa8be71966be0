"""Tokenize texts using a ``tokenizers`` file and a per-worker word cache.

Tokenization takes about a microsecond per byte, and words repeat often in natural text. Texts are
therefore split at boundaries where the tokenizer would split anyway, and each worker tokenizes
only the words missing from its cache. The token ids match those from encoding each text whole.
"""

import json
import os
import re
from functools import lru_cache
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    to_binary_array,
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    release_freed_memory,
)
from tillworks.llm.hashing import mix_hash_bits

# Bytes of text to encode at once. Larger slices let more repeated words share one cache lookup.
SLICE_BYTES = 4 << 20

_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 128

# Tokenizer steps that process each word independently, followed by those that also split words.
_WORDWISE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZER_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes texts in Spark tasks. The tokenizer is broadcast, so only the driver needs the file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self._definition = spark.sparkContext.broadcast(
            Path(path).read_text(encoding="utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and text offsets."""
        token_ids, offsets = _word_cache(self._definition.value).encode(texts)
        release_freed_memory()
        return np.insert(token_ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )


class WordCache:
    """A tokenizer that caches the token ids of about ``capacity`` words."""

    def __init__(self, definition: str, capacity: int = _CACHED_WORDS):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._by_word = _supports_wordwise_encoding(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        # Hash table of cache indices, with -1 for empty slots. Each word has two candidate slots.
        self._places = np.full(1 << (2 * capacity).bit_length(), -1, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and offsets for UTF-8 ``texts``, without special tokens."""
        data, offsets = byte_view(texts)
        is_boundary = self._cuts_in(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._look_up(words.dictionary)
        token_offsets = encoded.offsets.to_numpy()
        word_indices = words.indices.to_numpy()
        lengths = np.diff(token_offsets).take(word_indices)
        token_ids = encoded.values.to_numpy().take(
            concat_ranges(token_offsets.take(word_indices), lengths)
        )
        return (
            token_ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing and caching any misses."""
        cache_indices = np.full(len(words), -1)
        misses = np.arange(len(words))
        for slots in self._slots(words):
            entries = self._places[slots[misses]]
            word_indices = misses[entries >= 0]
            entries = entries[entries >= 0]
            is_equal = np.asarray(
                pc.equal(words.take(word_indices), self._words.take(entries))
            )
            cache_indices[word_indices[is_equal]] = entries[is_equal]
            misses = np.flatnonzero(cache_indices < 0)
        hits = np.flatnonzero(cache_indices >= 0)
        new_words = words.take(misses)
        result_indices = np.empty(len(words), np.int64)
        result_indices[np.concatenate([hits, misses])] = np.arange(len(words))
        new_token_ids = self._ask_library(new_words)
        token_ids = pa.concat_arrays(
            [self._ids.take(cache_indices[hits]), new_token_ids]
        ).take(result_indices)
        self._remember(new_words, new_token_ids, cache_indices[hits])
        return token_ids

    def _remember(
        self, words: pa.Array, token_ids: pa.ListArray, hit_indices: np.ndarray
    ) -> None:
        """Cache ``words``. Eviction keeps hits and the older half, as common words appear early."""
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 24 * self._capacity
        ):
            keep_mask = np.arange(len(self._words)) < len(self._words) // 2
            keep_mask[hit_indices] = True
            self._words, self._ids = self._words.filter(keep_mask), self._ids.filter(
                keep_mask
            )
            self._places.fill(-1)
            self._enter(self._words, 0)
        self._enter(words, len(self._words))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = pa.concat_arrays([self._ids, token_ids])

    def _enter(self, words: pa.Array, start_index: int) -> None:
        """Insert each word into its primary slot if free; otherwise overwrite its secondary slot."""
        cache_indices = np.arange(start_index, start_index + len(words))
        primary_slots, secondary_slots = self._slots(words)
        is_free = self._places[primary_slots] < 0
        self._places[primary_slots[is_free]] = cache_indices[is_free]
        is_collision = self._places[primary_slots] != cache_indices
        self._places[secondary_slots[is_collision]] = cache_indices[is_collision]

    def _slots(self, words: pa.Array) -> list[np.ndarray]:
        """Compute two hash slots per word from its length and its first and last eight bytes."""
        data, offsets = byte_view(words)
        lengths = np.diff(offsets).view(np.uint64)
        byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=1)
        excess_bits = 64 - 8 * np.minimum(lengths, 8)
        prefix = byte_windows[offsets[:-1] + 8] << excess_bits
        suffix = byte_windows[offsets[1:]] >> excess_bits
        hashes = mix_hash_bits(mix_hash_bits(mix_hash_bits(prefix) + lengths) + suffix)
        slot_shift = 65 - len(self._places).bit_length()
        return [
            (h >> slot_shift).view(np.int64) for h in (hashes, mix_hash_bits(hashes))
        ]

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        """Tokenize ``words``, joining those the tokenizer will re-split to reduce call overhead."""
        data, offsets = byte_view(words)
        can_concatenate = self._cuts_in(data)[offsets]
        can_concatenate[::_WORDS_PER_CALL] = False
        batch_offsets = np.flatnonzero(~can_concatenate).tolist()
        texts = [
            word.decode("utf-8", "replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        word_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
        token_ids = []
        token_starts = [np.zeros(0, np.int64)]
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            encoding = self._tokenizer.encode(
                "".join(texts[start:stop]), add_special_tokens=False
            )
            relative_starts = np.fromiter(
                map(itemgetter(0), encoding.offsets), np.int64
            )
            # Clamp, because a trailing whitespace token is reported as starting past the end.
            token_starts.append(
                np.minimum(word_starts[start] + relative_starts, word_starts[stop] - 1)
            )
            token_ids += encoding.ids
        token_offsets = np.searchsorted(np.concatenate(token_starts), word_starts)
        return pa.ListArray.from_arrays(token_offsets, np.array(token_ids, np.uint32))

    def _cuts_in(self, data: np.ndarray) -> np.ndarray:
        return _mark_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)


_word_cache = lru_cache(maxsize=1)(WordCache)


def _mark_word_ends(data: np.ndarray) -> np.ndarray:
    """Mark each space or newline after a visible character, and punctuation after a letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current, previous = padded[3:], padded[2:-1]
    # These lead bytes of two- and three-byte UTF-8 sequences never start a whitespace character.
    after_visible = _in_range(previous, 0x21, 0x7E)
    after_visible |= _in_range(padded[1:-2], 0xC3, 0xDF) | _in_range(
        padded[:-3], 0xE4, 0xEF
    )
    is_whitespace = (current == ord(" ")) | (current == ord("\n"))
    after_letter = _in_range(previous | 0x20, ord("a"), ord("z"))
    return (
        is_whitespace & after_visible
        | _in_range(current, ord("!"), ord("/")) & after_letter
    )


def _in_range(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Return whether splitting at :func:`_mark_word_ends` is known to preserve the token ids."""
    steps = []
    for stage, sequence_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(sequence_key, [step])

    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(known_step.items() <= step.items() for known_step in known_steps)

    spanning_tokens = [
        token
        for token in definition.get("added_tokens", [])
        if re.search(r"[ \n!-/]", token["content"])
        or any(token[option] for option in ("lstrip", "rstrip", "single_word"))
    ]
    return (
        not spanning_tokens
        and any(matches_any(step, _PRE_TOKENIZER_STEPS) for step in steps)
        and all(
            matches_any(step, _WORDWISE_STEPS + _PRE_TOKENIZER_STEPS) for step in steps
        )
    )
