"""Tests for cached tokenization against the reference tokenizer and lossless range coding."""

import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_by_doc_id,
    make_edge_case_documents,
    generate_random_text,
    count_by_columns,
)
from tillworks.llm import range_coder
from tillworks.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillworks.llm.token_files import (
    read_token_files,
    with_stream_start,
    write_token_files,
)
from tillworks.llm.tokens import WordCache, get_tokenizer_path

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,'aZs7!#/éßΣİ漢🙂\xa0\x85\x1c",
    *"\N{COMBINING ACUTE ACCENT}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{LINE SEPARATOR}",
    *("'ll", "<|endoftext|>", " a", "e,"),
]


@cache
def tokenizers(name, prefix_space=False):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    if prefix_space:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer, WordCache(tokenizer.to_str(), capacity=50)


@pytest.mark.parametrize(
    "kind", [(WORD_BPE,), ("byte_bpe_50k.json",), ("byte_bpe_50k.json", True)]
)
@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_word_cache_matches_reference_tokenizer(kind, texts):
    tokenizer, word_cache = tokenizers(*kind)
    texts = [*texts, *EDGE_CASE_TEXTS[1:]]
    ids, offsets = word_cache.encode(pa.array([text.encode() for text in texts]))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1), min_size=1, max_size=400)
)
def test_block_round_trip_preserves_ids(ids):
    assert decode_block(encode_block(np.array(ids))).tolist() == ids


def bits_per_id(ids):
    block = encode_block(ids)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 600_000
    uniform = rng.integers(64, size=size)
    skewed = np.minimum(rng.geometric(0.5, size), 63)
    random_walk = np.cumsum(rng.integers(1, 3, size)) % 64
    first, second = rng.integers(64, size=(2, size // 3))
    # Every third ID is determined by the previous two together, but by neither alone.
    sums = np.stack([first, second + 64, (first + second) % 64 + 128], axis=1).ravel()
    assert 6 < bits_per_id(uniform) < 6.5
    assert bits_per_id(skewed) < 2.4
    assert bits_per_id(random_walk) < 1.5
    assert bits_per_id(sums) < 4.8
    assert bits_per_id(np.zeros(size, int)) < 0.3
    assert bits_per_id(rng.integers(1 << 20, size=size)) > 20


def test_large_alphabet_has_separate_context_per_id():
    rng = np.random.default_rng(0)
    alphabet_size = 30_000
    first = rng.integers(alphabet_size, size=1 << 20)
    # Every second ID is determined by the previous one. Without context, an ID takes 14.9 bits.
    pairs = np.stack([first, rng.permutation(alphabet_size)[first]], axis=1).ravel()
    assert bits_per_id(pairs) < 11


def test_coder_adapts_to_pattern_starting_late_in_block():
    rng = np.random.default_rng(0)
    lanes = 5760
    steps = 360
    prefix = rng.integers(64, size=(lanes, steps // 2))
    suffix = (
        64 + (prefix[:, -1:] + np.cumsum(rng.integers(1, 5, prefix.shape), axis=1)) % 64
    )
    assert bits_per_id(np.hstack([prefix, suffix]).ravel()) < 5


def test_frequent_id_pairs_use_bitmap_lookup_instead_of_search(monkeypatch):
    ids = np.random.default_rng(0).zipf(1.2, 50_000) % 3000
    with monkeypatch.context() as patch:
        patch.setattr(range_coder, "_last_at_most", lambda *_: pytest.fail("searched"))
        block = encode_block(ids)
    monkeypatch.setattr(range_coder, "_BITMAP_SYMBOLS", 1)
    assert encode_block(ids) == block and np.array_equal(decode_block(block), ids)


def test_word_cache_distinguishes_words_with_same_prefix_and_suffix():
    tokenizer, word_cache = tokenizers(WORD_BPE)
    text = " ".join(
        f"beginning{middle}andending" for middle in ("cat", "dog", "elk", "cat")
    )
    for _ in range(2):
        ids, _ = word_cache.encode(pa.array([text.encode()]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_block_corruption_is_detected_at_every_offset():
    block = encode_block(np.arange(50) % 7)
    for pos in range(len(block)):
        # Simulate corruption by flipping one bit or truncating the block.
        for corrupted in (
            block[:pos] + bytes([block[pos] ^ 4]) + block[pos + 1 :],
            block[:pos],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.mark.parametrize("count", [60, 0])
def test_token_files_contain_all_documents_in_id_order(
    spark, tmp_path, as_if_large, count
):
    rows = [
        (1000 - i, generate_random_text(i, 9 * i)) for i in range(count)
    ] + make_edge_case_documents()[:count]
    path = str(tmp_path / "tokens")
    docs_df = create_documents_df(spark, rows).repartition(3)
    write_token_files(
        docs_df, path, get_tokenizer_path(WORD_BPE), end_id=1, block_tokens=2000
    )

    tokenizer, rows = tokenizers(WORD_BPE)[0], sort_by_doc_id(rows)
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = Counter(
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(rows, starts, ids)
    )
    tokens_df = with_stream_start(read_token_files(spark, path), path)
    assert (
        count_by_columns(tokens_df, "doc_id", "start", "n_tokens", F.crc32("ids"))
        == expected
    )
    assert len(list(Path(path).glob("part-*"))) > 1 or not count


def test_reading_corrupt_file_raises(spark, tmp_path):
    valid_path = str(tmp_path / "good")
    corrupt_path = str(tmp_path / "bad")
    write_token_files(
        create_documents_df(spark, [(1, generate_random_text(1, 99))]),
        valid_path,
        get_tokenizer_path(WORD_BPE),
        end_id=1,
    )
    # Simulate corruption by overwriting part of the payload.
    corrupt_payload = F.overlay("payload", F.lit(b"????"), 200)
    spark.read.parquet(valid_path).withColumn("payload", corrupt_payload).write.parquet(
        corrupt_path
    )
    with pytest.raises(PythonException, match="CorruptBlockError"):
        read_token_files(spark, corrupt_path).collect()
