"""Test that harmonic bin packing places every token exactly once with little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    generate_random_text,
    count_by_columns,
)
from tillworks.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    piece_lengths,
)
from tillworks.llm.tokens import get_tokenizer_path

PAD_ID = 7


def test_pieces_fill_slots_within_waste_limit():
    assert list(piece_lengths(2048 + 1500, 2048, 32)) == [2048, 1024, 409, 67]
    assert list(piece_lengths(2048 + 1500, 2048, 2048)) == [2048, 1500]
    for size in range(1, 4200):
        lengths = list(piece_lengths(size, 2048, 32))
        assert sum(lengths) == size
        assert all(0 <= 2048 // (2048 // length) - length <= 32 for length in lengths)


def test_packs_fixed_count_per_size_class_and_merges_partial_bins(spark, as_if_large):
    lengths = [40] * 5 + [30] * 7 + [100, 100, 9]
    rows = [(i, 0, length, "stale") for i, length in enumerate(lengths)]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, start long, length long, offset string"
    )
    packed_df = pack_pieces(pieces_df, capacity=100)
    lengths_df = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("length"))
    )
    assert dict(lengths_df.collect()) == dict(
        enumerate([[100], [40, 40], [40, 40], [30] * 3, [30] * 3, [100], [9, 30, 40]])
    )
    assert count_by_columns(packed_df, "*") == count_by_columns(
        pack_pieces(pieces_df.repartition(3), capacity=100), "*"
    )


@pytest.mark.parametrize("count", [300, 0])
def test_packing_round_trips_every_document(spark, count):
    rows = [
        (100 + i, generate_random_text(i, 3 * i)) for i in range(count)
    ] + make_edge_case_documents()[:count]
    path = get_tokenizer_path("byte_bpe_50k.json")
    packed_df = pack_pieces(
        split_documents(create_documents_df(spark, rows), path, end_id=1)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, PAD_ID).collect()
    }

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    sequence_lengths = defaultdict(int)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        tokens = enumerate(ids.tolist(), piece.start)
        actual.update((piece.doc_id, piece.doc_tokens, *token) for token in tokens)
    assert actual == expected

    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_id, size in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[size:].tolist()
        assert size <= 2048 and padding == [PAD_ID] * (
            0 if size.bit_count() == 1 else 2048 - size
        )
    assert expected.total() >= 0.98 * 2048 * len(sequences)


def test_power_of_two_length_sequence_is_not_padded(spark):
    docs = create_documents_df(spark, [(i, None) for i in range(4)])
    packed_df = pack_pieces(
        split_documents(docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=1)
    )
    (sequence,) = assemble_sequences(packed_df, PAD_ID).collect()
    assert sequence.offsets == [0, 1, 2, 3] and sequence.ids == b"\1\0\0\0" * 4
