"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece in size class ``k`` is longer than ``capacity / (k + 1)`` and at most ``capacity / k``, so
any ``k`` such pieces fit in one sequence. A piece's row number within its class therefore
determines its sequence, and workers can fill sequences without coordinating.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Columns,
    to_binary_array,
    map_texts,
    lengths_to_offsets,
)
from tillworks.llm.tables import (
    doc_id,
    row_key,
    without_broadcast,
    store,
    ensure_materialized,
    text_bytes,
    row_as_struct,
)
from tillworks.llm.tokens import SLICE_BYTES, DocumentEncoder
from tillworks.operators.ordering import with_position

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ID_BYTES = 4


def split_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    max_waste: int = 32,
) -> DataFrame:
    """Tokenize ``docs`` and split each into pieces: doc_id, start, length, doc_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers. ``end_id`` is appended to every document,
    so null or empty text produces one piece containing only that id. Duplicate rows produce
    duplicate pieces. Split points come from :func:`piece_lengths`; set ``max_waste`` to
    ``capacity`` to split only documents that are longer than a sequence.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer, end_id)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        ids, doc_offsets = encoder.encode(batch["text"])
        doc_sizes = np.diff(doc_offsets)
        lengths_by_doc = [
            list(piece_lengths(size, capacity, max_waste))
            for size in doc_sizes.tolist()
        ]
        doc_indices = np.repeat(
            np.arange(len(lengths_by_doc)), list(map(len, lengths_by_doc))
        )
        lengths = np.concatenate(lengths_by_doc)
        piece_offsets = lengths_to_offsets(lengths)
        return (
            batch["doc_id"].take(doc_indices),
            piece_offsets[:-1] - doc_offsets[doc_indices],
            lengths,
            doc_sizes[doc_indices],
            to_binary_array(ids.astype("<u4", copy=False), piece_offsets * _ID_BYTES),
        )

    return map_texts(
        docs.select(doc_id(), text_bytes()),
        tokenize_and_split,
        _PIECE_SCHEMA,
        SLICE_BYTES,
    )


def piece_lengths(n_tokens: int, capacity: int, max_waste: int) -> Iterator[int]:
    """Split ``n_tokens`` into lengths that each leave at most ``max_waste`` of their slot unused.

    Repeatedly splits off the longest piece that exactly fills a size class's slot, until the
    remainder fits within the limit.
    """
    while n_tokens:
        piece_class = capacity // n_tokens
        fits = piece_class and capacity // piece_class - n_tokens <= max_waste
        length = n_tokens if fits else capacity // (piece_class + 1)
        yield length
        n_tokens -= length


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "start")
) -> DataFrame:
    """Assign each piece a dense, zero-based ``sequence_id`` and an ``offset`` in that sequence.

    Each piece must have a ``length`` from 1 to ``capacity``. Within a size class, pieces are
    sorted by ``order``. The last bin of each class may be partially filled; these few bins are
    packed into shared sequences. Input columns are preserved, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = ensure_materialized(pieces)
    lengths = pieces.select(
        row_key(pieces),
        F.struct(*order).alias("turn"),
        "length",
        F.expr(f"{capacity} div length").alias("piece_class"),
    )
    numbered = with_position(lengths, ["turn", "length", "row_key"], by=["piece_class"])
    binned = store(
        numbered.withColumn("bin", F.expr("(position - 1) div piece_class")), "bins"
    )
    class_totals = _collect_class_totals(binned)

    first_sequence_ids, n_full_sequences = {}, 0
    for row in class_totals:
        first_sequence_ids[row.piece_class] = n_full_sequences
        n_full_sequences += row.last_bin
    shared_sequence_ids, shared_offsets = _pack_last_bins(
        class_totals, capacity, n_full_sequences
    )

    is_last_bin = F.col("bin") == _lookup_by_class(
        {row.piece_class: row.last_bin for row in class_totals}
    )
    bin_window = Window.partitionBy("piece_class", "bin").orderBy("position")
    sequence_id = _lookup_by_class(first_sequence_ids) + F.col("bin")
    offset = F.sum("length").over(bin_window) - F.col("length")
    assignments = binned.select(
        "row_key",
        F.when(is_last_bin, _lookup_by_class(shared_sequence_ids))
        .otherwise(sequence_id)
        .alias("sequence_id"),
        (
            offset + F.when(is_last_bin, _lookup_by_class(shared_offsets)).otherwise(0)
        ).alias("offset"),
    )
    output_row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    output_row = output_row.withField("offset", F.col("offset"))
    joined = pieces.select(row_key(pieces), row_as_struct(pieces)).join(
        without_broadcast(assignments), "row_key"
    )
    return joined.select(output_row.alias("row")).select("row.*")


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into sequences: sequence_id, n_tokens, piece offsets and padded ids.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids, capacity * _ID_BYTES, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )


def _collect_class_totals(binned: DataFrame) -> list[Row]:
    """Collect each class's last bin and its load. Returns fewer than ``2 * sqrt(capacity)`` rows."""
    bins = binned.groupBy("piece_class", "bin").agg(F.sum("length").alias("load"))
    totals = bins.groupBy("piece_class").agg(
        F.max("bin").alias("last_bin"), F.max_by("load", "bin").alias("last_load")
    )
    return sorted(totals.collect())


def _pack_last_bins(
    class_totals: list[Row], capacity: int, first_sequence_id: int
) -> tuple[dict[int, int], dict[int, int]]:
    """Assign a sequence id and offset to each class's last bin using first-fit decreasing."""
    loads = [0] * len(class_totals)
    sequence_ids = {}
    offsets = {}
    for row in sorted(class_totals, key=lambda row: -row.last_load):
        index = next(
            i for i, load in enumerate(loads) if load + row.last_load <= capacity
        )
        sequence_ids[row.piece_class] = first_sequence_id + index
        offsets[row.piece_class] = loads[index]
        loads[index] += row.last_load
    return sequence_ids, offsets


def _lookup_by_class(values: dict[int, int]) -> Column:
    entries = ", ".join(f"{key}L, {value}L" for key, value in values.items())
    return F.expr(f"CAST(map({entries}) AS map<long, long>)[piece_class]")
