"""Read and write a corpus as one compressed stream of token ids, ordered by ``doc_id``.

The stream is a Parquet directory with one row per block: its position in the stream (``shard``,
then ``block``), ``n_tokens``, the ``doc_ids`` and ``lengths`` of its documents, and the range-coded
``payload``. Blocks contain whole documents and decode independently, so a reader can locate a
document from the index columns and decode only its block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import (
    Batches,
    Columns,
    to_binary_array,
    map_partitions,
    lengths_to_offsets,
    slice_by_text_bytes,
)
from tillworks.llm.range_coder import CorruptBlockError, decode_block, encode_block
from tillworks.llm.tables import TEXT_SETTINGS, doc_id, text_bytes
from tillworks.llm.tokens import SLICE_BYTES, DocumentEncoder
from tillworks.operators.ordering import with_running_totals
from tillworks.session import default_settings

_BLOCK_SCHEMA = "shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
_DOCUMENT_SCHEMA = (
    "shard int, block int, in_block long, doc_id long, n_tokens long, ids binary"
)

_WRITE_OPTIONS = {
    # Payloads are already compressed, and too large to buffer 100 rows between page size checks.
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize ``docs`` and write the compressed blocks to the new directory ``path``.

    ``end_id`` is appended to every document, so a null or empty text encodes to that id alone.
    Null document ids sort last, and duplicate ids are ordered by text hash. A block is flushed at
    the first document boundary where it contains at least ``block_tokens`` tokens.
    """
    spark = docs.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id)

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        for block, (doc_ids, lengths, token_ids) in enumerate(
            _iter_token_blocks(batches, encoder, block_tokens)
        ):
            yield [shard], [block], [len(token_ids)], [doc_ids], [lengths], [
                encode_block(token_ids)
            ]

    # The last key is only a salt that spreads heavily duplicated rows across shards.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "spread"
    texts = docs.select(doc_id(), text_bytes(), F.spark_partition_id().alias("spread"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    blocks = map_partitions(
        sorted_texts.select("doc_id", "text"), encode_partition, _BLOCK_SCHEMA
    )
    with default_settings(spark, TEXT_SETTINGS):
        blocks.write.options(**_WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode all blocks into one row per document, with its ``shard``, ``block`` and ``in_block``.

    The other columns are ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit
    integers). A corrupt block fails the job with :class:`CorruptBlockError`.
    """
    return map_partitions(
        spark.read.schema(_BLOCK_SCHEMA).parquet(path), _decode_blocks, _DOCUMENT_SCHEMA
    )


def with_stream_start(documents: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the document's token offset in the stream, to each row read from ``path``.

    This joins against the block index, so reduce or drop ``ids`` first to avoid shuffling it.
    """
    blocks = documents.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)
    block_keys = ["shard", "block"]
    block_index = with_running_totals(
        blocks.select(*block_keys, "n_tokens"), block_keys, {"tokens": "n_tokens"}
    )
    return (
        documents.join(block_index.select(*block_keys, "tokens_before"), block_keys)
        .withColumn("start", F.col("tokens_before") + F.col("in_block"))
        .drop("tokens_before")
    )


def _iter_token_blocks(
    batches: Batches, encoder: DocumentEncoder, block_tokens: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Yield the document ids, document lengths and token ids of each block in a shard."""
    doc_ids, documents, token_count = [], [], 0
    for texts in (
        chunk for batch in batches for chunk in slice_by_text_bytes(batch, SLICE_BYTES)
    ):
        token_ids, offsets = encoder.encode(texts["text"])
        for document_id, start, stop in zip(
            texts["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            doc_ids.append(document_id)
            documents.append(token_ids[start:stop])
            token_count += stop - start
            if token_count >= block_tokens:
                yield doc_ids, list(map(len, documents)), np.concatenate(documents)
                doc_ids, documents, token_count = [], [], 0
    if documents:
        yield doc_ids, list(map(len, documents)), np.concatenate(documents)


def _decode_blocks(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for shard, block, _, doc_ids, lengths, payload in zip(*batch.columns):
            token_ids = decode_block(payload.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(token_ids):
                raise CorruptBlockError(
                    "The index of a token block does not match its ids"
                )
            yield (
                pa.repeat(shard, len(doc_ids)),
                pa.repeat(block, len(doc_ids)),
                offsets[:-1],
                doc_ids.values,
                lengths.values,
                to_binary_array(token_ids, offsets * token_ids.itemsize),
            )
