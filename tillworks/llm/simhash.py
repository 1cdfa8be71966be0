"""Group near-duplicate documents by SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_texts
from tillworks.llm.pigeonring import link_fingerprints
from tillworks.llm.tables import (
    doc_id,
    drop_rows,
    id_order,
    row_key,
    store,
    ensure_materialized,
    text_bytes,
)
from tillworks.operators.components import connected_components

_SEED = 42
_SHINGLES_PER_PASS = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash: the bits set in the XXH64 of more than half of the text's shingles.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and one with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_PASS):
        chunk = hashes[start : start + _SHINGLES_PER_PASS].view(np.uint8)
        bit_counts += (
            np.unpackbits(chunk, bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"), "little"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Group documents transitively by fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: doc_id, fingerprint (its bits as a long), component_id (the
    group's smallest id, or null if all its ids are null), kept and row_key. In each group, the row
    with the smallest id is marked ``kept``, with ties broken by storage order. Null and blank
    texts have fingerprint 0 and are grouped like any others.
    """
    docs = ensure_materialized(docs)

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        values = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return (
            batch["row_key"],
            batch["doc_id"],
            np.array(values, np.uint64).view(np.int64),
        )

    texts = docs.select(row_key(docs), doc_id(), text_bytes())
    hashed_docs = store(
        map_texts(
            texts, fingerprint_batch, "row_key long, doc_id long, fingerprint long"
        ),
        "signed",
    )
    first_doc = F.min(F.struct(id_order(), "row_key", "doc_id")).alias("first")
    fingerprints = store(
        hashed_docs.groupBy("fingerprint").agg(first_doc), "fingerprints"
    )

    edges = link_fingerprints(fingerprints, max_distance, max_bucket_size)
    components = connected_components(edges).withColumnRenamed("item", "fingerprint")
    labelled = fingerprints.join(components, "fingerprint", "left").selectExpr(
        "fingerprint", "first", "coalesce(component, fingerprint) AS component"
    )
    labelled = store(labelled, "components")
    canonical_docs = store(
        labelled.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    return hashed_docs.join(
        labelled.join(canonical_docs, "component"), "fingerprint"
    ).select(
        "doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader.row_key") == F.col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` keeps, unchanged."""
    docs = ensure_materialized(docs)
    duplicates = find_near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "NOT kept"
    )
    return drop_rows(docs, row_key(docs), duplicates.select("row_key"))
