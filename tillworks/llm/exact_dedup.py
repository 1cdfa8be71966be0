"""Exact deduplication of a document stream, with on-disk state that never expires.

Texts are duplicates if they are identical after removing ASCII whitespace. The state maps the
SHA-256 of each normalized text to the id and locator (Parquet file and row) of its first
occurrence, and stores no text. When a digest repeats, both texts are fetched by locator and
compared in full, so a hash collision cannot merge different documents.

Each micro-batch appends one result per document to a log. :func:`build_duplicate_groups` derives
the current groups from that log, and :func:`find_exact_duplicates` runs a table through the stream.
"""

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.llm.batches import Batches, Columns, map_partitions, map_texts
from tillworks.llm.tables import (
    TEXT_SETTINGS,
    doc_id,
    drop_rows,
    id_order,
    locator,
    materialize_keys,
    without_broadcast,
    store,
    ensure_materialized,
    text_bytes,
)
from tillworks.operators.joins import lookup
from tillworks.session import default_settings
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.versioned import AppendTable
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.sinks import DRAIN, KEEP_RUNNING, Trigger, for_each_update

Digest = Callable[[bytes], bytes]

_FILE_BUCKETS = 1 << 14
_WHITE_SPACE = b" \t\n\v\f\r"
_ARRIVAL_SCHEMA = (
    "doc_id long, length long, locator struct<file: string, row: long>, digest binary"
)
_DEDUP_RESULT_SCHEMA = (
    f"{_ARRIVAL_SCHEMA}, first_id long, is_copy boolean, colliding_text binary"
)


def sha256(text: bytes) -> bytes:
    """Return the SHA-256 of ``text``. This is the default digest for normalized text."""
    return hashlib.sha256(text).digest()


def get_dedup_log(spark: SparkSession, output_path: str) -> AppendTable:
    """Return the deduplication log, which has one row per document.

    Columns are doc_id, length (in code points), locator, digest, first_id, is_copy and
    colliding_text. ``colliding_text`` is null unless the text differs from the first one with the
    same digest. In that case ``is_copy`` is false and the column holds the row's normalized text.
    """
    return AppendTable(spark, output_path, _DEDUP_RESULT_SCHEMA)


def start_exact_dedup(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    checkpoint_path: str,
    trigger: Trigger = KEEP_RUNNING,
    digest: Digest = sha256,
) -> StreamingQuery:
    """Start deduplicating Parquet files arriving in ``input_path``. They must remain in place."""
    schema = StructType.fromDDL("doc_id long, text string")
    digests_df = _compute_digests(
        watch_parquet(spark, input_path, schema=schema), digest
    )
    return _start_dedup_stream(
        digests_df,
        lambda: spark.read.schema(schema).parquet(input_path),
        output_path,
        checkpoint_path,
        trigger,
    )


def build_duplicate_groups(log_df: DataFrame) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept, digest and locator for each row of the log.

    Each group keeps the document with the most code points. Ties are broken by smallest id (nulls
    last) and then by locator, so exactly one row is kept even among identical rows.
    """
    group_keys = ["digest", "colliding_text"]
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"), id_order(), "locator", "doc_id"
    )
    groups_df = log_df.groupBy(*group_keys).agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    return lookup(log_df, without_broadcast(groups_df), group_keys, "inner").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("best.locator") == F.col("locator")).alias("kept"),
        "digest",
        "locator",
    )


def find_exact_duplicates(
    docs: DataFrame, files_per_batch: int | None = None, digest: Digest = sha256
) -> DataFrame:
    """Run ``docs`` through the stream and return the result of :func:`build_duplicate_groups`.

    Null, empty and blank texts are all treated as equal. Only digests are streamed, not texts.
    ``files_per_batch`` limits the number of ``docs`` partitions per micro-batch, at the cost of
    each micro-batch rereading the files that contain its first occurrences.
    """
    spark, docs = docs.sparkSession, ensure_materialized(docs)
    scratch_dir = new_scratch_path(spark, "exact-dedup")
    with default_settings(spark, TEXT_SETTINGS):
        _compute_digests(docs, digest).write.parquet(f"{scratch_dir}/arrivals")
    schema = StructType.fromDDL(_ARRIVAL_SCHEMA)
    output_path = f"{scratch_dir}/verdicts"
    digests_df = watch_parquet(
        spark, f"{scratch_dir}/arrivals", files_per_batch, schema
    )
    _start_dedup_stream(
        digests_df, lambda: docs, output_path, f"{scratch_dir}/checkpoint", DRAIN
    ).awaitTermination()
    return build_duplicate_groups(get_dedup_log(spark, output_path).read())


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop the duplicates found by :func:`find_exact_duplicates`, leaving other rows unchanged."""
    docs = ensure_materialized(docs)
    duplicates_df = find_exact_duplicates(docs).filter("NOT kept")
    return drop_rows(docs, locator(docs), duplicates_df.select("locator"))


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Columns:
        normalized = (
            text.translate(None, _WHITE_SPACE) for text in batch["text"].to_pylist()
        )
        return (
            batch["doc_id"],
            batch["length"],
            batch["locator"],
            list(map(digest, normalized)),
        )

    length = F.coalesce(F.length(F.col("text").cast("string")), F.lit(0)).cast("long")
    locator_col = locator(docs).alias("locator")
    texts_df = docs.select(doc_id(), length.alias("length"), locator_col, text_bytes())
    return map_texts(texts_df, hash_batch, _ARRIVAL_SCHEMA)


def _start_dedup_stream(
    digests_df: DataFrame,
    read_docs: Callable[[], DataFrame],
    output_path: str,
    checkpoint_path: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that keeps each digest's first document in state and logs a result per row."""
    spark = digests_df.sparkSession
    log = get_dedup_log(spark, output_path)
    # Partial aggregation combines duplicates before the shuffle. Ordering by batch_id first
    # ensures that a state entry never changes once it is written.
    first_doc = F.min(F.struct("batch_id", id_order(), "locator", "doc_id")).alias(
        "first"
    )
    with_batch_id_df = map_partitions(
        digests_df, _add_batch_id, f"{_ARRIVAL_SCHEMA}, batch_id long"
    )
    state_df = with_batch_id_df.groupBy("digest").agg(first_doc)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store(batch_df, "batch")
        updates_df = stored_df.filter("first IS NOT NULL").select("digest", "first")
        incoming_df = (
            stored_df.filter("first IS NULL")
            .drop("first")
            .join(without_broadcast(updates_df), "digest")
        )
        log.commit(
            _classify_duplicates(store(incoming_df, "arrived"), read_docs()), batch_id
        )

    # The union gives each micro-batch both its documents and their matching state entries.
    combined_df = digests_df.unionByName(state_df, allowMissingColumns=True)
    return for_each_update(combined_df, process_batch, checkpoint_path, trigger)


def _add_batch_id(batches: Batches) -> Iterator[Columns]:
    batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
    for batch in batches:
        yield *batch.columns, pa.repeat(batch_id, batch.num_rows)


def _classify_duplicates(incoming_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Flag duplicates, verifying each digest match against the text of its first occurrence."""
    is_candidate = F.col("locator") != F.col("first.locator")
    collisions_df = _find_hash_collisions(incoming_df.filter(is_candidate), docs)
    collisions_df = collisions_df.select(
        "locator", F.col("text").alias("colliding_text")
    )
    return incoming_df.join(without_broadcast(collisions_df), "locator", "left").select(
        "doc_id",
        "length",
        "locator",
        "digest",
        F.col("first.doc_id").alias("first_id"),
        (is_candidate & F.col("colliding_text").isNull()).alias("is_copy"),
        "colliding_text",
    )


def _find_hash_collisions(candidates_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the locator and normalized text of candidates that differ from their original.

    Grouping by the full text does the comparison and combines duplicates before the shuffle. The
    originals are all distinct, so there are no collisions if and only if the number of distinct
    texts equals the number of originals.
    """
    originals_df = materialize_keys(candidates_df.select("first.locator").distinct())
    texts_df = _fetch_normalized_texts(
        docs, candidates_df.select(F.explode(F.array("locator", "first.locator")))
    )
    distinct_df = texts_df.select("text").distinct()
    if distinct_df.count() == originals_df.count():
        return texts_df.limit(0)
    original_texts_df = texts_df.join(originals_df, "locator", "semi")
    collisions_df = store(
        distinct_df.join(without_broadcast(original_texts_df), "text", "anti"),
        "colliding-texts",
    )
    return texts_df.join(without_broadcast(collisions_df), "text", "semi")


def _fetch_normalized_texts(docs: DataFrame, locators_df: DataFrame) -> DataFrame:
    """Fetch the text for each locator, with whitespace removed.

    Files are pruned by a hash bucket of their path, which bounds the size of the filter
    regardless of the number of files.
    """

    def get_file_bucket(locator_col: Column) -> Column:
        return F.pmod(F.xxhash64(locator_col.file), F.lit(_FILE_BUCKETS))

    keys_df = materialize_keys(locators_df.toDF("locator").distinct())
    locator_col = locator(docs)
    buckets = [
        bucket
        for (bucket,) in keys_df.select(get_file_bucket(keys_df.locator))
        .distinct()
        .collect()
    ]
    pruned_df = docs.filter(get_file_bucket(locator_col).isin(buckets))
    normalized = F.regexp_replace(
        F.col("text").cast("string"), f"[{_WHITE_SPACE.decode()}]+", ""
    )
    matched_df = pruned_df.select(locator_col.alias("locator"), text_bytes()).join(
        keys_df, "locator", "semi"
    )
    return store(
        matched_df.select("locator", normalized.cast("binary").alias("text")), "texts"
    )
