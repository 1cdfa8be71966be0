"""Ready-made queries over a folder with ``documents.parquet`` and ``embeddings.parquet``.

Each takes ``(spark, data_dir)``, applies one operator to its whole table and returns a report in
which texts and token ids are reduced to digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
)
from tillworks.llm.substring_dedup import remove_repeated_passages
from tillworks.llm.tables import store
from tillworks.llm.token_files import (
    read_token_files,
    with_stream_start,
    write_token_files,
)
from tillworks.llm.tokens import get_tokenizer_path
from tillworks.llm.top_k import quantize, find_top_inner_products
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import table_path

END_ID = 1
SEQUENCE_TOKENS = 2048
SOURCE_MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
NEAR_DUPLICATE_OPTIONS = {"shingle_words": 3, "max_distance": 3}

EXACT_DUPLICATES_SQL = r"""
WITH bare AS (
    SELECT doc_id, coalesce(length(text), 0) AS size,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER merit AS keep_id,
    count(*) OVER (PARTITION BY text) AS group_size,
    row_number() OVER merit = 1 AS kept, sha256(text) AS text_sha256
FROM bare WINDOW merit AS (PARTITION BY text ORDER BY size DESC, doc_id NULLS LAST)
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
        list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.row_no ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id
    )::INTEGER AS rank,
    c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM vectors q JOIN vectors c ON q.row_no != c.row_no
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_model(docs.filter(~is_held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen substrings of at least 100 bytes."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compressed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip documents through range-coded token files and return their offsets and checksums."""
    path = new_scratch_path(spark, "tokens")
    tokenizer = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(read_documents(spark, data_dir), path, tokenizer, END_ID)
    decoded = (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    with_offsets = with_stream_start(store(decoded, "decoded"), path)
    return with_offsets.select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), **NEAR_DUPLICATE_OPTIONS
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), **SOURCE_MIX)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document pieces with their training sequence ids and offsets."""
    return packing_report(read_documents(spark, data_dir))


def packing_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences: one row per piece, with a checksum in place of its ids."""
    tokenizer = get_tokenizer_path("byte_bpe_50k.json")
    pieces = packing.split_documents(docs, tokenizer, END_ID, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(
        pieces, SEQUENCE_TOKENS, order=("doc_id", "start", "ids_crc32")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for every 100th embedding."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    is_query = F.col("vec_id") % 100 == 0
    return find_top_inner_products(
        embeddings, quantize("embedding", 1024), is_query, k=10
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word-level edit of an earlier line in the corpus."""
    cleaned = line_dedup.remove_repeated_lines(read_documents(spark, data_dir))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep."""
    groups = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    digest_hex = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", digest_hex)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag from a model trained on heuristics only."""
    docs = read_documents(spark, data_dir)
    return quality.score_quality(docs, quality.train_quality_model(docs)).drop(
        "row_key"
    )
