"""Helpers for document tables: stable row keys and materialization of intermediate results.

A row is identified by its Parquet file and row index. This key is unique even when ids are null
or duplicated, and is stable across task retries, so operators can compute their results on narrow
tables and join them back to the texts afterwards.
"""

from collections.abc import Callable
from itertools import count, pairwise
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.session import default_settings
from tillworks.sources.scratch import materialize, new_scratch_path, scratch_scope

MAX_ID = 2**63 - 1

TEXT_SETTINGS = {
    # Spark's default batch sizes suit short rows; with whole documents they use hundreds of MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Once a step is materialized, its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_MAX_BROADCAST_PLACES = 250_000
_FILE_HASH_BITS = 62
_seeds: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage so that they survive executor loss."""
    with default_settings(rows.sparkSession, TEXT_SETTINGS):
        return materialize(rows, purpose)


def materialize_and_clean_up(
    spark: SparkSession, purpose: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps``, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, purpose)
    with scratch_scope(spark):
        result = steps()
        with default_settings(spark, TEXT_SETTINGS):
            result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def ensure_materialized(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as a plain Parquet scan, materializing it only if it is not one already."""
    plan = rows._jdf.queryExecution().analyzed()
    is_scan = (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )
    reads_files_once = is_scan and len(plan.relation().inputFiles()) == len(
        rows._jdf.inputFiles()
    )
    return rows if reads_files_once else store(rows, "input")


def locator(table: DataFrame) -> Column:
    """Return a struct of each row's ``file`` path and ``row`` index.

    ``table`` must be a file stream or a result of :func:`ensure_materialized`.
    """
    metadata = table.metadataColumn("_metadata")
    return F.struct(metadata.file_path.alias("file"), metadata.row_index.alias("row"))


def row_key(table: DataFrame) -> Column:
    """Encode the :func:`locator` as a single long: a hash of the file path plus the row index.

    With very many files, two key ranges could overlap. The ranges are therefore checked by
    collecting one row per file, and the hash is reseeded until they are disjoint.
    """
    location = locator(table)

    def build_key(seed: int, file: Column, row: Column | int) -> Column:
        return (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), file), 64 - _FILE_HASH_BITS)
            + row
        )

    def has_disjoint_ranges(seed: int) -> bool:
        files = table.groupBy(location.file.alias("file")).agg(
            F.max(location.row).alias("last")
        )
        ranges = files.select(
            build_key(seed, files.file, 0), build_key(seed, files.file, files.last)
        ).collect()
        return all(
            previous[1] < current[0] for previous, current in pairwise(sorted(ranges))
        )

    if table not in _seeds:
        _seeds[table] = next(filter(has_disjoint_ranges, count()))
    return build_key(_seeds[table], location.file, location.row).alias("row_key")


def doc_id() -> Column:
    """Return the document id cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def id_order() -> Column:
    """Return the document id as a sort key that orders nulls last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("id_order")


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def without_broadcast(side: DataFrame) -> DataFrame:
    """Hint a sort-merge join so neither side is broadcast. Required for inner joins with texts.

    Spark estimates a table's size from its files, where a million copies of a text compress to
    little more than one. Adaptive query execution splits any skewed keys in such a join.
    """
    return side.hint("merge")


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a column of row keys or locators, allowing broadcast only if its count is low."""
    keys = store(keys.hint("rebalance"), "places")
    return keys if keys.count() <= _MAX_BROADCAST_PLACES else without_broadcast(keys)


def drop_rows(table: DataFrame, key_col: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the rows of ``table`` whose ``key_col`` appears in the single-column ``keys_to_drop``.

    If there are few enough keys to broadcast, the texts are not shuffled.
    """
    keys_to_drop = materialize_keys(keys_to_drop.toDF("place"))
    return (
        _wrap_rows_with_key(table, key_col)
        .join(keys_to_drop, "place", "anti")
        .select("row.*")
    )


def repeat_rows(table: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Repeat each row the number of times given in ``copy_counts`` (row_key, copies).

    ``table`` must be a result of :func:`ensure_materialized`.
    """
    positive_counts = copy_counts.filter("copies > 0").selectExpr(
        "row_key AS place", "copies"
    )
    joined = _wrap_rows_with_key(table, row_key(table)).join(
        without_broadcast(positive_counts), "place"
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def row_as_struct(table: DataFrame) -> Column:
    """Pack all columns of ``table`` into one struct to avoid column name collisions."""
    return F.struct(table["*"]).alias("row")


def _wrap_rows_with_key(table: DataFrame, key_col: Column) -> DataFrame:
    return table.select(key_col.alias("place"), row_as_struct(table))
