"""Erase customers from the published tables while preserving all revenue metrics.

The raw input is not needed: the unpartitioned clean table and its category-partitioned copy are
each rewritten from the other. A journal records which one is intact, for recovery after a failure.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.sales import avg_transaction_by_customer
from tillworks.operators.screening import apply_bloom_filter, with_bloom_match
from tillworks.plans.batch import BatchTables
from tillworks.session import tune_parallelism
from tillworks.sources.category_table import (
    find_large_categories,
    read_stored_rows,
    replace_category_table,
)
from tillworks.sources.csv import read_serving_column, overwrite_serving_csv
from tillworks.sources.parquet import replace_parquet
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.versioned import SnapshotTable

log = logging.getLogger(__name__)

_ERASED_COLUMNS = ("transaction_id", "customer_id")


class ErasureCounts(NamedTuple):
    """The number of customers and clean rows matched by an erasure request."""

    customers: int
    rows: int


def inactive_customers(clean: DataFrame, days: int = 365) -> DataFrame:
    """Return the customers inactive for more than ``days`` as of the latest transaction date."""
    max_date = F.max("transaction_date")
    by_customer = clean.filter("customer_id IS NOT NULL").groupBy("customer_id")
    recency = by_customer.agg(
        F.datediff(F.lit(clean.agg(max_date).first()[0]), max_date).alias("days")
    )
    return recency.filter(F.col("days") > days).select("customer_id")


def erase_customers(
    spark: SparkSession, batch_folder: str, serving_folder: str, customers: DataFrame
) -> ErasureCounts:
    """Nullify the transaction and customer IDs of ``customers`` and drop their averages.

    Raises if any file under either directory still contains one of their customer IDs afterwards.
    The job is idempotent, even after a failure; a rerun counts only what was left to erase.
    """
    tables = BatchTables(spark, batch_folder)
    journal = SnapshotTable(
        spark, f"{batch_folder}/erasure_journal", "flat_is_whole boolean"
    )

    def rebuild_unpartitioned_table() -> None:
        journal.commit_next(spark.sql("SELECT false AS flat_is_whole"))
        replace_parquet(
            read_stored_rows(spark, tables.by_category_path), tables.clean_path
        )
        journal.commit_next(spark.sql("SELECT true AS flat_is_whole"))

    if not journal.read().filter("NOT flat_is_whole").isEmpty():
        rebuild_unpartitioned_table()
    with scratch_scope(spark):
        # Materialize the IDs first, as they may derive from the tables about to be overwritten.
        erasure_ids = materialize(customers.select("customer_id").distinct(), "listed")
        clean = tables.clean()
        tune_parallelism(clean)
        matched = _filter_to_customers(clean, erasure_ids)
        counts = ErasureCounts(
            *matched.agg(F.count_distinct("customer_id"), F.count("*")).first()
        )

        erased = _nullify_ids(clean, erasure_ids)
        replace_category_table(
            erased, tables.by_category_path, find_large_categories(clean)
        )
        rebuild_unpartitioned_table()
        averages_path = tables.curated_paths["avg_transaction"]
        replace_parquet(avg_transaction_by_customer(tables.clean()), averages_path)
        overwrite_serving_csv(
            tables.curated("avg_transaction"), f"{serving_folder}/avg_transaction"
        )
        for base_path in (batch_folder, serving_folder):
            _verify_erasure(erasure_ids, base_path)
    log.info("Erased %d customers from %d rows", *counts)
    return counts


def _filter_to_customers(rows: DataFrame, customer_ids: DataFrame) -> DataFrame:
    return apply_bloom_filter(rows, customer_ids, ["customer_id"]).join(
        customer_ids, "customer_id", "semi"
    )


def _nullify_ids(clean: DataFrame, erasure_ids: DataFrame) -> DataFrame:
    """Nullify the IDs in matching rows. Only Bloom filter candidates are shuffled and joined."""
    flagged = with_bloom_match(clean, erasure_ids, ["customer_id"])
    candidates = flagged.filter("may_match")
    unmatched = flagged.filter("NOT may_match")
    joined = candidates.join(
        erasure_ids.withColumn("listed", F.lit(True)), "customer_id", "left"
    )
    nullified_cols = {
        name: F.when(F.isnull("listed"), F.col(name)) for name in _ERASED_COLUMNS
    }
    return (
        joined.withColumns(nullified_cols)
        .select(*clean.columns)
        .union(unmatched.select(*clean.columns))
    )


def _verify_erasure(erasure_ids: DataFrame, base_path: str) -> None:
    """Raise if any Parquet or CSV file under ``base_path`` contains an erased ``customer_id``."""
    spark = erasure_ids.sparkSession
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    parquet_df = reader.schema("customer_id string").parquet(base_path)
    stored_ids = parquet_df.select(
        F.col("_metadata.file_path").alias("file"), "customer_id"
    )
    stored_ids = stored_ids.union(read_serving_column(spark, base_path, "customer_id"))
    if violation := _filter_to_customers(stored_ids, erasure_ids).first():
        raise RuntimeError(
            f"{violation.file} still holds a customer who is listed for erasure"
        )
