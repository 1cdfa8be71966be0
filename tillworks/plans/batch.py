"""Batch job that builds two clean and three curated tables from raw transaction exports."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import cleaning, sales
from tillworks.operators.frames import preview, union_batches
from tillworks.schemas import CLEAN_TRANSACTION
from tillworks.session import run_concurrently, tune_parallelism
from tillworks.sources.category_table import (
    find_large_categories,
    read_category_table,
    replace_category_table,
)
from tillworks.sources.csv import read_raw_csv
from tillworks.sources.parquet import read_parquet, replace_parquet

log = logging.getLogger(__name__)

# The number of top products to publish, and the schema of each curated table.
CURATED_TOP_PRODUCTS = 5
_CURATED_SCHEMAS = {
    "category_revenue": "category string, total_revenue double",
    "top_products": "product string, total_quantity long",
    "avg_transaction": "customer_id string, avg_transaction_value double",
}


class CleaningCounts(NamedTuple):
    """Input, output and removed row counts for the cleaning step."""

    raw_count: int
    clean_count: int
    removed_count: int


class BatchTables:
    """Paths and readers for the batch job's five tables under one output directory."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.clean_path = f"{base_path}/clean/parquet"
        self.by_category_path = f"{base_path}/clean/partitioned_by_category"
        self.curated_paths = {
            name: f"{base_path}/curated/{name}" for name in _CURATED_SCHEMAS
        }

    def clean(self) -> DataFrame:
        """Read the unpartitioned clean table."""
        return read_clean_table(self.spark, self.clean_path)

    def by_category(self) -> DataFrame:
        """Read the clean table partitioned by category."""
        return read_category_table(self.spark, self.by_category_path)

    def curated(self, name: str) -> DataFrame:
        """Read a curated table: ``category_revenue``, ``top_products`` or ``avg_transaction``."""
        return self.spark.read.schema(_CURATED_SCHEMAS[name]).parquet(
            self.curated_paths[name]
        )

    def all_curated(self) -> dict[str, DataFrame]:
        """Read all three curated tables, keyed by name."""
        return {name: self.curated(name) for name in _CURATED_SCHEMAS}

    def describe(self) -> DataFrame:
        """Return each table's row count and the sum of its last column, for reconciliation."""
        tables = {"clean": self.clean(), "partitioned_by_category": self.by_category()}
        table_stats = (
            table.selectExpr(
                f"'{name}' AS output",
                "count(*) AS row_count",
                f"double(sum({table.columns[-1]})) AS total",
            )
            for name, table in (tables | self.all_curated()).items()
        )
        return union_batches(*table_stats)


def run_batch(spark: SparkSession, input_path: str, output_path: str) -> CleaningCounts:
    """Clean the CSV files at ``input_path``, overwrite all five tables and print the rankings.

    Every table is fully overwritten, so the job can safely be rerun after a failure.
    """
    tables = BatchTables(spark, output_path)
    counts = publish_batch(read_raw_csv(spark, input_path), tables)
    log.info("Read %d raw rows: %d are clean, %d were removed", *counts)
    preview(tables.curated("top_products"), order_by=sales.units_sort_order()).show()
    preview(
        tables.curated("category_revenue"), order_by=sales.revenue_sort_order()
    ).show()
    return counts


def publish_batch(raw: DataFrame, tables: BatchTables) -> CleaningCounts:
    """Overwrite all five tables from ``raw``, which is read and deduplicated only once."""
    counts = overwrite_clean_table(raw, tables.clean_path)
    replace_derived_tables(tables)
    return counts


def replace_derived_tables(tables: BatchTables) -> None:
    """Rebuild the category-partitioned and curated tables from the unpartitioned clean table."""
    clean = tables.clean()
    tune_parallelism(clean)
    curated_writes = [
        partial(replace_parquet, df, tables.curated_paths[name])
        for name, df in build_curated_tables(clean).items()
    ]
    partitioned_write = partial(
        replace_category_table,
        clean,
        tables.by_category_path,
        find_large_categories(clean),
    )
    run_concurrently(tables.spark, partitioned_write, *curated_writes)


def build_curated_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Build the three curated DataFrames, keyed by table name."""
    return {
        "category_revenue": sales.revenue_by_category(clean),
        "top_products": sales.top_products(clean, CURATED_TOP_PRODUCTS),
        "avg_transaction": sales.avg_transaction_by_customer(clean),
    }


def overwrite_clean_table(raw: DataFrame, path: str) -> CleaningCounts:
    """Overwrite the clean table at ``path``, observing row counts to avoid a second scan.

    The counts are collected in the write stage, where Spark counts each partition once regardless
    of retries. Invalid rows reach that stage as a single all-null row that carries their count.
    """
    observation = Observation()
    observed = cleaning.count_row_occurrences(
        cleaning.nullify_invalid_rows(raw)
    ).observe(
        observation,
        F.sum("copies").alias("raw"),
        F.count("transaction_id").alias("clean"),
    )
    clean = cleaning.derive_total_amount(
        cleaning.drop_invalid_dates(observed.drop("copies"))
    )
    replace_parquet(clean, path)
    raw_count, clean_count = (
        observation.get.get(name) or 0 for name in ("raw", "clean")
    )
    return CleaningCounts(raw_count, clean_count, raw_count - clean_count)


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean table at ``path``."""
    return read_parquet(spark, path, CLEAN_TRANSACTION)
