"""Jobs that build the serving CSV tables and the category chart from the stored clean table."""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import sales
from tillworks.operators.frames import preview
from tillworks.operators.ordering import with_position
from tillworks.plans.batch import (
    BatchTables,
    CleaningCounts,
    read_clean_table,
    run_batch,
)
from tillworks.session import run_concurrently, tune_parallelism
from tillworks.sources.csv import read_serving_csv, overwrite_serving_csv

log = logging.getLogger(__name__)

# Number of top products to publish and number of customer averages to print.
SERVED_TOP_PRODUCTS = 10
SHOWN_CUSTOMERS = 5


class ServedTables(NamedTuple):
    """The four serving tables. Each field name is also the table's directory name."""

    total_revenue: DataFrame
    top_products: DataFrame
    category_revenue: DataFrame
    avg_transaction: DataFrame


class BatchFlowResult(NamedTuple):
    """Outputs of one end-to-end run of the batch pipeline."""

    counts: CleaningCounts
    served: ServedTables
    chart: DataFrame


def run_serving(spark: SparkSession, clean_path: str, output_dir: str) -> ServedTables:
    """Overwrite the four CSV tables in ``output_dir``, then read back, preview and return them."""
    clean_df = read_clean_table(spark, clean_path)
    tune_parallelism(clean_df)
    kpis = ServedTables(
        total_revenue=sales.total_revenue(clean_df),
        top_products=sales.top_products(clean_df, SERVED_TOP_PRODUCTS),
        category_revenue=sales.category_ranking(clean_df),
        avg_transaction=sales.avg_transaction_by_customer(clean_df),
    )
    write_tasks = [
        partial(_publish_csv, df, f"{output_dir}/{name}")
        for name, df in kpis._asdict().items()
    ]
    row_count, total_df, *other_dfs = run_concurrently(
        spark, clean_df.count, *write_tasks
    )
    log.info("Served the figures of %d clean rows", row_count)

    # A null total is written as a blank line, which is skipped on read. Aggregate to restore it.
    served = ServedTables(
        total_df.agg(F.max("total_revenue").alias("total_revenue")), *other_dfs
    )
    served.total_revenue.show()
    preview(served.top_products, order_by=sales.units_sort_order()).show()
    preview(
        served.category_revenue, order_by=sales.revenue_sort_order("category_revenue")
    ).show()
    served.avg_transaction.show(SHOWN_CUSTOMERS)
    return served


def category_chart(spark: SparkSession, clean_path: str) -> DataFrame:
    """Return the sorted category chart data: position, category and total_revenue."""
    revenue_df = sales.revenue_by_category(read_clean_table(spark, clean_path))
    return with_position(revenue_df, sales.revenue_sort_order()).orderBy("position")


def run_batch_flow(
    spark: SparkSession, input_path: str, output_dir: str
) -> BatchFlowResult:
    """Run the batch, serving and chart jobs in sequence, writing under ``output_dir``."""
    counts = run_batch(spark, input_path, output_dir)
    clean_path = BatchTables(spark, output_dir).clean_path
    served = run_serving(spark, clean_path, f"{output_dir}/serving")
    chart_df = category_chart(spark, clean_path)
    overwrite_serving_csv(chart_df, f"{output_dir}/reports/category_chart")
    return BatchFlowResult(counts, served, chart_df)


def _publish_csv(rows: DataFrame, path: str) -> DataFrame:
    overwrite_serving_csv(rows, path)
    return read_serving_csv(rows.sparkSession, path, rows.schema)
