"""Tests that shuffle tasks are sized by input file size rather than by core count."""

import pytest

from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.operators.cleaning import clean_transactions
from tillworks.plans.serving import run_serving
from tillworks.queries import all_queries

ROW_COUNT = 100_000
QUERIES = [
    "cleaning_funnel",
    "dedupe_rows",
    "rejected_transactions",
    "cache_reuse",
    "cleaning_audit",
    "approx_amount_quantiles",
    "category_chart_job",
    "clean_transactions",
    "parquet_scan",
    "serving_kpi_job",
    "total_revenue",
]


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("large")
    writer = (
        generate_raw_transactions(spark, ROW_COUNT)
        .coalesce(1)
        .write.option("parquet.block.size", 1 << 19)
    )
    writer.parquet(f"{data_dir}/raw_transactions.parquet", compression="none")
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_each_task_shuffles_less_than_half_of_large_table(
    spark, large_dir, tmp_path, name
):
    single_core_spark = spark.newSession()
    single_core_spark.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    single_core_spark.conf.set("spark.sql.shuffle.partitions", 1)
    single_core_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    with recorded_tasks(spark, tmp_path) as tasks:
        all_queries()[name](single_core_spark, large_dir).write.format("noop").mode(
            "overwrite"
        ).save()
    assert 0 < max(task.rows_shuffled for task in tasks) < ROW_COUNT / 2
    assert 0 < max(task.rows_fetched for task in tasks) < ROW_COUNT / 2


def test_standalone_serving_job_bounds_shuffle_rows_per_task(spark, tmp_path):
    raw_df = generate_raw_transactions(spark, ROW_COUNT)
    clean_df = clean_transactions(
        raw_df.withColumn("customer_id", raw_df.transaction_id)
    )
    writer = clean_df.coalesce(1).write.option("parquet.block.size", 1 << 19)
    writer.parquet(f"{tmp_path}/clean", compression="none")
    single_core_spark = spark.newSession()
    single_core_spark.conf.set("spark.sql.leafNodeDefaultParallelism", 1)
    single_core_spark.conf.set("spark.sql.shuffle.partitions", 1)
    single_core_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    with recorded_tasks(spark, tmp_path) as tasks:
        serving_tables = run_serving(
            single_core_spark, f"{tmp_path}/clean", f"{tmp_path}/served"
        )
    assert serving_tables.avg_transaction.count() == ROW_COUNT
    assert 0 < max(task.rows_shuffled for task in tasks) < ROW_COUNT / 2
    assert 0 < max(task.rows_fetched for task in tasks) < ROW_COUNT / 2
