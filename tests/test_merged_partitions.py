"""Tests that AQE partition coalescing, which uses compressed size, creates no oversized tasks."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.operators.cleaning import dedupe_rows
from tillworks.queries import all_queries
from tillworks.sources.tables import load_table

ROW_COUNT = 60_000
MIN_COALESCED_PARTITIONS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
QUERIES = [
    "cache_reuse",
    "cleaning_audit",
    "approx_amount_quantiles",
    "category_chart_job",
    "clean_transactions",
    "parquet_scan",
    "total_revenue",
]


@pytest.fixture(scope="module")
def many_customers_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many_customers")
    raw_df = generate_raw_transactions(spark, ROW_COUNT)
    transactions_df = raw_df.withColumn("customer_id", raw_df.transaction_id)
    writer = transactions_df.coalesce(1).write.option("parquet.block.size", 1 << 19)
    writer.parquet(f"{data_dir}/raw_transactions.parquet", compression="none")
    return str(data_dir)


@pytest.fixture
def merging(spark):
    """Return a session that coalesces by size only, as when a shuffle is large for the core count."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


@pytest.mark.parametrize("name", QUERIES)
def test_coalescing_avoids_oversized_tasks(
    spark, merging, many_customers_dir, tmp_path, name
):
    query = all_queries()[name]
    with recorded_tasks(spark, tmp_path) as tasks:
        result = collect_rows(query(merging, many_customers_dir))
    assert 0 < max(task.rows_fetched for task in tasks) < ROW_COUNT / 2
    assert_same_rows(
        result, collect_rows(query(spark.newSession(), many_customers_dir))
    )


def test_small_shuffle_is_still_coalesced(merging, many_customers_dir):
    deduplicated_df = dedupe_rows(
        load_table(merging, many_customers_dir, "raw_transactions")
    )
    assert deduplicated_df.groupBy("category").count().rdd.getNumPartitions() == 1


def test_higher_min_partition_setting_is_preserved(merging, many_customers_dir):
    merging.conf.set(MIN_COALESCED_PARTITIONS, 50)
    dedupe_rows(load_table(merging, many_customers_dir, "raw_transactions"))
    assert merging.conf.get(MIN_COALESCED_PARTITIONS) == "50"
