"""Test that aggregation parallelism scales with table size under each shuffle configuration."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.operators.cleaning import dedupe_rows
from tillworks.queries import all_queries
from tillworks.session import SHUFFLE_PARTITIONS_KEY
from tillworks.sources.tables import load_table

ROW_COUNT = 60_000
ADAPTIVE_ENABLED = "spark.sql.adaptive.enabled"
COALESCE_ENABLED = "spark.sql.adaptive.coalescePartitions.enabled"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SESSION_CONFIGS = {
    "not adaptive": {ADAPTIVE_ENABLED: False, SHUFFLE_PARTITIONS_KEY: 1},
    "not merging": {COALESCE_ENABLED: False, SHUFFLE_PARTITIONS_KEY: 1},
    "few initial partitions": {INITIAL_PARTITIONS: 1, SHUFFLE_PARTITIONS_KEY: 8},
}
QUERIES = [
    "cleaning_audit",
    "approx_amount_quantiles",
    "category_chart_job",
    "clean_transactions",
    "parquet_scan",
    "total_revenue",
]


def create_session_with_settings(spark, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def write_lines(spark, data_dir, row_count):
    lines_df = generate_raw_transactions(spark, row_count)
    raw_df = lines_df.withColumn("customer_id", lines_df.transaction_id)
    writer = raw_df.coalesce(1).write.option("parquet.block.size", 1 << 19)
    writer.parquet(f"{data_dir}/raw_transactions.parquet", compression="none")
    return str(data_dir)


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    return write_lines(spark, tmp_path_factory.mktemp("large"), ROW_COUNT)


@pytest.mark.parametrize("kind", SESSION_CONFIGS)
@pytest.mark.parametrize("name", QUERIES)
def test_shuffle_read_is_distributed_across_tasks(
    spark, large_dir, tmp_path, name, kind
):
    query = all_queries()[name]
    with recorded_tasks(spark, tmp_path) as tasks:
        result = collect_rows(
            query(create_session_with_settings(spark, SESSION_CONFIGS[kind]), large_dir)
        )
    assert 0 < max(task.rows_fetched for task in tasks) < ROW_COUNT / 3
    assert_same_rows(result, collect_rows(query(spark.newSession(), large_dir)))


@pytest.mark.parametrize(("merging", "partitions"), [(True, "1"), (False, "50")])
def test_shuffle_partitions_are_increased_only_if_needed(
    spark, large_dir, merging, partitions
):
    session = create_session_with_settings(
        spark, {COALESCE_ENABLED: merging, SHUFFLE_PARTITIONS_KEY: partitions}
    )
    dedupe_rows(load_table(session, large_dir, "raw_transactions"))
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == partitions


def test_partition_count_for_small_table_is_not_reused_for_larger_table(
    spark, large_dir, tmp_path
):
    query = all_queries()["approx_amount_quantiles"]
    session = create_session_with_settings(spark, {SHUFFLE_PARTITIONS_KEY: 1})
    query(session, write_lines(spark, tmp_path / "small", ROW_COUNT // 3)).collect()
    assert session.conf.get(INITIAL_PARTITIONS) == "2"
    session.conf.set(SHUFFLE_PARTITIONS_KEY, 8)
    with recorded_tasks(spark, tmp_path) as tasks:
        query(session, large_dir).collect()
    assert 0 < max(task.rows_fetched for task in tasks) < ROW_COUNT / 3
    assert session.conf.get(INITIAL_PARTITIONS) == "8"
