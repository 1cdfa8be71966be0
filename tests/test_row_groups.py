"""Test that aggregating a large Parquet row group uses several tasks, though its read is unsplittable."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.queries import all_queries

ROW_COUNT = 40_000
DUPLICATE_COUNT = 10_000
QUERIES = [
    "dedupe_rows",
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
def one_group_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("one_group")
    price_expr = "array(2D, 0D, -0D, double('NaN'), NULL)[id % 5] AS price"
    duplicates_df = (
        spark.range(DUPLICATE_COUNT)
        .selectExpr(price_expr)
        .crossJoin(generate_raw_transactions(spark, 1).drop("price"))
    )
    raw_df = generate_raw_transactions(spark, ROW_COUNT).unionByName(duplicates_df)
    raw_df.coalesce(1).write.parquet(
        f"{data_dir}/raw_transactions.parquet", compression="none"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_large_row_group_is_aggregated_across_tasks(
    spark, one_group_dir, tmp_path, name
):
    query = all_queries()[name]
    small_task_session = spark.newSession()
    small_task_session.conf.set("spark.tillworks.groupedRowsPerTask", ROW_COUNT // 2)
    with recorded_tasks(spark, tmp_path) as tasks:
        result = collect_rows(query(small_task_session, one_group_dir))
    assert 0 < max(task.rows_shuffled for task in tasks) < ROW_COUNT / 2
    assert sum(task.rows_shuffled for task in tasks) < ROW_COUNT + DUPLICATE_COUNT / 2
    assert_same_rows(result, collect_rows(query(spark, one_group_dir)))
