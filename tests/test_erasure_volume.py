"""Tests for shuffle volume during customer erasure."""

from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.plans.batch import BatchTables, publish_batch
from tillworks.plans.erasure import erase_customers


def test_erasure_does_not_shuffle_unaffected_customer_rows(
    spark, tmp_path, as_if_large
):
    tables = BatchTables(spark, f"{tmp_path}/shop")
    publish_batch(generate_raw_transactions(spark, 30_000), tables)
    requests_df = spark.sql("SELECT '7' AS customer_id")
    with recorded_tasks(spark, tmp_path) as tasks:
        assert erase_customers(
            spark, f"{tmp_path}/shop", f"{tmp_path}/served", requests_df
        ) == (1, 300)
    assert sum(task.rows_shuffled for task in tasks) < 6000
    assert tables.clean().selectExpr("count(*)", "count(customer_id)").first() == (
        30_000,
        29_700,
    )
