"""Tests for shuffle volume and output size when merging a delivery."""

from pyspark.sql import functions as F

from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.plans.deliveries import Warehouse
from tillworks.session import default_settings


def test_delivery_too_large_to_broadcast_does_not_shuffle_history(
    spark, tmp_path, as_if_large
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.merge_clean(generate_raw_transactions(spark, 20_000), None)
    with recorded_tasks(spark, tmp_path) as tasks:
        warehouse.merge_clean(generate_raw_transactions(spark, 200, first=19_900), 1)
    assert warehouse.clean_rows().count() == 20_100
    assert sum(task.rows_shuffled for task in tasks) < 2000


def test_many_long_product_names_are_stored_once_per_file(spark, tmp_path):
    num_rows = 40_000
    num_products = 2_000
    name_bytes = 1024
    product_expr = f"pmod(xxhash64(transaction_id), {num_products})"
    chunks_expr = f"transform(sequence(1, {name_bytes // 128}), n -> sha2(concat(n, {product_expr}), 512))"
    transactions_df = generate_raw_transactions(spark, num_rows).withColumns(
        {
            "product": F.expr(f"array_join({chunks_expr}, '')"),
            "transaction_id": F.substring("transaction_id", 1, 16),
        }
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionNum": "1"}
    ):
        warehouse.merge_clean(transactions_df, None)
    assert warehouse.clean_rows().count() == num_rows
    total_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert total_bytes < num_products * name_bytes + num_rows * 50
