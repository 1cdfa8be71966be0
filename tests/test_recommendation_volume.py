"""Tests for the shuffle volume of recommendation scoring."""

from tests.work import recorded_tasks
from tillworks.models.recommendations import learn, recommend


def test_scoring_does_not_shuffle_one_row_per_candidate(spark, tmp_path):
    """Score ten bundles of 40 products, where 200 customers bought the first product of each."""
    bundle_orders_df = spark.range(4000).selectExpr(
        "concat('set', id div 40) AS transaction_id",
        "'dealer' AS customer_id",
        "string(id % 400) AS product",
    )
    single_item_orders_df = spark.range(2000).selectExpr(
        "string(id)", "string(id div 10)", "string(id % 10 * 40)"
    )
    model = learn(bundle_orders_df.union(single_item_orders_df))
    with recorded_tasks(spark, tmp_path) as tasks:
        scores = [row.score for row in recommend(model).collect()]
    assert scores == [10 * 10**6 // 215 / 10**6] * 2000
    assert sum(task.rows_shuffled for task in tasks) < 200 * 390 / 4
