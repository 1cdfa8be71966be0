"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from tillworks.operators.joins import lookup
from tillworks.plans.deliveries import Warehouse
from tillworks.queries import live, sales, sql
from tillworks.reports.quality import id_conflicts
from tillworks.session import default_settings
from tillworks.sources.scratch import materialize
from tillworks.sources.tables import load_table
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.sinks import DRAIN, for_each_update
from tillworks.streaming.spans import build_time_range_filter

TINY_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_plan_operators(plan: str) -> list[str]:
    """Return the operator names in a formatted plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(sales.revenue_by_category(spark, sample_dir))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(price,0.0\), GreaterThan\(quantity,0\)", plan
    )
    assert get_plan_operators(plan).count("Exchange") == 2
    assert get_plan_operators(plan).index("HashAggregate") < get_plan_operators(
        plan
    ).index("Exchange")


def test_kpi_tiles_read_two_columns_in_one_scan(spark, sample_dir, plan_of):
    plan = plan_of(live.live_kpi_tiles(spark, sample_dir))
    assert re.findall(r"ReadSchema: (.*)", plan) == ["struct<price:double,city:string>"]


@pytest.mark.parametrize("query", [sales.top_products, live.latest_transactions])
def test_top_n_avoids_full_sort(spark, sample_dir, plan_of, query):
    operators = get_plan_operators(plan_of(query(spark, sample_dir)))
    assert "TakeOrderedAndProject" in operators and "Sort" not in operators


def test_top_n_per_group_applies_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        sales.top_products_per_category(spark, sample_dir)
    )


def test_micro_batch_time_range_filter_is_pushed_down(spark, sample_dir, plan_of):
    landed_df = load_table(spark, sample_dir, "landed_purchases")
    plan = plan_of(
        landed_df.filter(
            build_time_range_filter(landed_df.limit(5), "landed_at", margin=60)
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(landed_at,2025", plan)


def test_lookup_against_own_aggregate_uses_skew_join(spark, as_if_large, plan_of):
    skewed_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "nullif(IF(id % 10 < 9, 0, id), 19) AS key"
    )
    with default_settings(spark, TINY_SKEW_THRESHOLDS):
        joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_id_conflicts_uses_skew_join_for_hot_transaction_id(
    spark, as_if_large, plan_of
):
    lines_df = spark.range(0, 90_000, numPartitions=6).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id)) AS transaction_id",
        "string(id) AS customer_id",
        "string(hash(id)) AS product",
        "2D AS price",
        "1 AS quantity",
        "DATE '2024-01-01' AS transaction_date",
    )
    with default_settings(spark, TINY_SKEW_THRESHOLDS):
        conflicts_df = id_conflicts(lines_df)
        assert [row[:3] for row in conflicts_df.collect()] == [("hot", 30_000, 30_000)]
        assert "skew=true" in plan_of(conflicts_df)


@pytest.mark.parametrize("keeps_state", [False, True])
def test_lookup_in_micro_batch_uses_skew_join(
    spark, tmp_path, as_if_large, plan_of, keeps_state
):
    skewed_df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )
    skewed_df.write.parquet(f"{tmp_path}/inbox")
    stream = watch_parquet(
        spark, f"{tmp_path}/inbox", files_per_batch=6, schema=skewed_df.schema
    )
    plans = []

    def join_to_totals(batch_df, batch_id):
        batch_df = materialize(
            batch_df.selectExpr("key", "md5(string(id)) AS payload"), "batch"
        )
        joined_df = lookup(batch_df, batch_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        plans.append(plan_of(joined_df))

    with default_settings(spark, TINY_SKEW_THRESHOLDS):
        stream = stream.groupBy("id", "key").count() if keeps_state else stream
        for_each_update(
            stream, join_to_totals, f"{tmp_path}/checkpoint", DRAIN
        ).awaitTermination()
    assert ["skew=true" in plan for plan in plans] == [True, True]


def test_incremental_merge_reads_only_digests_of_existing_rows(
    spark, sample_dir, tmp_path, plan_of
):
    raw_df = load_table(spark, sample_dir, "raw_transactions")
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.merge_clean(raw_df, None)
    plans = []
    warehouse.clean.commit = lambda rows, version: plans.append(plan_of(rows))
    warehouse.merge_clean(raw_df, 1)
    read_schemas = re.findall(
        r"Location: .*/clean/tier.*\n(?:.+\n)*?ReadSchema: (.*)", plans[0]
    )
    assert read_schemas == ["struct<row_digest:binary>"]


def test_count_has_one_exchange_and_reads_no_columns(spark, sample_dir, plan_of):
    plan = plan_of(live.live_transaction_count(spark, sample_dir))
    assert (
        get_plan_operators(plan).count("Exchange") == 1
        and "ReadSchema: struct<>" in plan
    )
