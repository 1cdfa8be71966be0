"""Test that every row of a materialized table has a unique key."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import count_by_columns
from tillworks.llm import tables


@pytest.fixture
def path(spark, tmp_path):
    spark.range(0, 400, numPartitions=8).write.parquet(f"{tmp_path}/table")
    return f"{tmp_path}/table"


def assert_keys_are_unique(df):
    materialized_df = tables.ensure_materialized(df)
    assert (
        len(count_by_columns(materialized_df, tables.row_key(materialized_df)))
        == df.count()
    )


def test_plain_scan_is_not_rematerialized(spark, path):
    scan_df = spark.read.parquet(path)
    assert tables.ensure_materialized(scan_df) is scan_df


def test_rows_from_same_source_row_get_unique_keys(spark, path):
    assert_keys_are_unique(spark.read.parquet(path, path))
    assert_keys_are_unique(
        spark.read.parquet(path).withColumn("n", F.explode(F.lit([1, 2])))
    )


def test_files_with_overlapping_key_ranges_are_rehashed(spark, path, monkeypatch):
    monkeypatch.setattr(tables, "_FILE_HASH_BITS", 11)
    assert_keys_are_unique(spark.read.parquet(path))


def test_null_type_column_can_be_materialized(spark):
    assert_keys_are_unique(spark.range(3).withColumn("lang", F.lit(None)))
