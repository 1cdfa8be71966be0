"""Tests for star schema write volume, audits and the Bloom filter that avoids shuffling history."""

import pytest

from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.operators.screening import apply_bloom_filter
from tillworks.plans.star import StarSchema
from tillworks.sources.versioned import AppendTable


def test_load_writes_facts_and_clean_rows_once(spark, tmp_path):
    star = StarSchema(spark, f"{tmp_path}/star")
    with recorded_tasks(spark, tmp_path) as tasks:
        star.load(generate_raw_transactions(spark, 10_000), None)
    assert star.facts.read().count() == 10_000
    assert sum(task.rows_written for task in tasks) < 21_000


def test_rows_failing_audit_are_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")

    def audit(df):
        assert table.read().isEmpty()
        if df.count() > 2:
            raise ValueError("too many")

    with pytest.raises(ValueError, match="too many"):
        table.commit(spark.range(3), 0, audit)
    assert table.versions() == []
    assert table.commit(spark.range(2), 0, audit) and table.read().count() == 2


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("nullif(string(id), '0') AS key")
    keys_df = df.filter("key IS NULL OR key LIKE '%7'")
    filtered_df = apply_bloom_filter(df, keys_df, ["key"])
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() < 20_100
    assert apply_bloom_filter(df, keys_df.limit(0), ["key"]).isEmpty()
