"""Tests for the shuffle volume of the repair job's steps."""

from tests.compare import assert_same_rows, collect_rows
from tests.work import generate_raw_transactions, recorded_tasks
from tillworks.plans.batch import (
    BatchTables,
    overwrite_clean_table,
    replace_derived_tables,
)
from tillworks.reports.quality import rejected_rows
from tillworks.sources.category_table import read_stored_rows


def test_rejected_rows_does_not_shuffle_valid_rows(spark, tmp_path):
    raw_df = generate_raw_transactions(spark, 30_000).union(
        generate_raw_transactions(spark, 3)
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        assert [row.reason for row in rejected_rows(raw_df).collect()] == [
            "duplicate"
        ] * 3
    assert sum(task.bytes_shuffled for task in tasks) < 30 * 30_000


def test_large_category_partitions_are_written_without_shuffle(spark, tmp_path):
    tables = BatchTables(spark, f"{tmp_path}/shop")
    overwrite_clean_table(generate_raw_transactions(spark, 30_000), tables.clean_path)
    with recorded_tasks(spark, tmp_path) as tasks:
        replace_derived_tables(tables)
    assert sum(task.rows_shuffled for task in tasks) < 3000
    stored_df = read_stored_rows(spark, tables.by_category_path)
    assert_same_rows(collect_rows(stored_df), collect_rows(tables.clean()))
