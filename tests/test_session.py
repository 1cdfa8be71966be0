"""Tests for temporary session settings and concurrent actions."""

import threading
from contextlib import ExitStack

import pytest

from tillworks.session import SHUFFLE_PARTITIONS_KEY, run_concurrently, default_settings


def test_defaults_preserve_explicit_settings_and_are_unset_on_exit(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {SHUFFLE_PARTITIONS_KEY: "3", unset_key: "5"}):
        assert [spark.conf.get(SHUFFLE_PARTITIONS_KEY), spark.conf.get(unset_key)] == [
            "8",
            "5",
        ]
    assert [
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
        spark.conf.get(unset_key, None),
    ] == ["8", None]


def test_actions_run_concurrently_and_return_results_in_order(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def count_rows(n):
        start_barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_exception_is_raised_after_other_actions_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_overlapping_contexts_keep_default_until_last_exit(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as stack:
        with default_settings(spark, {key: "5"}):
            stack.enter_context(default_settings(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None
