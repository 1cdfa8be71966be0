"""Test the generic operators against plain Python results, using large-table query plans."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.frames import cached, preview
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import (
    ranking_order,
    with_running_totals,
    with_position,
)
from tillworks.operators.quantiles import (
    discrete_percentile,
    interpolated_percentile,
    rank_distinct_values,
)
from tillworks.operators.ranges import explode_range, fill_gaps
from tillworks.operators.sampling import stratified_sample

pytestmark = pytest.mark.usefixtures("as_if_large")

GROUP_SIZES = {"hot": 900, None: 400, "small": 7, "single": 1}


def make_skewed_rows(seed: int = 0) -> list[tuple]:
    """Return (group, step, value) rows in random order. Two groups span several range partitions."""
    rng = random.Random(seed)
    rows = [
        (group, step, rng.randrange(-50, 300))
        for group, size in GROUP_SIZES.items()
        for step in range(size)
    ]
    return rng.sample(rows, len(rows))


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(make_skewed_rows(), "key string, step int, value long")


def test_running_totals_carry_across_range_partitions(skewed):
    expected = []
    for key in GROUP_SIZES:
        rows = sorted(
            (row for row in make_skewed_rows() if row[0] == key), key=lambda row: row[1]
        )
        values = [value for _, _, value in rows]
        for n, row in enumerate(rows):
            expected.append(
                (*row, sum(values[:n]), max(values[:n], default=None), sum(values))
            )
    totals_df = with_running_totals(
        skewed, ["step"], {"sum": "value"}, {"peak": "value"}, by=["key"]
    )
    assert totals_df.columns[3:] == ["sum_before", "peak_before", "sum_overall"]
    assert_same_rows(collect_rows(totals_df), expected)


def test_positions_break_ties_by_name_with_null_last(spark):
    rows = [(f"p{n:03}", n % 3) for n in range(200)] + [(None, 2)]
    ranked_df = with_position(
        spark.createDataFrame(rows, "name string, units int"),
        ranking_order("units", "name"),
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0]))
    assert sorted(collect_rows(ranked_df)) == [
        (n, *row) for n, row in enumerate(sorted_rows, 1)
    ]


def test_percentiles_are_exact_and_skip_nulls(spark, skewed):
    percents = (1, 25, 50, 99, 100)
    nulls_df = spark.createDataFrame(
        [("hot", 0, None), ("void", 0, None)], skewed.schema
    )
    result_df = (
        rank_distinct_values(skewed.union(nulls_df), ["key"], "value")
        .groupBy("key")
        .agg(
            *(discrete_percentile("value", percent) for percent in percents),
            *(interpolated_percentile("value", percent) for percent in percents),
        )
    )
    expected = [("void", *[None] * 10)]
    for key in GROUP_SIZES:
        values = sorted(value for group, _, value in make_skewed_rows() if group == key)
        discrete = [
            values[math.ceil(len(values) * percent / 100) - 1] for percent in percents
        ]
        expected.append((key, *discrete, *np.percentile(values, percents).tolist()))
    assert_same_rows(collect_rows(result_df), expected)


def test_long_range_is_exploded_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(-5, 100_000), (3, 2), (None, 4)], "first long, last long"
    )
    exploded_df = explode_range(ranges_df, "first", "last", "n", step=3)
    numbers, partition_ids = zip(
        *collect_rows(exploded_df.select("n", F.spark_partition_id()))
    )
    assert sorted(numbers) == list(range(-5, 100_001, 3))
    assert len(set(partition_ids)) > 2


def test_gaps_are_filled_within_each_group(spark):
    rows = [("a", 10, -1.5), ("a", 40, 2.0), ("b", 90, 7.0)]
    series_df = spark.createDataFrame(rows, "k string, t long, v double")
    assert sorted(collect_rows(fill_gaps(series_df, "t", 10, ["k"]))) == [
        ("a", 10, -1.5, 1),
        ("a", 20, 0.0, 2),
        ("a", 30, 0.0, 3),
        ("a", 40, 2.0, 4),
        ("b", 90, 7.0, 1),
    ]


def test_lookup_join_is_null_safe(spark, skewed):
    lookup_df = spark.createDataFrame(
        [(None, "none"), ("single", "one")], "key string, label string"
    )
    label_counts = Counter(
        row.label for row in lookup(skewed, lookup_df, ["key"]).collect()
    )
    assert label_counts == {"none": 400, "one": 1, None: 907}


def test_samples_have_exact_sizes_and_ignore_row_order(skewed):
    sample = collect_rows(stratified_sample(skewed, "key", one_in=7, at_least=60))
    assert Counter((key, weight) for key, _, _, weight in sample) == {
        ("hot", 900 / 129): 129,
        (None, 400 / 60): 60,
        ("small", 1.0): 7,
        ("single", 1.0): 1,
    }
    assert len({row[:3] for row in sample} & set(make_skewed_rows())) == len(sample)
    reordered_df = skewed.repartition(5).sortWithinPartitions("value")
    assert_same_rows(
        collect_rows(stratified_sample(reordered_df, "key", one_in=7, at_least=60)),
        sample,
    )


def test_preview_is_deterministic(skewed):
    assert [row[:2] for row in collect_rows(preview(skewed, 3))] == [
        ("hot", 0),
        ("hot", 1),
        ("hot", 2),
    ]


def test_cached_unpersists_on_exception(skewed):
    with pytest.raises(KeyError), cached(skewed) as cached_df:
        assert cached_df.storageLevel.useMemory
        raise KeyError
    assert not skewed.storageLevel.useMemory
