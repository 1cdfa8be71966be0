"""Tests for live metrics, using six synthetic purchases with hand-computed results."""

import pytest

from tests.compare import collect_rows
from tests.shop import NAN
from tillworks.operators import purchases as live
from tillworks.schemas import PURCHASE

ROWS = [
    (1, "Mouse", 10.5, "A", "2024-01-01 00:00:07"),
    (2, "Laptop", 100.0, None, "2024-01-01 00:00:10"),
    (3, "Mouse", 20.25, "A", "2024-01-01 00:00:41"),
    (4, "Webcam", NAN, "B", "2024-01-01 00:00:41"),
    (5, "Mouse", 5.0, "A", "2024-01-01 00:00:01"),
    (None, None, None, None, None),
]


@pytest.fixture
def purchases(spark):
    return spark.createDataFrame(ROWS, PURCHASE)


def test_kpis_count_all_rows_but_exclude_missing_prices_from_average(purchases):
    assert collect_rows(live.kpi_tiles(purchases)) == [
        (6, 135.75, 33.9375, 2, "$135", "$33")
    ]


def test_revenue_ranking_drops_null_keys_and_keeps_groups_without_prices(purchases):
    assert collect_rows(live.revenue_ranking(purchases, "city")) == [
        ("A", 35.75),
        ("B", 0.0),
    ]


def test_latest_purchases_breaks_ties_and_sorts_null_timestamps_last(purchases):
    latest = live.latest_purchases(purchases).collect()
    assert [row.user_id for row in latest] == [3, 4, 2, 1, 5, None]


def test_revenue_trend_excludes_out_of_bounds_timestamps(spark):
    outlier = (6, "Mouse", 1.0, "A", "0001-01-01 00:00:00")
    purchases_df = spark.createDataFrame([*ROWS, outlier], PURCHASE)
    trend_df = live.revenue_trend(purchases_df, bounds=("2024-01-01", "2024-01-02"))
    assert [revenue for _, revenue in sorted(collect_rows(trend_df))] == [
        15.5,
        100,
        0,
        0,
        20.25,
    ]
