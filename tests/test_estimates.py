"""Tests for approximate aggregates and sampling against exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import collect_rows, sql_rows
from tillworks.queries import sales

EXACT_BUYERS = """
    SELECT category, period, count(DISTINCT customer_id)
    FROM (SELECT *, unnest([day[:7], day[:4], 'all']) AS period
          FROM (SELECT *, transaction_date::VARCHAR AS day FROM clean))
    GROUP BY ALL
"""
EXACT_ACTIVE_CUSTOMERS = """
    SELECT day, days, count(DISTINCT customer_id)
    FROM (SELECT DISTINCT transaction_date AS day, unnest([7, 30]) AS days FROM clean)
    JOIN clean ON transaction_date BETWEEN day - days + 1 AND day
    GROUP BY ALL
"""


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (sales.approx_distinct_customers, EXACT_BUYERS),
        (sales.approx_rolling_active_customers, EXACT_ACTIVE_CUSTOMERS),
    ],
    ids=["by period", "rolling"],
)
def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, query, statement):
    exact_counts = {row[:2]: row[2] for row in sql_rows(data_dir, statement)}
    estimates = collect_rows(query(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    expected = np.array([exact_counts[row[:2]] for row in estimates])
    errors = np.abs(np.array([row[2] for row in estimates]) - expected)
    assert np.mean(errors <= np.maximum(0.05 * expected, 2)) >= 0.95
    assert np.all(errors <= np.maximum(0.15 * expected, 3))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    amounts = dict(
        sql_rows(data_dir, "SELECT category, list(total_amount) FROM clean GROUP BY 1")
    )
    estimates = collect_rows(sales.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 4 * len(amounts)
    for category, percentile, count, amount in estimates:
        values = np.array(amounts[category])
        assert count == len(values) and amount in values
        assert np.sum(values < amount) <= count * (percentile + 0.5) / 100 + 1
        assert np.sum(values <= amount) >= count * (percentile - 0.5) / 100 - 1


def test_stratified_sample_meets_quotas_and_preserves_date_distribution(
    spark, data_dir
):
    population = sql_rows(data_dir, "SELECT * EXCLUDE (total_amount) FROM clean")
    sample = collect_rows(sales.stratified_transaction_sample(spark, data_dir))
    assert len({row[:7] for row in sample} & set(population)) == len(sample)
    sizes = Counter(row[3] for row in population)
    quotas = {
        category: min(n, max(100, math.ceil(n / 100))) for category, n in sizes.items()
    }
    assert Counter(row[3] for row in sample) == quotas

    errors = Counter()
    errors.subtract(row[6] for row in population)
    for *_, day, weight in sample:
        errors[day] += weight
    assert np.abs(
        np.cumsum([errors[day] for day in sorted(errors)])
    ).max() <= 0.1 * len(population)
