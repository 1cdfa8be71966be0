"""Approximate aggregates that use bounded-size sketches to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import month_start
from tillworks.reports.revenue import PERCENTILES

# 8,192 registers take 8 KB and have a standard error of 1.2%.
_HLL_LG_CONFIG_K = 13
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def monthly_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers per category and month. Duplicates have no effect."""
    return lines.groupBy("category", month_start("transaction_date")).agg(
        _buyer_sketch()
    )


def buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers per category by month, by year and overall."""
    periods = "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period"
    return (
        sketches.selectExpr("category", periods, "sketch")
        .groupBy("category", "period")
        .agg(_estimate_distinct_count().alias("customers"))
    )


def rolling_active_customers(
    lines: DataFrame, windows: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day ``windows`` for each day with sales.

    Rows are aggregated into one sketch per day, so only the sketches are exploded across windows.
    """
    return (
        lines.groupBy("transaction_date")
        .agg(_buyer_sketch())
        .withColumn("window_days", F.explode(F.lit(list(windows))))
        .selectExpr("*", "explode(sequence(0, window_days - 1)) AS days_later")
        .withColumn("transaction_date", F.date_add("transaction_date", "days_later"))
        .groupBy("transaction_date", "window_days")
        .agg(
            _estimate_distinct_count().alias("active_customers"),
            F.expr("min(days_later) = 0 AS traded"),
        )
        .filter("traded")
        .drop("traded")
    )


def amount_quantiles(
    clean: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate line amount percentiles per category. Each is an observed amount."""
    probabilities = [percent / 100 for percent in percentiles]
    amounts = F.percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY)
    return (
        clean.groupBy("category")
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(F.lit(list(percentiles)), amounts).alias("amounts"),
        )
        .selectExpr("*", "explode(amounts) AS (percentile, quantile_amount)")
        .select("category", "percentile", "row_count", "quantile_amount")
    )


def _buyer_sketch() -> Column:
    # Hash the ID first: the sketch skips empty strings, but an empty ID is a valid customer.
    return F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias("sketch")


def _estimate_distinct_count() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch"))
