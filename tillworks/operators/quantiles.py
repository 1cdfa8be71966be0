"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` holds all distinct values of a group in one task's memory. This
module instead builds a histogram and computes cumulative counts over value ranges. The aggregate
expressions below then select values from that table by rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import with_running_totals


def rank_distinct_values(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value of ``value_col``, with cumulative counts.

    ``copies`` counts the rows with that value, ``values_before`` the rows with a smaller value and
    ``values_overall`` the whole group. Null gets its own row but is excluded from the last two.
    """
    histogram = df.groupBy(*by, value_col).agg(F.count("*").alias("copies"))
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("copies"))
    return with_running_totals(
        histogram, [value_col], {"values": non_null_count}, by=by
    )


def _value_at(value_col: str, index: Column) -> Column:
    """Return an aggregate expression for the value at zero-based ``index`` in ascending order."""
    return F.max(F.when(F.col("values_before") <= index, F.col(value_col)))


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over :func:`rank_distinct_values`."""
    return _value_at(value_col, F.expr(f"(values_overall * {percent} - 1) div 100"))


def interpolated_percentile(value_col: str, percent: int) -> Column:
    """Return a linearly interpolated percentile aggregate over :func:`rank_distinct_values`."""
    scaled_index = f"((values_overall - 1) * {percent})"
    lower = _value_at(value_col, F.expr(f"{scaled_index} div 100"))
    upper = _value_at(value_col, F.expr(f"({scaled_index} + 99) div 100"))
    fraction = F.max(F.expr(f"{scaled_index} % 100 / 100"))
    return F.when(lower == upper, lower).otherwise(lower + (upper - lower) * fraction)
