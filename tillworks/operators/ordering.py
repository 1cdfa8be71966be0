"""Row numbers and running totals that avoid shuffling a whole group or table to one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.sources.scratch import materialize


def ranking_order(metric: ColumnOrName, tiebreaker: str) -> list[Column]:
    """Return the standard ranking order: ``metric`` descending, then ``tiebreaker``, nulls last."""
    return [F.desc(metric), F.asc_nulls_last(tiebreaker)]


def with_running_totals(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName] | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in each ``by`` group.

    Each entry in ``sums`` adds ``<name>_before`` (0 for the first row) and ``<name>_overall``, the
    group total. Each entry in ``maxima`` adds ``<name>_before`` (null for the first row).

    Rows are range-partitioned and materialized to keep the boundaries stable. A window runs within
    each partition, and offsets from the group's earlier partitions are joined in.
    """
    maxima = maxima or {}
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    keyed_df = partitioned_df.withColumn("_slice", F.struct("_range", *by))
    slice_window = Window.partitionBy("_slice").orderBy(*order)
    preceding = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    running_aggs = {
        name: F.coalesce(F.sum(value).over(preceding), zero)
        + F.coalesce(f"_carried_{name}", zero)
        for name, value in sums.items()
    } | {
        name: F.greatest(F.max(value).over(preceding), f"_carried_{name}")
        for name, value in maxima.items()
    }
    return keyed_df.join(
        _compute_partition_offsets(keyed_df, by, sums, maxima), "_slice"
    ).select(
        *df.columns,
        *(value.alias(f"{name}_before") for name, value in running_aggs.items()),
        *(F.col(f"_overall_{name}").alias(f"{name}_overall") for name in sums),
    )


def _compute_partition_offsets(
    keyed_df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Return group totals and aggregates of earlier partitions per (partition, group) slice."""
    subtotals = keyed_df.groupBy("_slice").agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in by))
    preceding = group_window.orderBy("_slice._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        "_slice",
        *(F.sum(name).over(preceding).alias(f"_carried_{name}") for name in sums),
        *(F.sum(name).over(group_window).alias(f"_overall_{name}") for name in sums),
        *(F.max(name).over(preceding).alias(f"_carried_{name}") for name in maxima),
    )


def with_position(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``position`` column with the 1-based row number within each ``by`` group."""
    running_counts = with_running_totals(df, order, {"rows": F.lit(1)}, by=by)
    return running_counts.select(
        (F.col("rows_before") + 1).alias("position"), *df.columns
    )


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``position``.

    Spark applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= k)
