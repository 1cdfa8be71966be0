"""Explode ranges into rows and fill gaps in time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.operators.frames import spread

_CHUNK = 8192


def explode_range(
    df: DataFrame,
    start: ColumnOrName,
    end: ColumnOrName,
    output_col: str,
    step: int = 1,
) -> DataFrame:
    """Emit a row for every ``step`` from ``start`` to ``end`` inclusive, as ``output_col``.

    Long ranges are split into chunks and repartitioned before being exploded, so no single task
    has to hold or emit an entire range.
    """
    chunks = (
        df.withColumn("_first", as_column(start).cast("long"))
        .withColumn("_last", as_column(end).cast("long"))
        .filter("_first <= _last")
        .withColumn(
            "_first", F.expr(f"explode(sequence(_first, _last, {step * _CHUNK}L))")
        )
    )
    explode_expr = f"explode(sequence(_first, least(_first + {step * (_CHUNK - 1)}L, _last), {step}L))"
    return spread(chunks).select(*df.columns, F.expr(explode_expr).alias(output_col))


def fill_gaps(
    series: DataFrame, bucket_col: str, step: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-filled row for each missing bucket between a group's first and last bucket.

    ``position`` is the one-based index of a bucket within its group. ``series`` is read twice, so
    it should be materialized.
    """
    bounds = series.groupBy(*by).agg(
        F.min(bucket_col).alias("first"), F.max(bucket_col).alias("last")
    )
    grid = explode_range(bounds, "first", "last", bucket_col, step).select(
        *by,
        bucket_col,
        F.expr(f"({bucket_col} - first) div {step} + 1").alias("position"),
    )
    measures = [name for name in series.columns if name not in (*by, bucket_col)]
    return (
        series.unionByName(grid, allowMissingColumns=True)
        .groupBy(*by, bucket_col)
        .agg(
            *(
                F.coalesce(F.max(name), F.lit(0)).alias(name)
                for name in (*measures, "position")
            )
        )
    )
