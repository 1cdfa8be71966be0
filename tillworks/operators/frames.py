"""General-purpose DataFrame utilities."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.session import (
    tune_parallelism,
    get_max_split_rows,
    limit_coalescing,
    get_shuffle_partitions,
)

# Config key for the maximum rows one task aggregates from a row group. Default: 400 MB of lines.
GROUPED_ROWS_PER_TASK_KEY = "spark.tillworks.groupedRowsPerTask"
_DEFAULT_GROUPED_ROWS_PER_TASK = 1_500_000


def record_count(rows: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``total_records``."""
    return rows.agg(F.count("*").alias("total_records"))


def preview(
    rows: DataFrame, n: int = 20, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first ``n`` rows, sorted by ``order_by`` or all columns for reproducibility."""
    return rows.orderBy(*(order_by or map(F.asc_nulls_last, rows.columns))).limit(n)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def parse_and_filter(rows: DataFrame, output_col: str, parse_expr: Column) -> DataFrame:
    """Evaluate ``parse_expr`` into ``output_col`` and drop rows where the result is null.

    Predicate pushdown inlines a regular column's expression into every filter on it, parsing each
    row two or three times. Wrapping it in a generator (``explode``) evaluates it only once.
    """
    return rows.withColumn(output_col, F.explode(F.array(parse_expr))).filter(
        F.isnotnull(output_col)
    )


def spread(rows: DataFrame, *keys: ColumnOrName, factor: int = 1) -> DataFrame:
    """Repartition to the session's full shuffle partition count, by ``keys`` if given.

    Use this before a step that multiplies rows. Adaptive query execution (AQE) sizes tasks by
    their input and would otherwise coalesce that work into a few tasks. A step that also keeps its
    output in memory can request ``factor`` times as many partitions.
    """
    return rows.repartition(factor * get_shuffle_partitions(rows.sparkSession), *keys)


def partition_for_aggregation(rows: DataFrame) -> DataFrame:
    """Partition ``rows`` so that aggregation tasks fit in memory even if every key is unique.

    An oversized row group is read by several tasks, each keeping one hash bucket, so ``rows``
    must be deterministic across reads. This adds no shuffle, and duplicate rows are still
    combined map-side before the aggregation's own shuffle.
    """
    limit_coalescing(rows.sparkSession, tune_parallelism(rows))
    rows_per_task = int(
        rows.sparkSession.conf.get(
            GROUPED_ROWS_PER_TASK_KEY, str(_DEFAULT_GROUPED_ROWS_PER_TASK)
        )
    )
    num_buckets = math.ceil(get_max_split_rows(rows) / rows_per_task)
    if num_buckets <= 1:
        return rows
    bucket_id = F.pmod(F.xxhash64("*"), num_buckets)
    return reduce(
        DataFrame.union, (rows.filter(bucket_id == n) for n in range(num_buckets))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
