"""Filters that prune a table scan to the time ranges a micro-batch can affect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import (
    HOUR,
    to_epoch_seconds,
    from_epoch_seconds,
    floor_to,
)

_MAX_SPANS = 32


def build_time_range_filter(
    df: DataFrame, time_col: str, margin: int = 0, until: str | None = None
) -> Column:
    """Build a predicate matching stored rows within ``margin`` seconds of any row in ``df``.

    It may also match other rows. Both sides store their timestamp in ``time_col``; if stored rows
    are intervals, ``until`` names their end column. The bounds are literals, so they are pushed
    down to the Parquet scan for data skipping.
    """
    epoch_seconds = to_epoch_seconds(time_col)
    by_hour = df.filter(F.isnotnull(time_col)).groupBy(floor_to(epoch_seconds, HOUR))
    hourly_bounds = by_hour.agg(F.min(epoch_seconds), F.max(epoch_seconds)).collect()
    predicate = F.lit(False)
    for start, end in coalesce_spans(sorted(row[1:] for row in hourly_bounds)):
        lower_bound = from_epoch_seconds(F.lit(start - margin))
        upper_bound = from_epoch_seconds(F.lit(end + margin))
        predicate |= (F.col(until or time_col) >= lower_bound) & (
            F.col(time_col) <= upper_bound
        )
    return predicate


def coalesce_spans(
    spans: list[tuple[int, int]], limit: int = _MAX_SPANS
) -> list[tuple[int, int]]:
    """Merge sorted ``spans`` (in seconds) into at most ``limit`` spans, preserving the widest gaps.

    This keeps a late or clock-skewed purchase from forcing a scan of all the history in between.
    """
    gaps = [
        (prev_span[1], next_span[0]) for prev_span, next_span in zip(spans, spans[1:])
    ]
    widest_gaps = sorted(
        (gap for gap in gaps if gap[1] - gap[0] > HOUR), key=lambda gap: gap[0] - gap[1]
    )
    inner_bounds = [bound for gap in sorted(widest_gaps[: limit - 1]) for bound in gap]
    bounds = [spans[0][0], *inner_bounds, spans[-1][1]] if spans else []
    return list(zip(bounds[::2], bounds[1::2]))
