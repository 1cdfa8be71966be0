"""Purchase metrics for the streaming pipeline.

Purchases are never cleaned: duplicates are counted, negative prices reduce revenue, and null or
NaN prices contribute nothing. Every metric is derived from additive aggregates (row count, priced
row count and revenue per key), so a stream can update the same metrics incrementally.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.money import price_or_null, sum_prices, whole_currency
from tillworks.functions.times import (
    bucket_start,
    to_epoch_seconds,
    from_epoch_seconds,
    parse_event_time,
)
from tillworks.operators.frames import parse_and_filter
from tillworks.operators.ordering import ranking_order
from tillworks.operators.ranges import fill_gaps
from tillworks.sources.scratch import materialize

# Dashboard settings: the trend bucket width and the number of latest purchases to show.
TREND_SECONDS = 10
LATEST_ROWS = 30

TimeBounds = tuple[str, str]


def with_event_time(purchases: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``timestamp`` into ``event_time``, keeping rows without a valid timestamp."""
    return purchases.withColumn("event_time", parse_event_time("timestamp", strict))


def filter_timestamped(purchases: DataFrame, *required_cols: str) -> DataFrame:
    """Return the purchases with a valid ``event_time`` and a value in all ``required_cols``."""
    non_null = purchases.na.drop(subset=["timestamp", *required_cols])
    return parse_and_filter(non_null, "event_time", parse_event_time("timestamp"))


def purchase_aggregates() -> list[Column]:
    """Return aggregate expressions for row count, priced row count and revenue."""
    return [
        F.count("*").alias("purchases"),
        F.count(price_or_null()).alias("priced"),
        sum_prices().alias("revenue"),
    ]


def aggregate_purchases(purchases: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Compute purchase counts and revenue grouped by ``keys``."""
    return purchases.groupBy(*keys).agg(*purchase_aggregates())


def kpis_from_city_totals(city_totals: DataFrame) -> DataFrame:
    """Roll up per-city totals, which must include the null city, into one row of four KPIs."""
    return city_totals.agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).alias("total_transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_transaction"),
        F.count("city").alias("unique_cities"),
    )


def compute_kpis(purchases: DataFrame) -> DataFrame:
    """Return one row with the row count, revenue, average known price and distinct city count."""
    return kpis_from_city_totals(aggregate_purchases(purchases, "city"))


def kpi_tiles(purchases: DataFrame) -> DataFrame:
    """Return the KPIs, plus revenue and average labels formatted in whole currency units."""
    amount_cols = ("total_revenue", "avg_transaction")
    labels = {f"{name}_label": whole_currency(name) for name in amount_cols}
    return compute_kpis(purchases).withColumns(labels)


def revenue_by(purchases: DataFrame, key: str) -> DataFrame:
    """Compute revenue per non-null value of ``key``, such as city or product."""
    return aggregate_purchases(purchases.filter(F.col(key).isNotNull()), key).select(
        key, "revenue"
    )


def revenue_ranking(purchases: DataFrame, key: str) -> DataFrame:
    """Return :func:`revenue_by` sorted by revenue descending."""
    return revenue_by(purchases, key).orderBy(*ranking_order("revenue", key))


def tumbling_revenue(purchases: DataFrame, seconds: int = TREND_SECONDS) -> DataFrame:
    """Compute revenue per clock-aligned tumbling window of event time, omitting empty windows."""
    bucket = bucket_start("event_time", seconds).alias("bucket_start")
    return aggregate_purchases(filter_timestamped(purchases), bucket).select(
        "bucket_start", "revenue"
    )


def fill_time_buckets(
    buckets: DataFrame,
    seconds: int,
    by: Sequence[str] = (),
    bounds: TimeBounds | None = None,
) -> DataFrame:
    """Zero-fill the gaps between ``buckets`` and add each bucket's ``position``.

    A single bad timestamp can extend the series by years. Pass ``bounds`` to keep only the
    buckets that start within that time range.
    """
    if bounds:
        start, end = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
        buckets = buckets.filter(F.col("bucket_start").between(start, end))
    epoch_buckets = buckets.withColumn("bucket_start", to_epoch_seconds("bucket_start"))
    filled = fill_gaps(epoch_buckets, "bucket_start", seconds, by)
    return filled.withColumn("bucket_start", from_epoch_seconds("bucket_start"))


def revenue_trend(
    purchases: DataFrame, seconds: int = TREND_SECONDS, bounds: TimeBounds | None = None
) -> DataFrame:
    """Compute revenue per bucket from the first purchase to the last, including empty buckets."""
    buckets = materialize(tumbling_revenue(purchases, seconds), "buckets")
    return fill_time_buckets(buckets, seconds, bounds=bounds).drop("position")


def latest_first_order() -> list[Column]:
    """Return sort keys: event time descending, nulls last, with other columns as tiebreakers."""
    tiebreakers = map(F.asc_nulls_last, ("user_id", "product", "price", "city"))
    return [F.desc_nulls_last("event_time"), *tiebreakers]


def latest_purchases(purchases: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """Return the ``n`` latest purchases, newest first. Each task keeps only its local top ``n``."""
    projected = with_event_time(purchases).select(
        "user_id", "product", price_or_null().alias("price"), "city", "event_time"
    )
    return projected.orderBy(*latest_first_order()).limit(n)
