"""Build the live dashboard panels as a single table.

Purchases are first reduced to a summary: aggregates per city, product and trend bucket, plus the
latest rows. Merging per-batch summaries is equivalent to summarizing all their rows, so one-off
snapshots and streams build the same panels with the same logic.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import bucket_start
from tillworks.operators import purchases as live
from tillworks.operators.frames import union_batches
from tillworks.operators.ordering import with_position

SUMMARY_SCHEMA = (
    "panel string, city string, product string, event_time timestamp_ntz, "
    "purchases long, priced long, revenue double, user_id long, price double"
)
PANEL_COLUMNS = [
    "panel",
    "position",
    "user_id",
    "product",
    "city",
    "event_time",
    "value",
]
_KEYS = ("city", "product", "event_time")
SUMMARY_KEYS = ("panel", *_KEYS)


def summarize(purchases: DataFrame) -> DataFrame:
    """Summarize ``purchases``, computing all three grouping sets in a single shuffle."""
    panel = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("product") == 0, "product")
        .otherwise("trend")
    )
    aggregated = (
        live.with_event_time(purchases)
        .withColumn("event_time", bucket_start("event_time", live.TREND_SECONDS))
        .groupingSets([[key] for key in _KEYS], *_KEYS)
        .agg(panel.alias("panel"), *live.purchase_aggregates())
    )
    latest = live.latest_purchases(purchases).withColumn("panel", F.lit("latest"))
    return union_batches(aggregated, latest)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge ``summaries`` into one summary of all their underlying purchases."""
    return combine_aggregates(union_batches(*summaries), F.sum)


def combine_aggregates(df: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
    """Reduce unioned summaries to one, applying ``agg_func`` to each metric per key."""
    aggregated = (
        df.filter("panel != 'latest'")
        .groupBy(*SUMMARY_KEYS)
        .agg(
            *(agg_func(name).alias(name) for name in ("purchases", "priced", "revenue"))
        )
    )
    latest = (
        df.filter("panel = 'latest'")
        .orderBy(*live.latest_first_order())
        .limit(live.LATEST_ROWS)
    )
    return union_batches(aggregated, latest)


def build_panels(
    summary: DataFrame, trend_bounds: live.TimeBounds | None = None
) -> DataFrame:
    """Build one row per panel and position from a materialized summary. Unused columns are null.

    The panels are the four KPIs, the ``city`` and ``product`` rankings, the gap-filled ``trend``
    and the ``latest`` purchases.
    """
    panels = union_batches(
        _build_kpi_panels(summary),
        _build_ranking_panels(summary),
        _build_trend_panel(summary, trend_bounds),
        _build_latest_panel(summary),
    )
    return panels.select(*PANEL_COLUMNS)


def _build_kpi_panels(summary: DataFrame) -> DataFrame:
    kpis = live.kpis_from_city_totals(summary.filter("panel = 'city'"))
    return kpis.unpivot([], kpis.columns, "panel", "value").withColumn(
        "position", F.lit(1)
    )


def _build_ranking_panels(summary: DataFrame) -> DataFrame:
    non_null = summary.filter(
        "panel IN ('city', 'product') AND coalesce(city, product) IS NOT NULL"
    )
    values = non_null.selectExpr("panel", "city", "product", "revenue AS value")
    return with_position(values, [F.desc("value"), "city", "product"], by=["panel"])


def _build_trend_panel(summary: DataFrame, bounds: live.TimeBounds | None) -> DataFrame:
    buckets = summary.filter("panel = 'trend' AND event_time IS NOT NULL").selectExpr(
        "event_time AS bucket_start", "revenue AS value"
    )
    trend = live.fill_time_buckets(buckets, live.TREND_SECONDS, bounds=bounds)
    return trend.selectExpr(
        "'trend' AS panel", "position", "bucket_start AS event_time", "value"
    )


def _build_latest_panel(summary: DataFrame) -> DataFrame:
    latest = summary.filter("panel = 'latest'")
    position = F.row_number().over(
        Window.partitionBy("panel").orderBy(*live.latest_first_order())
    )
    return latest.select(
        "panel",
        position.alias("position"),
        "user_id",
        *_KEYS,
        F.col("price").alias("value")
    )
