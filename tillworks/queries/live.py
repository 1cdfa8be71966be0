"""Metrics and reports over all data landed by the purchase stream."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions import money, times
from tillworks.operators import frames, purchases
from tillworks.operators.cleaning import count_row_occurrences
from tillworks.plans import compaction
from tillworks.plans.snapshot import dashboard_snapshot
from tillworks.queries import _inputs
from tillworks.reports import live
from tillworks.schemas import LANDED_PURCHASE
from tillworks.sources.landed import read_landed
from tillworks.sources.parquet import overwrite_partitioned
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import load_table, table_path


def live_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one refresh of all dashboard panels.

    The KPIs, rankings, trend and latest purchases all use the same snapshot of landed rows.
    """
    return dashboard_snapshot(spark, table_path(data_dir, "landed_purchases"))


def live_kpi_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs and their display labels.

    These are the tiles at the top of the dashboard.
    """
    return purchases.kpi_tiles(_inputs.load_purchases(spark, data_dir))


def live_transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all landed rows, regardless of validity."""
    return _aggregate_all_purchases(spark, data_dir).selectExpr(
        "purchases AS total_transactions"
    )


def live_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of all non-null prices."""
    return _aggregate_all_purchases(spark, data_dir).selectExpr(
        "revenue AS total_revenue"
    )


def live_avg_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of all non-null prices."""
    totals_df = _aggregate_all_purchases(spark, data_dir)
    return totals_df.selectExpr("try_divide(revenue, priced) AS avg_transaction")


def live_distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct cities."""
    return live_kpi_tiles(spark, data_dir).select("unique_cities")


def live_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city, excluding purchases with no city."""
    return purchases.revenue_by(_inputs.load_purchases(spark, data_dir), "city")


def live_revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product, excluding purchases with no product."""
    return purchases.revenue_by(_inputs.load_purchases(spark, data_dir), "product")


def live_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by descending revenue."""
    return purchases.revenue_ranking(_inputs.load_purchases(spark, data_dir), "city")


def live_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by descending revenue."""
    return purchases.revenue_ranking(_inputs.load_purchases(spark, data_dir), "product")


def whole_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city with a label formatted in whole currency units."""
    label = money.whole_currency("revenue")
    return live_revenue_by_city(spark, data_dir).withColumn("label", label)


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamp string with its occurrence count and event time (null if invalid)."""
    timestamp_counts_df = count_row_occurrences(
        _inputs.load_purchases(spark, data_dir).select("timestamp")
    )
    return purchases.with_event_time(timestamp_counts_df)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most recent purchases."""
    return purchases.latest_purchases(_inputs.load_purchases(spark, data_dir))


def tumbling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each non-empty 10-second tumbling window."""
    return purchases.tumbling_revenue(_inputs.load_purchases(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every 10-second window from the first purchase to the last."""
    return purchases.revenue_trend(_inputs.load_purchases(spark, data_dir))


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled revenue trend for each city in 10-minute buckets.

    Empty buckets are filled with zeros so charts do not interpolate across inactive periods.
    """
    return live.city_trend(_inputs.load_purchases(spark, data_dir))


def purchase_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two minutes or more with no purchases.

    In a busy shop, these suggest a producer outage rather than a lack of customers.
    """
    return live.outages(_inputs.load_purchases(spark, data_dir))


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly ingestion lag between event time and landing time.

    A rising median indicates a backlog, a long tail indicates late-arriving rows, and a negative
    lag indicates clock skew.
    """
    return live.landing_lag(_inputs.load_purchases(spark, data_dir))


def resent_purchase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent purchases contribute to each day's live metrics."""
    return live.resend_impact(_inputs.load_purchases(spark, data_dir))


def channel_product_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare batch and live revenue for each product.

    This reveals products that sell in only one of the two channels.
    """
    clean_df = _inputs.clean(spark, data_dir)
    return live.channel_comparison(clean_df, _inputs.load_purchases(spark, data_dir))


def purchase_price_vs_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's daily live price with its last known batch price.

    The batch price comes from the most recent prior day with sales, with no lookback limit.
    """
    clean_df = _inputs.clean(spark, data_dir)
    return live.compare_live_to_batch_prices(
        clean_df, _inputs.load_purchases(spark, data_dir)
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy producers' purchases by column name."""
    return frames.union_batches(*_load_current_and_legacy_purchases(spark, data_dir))


def union_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both producers' purchases unchanged to one directory and read it as one table.

    The legacy schema has a different column order and no timestamps, but its files do not need
    to be rewritten.
    """
    landed_path = new_scratch_path(spark, "landed")
    for batch_df in _load_current_and_legacy_purchases(spark, data_dir):
        batch_df.write.mode("append").parquet(landed_path)
    return read_landed(spark, landed_path, LANDED_PURCHASE)


def compact_landed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact hourly landed files by event date and summarize each daily partition.

    Streaming writes produce many small files, which slow down subsequent reads.
    """
    landed_path = new_scratch_path(spark, "landed")
    compacted_path = new_scratch_path(spark, "compact")
    landing_hour = times.floor_to(times.to_epoch_seconds("landed_at"), times.HOUR)
    hourly_df = _inputs.load_purchases(spark, data_dir).withColumn("hour", landing_hour)
    overwrite_partitioned(hourly_df, landed_path, ["hour"])
    compaction.compact_landed(spark, landed_path, compacted_path)
    return compaction.describe_compacted(spark, compacted_path)


def _load_current_and_legacy_purchases(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return [
        _inputs.load_purchases(spark, data_dir),
        load_table(spark, data_dir, "legacy_purchases"),
    ]


def _aggregate_all_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.aggregate_purchases(_inputs.load_purchases(spark, data_dir))
