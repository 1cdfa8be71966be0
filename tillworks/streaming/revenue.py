"""Streaming revenue aggregations by time bucket, by city over a sliding window, and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import parse_event_time
from tillworks.operators.purchases import (
    TREND_SECONDS,
    aggregate_purchases,
    filter_timestamped,
)
from tillworks.reports.catalog import most_common_categories
from tillworks.sources.scratch import materialize
from tillworks.sources.versioned import SumTable, UpsertTable
from tillworks.streaming.sinks import (
    KEEP_RUNNING,
    Trigger,
    commit_updates,
    for_each_batch,
)


def bucket_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of purchase counts and revenue for each non-empty time bucket."""
    schema = "bucket_start timestamp_ntz, purchases long, revenue double"
    return UpsertTable(
        spark, output, schema, keys=["bucket_start"], cluster_by="bucket_start"
    )


def start_tumbling_revenue(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    seconds: int = TREND_SECONDS,
) -> StreamingQuery:
    """Maintain revenue totals over clock-aligned tumbling windows of event time."""
    buckets_df = aggregate_purchases(
        filter_timestamped(purchases), F.window("event_time", f"{seconds} seconds")
    )
    updates_df = buckets_df.withColumn("bucket_start", F.col("window.start"))
    table = bucket_table(purchases.sparkSession, output)
    return commit_updates(updates_df, table, checkpoint, trigger)


def city_window_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of purchase counts, revenue and mean price per city and sliding window."""
    schema = (
        "city string, window_start timestamp_ntz, purchases long, revenue double, "
        "avg_transaction double"
    )
    keys = ["city", "window_start"]
    return UpsertTable(spark, output, schema, keys, cluster_by="window_start")


def start_sliding_city_revenue(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain revenue per city over sliding windows of ``length`` that start every ``slide``."""
    windows_df = aggregate_purchases(
        filter_timestamped(purchases, "city"),
        "city",
        F.window("event_time", length, slide),
    )
    updates_df = windows_df.selectExpr(
        "*",
        "window.start AS window_start",
        "try_divide(revenue, priced) AS avg_transaction",
    )
    table = city_window_table(purchases.sparkSession, output)
    return commit_updates(updates_df, table, checkpoint, trigger)


def category_day_table(spark: SparkSession, output: str) -> SumTable:
    """Return the table of purchases and revenue by event date and category (both nullable)."""
    schema = "event_date date, category string, purchases long, revenue double"
    return SumTable(spark, output, schema, keys=["event_date", "category"])


def start_category_revenue(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    *,
    clean: DataFrame,
) -> StreamingQuery:
    """Maintain daily revenue by each product's most common category in the ``clean`` transactions.

    The category lookup is fixed when the job starts. Each micro-batch is pre-aggregated by date
    and product, so a high-volume product contributes only one row per day to the join.
    """
    categories_df = materialize(most_common_categories(clean), "categories")
    table = category_day_table(purchases.sparkSession, output)

    def update_category_totals(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = (
            aggregate_purchases(batch_df, "event_date", "product")
            .join(categories_df, "product", "left")
            .groupBy(*table.keys)
            .agg(
                F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
            )
        )
        table.commit(increments_df, batch_id)

    event_date = parse_event_time("timestamp").cast("date").alias("event_date")
    with_date_df = purchases.select(event_date, "product", "price")
    return for_each_batch(with_date_df, update_category_totals, checkpoint, trigger)
