"""Queries that replay stored data through the streaming jobs until all input is processed."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.purchases import aggregate_purchases
from tillworks.queries import _inputs
from tillworks.schemas import LANDED_PURCHASE
from tillworks.sources.archive import archived_name
from tillworks.sources.landed import read_landed
from tillworks.sources.tables import load_table
from tillworks.streaming import (
    alerts,
    dashboard,
    dedupe,
    ingest,
    products,
    quarantine,
    revenue,
    users,
)
from tillworks.streaming.files import watch_lines
from tillworks.streaming.replay import files_per_batch, split_into_batches, replay_table
from tillworks.streaming.sinks import DRAIN, Trigger, append_to_parquet

_BACKLOG_BATCHES = 8


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all JSON files with the streaming job and return the landed table.

    Data is not cleaned on ingestion, so downstream jobs can change their rules without data loss.
    """
    replay, files = _inputs.stage_json_files(spark, data_dir)
    replay.deliver(files)
    ingest.start_ingest(
        spark, *replay.folders, DRAIN, files_per_batch(files)
    ).awaitTermination()
    return read_landed(spark, replay.output)


def json_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every purchase read from the JSON stream, with its source file."""
    replay, files = _inputs.stage_json_files(spark, data_dir)
    replay.deliver(files)
    ingest.start_traced_ingest(spark, *replay.folders, DRAIN, None).awaitTermination()
    landed = ingest.traced_table(spark, replay.output).read()
    return landed.withColumn("source_file", archived_name("source_file")).drop(
        "batch_no"
    )


def stream_parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed purchases through the streaming Parquet sink and read them back."""
    output = _inputs.stream_purchases(spark, data_dir, append_to_parquet)
    return read_landed(spark, output, LANDED_PURCHASE)


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion with a processing-time trigger until idle and return the landed table."""
    replay, files = _inputs.stage_json_files(spark, data_dir)
    replay.deliver(files)
    trigger = Trigger(interval="500 milliseconds")
    query = ingest.start_ingest(spark, *replay.folders, trigger, files_per_batch(files))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_landed(spark, replay.output)


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion halfway, resume from the checkpoint and return purchase totals per city."""
    replay, files = _inputs.stage_json_files(spark, data_dir)
    for file_batch in split_into_batches(files, 2):
        replay.deliver(file_batch)
        ingest.start_ingest(spark, *replay.folders, DRAIN, None).awaitTermination()
    return aggregate_purchases(read_landed(spark, replay.output), "city")


def stream_rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a backlog at one eighth of its files per trigger and report each file's micro-batch.

    The rate limit keeps micro-batches small after long downtime. Files are processed oldest first.
    """
    replay, files = _inputs.stage_json_files(spark, data_dir, lines_per_part=None)
    replay.deliver(files)
    max_files = max(1, math.ceil(len(files) / _BACKLOG_BATCHES))
    ingest.start_traced_ingest(
        spark, *replay.folders, DRAIN, max_files
    ).awaitTermination()
    landed = ingest.traced_table(spark, replay.output).read()
    return (
        landed.groupBy("source_file", "batch_no")
        .agg(F.count("*").alias("landed_rows"))
        .select(
            archived_name("source_file").alias("file_name"),
            F.lit(max_files).alias("file_limit"),
            "batch_no",
            "landed_rows",
        )
    )


def stream_validate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed and quarantined lines per JSON file, broken down by rejection reason.

    Unlike plain ingestion, this preserves the raw text of invalid lines so they can be fixed and
    reprocessed.
    """
    replay, files = _inputs.stage_json_files(spark, data_dir)
    replay.deliver(files)
    lines = watch_lines(spark, replay.inbox, files_per_batch(files))
    quarantine.start_validation(
        lines, replay.output, replay.checkpoint, DRAIN
    ).awaitTermination()
    return (
        quarantine.verdict_counts(spark, replay.output)
        .groupBy(archived_name("source_file").alias("file_name"), "verdict")
        .agg(F.sum("line_count").alias("line_count"))
    )


def stream_to_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end streaming pipeline on the JSON files and return its KPIs and rankings.

    The files arrive in two batches with a restart between them. The trend and latest-purchases
    panels are also published, but not returned.
    """
    replay, files = _inputs.stage_json_files(spark, data_dir)
    for file_batch in split_into_batches(files, 2):
        replay.deliver(file_batch)
        dashboard.run_live_flow(spark, *replay.folders, DRAIN)
    panels = dashboard.current_panels(spark, replay.output)
    return panels.filter("panel NOT IN ('trend', 'latest')").selectExpr(
        "panel", "position", "coalesce(city, product) AS name", "value"
    )


def live_metrics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all dashboard panels as last published by the streaming refresh job.

    Each refresh reads only new purchases, but the result matches a full recomputation.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, dashboard.start_panel_refresh, restart=True
    )
    return dashboard.current_panels(spark, output)


def stream_tumbling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue in ten-second tumbling windows.

    Late rows count toward their event-time window. Only windows with purchases are stored.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, revenue.start_tumbling_revenue, restart=True
    )
    return revenue.bucket_table(spark, output).read()


def stream_sliding_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per city in one-hour windows that slide every 15 minutes.

    Overlapping windows give a smoother series than the ten-second trend.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, revenue.start_sliding_city_revenue
    )
    return revenue.city_window_table(spark, output).read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily streaming revenue by product category, looked up from the batch data.

    Purchase events have no category field. Products without a category are grouped under null.
    """
    job = partial(revenue.start_category_revenue, clean=_inputs.clean(spark, data_dir))
    return revenue.category_day_table(
        spark, _inputs.stream_purchases(spark, data_dir, job)
    ).read()


def stream_hourly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each hour.

    A late purchase can change the ranking of a past hour.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, products.start_hourly_leaderboard
    )
    return products.leaderboard_table(spark, output).read()


def stream_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products that account for roughly 0.5% or more of all purchases.

    Counts are estimated from a sketch whose size is fixed, regardless of product cardinality.
    """
    output = _inputs.stream_purchases(spark, data_dir, products.start_heavy_products)
    return products.heavy_products(spark, output)


def stream_dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the purchase stream.

    The producer resends some events, and there is no event ID to deduplicate on.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, dedupe.start_purchase_dedupe, restart=True
    )
    return dedupe.distinct_purchase_table(spark, output).read()


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction deliveries as they arrive and return sales per category.

    This applies the batch job's cleaning rules, so metrics are available before its next run.
    """
    deliveries = load_table(spark, data_dir, "transaction_deliveries")
    output = replay_table(
        deliveries, F.col("delivery_no"), dedupe.start_cleaning, restart=True
    )
    return dedupe.category_sales_table(spark, output).read()


def stream_user_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user profiles from the purchase stream and return the profile table.

    A profile holds the purchase count, spend, first and last purchase times, and latest city.
    """
    output = _inputs.stream_purchases(
        spark, data_dir, users.start_user_profiles, restart=True
    )
    return users.profile_table(spark, output).read()


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's purchases.

    A gap of over 30 minutes ends a session. A late purchase can extend a session or merge two.
    """
    output = _inputs.stream_purchases(spark, data_dir, users.start_sessions)
    return users.session_table(spark, output).read()


def stream_city_hop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users seen in two cities within ten minutes.

    This may indicate a shared or compromised account.
    """
    output = _inputs.stream_purchases(spark, data_dir, alerts.start_city_hop_alerts)
    return alerts.hop_table(spark, output).read()


def stream_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect five-minute windows where a city's revenue far exceeds its trailing-hour baseline.

    A spike may indicate a promotion, a pricing error or fraud.
    """
    output = _inputs.stream_purchases(spark, data_dir, alerts.start_revenue_spikes)
    return alerts.spike_table(spark, output).read()
