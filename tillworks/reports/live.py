"""Reports on landed purchases: stream health metrics and comparisons with the batch pipeline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import price_or_null
from tillworks.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    bucket_start,
    to_epoch_seconds,
    from_epoch_seconds,
    floor_to,
)
from tillworks.operators.frames import union_batches
from tillworks.operators.purchases import (
    TREND_SECONDS,
    fill_time_buckets,
    purchase_aggregates,
    aggregate_purchases,
    filter_timestamped,
    with_event_time,
)
from tillworks.operators.quantiles import discrete_percentile, rank_distinct_values
from tillworks.sources.scratch import materialize


def landing_lag(landed: DataFrame, late_threshold_seconds: int = MINUTE) -> DataFrame:
    """Compute exact statistics of ingestion lag (seconds since event time) per ingestion hour."""
    lags = with_event_time(landed).select(
        bucket_start("landed_at", HOUR).alias("landed_hour"),
        (to_epoch_seconds("landed_at") - to_epoch_seconds("event_time")).alias("lag"),
    )
    return (
        rank_distinct_values(lags, ["landed_hour"], "lag")
        .groupBy("landed_hour")
        .agg(
            F.sum("copies").alias("row_count"),
            F.expr("sum(IF(lag IS NULL, copies, 0)) AS untimed_rows"),
            F.expr("sum(IF(lag < 0, copies, 0)) AS early_rows"),
            F.expr(f"sum(IF(lag > {late_threshold_seconds}, copies, 0)) AS late_rows"),
            discrete_percentile("lag", 50).alias("median_lag"),
            discrete_percentile("lag", 99).alias("p99_lag"),
            F.max("lag").alias("max_lag"),
        )
    )


def outages(
    purchases: DataFrame, seconds: int = TREND_SECONDS, min_buckets: int = 12
) -> DataFrame:
    """Find gaps of at least ``min_buckets`` consecutive time buckets with no purchases.

    Gaps are first detected within daily partitions. Only each day's first bucket then has a null
    ``before``, so the window partition that detects gaps across midnight holds one row per day.
    """
    day_window = Window.partitionBy("day")
    previous_day_end = F.lag("day_end").over(
        Window.partitionBy("before").orderBy("bucket")
    )
    return (
        filter_timestamped(purchases)
        .select(floor_to(to_epoch_seconds("event_time"), seconds).alias("bucket"))
        .distinct()
        .withColumn("day", floor_to("bucket", DAY))
        .select(
            "bucket",
            F.lag("bucket").over(day_window.orderBy("bucket")).alias("before"),
            F.max("bucket").over(day_window).alias("day_end"),
        )
        .filter(f"before IS NULL OR bucket - before > {min_buckets * seconds}")
        .withColumn("before", F.coalesce("before", previous_day_end))
        .select(
            from_epoch_seconds(F.col("before") + seconds).alias("gap_start"),
            from_epoch_seconds("bucket").alias("gap_end"),
            F.expr(f"(bucket - before) div {seconds} - 1 AS empty_buckets"),
        )
        .filter(f"empty_buckets >= {min_buckets}")
    )


def resend_impact(landed: DataFrame) -> DataFrame:
    """Measure how much duplicate purchases inflate the dashboard metrics per event date.

    ``longest_resend`` is the maximum number of seconds between a purchase's first and last
    ingestion, which is the state retention a deduplication job would have needed.
    """
    distinct_purchases = (
        filter_timestamped(landed)
        .groupBy("user_id", "product", "price", "city", "event_time")
        .agg(
            *purchase_aggregates(),
            (
                to_epoch_seconds(F.max("landed_at"))
                - to_epoch_seconds(F.min("landed_at"))
            ).alias("wait"),
        )
    )
    return distinct_purchases.groupBy(F.expr("date(event_time) AS event_date")).agg(
        F.sum("purchases").alias("purchases"),
        F.expr("sum(purchases - 1) AS resent_purchases"),
        F.sum("revenue").alias("revenue"),
        F.expr(
            "sum(IF(purchases > 1, revenue * (1 - 1 / purchases), 0)) AS resent_revenue"
        ),
        F.max("wait").alias("longest_resend"),
    )


def city_trend(purchases: DataFrame, seconds: int = 10 * MINUTE) -> DataFrame:
    """Aggregate purchases and revenue by city and time bucket.

    Gaps between each city's first and last purchase are filled with empty buckets.
    """
    bucket = bucket_start("event_time", seconds).alias("bucket_start")
    buckets = aggregate_purchases(
        filter_timestamped(purchases, "city"), "city", bucket
    ).drop("priced")
    return fill_time_buckets(
        materialize(buckets, "buckets"), seconds, by=["city"]
    ).drop("position")


def channel_comparison(clean: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare each product's row count, revenue and revenue share between batch and streaming."""
    batch_sales = clean.groupBy("product").agg(
        F.count("*").alias("batch_rows"), F.sum("total_amount").alias("batch_revenue")
    )
    live_sales = aggregate_purchases(purchases, "product").selectExpr(
        "product", "purchases AS live_rows", "revenue AS live_revenue"
    )
    metric_cols = (*batch_sales.columns[1:], *live_sales.columns[1:])
    products = (
        batch_sales.join(live_sales, "product", "full")
        .filter("product IS NOT NULL")
        .selectExpr(
            "product",
            "CASE WHEN live_rows IS NULL THEN 'batch' WHEN batch_rows IS NULL THEN 'live' "
            "ELSE 'both' END AS seen_in",
            *(f"coalesce({name}, 0) AS {name}" for name in metric_cols),
        )
    )
    products = materialize(products, "products")
    batch_total, live_total = products.agg(
        F.sum("batch_revenue"), F.sum("live_revenue")
    ).first()
    return products.withColumns(
        {
            "batch_share": F.try_divide("batch_revenue", F.lit(batch_total)),
            "live_share": F.try_divide("live_revenue", F.lit(live_total)),
        }
    )


def compare_live_to_batch_prices(clean: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compare each product's daily mean streaming price with its latest earlier batch unit price.

    Both sides are pre-aggregated to one row per product and day. The as-of join is then a union
    and a lookback window, whose partition size is bounded by the number of days.
    """
    daily_batch_prices = (
        clean.filter("product IS NOT NULL")
        .groupBy("product", "transaction_date")
        .agg(F.expr("sum(total_amount) / sum(quantity) AS batch_price"))
        .selectExpr(
            "product",
            "transaction_date AS event_date",
            "struct(transaction_date AS batch_date, batch_price) AS batch",
        )
    )
    daily_live_prices = (
        filter_timestamped(purchases, "product")
        .filter(price_or_null() > 0)
        .groupBy("product", F.expr("date(event_time) AS event_date"))
        .agg(F.count("*").alias("purchases"), F.avg("price").alias("live_price"))
    )
    lookback_window = (
        Window.partitionBy("product")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_batches(daily_live_prices, daily_batch_prices)
        .withColumn("batch", F.last("batch", ignorenulls=True).over(lookback_window))
        .filter("purchases IS NOT NULL")
        .select(*daily_live_prices.columns, "batch.*")
    )
