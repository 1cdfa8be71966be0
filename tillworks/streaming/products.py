"""Streaming product rankings: hourly leaderboards and all-time heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import HOUR, bucket_start
from tillworks.operators.ordering import ranking_order, top_per_group
from tillworks.operators.purchases import aggregate_purchases, filter_timestamped
from tillworks.sources.versioned import SnapshotTable, SumTable, UpsertTable
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger, for_each_batch
from tillworks.streaming.spans import build_time_range_filter

HEAVY_HITTER_MIN_SHARE = 0.005
MAX_COUNTERS = 2000


def leaderboard_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of top products by revenue for each hour."""
    schema = "hour_start timestamp_ntz, position int, product string, purchases long, revenue double"
    keys = ["hour_start", "position"]
    return UpsertTable(
        spark, f"{output}/leaderboard", schema, keys, cluster_by="hour_start"
    )


def start_hourly_leaderboard(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    k: int = 10,
) -> StreamingQuery:
    """Maintain the top ``k`` products per hour, reranking only the hours a micro-batch affects.

    Totals are kept for all products, so one that re-enters the top ``k`` has its full total.
    """
    rankings_table = leaderboard_table(purchases.sparkSession, output)
    totals_table = SumTable(
        purchases.sparkSession,
        f"{output}/totals",
        "hour_start timestamp_ntz, product string, purchases long, revenue double",
        keys=["hour_start", "product"],
        cluster_by="hour_start",
    )

    def update_leaderboard(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.commit(aggregate_purchases(batch_df, *totals_table.keys), batch_id)
        affected_hours_df = (
            totals_table.changes(batch_id).select("hour_start").distinct()
        )
        time_filter = build_time_range_filter(affected_hours_df, "hour_start")
        affected_totals_df = totals_table.read(
            narrow=lambda df: df.filter(time_filter).join(
                affected_hours_df, "hour_start", "semi"
            )
        )
        top_products_df = top_per_group(
            affected_totals_df, ["hour_start"], ranking_order("revenue", "product"), k
        )
        rankings_table.commit(top_products_df, batch_id)

    hourly_df = filter_timestamped(purchases, "product").select(
        bucket_start("event_time", HOUR).alias("hour_start"), "product", "price"
    )
    return for_each_batch(hourly_df, update_leaderboard, checkpoint, trigger)


def counter_table(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the product count summary table. The null-product row counts all purchases."""
    return SnapshotTable(spark, output, "product string, purchases long")


def merge_counters(
    summary_df: DataFrame, purchases: DataFrame, counters: int
) -> DataFrame:
    """Merge ``purchases`` into a Misra-Gries summary of at most ``counters`` products.

    The largest evicted count is subtracted from each retained count. Regardless of batch
    boundaries, counts are never overestimated and are underestimated by at most 1/counters of
    all purchases (Agarwal et al., "Mergeable Summaries", 2012).
    """
    batch_counts_df = purchases.filter("product IS NOT NULL").rollup("product").count()
    sort_order = [F.desc("purchases"), F.asc_nulls_first("product")]
    cutoff_rank = counters + 2
    top_counts_df = (
        summary_df.union(batch_counts_df)
        .groupBy("product")
        .agg(F.sum("purchases").alias("purchases"))
        .orderBy(*sort_order)
        .limit(cutoff_rank)
    )
    global_window = Window.orderBy(*sort_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_counts_df.withColumn(
            "cut", F.nth_value("purchases", cutoff_rank).over(global_window)
        )
        .selectExpr(
            "product",
            "purchases - IF(product IS NULL, 0, coalesce(cut, 0)) AS purchases",
        )
        .filter("purchases > 0")
    )


def start_heavy_products(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Track the most purchased products in a summary that stays bounded as cardinality grows."""
    table = counter_table(purchases.sparkSession, output)

    def update_counters(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(merge_counters(table.read(), batch_df, counters), batch_id)

    return for_each_batch(
        purchases.select("product"), update_counters, checkpoint, trigger
    )


def heavy_products(
    spark: SparkSession,
    output: str,
    share: float = HEAVY_HITTER_MIN_SHARE,
    counters: int = MAX_COUNTERS,
) -> DataFrame:
    """Return every product that accounts for at least ``share`` of all purchases.

    The result may include false positives, but none with a true share below share - 1/counters.
    """
    summary_df = counter_table(spark, output).read()
    total_purchases = summary_df.agg(F.max("purchases")).scalar()
    return summary_df.filter("product IS NOT NULL").filter(
        F.col("purchases") >= total_purchases * (share - 1 / counters)
    )
