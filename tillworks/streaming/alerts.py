"""Streaming purchase alerts for rapid city changes by a user and revenue spikes in a city."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import (
    HOUR,
    MINUTE,
    bucket_start,
    to_epoch_seconds,
    floor_to,
)
from tillworks.operators.purchases import aggregate_purchases, filter_timestamped
from tillworks.sources.versioned import SumTable, UpsertTable
from tillworks.streaming.sinks import (
    KEEP_RUNNING,
    Trigger,
    commit_updates,
    for_each_batch,
)
from tillworks.streaming.spans import build_time_range_filter

CITY_HOP_WINDOW_SECONDS = 10 * MINUTE
SPIKE_BUCKET_SECONDS = 5 * MINUTE
SPIKE_MIN_PURCHASES = 5
SPIKE_FACTOR = 3

_TIME_BLOCK_KEYS = ["user_id", "block"]


def hop_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of events that closely follow one by the same user in another city."""
    schema = (
        "user_id long, event_time timestamp_ntz, city string, "
        "other_time timestamp_ntz, other_city string"
    )
    keys = ["user_id", "event_time", "city"]
    return UpsertTable(spark, f"{output}/alerts", schema, keys, cluster_by="event_time")


def start_city_hop_alerts(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    within: int = CITY_HOP_WINDOW_SECONDS,
) -> StreamingQuery:
    """Alert when a user makes purchases in two cities at most ``within`` seconds apart.

    Events may arrive in any order. New purchases can add an alert or change its matched event,
    but never retract it. Events are kept in Spark's state store by user and time block, and a
    micro-batch re-evaluates only the blocks it updates, however late its rows are.
    """
    alerts_table = hop_table(purchases.sparkSession, output)
    events_df = _assign_time_blocks(
        filter_timestamped(purchases, "user_id", "city").select(*alerts_table.keys),
        within,
    )
    blocks_df = events_df.groupBy(*_TIME_BLOCK_KEYS).agg(
        F.collect_set(F.struct("second", "event_time", "city")).alias("sightings")
    )

    def build_alerts(updated_blocks_df: DataFrame) -> DataFrame:
        return _detect_city_hops(
            updated_blocks_df.select(*_TIME_BLOCK_KEYS, F.inline("sightings")), within
        )

    return commit_updates(
        blocks_df, alerts_table, checkpoint, trigger, derive=build_alerts
    )


def _assign_time_blocks(events_df: DataFrame, within: int) -> DataFrame:
    """Split each user's events into time blocks to avoid skew from highly active users.

    Blocks overlap: each also includes events from the ``within`` seconds before it starts.
    """
    epoch_seconds = F.col("second")
    block_seconds = 12 * within
    block_starts = F.array_distinct(
        F.array(
            floor_to(epoch_seconds, block_seconds),
            floor_to(epoch_seconds + within, block_seconds),
        )
    )
    with_seconds_df = events_df.withColumn("second", to_epoch_seconds("event_time"))
    return with_seconds_df.withColumn("block", F.explode(block_starts))


def _detect_city_hops(events_df: DataFrame, within: int) -> DataFrame:
    """Return events that occur at most ``within`` seconds after one in another city.

    Requires complete time blocks and avoids a self-join. With rows ordered by time and then by
    city descending, the latest event in another city is the row before the last city change,
    unless a city that sorts lower follows in the same second.
    """
    block_window = Window.partitionBy(*_TIME_BLOCK_KEYS)
    ordered_window = block_window.orderBy("second", F.desc("city"))
    previous_event = F.lag(F.struct("second", "event_time", "city")).over(
        ordered_window
    )
    previous_city_event = F.last(
        F.expr("IF(previous.city != city, previous, NULL)"), ignorenulls=True
    )
    same_second_event = F.expr(
        "IF(smallest < city, struct(second, event_time, smallest AS city), NULL)"
    )
    return (
        events_df.withColumn("previous", previous_event)
        .withColumn(
            "smallest",
            F.min("city").over(block_window.orderBy("second").rangeBetween(0, 0)),
        )
        .withColumn(
            "other",
            F.coalesce(same_second_event, previous_city_event.over(ordered_window)),
        )
        .filter(f"second >= block AND second - other.second <= {within}")
        .selectExpr("*", "other.event_time AS other_time", "other.city AS other_city")
    )


def spike_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of revenue spikes by city and time bucket."""
    schema = (
        "city string, bucket_start timestamp_ntz, purchases long, revenue double, "
        "previous_hour double"
    )
    keys = ["city", "bucket_start"]
    return UpsertTable(
        spark, f"{output}/spikes", schema, keys, cluster_by="bucket_start"
    )


def start_revenue_spikes(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    factor: float = SPIKE_FACTOR,
    min_purchases: int = SPIKE_MIN_PURCHASES,
) -> StreamingQuery:
    """Flag five-minute buckets with revenue above ``factor`` times the city's prior-hour mean.

    A late row changes its own bucket and the baseline of the next twelve. Those buckets are
    re-evaluated, so alerts can be retracted as well as raised.
    """
    alerts_table = spike_table(purchases.sparkSession, output)
    totals_table = SumTable(
        purchases.sparkSession,
        f"{output}/totals",
        "city string, bucket_start timestamp_ntz, purchases long, revenue double",
        keys=alerts_table.keys,
        cluster_by="bucket_start",
    )
    city_window = Window.partitionBy("city").orderBy("second")
    lookback_cols = {
        "previous_hour": F.sum("revenue").over(city_window.rangeBetween(-HOUR, -1)),
        "affected": F.max("changed").over(city_window.rangeBetween(-HOUR, 0)),
    }
    is_spike = f"previous_hour > 0 AND revenue * {HOUR // SPIKE_BUCKET_SECONDS} > previous_hour * {factor}"

    def update_spikes(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.commit(aggregate_purchases(batch_df, *totals_table.keys), batch_id)
        changed_df = totals_table.changes(batch_id).selectExpr(
            *totals_table.keys, "true AS changed"
        )
        time_filter = build_time_range_filter(changed_df, "bucket_start", HOUR)
        updates_df = (
            totals_table.read(narrow=lambda df: df.filter(time_filter))
            .join(changed_df, totals_table.keys, "left")
            .withColumn("second", to_epoch_seconds("bucket_start"))
            .withColumns(lookback_cols)
            .filter(f"affected AND purchases >= {min_purchases}")
            .selectExpr("*", f"({is_spike}) IS NOT TRUE AS deleted")
        )
        alerts_table.commit(updates_df, batch_id)

    bucketed_df = filter_timestamped(purchases, "city").select(
        "city",
        bucket_start("event_time", SPIKE_BUCKET_SECONDS).alias("bucket_start"),
        "price",
    )
    return for_each_batch(bucketed_df, update_spikes, checkpoint, trigger)
