"""Streaming jobs that maintain user profiles and shopping sessions from purchase events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import MINUTE, bucket_start, to_epoch_seconds
from tillworks.operators.frames import cached
from tillworks.operators.purchases import (
    purchase_aggregates,
    filter_timestamped,
    with_event_time,
)
from tillworks.sources.versioned import UpsertTable
from tillworks.streaming.sinks import (
    KEEP_RUNNING,
    Trigger,
    commit_updates,
    for_each_batch,
)
from tillworks.streaming.spans import build_time_range_filter

SESSION_GAP = 30 * MINUTE


def profile_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the profile table, with one row per user."""
    schema = (
        "user_id long, purchases long, revenue double, first_time timestamp_ntz, "
        "last_time timestamp_ntz, last_city string"
    )
    return UpsertTable(spark, output, schema, keys=["user_id"])


def start_user_profiles(
    purchases: DataFrame, output: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Upsert user profiles per micro-batch. ``last_city`` uses event time, not arrival order."""
    city_by_recency = F.struct((-to_epoch_seconds("event_time")).alias("age"), "city")
    has_time_and_city = F.expr("event_time IS NOT NULL AND city IS NOT NULL")
    profiles_df = (
        with_event_time(purchases.filter("user_id IS NOT NULL"))
        .groupBy("user_id")
        .agg(
            *purchase_aggregates(),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.min(F.when(has_time_and_city, city_by_recency))["city"].alias(
                "last_city"
            ),
        )
    )
    table = profile_table(purchases.sparkSession, output)
    return commit_updates(profiles_df, table, checkpoint, trigger)


def session_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the session table, with one row per shopping session."""
    schema = (
        "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, "
        "purchases long, revenue double"
    )
    keys = ["user_id", "session_start"]
    return UpsertTable(spark, output, schema, keys, cluster_by="session_end")


def start_sessions(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    gap: int = SESSION_GAP,
) -> StreamingQuery:
    """Sessionize purchases, ending a session after more than ``gap`` seconds of user inactivity.

    Spark's session windows either drop late rows or emit all history on every trigger. Instead,
    each micro-batch is merged with only the stored sessions matching its users and time ranges.
    """
    table = session_table(purchases.sparkSession, output)

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_sessions_df:
            # A partial session ends within one gap of its start and can merge with sessions one
            # gap beyond that. Sessions only grow, so the filter cannot keep a stale version of a
            # session while dropping a newer one.
            time_filter = build_time_range_filter(
                partial_sessions_df, "session_start", 2 * gap, until="session_end"
            )
            stored_df = table.read(
                narrow=lambda df: df.filter(time_filter).join(
                    partial_sessions_df, "user_id", "semi"
                )
            )
            table.commit(
                _compute_session_changes(stored_df, partial_sessions_df, gap), batch_id
            )

    events_df = filter_timestamped(purchases, "user_id").select(
        "user_id", "event_time", "price"
    )
    return for_each_batch(events_df, upsert_sessions, checkpoint, trigger)


def _build_partial_sessions(events_df: DataFrame, gap: int) -> DataFrame:
    """Aggregate purchases into one partial session per user and ``gap``-second time bucket.

    A user's purchases in one bucket always share a session. Pre-aggregating bounds the rows sorted
    in each user's window partition by elapsed time, regardless of purchase volume.
    """
    return (
        events_df.groupBy("user_id", bucket_start("event_time", gap).alias("bucket"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *purchase_aggregates(),
        )
        .drop("bucket", "priced")
    )


def _compute_session_changes(
    stored_df: DataFrame, partial_sessions_df: DataFrame, gap: int
) -> DataFrame:
    """Return upserts for new or extended sessions and tombstones for those merged into them."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "is_new")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session_no")
    merged_df = (
        stored_df.withColumn("is_new", F.lit(False))
        .unionByName(partial_sessions_df.withColumn("is_new", F.lit(True)))
        .withColumn(
            "pause",
            to_epoch_seconds("session_start") - to_epoch_seconds(max_previous_end),
        )
        .withColumn("opens", F.expr(f"pause IS NULL OR pause > {gap}"))
        .withColumn("session_no", F.count_if("opens").over(user_window))
        .withColumns(
            {
                "session_end": F.max("session_end").over(session_window),
                "purchases": F.sum("purchases").over(session_window),
                "revenue": F.sum("revenue").over(session_window),
                "changed": F.max("is_new").over(session_window),
            }
        )
    )
    return merged_df.filter("changed AND (opens OR NOT is_new)").selectExpr(
        "*", "NOT opens AS deleted"
    )
