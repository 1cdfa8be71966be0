"""Triggers and sinks for Structured Streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.session import default_settings, get_local_defaults
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.versioned import VersionedTable

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Without a watermark, state is unbounded, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each shuffle partition has its own store. Keep memory usage and preallocated disk space
    # from scaling with the partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Trigger:
    """Run a micro-batch every ``interval``, or with ``drain``, process available data and stop."""

    interval: str = "5 seconds"
    drain: bool = False


KEEP_RUNNING = Trigger()
DRAIN = Trigger(drain=True)

# Starts a query, given its input stream, output path, checkpoint location and trigger.
StreamJob = Callable[[DataFrame, str, str, Trigger], StreamingQuery]
BatchHandler = Callable[[DataFrame, int], object]


def append_to_parquet(
    stream: DataFrame, path: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Append rows to Parquet exactly once. The sink's commit log hides uncommitted files."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), checkpoint, trigger
    )


def for_each_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark), _inherit_aqe_setting(spark, batch_df.sparkSession):
            handler(batch_df, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    return _start_query(writer, checkpoint, trigger)


def for_each_update(
    aggregated_df: DataFrame, handler: BatchHandler, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Call ``handler`` with the rows of a streaming aggregation updated by each micro-batch."""
    spark = aggregated_df.sparkSession
    with default_settings(spark, _ROCKSDB_STATE_STORE_CONF | get_local_defaults(spark)):
        return for_each_batch(
            aggregated_df, handler, checkpoint, trigger, mode="update"
        )


def commit_updates(
    aggregated_df: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    trigger: Trigger,
    derive: Callable[[DataFrame], DataFrame] | None = None,
    then: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Commit the rows of a streaming aggregation updated by each micro-batch to ``table``.

    ``derive`` transforms the updates into table rows and must consume its entire input. ``then``
    is a post-commit callback for refreshing dependent tables.
    """

    def commit_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not table.commit(derive(updates_df) if derive else updates_df, batch_id):
            # A replayed micro-batch must still be computed, or Spark won't advance its state.
            updates_df.write.format("noop").mode("overwrite").save()
        if then:
            then()

    return for_each_update(aggregated_df, commit_batch, checkpoint, trigger)


@contextmanager
def _inherit_aqe_setting(
    spark: SparkSession, batch_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the AQE setting of ``spark`` to ``batch_session``.

    Spark disables adaptive query execution for stateful streams, whose partitioning must stay
    fixed. Those partitions are planned before the handler runs, though, and the handler's own
    joins need AQE to handle skewed keys.
    """
    original_setting = batch_session.conf.get(_AQE_ENABLED_KEY)
    batch_session.conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        batch_session.conf.set(_AQE_ENABLED_KEY, original_setting)


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    trigger_options = (
        {"availableNow": True}
        if trigger.drain
        else {"processingTime": trigger.interval}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )
