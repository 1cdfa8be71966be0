"""Incremental refresh of the dashboard panels from a purchase stream."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators import panels
from tillworks.operators.joins import lookup
from tillworks.operators.purchases import TimeBounds
from tillworks.sources.scratch import materialize
from tillworks.sources.versioned import VersionedTable
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.ingest import start_ingest
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger, for_each_batch
from tillworks.streaming.spans import build_time_range_filter


class PanelTable(VersionedTable):
    """The published metrics for all panels, each from the latest refresh that updated it."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, f"{output}/panels", panels.SUMMARY_SCHEMA)

    def _merge(self, stored_df: DataFrame) -> DataFrame:
        return panels.combine_aggregates(
            stored_df, lambda c: F.max_by(c, "version")
        ).drop("version")

    def _clustered(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*panels.SUMMARY_KEYS)


def start_panel_refresh(
    purchases: DataFrame, output: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Update the all-time metrics of every panel after each micro-batch.

    Each refresh atomically commits the batch's latest purchases and new totals for only the
    affected cities, products and trend buckets. Historical purchases are never reread, and
    neither ranks nor empty buckets are stored.
    """
    panel_table = PanelTable(purchases.sparkSession, output)

    def refresh_panels(batch_df: DataFrame, batch_id: int) -> None:
        batch_summary_df = materialize(panels.summarize(batch_df), "added")
        affected_keys_df = batch_summary_df.filter("panel != 'latest'").select(
            *panels.SUMMARY_KEYS
        )
        time_filter = F.isnull("event_time") | build_time_range_filter(
            affected_keys_df, "event_time"
        )
        existing_df = panel_table.read(
            narrow=lambda df: lookup(
                df.filter(time_filter), affected_keys_df, panels.SUMMARY_KEYS, "semi"
            )
        )
        panel_table.commit(
            panels.merge_summaries(
                existing_df.filter("panel != 'latest'"), batch_summary_df
            ),
            batch_id,
        )

    return for_each_batch(purchases, refresh_panels, checkpoint, trigger)


def start_dashboard(
    spark: SparkSession,
    landing_path: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run :func:`start_panel_refresh` on the purchases that land in ``landing_path``."""
    purchases = watch_parquet(spark, landing_path, files_per_batch)
    return start_panel_refresh(purchases, output, checkpoint, trigger)


def run_live_flow(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    files_per_batch: int | None = None,
) -> None:
    """Ingest JSON files into ``output``/landed and refresh the panels in ``output``.

    The dashboard reads the ingest sink's commit log, so it sees only committed rows. Returns
    once the input is drained or, when running indefinitely, as soon as either query terminates.
    """
    landing_path = f"{output}/landed"
    with ExitStack() as stack:
        ingest_query = start_ingest(
            spark,
            input_path,
            landing_path,
            f"{checkpoint}/landing",
            trigger,
            files_per_batch,
        )
        stack.callback(ingest_query.stop)
        if trigger.drain:
            ingest_query.awaitTermination()
        dashboard_query = start_dashboard(
            spark, landing_path, output, f"{checkpoint}/dashboard", trigger
        )
        stack.callback(dashboard_query.stop)
        while not dashboard_query.awaitTermination(timeout=1):
            if not trigger.drain and ingest_query.awaitTermination(timeout=1):
                break


def current_panels(
    spark: SparkSession, output: str, trend_bounds: TimeBounds | None = None
) -> DataFrame:
    """Return the panels as of the last complete refresh, or empty-state panels if there is none."""
    summary_df = materialize(PanelTable(spark, output).read(), "summary")
    return panels.build_panels(summary_df, trend_bounds)
