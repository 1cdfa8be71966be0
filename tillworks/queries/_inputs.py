"""Load the source tables and prepare them as inputs for jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.times import to_epoch_seconds
from tillworks.operators.cleaning import clean_transactions, filter_valid_transactions
from tillworks.sources.archive import (
    LINES_PER_PART,
    StagedFile,
    restore_csv_files,
    stage_arrived_files,
)
from tillworks.sources.parquet import replace_parquet
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import load_table
from tillworks.streaming.replay import MICRO_BATCHES, ReplayWorkspace, replay_table
from tillworks.streaming.sinks import StreamJob


def load_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw transactions."""
    return load_table(spark, data_dir, "raw_transactions")


def load_valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid transactions without deduplicating, for queries unaffected by duplicates."""
    return filter_valid_transactions(load_raw_transactions(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the raw transactions."""
    return clean_transactions(load_raw_transactions(spark, data_dir))


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed purchases."""
    return load_table(spark, data_dir, "landed_purchases")


def prepare_clean_table(spark: SparkSession, data_dir: str) -> str:
    """Write the clean table to a new scratch directory and return its path."""
    path = new_scratch_path(spark, "clean")
    replace_parquet(clean(spark, data_dir), path)
    return path


def prepare_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived transaction exports to a scratch directory and return its path."""
    exports_dir = new_scratch_path(spark, "exports")
    restore_csv_files(load_table(spark, data_dir, "transaction_csv_lines"), exports_dir)
    return exports_dir


def stage_json_files(
    spark: SparkSession, data_dir: str, lines_per_part: int | None = LINES_PER_PART
) -> tuple[ReplayWorkspace, list[StagedFile]]:
    """Return a replay workspace with an empty inbox and the purchase files staged for it."""
    workspace = ReplayWorkspace(spark)
    lines_df = load_table(spark, data_dir, "purchase_json_lines")
    return workspace, stage_arrived_files(lines_df, workspace.staging, lines_per_part)


def stream_purchases(
    spark: SparkSession,
    data_dir: str,
    job: StreamJob,
    restart: bool = False,
    micro_batches: int = MICRO_BATCHES,
) -> str:
    """Replay all purchases through ``job`` in landing order and return its output directory."""
    purchases_df = load_purchases(spark, data_dir)
    return replay_table(
        purchases_df, to_epoch_seconds("landed_at"), job, micro_batches, restart
    )
