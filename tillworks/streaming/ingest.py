"""Streaming ingestion of JSON purchase files into Parquet, without transformation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType

from tillworks.schemas import PURCHASE, build_schema
from tillworks.sources.versioned import AppendTable
from tillworks.streaming.files import read_json_stream
from tillworks.streaming.sinks import (
    KEEP_RUNNING,
    Trigger,
    append_to_parquet,
    for_each_batch,
)


def start_ingest(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Ingest every purchase exactly once, oldest file first, resuming from ``checkpoint``.

    One file per micro-batch suits low-volume input. If files arrive faster than the trigger fires,
    raise ``files_per_batch`` or pass None for no limit; otherwise the backlog grows without bound.
    """
    purchases = read_json_stream(spark, input_path, files_per_batch).drop("source_file")
    return append_to_parquet(purchases, output, checkpoint, trigger)


def traced_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of purchases written by :func:`start_traced_ingest`."""
    schema = build_schema(PURCHASE, source_file=StringType(), batch_no=LongType())
    return AppendTable(spark, output, schema)


def start_traced_ingest(
    spark: SparkSession,
    input_path: str,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Ingest like :func:`start_ingest`, adding the source file and batch ID for backlog audits."""
    table = traced_table(spark, output)
    purchases = read_json_stream(spark, input_path, files_per_batch)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.commit(batch_df.withColumn("batch_no", F.lit(batch_id)), batch_id)

    return for_each_batch(purchases, write_batch, checkpoint, trigger)
