"""Compact the small files written by a stream into a table partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillworks.functions.money import sum_prices
from tillworks.functions.times import parse_event_time
from tillworks.schemas import LANDED_PURCHASE, build_schema
from tillworks.sources.landed import read_landed
from tillworks.sources.parquet import read_parquet, overwrite_partitioned

COMPACT_PURCHASE = build_schema(LANDED_PURCHASE, event_date=DateType())
_TABLE_NAME = "purchases"


def compact_landed(spark: SparkSession, landed_path: str, output_path: str) -> None:
    """Overwrite the compacted table with all landed rows, partitioned by event date.

    Rows without a valid timestamp go to the null partition. The landing directory is not modified.
    """
    event_date = parse_event_time("timestamp").cast("date")
    purchases = read_landed(spark, landed_path, LANDED_PURCHASE)
    with_event_date = purchases.withColumn("event_date", event_date)
    overwrite_partitioned(
        with_event_date, f"{output_path}/{_TABLE_NAME}", ["event_date"]
    )


def read_compacted(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the compacted table under ``output_path``."""
    return read_parquet(spark, f"{output_path}/{_TABLE_NAME}", COMPACT_PURCHASE)


def describe_compacted(spark: SparkSession, output_path: str) -> DataFrame:
    """Return the row count, revenue, landing time range and file count per event date."""
    return (
        read_compacted(spark, output_path)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("row_count"),
            sum_prices().alias("revenue"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.count_distinct("_metadata.file_name").alias("file_count"),
        )
    )
