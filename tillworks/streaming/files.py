"""Streaming file sources.

Spark tracks files by path. Producers must give each file a unique name and move it into place
only once it is fully written. A file rewritten at an already processed path is ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillworks.functions.lines import (
    CSV_OPTIONS,
    to_string_schema,
    parse_json_records,
    cast_csv_columns,
)
from tillworks.functions.text import has_content
from tillworks.schemas import PURCHASE, RAW_TRANSACTION


def read_json_stream(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = PURCHASE,
) -> DataFrame:
    """Stream new JSON Lines files as one row per object, with its ``source_file``.

    Each line holds one object or an array of objects. Fields of the wrong type become null. Any
    other non-blank line, such as an object with trailing text, produces a row of nulls.
    """
    lines_df = watch_lines(spark, folder, files_per_batch).filter(has_content("line"))
    record_col = F.explode(parse_json_records("line", schema)).alias("record")
    return lines_df.select(record_col, "source_file").select("record.*", "source_file")


def watch_csv(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = RAW_TRANSACTION,
) -> DataFrame:
    """Stream new CSV files with headers, using the same permissive parsing as the batch job."""
    reader = _create_stream_reader(spark, files_per_batch).options(
        **CSV_OPTIONS, header=True
    )
    return reader.csv(folder, to_string_schema(schema)).select(
        *cast_csv_columns(schema)
    )


def watch_parquet(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    schema: StructType = PURCHASE,
) -> DataFrame:
    """Stream new Parquet files. For another stream's output, only committed files are read."""
    return _create_stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def watch_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each raw ``line`` of new files, with its ``source_file``."""
    lines_df = _create_stream_reader(spark, files_per_batch).text(folder)
    return lines_df.select(source_file(), F.col("value").alias("line"))


def source_file() -> Column:
    """Return the decoded name of a row's source file, which Spark reports URI-encoded."""
    return F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file")


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files a week older than the newest it has seen, and ends a
    # micro-batch early when its cached file listing is exhausted.
    reader = spark.readStream.options(maxFileAge="100000d", maxCachedFiles=0)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
