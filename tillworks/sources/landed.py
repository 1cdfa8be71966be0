"""Read purchases from the landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.schemas import PURCHASE
from tillworks.sources.filesystem import FileSystem
from tillworks.sources.parquet import read_parquet


def read_landed(
    spark: SparkSession, path: str, schema: StructType = PURCHASE
) -> DataFrame:
    """Read a snapshot of landed purchases, returning no rows if the directory is missing or empty.

    Files are listed once at call time, so every action on the result sees the same rows. If the
    directory is a streaming sink, only files in its commit log are read. Columns are matched by
    name, and those missing from older files are read as null.
    """
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return read_parquet(spark, path, schema)
