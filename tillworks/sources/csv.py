"""Read and write CSV files with headers: raw transaction exports and serving tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.lines import CSV_OPTIONS, to_string_schema, cast_csv_columns
from tillworks.schemas import RAW_TRANSACTION

# monotonically_increasing_id() stores the row number within a partition in its low 33 bits.
_ROWS_PER_TASK = 2**33
# Serving files preserve strings exactly: quotes are escaped by doubling and nothing is trimmed.
_SERVING_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_csv(
    spark: SparkSession, path: str, schema: StructType = RAW_TRANSACTION
) -> DataFrame:
    """Read a CSV file with a header, or all files under a directory.

    Fields are mapped by position, regardless of the header. Malformed lines never fail the read:
    missing, empty or unparsable fields become null, and extra fields are ignored.
    """
    reader = spark.read.options(**CSV_OPTIONS, header=True, recursiveFileLookup=True)
    return reader.csv(path, to_string_schema(schema)).select(*cast_csv_columns(schema))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as unparsed lines (file_name, line_no, line).

    ``line_no`` increases monotonically within a file but is not consecutive, because the splits of
    a large file are read by different tasks.
    """
    row_index_sql = f"monotonically_increasing_id() % {_ROWS_PER_TASK}"
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        f"CAST(_metadata.file_block_start AS decimal(20)) * {_ROWS_PER_TASK} + {row_index_sql} "
        "AS line_no",
        "value AS line",
    )


def overwrite_serving_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV table with headers. Sort order is preserved across files in name order."""
    df.write.mode("overwrite").options(**_SERVING_CSV_OPTIONS).csv(path)


def read_serving_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`overwrite_serving_csv`, keeping empty strings distinct from null."""
    # Spark also reads a quoted empty field as null unless nullValue is set to something else.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_SERVING_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel
    )
    return reader.schema(schema).csv(path)


def read_serving_column(
    spark: SparkSession, directory: str, column: str, max_columns: int = 32
) -> DataFrame:
    """Read ``column`` and the source ``file`` from every CSV file under ``directory`` that has it.

    Only the first ``max_columns`` columns are searched. The header is returned as a data row.
    """
    reader = spark.read.options(**_SERVING_CSV_OPTIONS, multiLine=True).option(
        "header", False
    )
    schema = ", ".join(f"cell_{i} string" for i in range(max_columns))
    csv_df = reader.csv(
        directory, schema, recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    cells_df = csv_df.selectExpr(
        "_metadata.file_path AS file", "posexplode(array(*)) AS (place, cell)"
    )
    positions_df = (
        cells_df.filter(F.col("cell") == column).select("file", "place").distinct()
    )
    matched_df = cells_df.na.drop().join(positions_df, ["file", "place"])
    return matched_df.select("file", F.col("cell").alias(column))
