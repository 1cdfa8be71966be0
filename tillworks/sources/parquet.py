"""Read and write partitioned and unpartitioned Parquet tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table.

    Passing ``schema`` avoids a schema inference job. It also preserves the position and type of
    partition columns, so that a partition value of 007 is not read as 7.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*schema.names)


def replace_parquet(rows: DataFrame, path: str) -> None:
    """Overwrite the table at ``path`` with ``rows``."""
    rows.write.mode("overwrite").parquet(path)


def overwrite_partitioned(
    rows: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    skip_rebalance: Column | None = None,
) -> None:
    """Overwrite the whole table at ``path``, partitioned by ``partition_cols``.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks.
    Existing partitions are always removed, even if the session uses dynamic partition overwrite.

    Rows matching ``skip_rebalance`` are written by the task that reads them, without a shuffle.
    """
    if skip_rebalance is None:
        output_df = rows.hint("rebalance", *partition_cols)
    else:
        skips_shuffle = skip_rebalance.eqNullSafe(True)
        output_df = rows.filter(skips_shuffle).union(
            rows.filter(~skips_shuffle).hint("rebalance", *partition_cols)
        )
    (
        output_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
