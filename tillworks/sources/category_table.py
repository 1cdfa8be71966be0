"""Read and write the clean transaction table, partitioned by category.

Categories are free text and not always valid directory names: they may be too long, or depend on
the writer's locale. Each row therefore stores its original ``category``, and the table is
partitioned by ``category_folder``, which is the category if safe and its SHA-256 digest otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillworks.schemas import CLEAN_TRANSACTION, build_schema
from tillworks.sources.parquet import read_parquet, overwrite_partitioned

_STORAGE_SCHEMA = build_schema(CLEAN_TRANSACTION, category_folder=StringType())
# Up to 80 printable ASCII characters fit a 255-byte name even when all need escaping. A leading
# double underscore is reserved for digests and Spark's null partition, and Spark's file listing
# skips directories ending in ._COPYING_.
_SAFE_PARTITION_VALUE_PATTERN = r"^(?!__)[ -~]{0,80}(?<!\._COPYING_)\z"
# A large category must reach both this row count and this share of all rows, so at most 100 can.
_LARGE_CATEGORY_ROWS = 10_000
_LARGE_CATEGORY_MIN_SHARE = 0.01


def _category_partition_value(category: Column) -> Column:
    digest = F.concat(F.lit("__"), F.sha2(category, 256))
    return F.when(category.rlike(_SAFE_PARTITION_VALUE_PATTERN), category).otherwise(
        digest
    )


def _category_or_empty() -> Column:
    return F.coalesce("category", F.lit(""))


def find_large_categories(clean: DataFrame) -> list[str]:
    """Return the categories large enough to justify one file per task, with null as ``""``."""
    min_rows = max(_LARGE_CATEGORY_ROWS, _LARGE_CATEGORY_MIN_SHARE * clean.count())
    counts_df = clean.groupBy(_category_or_empty()).count()
    return [
        category
        for category, _ in counts_df.filter(F.col("count") >= min_rows).collect()
    ]


def replace_category_table(
    clean: DataFrame, path: str, large: Sequence[str] = ()
) -> None:
    """Overwrite the table at ``path``. Null and empty categories share one partition.

    Rows in the ``large`` categories skip the shuffle. If any are given, ``clean`` is scanned twice.
    """
    output_df = clean.withColumn(
        "category_folder", _category_partition_value(F.col("category"))
    )
    skip_rebalance = _category_or_empty().isin(*large) if large else None
    overwrite_partitioned(output_df, path, ["category_folder"], skip_rebalance)


def read_category_table(
    spark: SparkSession, path: str, category: str | None = None
) -> DataFrame:
    """Read the table with the clean schema, pruned to the partition for ``category`` if given.

    Empty categories are returned as null, since the two share a partition.
    """
    stored_df = read_parquet(spark, path, _STORAGE_SCHEMA)
    if category is not None:
        stored_df = stored_df.filter(
            F.col("category_folder") == _category_partition_value(F.lit(category))
        )
    return stored_df.withColumn("category", F.nullif("category", F.lit(""))).drop(
        "category_folder"
    )


def read_stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows exactly as written, keeping empty and null categories distinct."""
    return read_parquet(spark, path, _STORAGE_SCHEMA).drop("category_folder")
