"""Validate and deduplicate raw order lines to produce the clean table.

A clean row is unique and has both IDs, a positive price and quantity, and a valid date.
Product and category may be null, and text values are never modified.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.times import parse_date
from tillworks.operators.frames import parse_and_filter, partition_for_aggregation
from tillworks.operators.screening import apply_bloom_filter
from tillworks.schemas import RAW_TRANSACTION

# Columns that must be non-null in a clean row, and columns that must be positive.
REQUIRED_COLUMNS = ("transaction_id", "customer_id", "price", "quantity")
POSITIVE_COLUMNS = ("price", "quantity")


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Rows that only share an order ID are not duplicates."""
    return partition_for_aggregation(df).distinct()


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``copies``."""
    return (
        partition_for_aggregation(df)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )


def drop_missing_required(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN."""
    return df.na.drop(subset=list(columns))


def filter_positive(
    df: DataFrame, columns: Sequence[str] = POSITIVE_COLUMNS
) -> DataFrame:
    """Keep rows where all ``columns`` are positive. Spark treats NaN as greater than zero."""
    return df.filter(_all_positive(columns))


def drop_invalid_dates(df: DataFrame, column: str = "transaction_date") -> DataFrame:
    """Parse ``column`` as a date and drop rows where it is missing or invalid."""
    return parse_and_filter(df, column, parse_date(column))


def derive_total_amount(
    df: DataFrame, price_col: str = "price", quantity_col: str = "quantity"
) -> DataFrame:
    """Add ``total_amount``: unit price times quantity, at full precision."""
    return df.withColumn("total_amount", F.col(price_col) * F.col(quantity_col))


def filter_valid_transactions(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows with parsed dates, without deduplicating.

    This needs no shuffle, so it is the cheaper input when duplicates cannot affect the result.
    """
    return drop_invalid_dates(filter_positive(drop_missing_required(raw_df)))


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Build the clean table, filtering before the only shuffle and adding the amount after it."""
    return derive_total_amount(dedupe_rows(filter_valid_transactions(raw_df)))


def row_digest() -> Column:
    """Hash the seven raw columns (128 bits of SHA-256) to compare rows without shuffling them."""
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in RAW_TRANSACTION.names))
    )
    return F.unhex(F.substring(F.sha2(row_json, 256), 1, 32)).alias("row_digest")


def anti_join_by_digest(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return rows whose ``row_digest`` is not in ``existing_df``, reading only its digests.

    A Bloom filter first prunes ``existing_df`` to a few candidates for exact matching. A direct
    anti-join would shuffle every existing digest, no matter how small ``df`` is.
    """
    candidates = apply_bloom_filter(
        existing_df.select("row_digest"), df, ["row_digest"]
    )
    matches = candidates.join(df, "row_digest", "semi")
    return df.join(matches, "row_digest", "anti").select(*df.columns)


def rejection_reason() -> Column:
    """Return the first validation rule that a raw row fails, or null if it is valid."""
    is_missing = reduce(operator.or_, map(F.isnull, REQUIRED_COLUMNS)) | F.isnan(
        "price"
    )
    return (
        F.when(is_missing, "missing_required")
        .when(~_all_positive(POSITIVE_COLUMNS), "not_positive")
        .when(parse_date("transaction_date").isNull(), "bad_date")
    )


def nullify_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Set every column of invalid rows to null so that they aggregate into a single group."""
    flagged_df = raw_df.withColumn("_valid", rejection_reason().isNull())
    return flagged_df.selectExpr(
        *(f"IF(_valid, {name}, NULL) AS {name}" for name in raw_df.columns)
    )


def _all_positive(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, (F.col(column) > 0 for column in columns))
