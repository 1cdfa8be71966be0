"""Transaction cleaning queries: individual rules, the full pipeline and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions import times
from tillworks.operators import cleaning, frames
from tillworks.plans.batch import read_clean_table
from tillworks.queries import _inputs
from tillworks.reports import quality
from tillworks.sources.csv import read_raw_csv
from tillworks.sources.parquet import read_parquet, replace_parquet
from tillworks.sources.scratch import new_scratch_path
from tillworks.sources.tables import load_table


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every row of the CSV exports, with unparsable values as nulls.

    No rows are dropped at this stage, so cleaning can account for every input line.
    """
    return read_raw_csv(spark, _inputs.prepare_csv_folder(spark, data_dir))


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the errors in each CSV export that permissive parsing hides.

    Invalid headers, wrong field counts and malformed numbers show which producer needs follow-up.
    """
    return quality.csv_audit(load_table(spark, data_dir, "transaction_csv_lines"))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw transactions."""
    return frames.record_count(_inputs.load_raw_transactions(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing, distinct and most frequent values of each raw column.

    Run this before a load to detect empty columns or values that would cause data skew.
    """
    return quality.column_profile(_inputs.load_raw_transactions(spark, data_dir))


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw rows with their occurrence counts.

    Rows are duplicates only if all seven columns match, regardless of validity.
    """
    return cleaning.count_row_occurrences(
        _inputs.load_raw_transactions(spark, data_dir)
    )


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows missing a transaction ID, customer ID, price or quantity."""
    return cleaning.drop_missing_required(
        _inputs.load_raw_transactions(spark, data_dir)
    )


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with all required fields and a positive price and quantity."""
    return cleaning.filter_positive(drop_missing_required(spark, data_dir))


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date string with its occurrence count and parsed date (null if invalid)."""
    date_counts_df = cleaning.count_row_occurrences(
        _inputs.load_raw_transactions(spark, data_dir).select("transaction_date")
    )
    return date_counts_df.withColumn(
        "parsed_date", times.parse_date("transaction_date")
    )


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw transaction dates and drop rows whose date is invalid."""
    return cleaning.drop_invalid_dates(_inputs.load_raw_transactions(spark, data_dir))


def derive_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``total_amount`` (price times quantity) to every raw row."""
    return cleaning.derive_total_amount(_inputs.load_raw_transactions(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and read it back.

    It contains the valid, deduplicated order lines with a parsed date and total amount, and is
    the source for every batch report.
    """
    return read_clean_table(spark, _inputs.prepare_clean_table(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and removed row counts."""
    return quality.cleaning_audit(_inputs.load_raw_transactions(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule.

    A sudden change at one stage indicates which data quality issue has appeared in an export.
    """
    return quality.cleaning_funnel(_inputs.load_raw_transactions(spark, data_dir))


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows and their reasons to a quarantine table and read it back.

    Together with the clean table it accounts for every raw row, so errors can be fixed at the
    source.
    """
    rejected_df = quality.rejected_rows(_inputs.load_raw_transactions(spark, data_dir))
    path = new_scratch_path(spark, "quarantine")
    replace_parquet(rejected_df, path)
    return read_parquet(spark, path, rejected_df.schema)


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction IDs that have conflicting clean rows.

    Cleaning removes only exact duplicates, so a reused ID or a line resent with a different
    quantity is retained and counts toward revenue.
    """
    return quality.id_conflicts(_inputs.load_valid_transactions(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's invalid row rate and category mix with the historical baseline."""
    deliveries_df = load_table(spark, data_dir, "transaction_deliveries")
    return quality.delivery_drift(
        _inputs.load_raw_transactions(spark, data_dir), deliveries_df
    )
