"""Recover quarantined order lines that were rejected only for their date format.

The job logs each outcome first, then applies the repairs, and removes rows from quarantine last.
Each step processes only pending work, so the job can be safely rerun after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from tillworks.functions.times import parse_lenient_date
from tillworks.operators.cleaning import (
    derive_total_amount,
    anti_join_by_digest,
    row_digest,
)
from tillworks.operators.joins import lookup
from tillworks.operators.screening import apply_bloom_filter
from tillworks.plans.batch import BatchTables, replace_derived_tables
from tillworks.reports.quality import rejected_rows
from tillworks.schemas import CLEAN_TRANSACTION, RAW_TRANSACTION, build_schema
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.versioned import AppendTable, SnapshotTable


class Quarantine:
    """Rejected ``rows`` with their rejection reason and the repair ``log``, in one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        rejected_schema = build_schema(RAW_TRANSACTION, reason=StringType())
        log_schema = build_schema(
            RAW_TRANSACTION, repaired_date=DateType(), outcome=StringType()
        )
        self.rows = SnapshotTable(spark, f"{folder}/rejected", rejected_schema)
        self.log = AppendTable(spark, f"{folder}/repair_log", log_schema)

    def replace(self, raw: DataFrame) -> None:
        """Overwrite the quarantined rows with the rows that cleaning rejects from ``raw``."""
        self.rows.commit_next(rejected_rows(raw))


def repair_dates(tables: BatchTables, quarantine: Quarantine) -> DataFrame:
    """Move rows with repairable dates from quarantine to the clean table and return the log.

    Each row that failed only date validation is logged once. Its ``outcome`` is ``unrepairable``,
    ``recovered`` or ``duplicate``. A repaired row is a duplicate if it matches an existing clean
    row, or another repaired row whose original date string sorts first.
    """
    raw_columns = RAW_TRANSACTION.names
    quarantined_df = quarantine.rows.read()
    bad_date_df = quarantined_df.filter("reason = 'bad_date'")
    with scratch_scope(tables.spark):
        non_date_columns = [name for name in raw_columns if name != "transaction_date"]
        candidates_df = apply_bloom_filter(
            tables.clean(), bad_date_df, non_date_columns
        )
        clean_digests_df = materialize(candidates_df.select(row_digest()), "digests")
        unlogged_df = materialize(
            lookup(bad_date_df, quarantine.log.read(), raw_columns, "anti"), "unlogged"
        )
        if not unlogged_df.isEmpty():
            quarantine.log.commit_next(
                _classify_repair_outcomes(unlogged_df, clean_digests_df)
            )

        recovered_df = quarantine.log.read().filter("outcome = 'recovered'")
        pending_df = materialize(
            lookup(bad_date_df, recovered_df, raw_columns, "inner"), "recovered"
        )
        if not pending_df.isEmpty():
            inserts_df = derive_total_amount(
                anti_join_by_digest(_apply_repaired_dates(pending_df), clean_digests_df)
            )
            inserts_df.select(*CLEAN_TRANSACTION.names).write.mode("append").parquet(
                tables.clean_path
            )
            replace_derived_tables(tables)
            quarantine.rows.commit_next(
                lookup(quarantined_df, pending_df, quarantined_df.columns, "anti")
            )
    return quarantine.log.read()


def _apply_repaired_dates(rows: DataFrame) -> DataFrame:
    """Apply ``repaired_date``, keep the original string as ``spelling`` and add the row digest."""
    repaired_df = rows.withColumns(
        {
            "spelling": F.col("transaction_date"),
            "transaction_date": F.col("repaired_date"),
        }
    )
    return repaired_df.select("*", row_digest())


def _classify_repair_outcomes(
    bad_date_df: DataFrame, clean_digests_df: DataFrame
) -> DataFrame:
    parsed_df = _apply_repaired_dates(
        bad_date_df.withColumn("repaired_date", parse_lenient_date("transaction_date"))
    )
    repaired_df = parsed_df.filter("repaired_date IS NOT NULL")
    deduplicated_df = repaired_df.groupBy("row_digest").agg(
        F.min("spelling").alias("first_spelling")
    )
    outcome = (
        F.when(F.isnull("repaired_date"), "unrepairable")
        .when(F.col("spelling") == F.col("first_spelling"), "recovered")
        .otherwise("duplicate")
    )
    joined_df = parsed_df.join(
        anti_join_by_digest(deduplicated_df, clean_digests_df), "row_digest", "left"
    )
    return joined_df.withColumns(
        {"outcome": outcome, "transaction_date": F.col("spelling")}
    )
