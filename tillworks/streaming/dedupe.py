"""Streaming deduplication that emits each row once, however late its duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.cleaning import derive_total_amount, filter_valid_transactions
from tillworks.operators.sales import sales_totals
from tillworks.schemas import CLEAN_TRANSACTION, PURCHASE, RAW_TRANSACTION
from tillworks.sources.versioned import AppendTable, SumTable
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger, commit_updates


def _with_prior_occurrence_counts(stream_df: DataFrame) -> DataFrame:
    """Return rows whose ``_copies`` sum to each row's count before the current micro-batch.

    On a stream, ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines duplicates before the shuffle. The running counts include the current
    micro-batch, so each of its rows is unioned in with a count of -1 to compensate.
    """
    running_counts_df = stream_df.groupBy(*stream_df.columns).agg(
        F.count("*").alias("_copies")
    )
    return running_counts_df.union(stream_df.withColumn("_copies", F.lit(-1)))


def _filter_first_occurrences(batch: DataFrame) -> DataFrame:
    prior_counts_df = batch.groupBy(*batch.drop("_copies").columns).agg(
        F.sum("_copies").alias("_copies")
    )
    return prior_counts_df.filter("_copies = 0").drop("_copies")


def distinct_purchase_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of deduplicated purchases."""
    return AppendTable(spark, output, PURCHASE)


def start_purchase_dedupe(
    purchases: DataFrame, output: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Append each purchase's first occurrence. With no event ID, all five fields form the key."""
    table = distinct_purchase_table(purchases.sparkSession, output)
    counts_df = _with_prior_occurrence_counts(purchases.select(*PURCHASE.names))
    return commit_updates(
        counts_df, table, checkpoint, trigger, derive=_filter_first_occurrences
    )


def clean_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of cleaned transactions from all batches so far."""
    return AppendTable(
        spark, f"{output}/clean", CLEAN_TRANSACTION, cluster_by="transaction_date"
    )


def category_sales_table(spark: SparkSession, output: str) -> SumTable:
    """Return the table of row counts, units and revenue per category of :func:`clean_table`."""
    schema = (
        "category string, row_count long, total_quantity long, total_revenue double"
    )
    return SumTable(spark, f"{output}/category_revenue", schema, keys=["category"])


def start_cleaning(
    raw: DataFrame, output: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Clean a stream of raw transactions with the batch job's rules and aggregate by category."""
    transactions_table = clean_table(raw.sparkSession, output)
    totals_table = category_sales_table(raw.sparkSession, output)

    def update_category_totals() -> None:
        totals_table.follow(
            transactions_table, lambda df: df.groupBy("category").agg(*sales_totals())
        )

    def prepare_new_transactions(batch: DataFrame) -> DataFrame:
        return derive_total_amount(_filter_first_occurrences(batch))

    counts_df = _with_prior_occurrence_counts(
        filter_valid_transactions(raw.select(*RAW_TRANSACTION.names))
    )
    return commit_updates(
        counts_df,
        transactions_table,
        checkpoint,
        trigger,
        prepare_new_transactions,
        then=update_category_totals,
    )
