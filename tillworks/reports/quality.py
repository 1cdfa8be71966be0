"""Data quality reports for raw and cleaned transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tillworks.functions.lines import (
    CSV_OPTIONS,
    to_string_schema,
    csv_field_count,
    is_int32,
    is_number,
)
from tillworks.functions.text import has_content
from tillworks.operators.cleaning import (
    nullify_invalid_rows,
    count_row_occurrences,
    derive_total_amount,
    rejection_reason,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ranges import explode_range
from tillworks.operators.screening import with_bloom_match
from tillworks.schemas import RAW_TRANSACTION
from tillworks.session import default_settings, tune_parallelism, get_shuffle_partitions
from tillworks.sources.scratch import materialize

# Rows remaining after each cleaning stage, as SQL aggregates over the distinct raw rows.
_FUNNEL_STAGES = {
    "raw": "coalesce(sum(copies), 0)",
    "distinct": "count(*)",
    "required": "count_if(reason IS DISTINCT FROM 'missing_required')",
    "positive": "count_if(reason IS NULL OR reason = 'bad_date')",
    "dated": "count_if(reason IS NULL)",
}


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Return one row with the raw, clean and removed counts. Duplicates count as removed."""
    counts_df = count_row_occurrences(nullify_invalid_rows(raw)).selectExpr(
        "coalesce(sum(copies), 0) AS raw_count", "count(transaction_id) AS clean_count"
    )
    return counts_df.selectExpr("*", "raw_count - clean_count AS removed_count")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the rows remaining and removed at each cleaning stage, in a single pass."""
    count_exprs = list(_FUNNEL_STAGES.values())
    stage_structs = (
        f"struct({i} AS stage_no, '{stage}' AS stage, {count_exprs[i]} AS rows_left, "
        f"{count_exprs[max(i - 1, 0)]} - {count_exprs[i]} AS rows_removed)"
        for i, stage in enumerate(_FUNNEL_STAGES)
    )
    flagged_df = count_row_occurrences(raw).withColumn("reason", rejection_reason())
    return flagged_df.selectExpr(f"inline(array({', '.join(stage_structs)}))")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every row that cleaning removes, with its rejection ``reason``.

    Among identical rows, all but one are rejected as duplicates. The remaining row, if invalid, is
    labelled with the first rule it fails. Duplicates are counted and then exploded again, so a
    heavily duplicated row does not skew a single task.

    A valid row with a unique hash is clean, so for most rows only the hash is shuffled.
    """
    spark = raw.sparkSession
    tune_parallelism(raw)
    hashed_df = raw.withColumn("_row_hash", F.xxhash64(*raw.columns))
    duplicate_hashes_df = hashed_df.groupBy("_row_hash").count().filter("count > 1")
    # Hash rows are so small that size-based coalescing would put millions in a single task.
    coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(
            get_shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    with default_settings(spark, coalesce_settings):
        duplicate_hashes_df = materialize(duplicate_hashes_df, "repeated")
    candidates_df = with_bloom_match(
        hashed_df, duplicate_hashes_df, ["_row_hash"]
    ).filter(F.col("may_match") | rejection_reason().isNotNull())
    rejected_df = (
        count_row_occurrences(candidates_df.select(*raw.columns))
        .withColumn("reason", rejection_reason())
        .filter("reason IS NOT NULL OR copies > 1")
    )
    exploded_df = explode_range(
        rejected_df, F.expr("IF(reason IS NULL, 2, 1)"), "copies", "copy"
    )
    return exploded_df.selectExpr(
        *raw.columns, "IF(copy = 1, reason, 'duplicate') AS reason"
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile each column: null, blank and distinct counts, top value frequency and max length."""
    columns = rows.columns
    grouped_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    counts_df = rows.groupingSets([[name] for name in columns], *columns).agg(
        grouped_column.alias("_column"), F.count("*").alias("_rows")
    )
    return counts_df.selectExpr(
        f"inline(array({', '.join(map(_column_profile_sql, rows.schema))}))"
    )


def _column_profile_sql(field: StructField) -> str:
    """Build the SQL struct that profiles ``field`` from the value counts of all columns."""
    column = f"`{field.name}`"
    blank_sql, length_sql = "false", "int(NULL)"
    if isinstance(field.dataType, StringType):
        blank_sql = f"trim({column}) = ''"
        length_sql = f"length({column})"
    elif isinstance(field.dataType, DoubleType | FloatType):
        blank_sql = f"isnan({column})"

    def build_count_sql(aggregate: str, condition: str) -> str:
        predicate = f"_column = '{field.name}' AND {condition}"
        return f"coalesce({aggregate}(_rows) FILTER (WHERE {predicate}), 0)"

    return f"""struct(
        '{field.name}' AS column_name,
        {build_count_sql("sum", "true")} AS row_count,
        {build_count_sql("sum", f"{column} IS NULL")} AS null_count,
        {build_count_sql("sum", blank_sql)} AS blank_count,
        count({column}) AS distinct_count,
        {build_count_sql("max", f"{column} IS NOT NULL")} AS top_count,
        max({length_sql}) AS max_length
    )"""


def csv_audit(lines: DataFrame) -> DataFrame:
    """Validate the header of each archived CSV file and count its malformed lines by error type.

    Lines are first grouped by their combination of error flags, leaving a few rows per file. The
    header is then subtracted from the group that contains the file's first non-blank line.
    """
    columns = RAW_TRANSACTION.names
    parsed_fields = F.from_csv("line", to_string_schema(RAW_TRANSACTION), CSV_OPTIONS)
    parsed_df = lines.withColumns(
        {"width": csv_field_count("line"), "cells": parsed_fields}
    )
    error_conditions = {
        "short_lines": F.col("width") < len(columns),
        "long_lines": F.col("width") > len(columns),
        "bad_prices": ~is_number("cells.price"),
        "bad_quantities": ~is_int32("cells.quantity"),
    }
    line_counts_df = parsed_df.groupBy(
        "file_name",
        has_content("line").alias("filled"),
        (F.col("line") == ",".join(columns)).alias("names_columns"),
        *(condition.alias(name) for name, condition in error_conditions.items()),
    ).agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))

    header_line = F.expr("min(IF(filled, first_line, NULL))").over(
        Window.partitionBy("file_name")
    )
    return (
        line_counts_df.withColumn(
            "has_header", F.col("first_line").eqNullSafe(header_line)
        )
        .withColumn("lines", F.expr("IF(filled, lines - int(has_header), 0)"))
        .groupBy("file_name")
        .agg(
            F.expr("any(has_header AND names_columns) AS header_ok"),
            F.sum("lines").alias("data_lines"),
            *(
                F.expr(f"sum(IF({name}, lines, 0)) AS {name}")
                for name in error_conditions
            ),
        )
    )


def id_conflicts(lines: DataFrame) -> DataFrame:
    """Find order ids with multiple customers, multiple dates, or a product on multiple clean rows.

    ``lines`` must be valid order lines but may contain duplicates. Only the lines of candidate ids
    are deduplicated.
    """
    candidates_df = materialize(_find_conflict_candidates(lines), "suspects")
    clean_df = derive_total_amount(
        lookup(lines, candidates_df, ["transaction_id"], "semi").distinct()
    )
    dimensions = ("customer_id", "transaction_date", "product")
    dimension_totals_df = clean_df.groupingSets(
        [["transaction_id", dimension] for dimension in dimensions],
        "transaction_id",
        *dimensions,
    ).agg(F.count("*").alias("lines"), F.sum("total_amount").alias("amount"))
    return (
        dimension_totals_df.groupBy("transaction_id")
        .agg(
            F.expr("sum(lines) FILTER (WHERE customer_id IS NOT NULL) AS row_count"),
            F.count("customer_id").alias("customers"),
            F.count("transaction_date").alias("dates"),
            F.expr("count(product) FILTER (WHERE lines > 1) AS repeated_products"),
            F.expr(
                "sum(amount) FILTER (WHERE customer_id IS NOT NULL) AS total_amount"
            ),
        )
        .filter("customers > 1 OR dates > 1 OR repeated_products > 0")
    )


def _find_conflict_candidates(lines: DataFrame) -> DataFrame:
    """Return the conflicting ids plus a few false positives, using four aggregates per id.

    Each non-null product sets one bit of a 64-bit mask, so a duplicate product results in fewer
    set bits than lines.
    """
    customer_date_hash = "xxhash64(customer_id, transaction_date)"
    product_bit = "IF(product IS NULL, 0, shiftleft(1L, pmod(hash(product), 64)))"
    return (
        lines.groupBy("transaction_id")
        .agg(
            F.expr(f"min({customer_date_hash}) < max({customer_date_hash}) AS reused"),
            F.expr(f"bit_count(bit_or({product_bit})) < count(product) AS repeated"),
        )
        .filter("reused OR repeated")
        .select("transaction_id")
    )


def delivery_drift(raw: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Measure each delivery's drift from the ``raw`` history to catch bad exports before loading.

    ``category_shift`` is the share of a delivery's rows that would have to change category to match
    the historical distribution (total variation distance): 0 if identical, 1 if disjoint.
    """
    count_exprs = [
        F.count("*").alias("row_count"),
        F.count(rejection_reason()).alias("invalid_rows"),
    ]
    history_df = materialize(raw.groupBy("category").agg(*count_exprs), "history")
    total_count, invalid_count = history_df.agg(
        F.sum("row_count"), F.sum("invalid_rows")
    ).first()
    baseline_df = history_df.select(
        "category", (F.col("row_count") / (total_count or 1)).alias("usual_share")
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("delivery_no")
    )
    delivery_counts_df = deliveries_df.groupBy("delivery_no", "category").agg(
        *count_exprs
    )
    return (
        lookup(delivery_counts_df.withColumn("share", share), baseline_df, ["category"])
        .groupBy("delivery_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("sum(invalid_rows) / sum(row_count) AS invalid_share"),
            F.lit(invalid_count / total_count if total_count else None)
            .cast("double")
            .alias("usual_invalid_share"),
            F.expr(
                "sum(greatest(share - coalesce(usual_share, 0), 0)) AS category_shift"
            ),
        )
    )
