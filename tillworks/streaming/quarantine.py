"""Streaming JSON validation: ingest valid purchases and quarantine invalid lines with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from tillworks.functions.lines import parse_json_object
from tillworks.functions.text import has_content
from tillworks.functions.times import parse_event_time
from tillworks.operators.frames import cached
from tillworks.schemas import PURCHASE, build_schema
from tillworks.sources.versioned import AppendTable
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger, for_each_batch


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line`` and set ``verdict`` to its first failed check, or ``ok``."""
    parsed_df = (
        lines.filter(has_content("line"))
        .withColumn("purchase", parse_json_object("line", PURCHASE))
        .select("*", "purchase.*")
    )
    # NaN and Infinity are not valid JSON numbers, but 1e999 is, even though it parses as infinity.
    is_json_number = F.when(F.col("price") < float("inf"), True).otherwise(
        parse_json_object("line", PURCHASE, strict=True).price.isNotNull()
    )
    validation_status = (
        F.when(F.isnull("purchase"), "malformed")
        .when(F.isnull("user_id"), "bad_user")
        .when(F.expr("(price > 0) IS NOT TRUE") | ~is_json_number, "bad_price")
        .when(parse_event_time("timestamp").isNull(), "bad_time")
        .otherwise("ok")
    )
    return parsed_df.withColumn("verdict", validation_status).drop("purchase")


def accepted_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of valid, parsed purchases."""
    return AppendTable(
        spark, f"{output}/landed", build_schema(PURCHASE, source_file=StringType())
    )


def quarantine_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of raw lines that failed validation."""
    schema = "source_file string, verdict string, line string"
    return AppendTable(spark, f"{output}/quarantine", schema)


def start_validation(
    lines: DataFrame, output: str, checkpoint: str, trigger: Trigger = KEEP_RUNNING
) -> StreamingQuery:
    """Route each (source_file, line) row to the accepted or quarantine table, exactly once."""
    valid_table = accepted_table(lines.sparkSession, output)
    invalid_table = quarantine_table(lines.sparkSession, output)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as validated_df:
            valid_table.commit(validated_df.filter("verdict = 'ok'"), batch_id)
            invalid_table.commit(validated_df.filter("verdict != 'ok'"), batch_id)

    return for_each_batch(validate_lines(lines), route_batch, checkpoint, trigger)


def verdict_counts(spark: SparkSession, output: str) -> DataFrame:
    """Count accepted and quarantined lines by ``source_file`` and ``verdict``."""
    accepted_df = (
        accepted_table(spark, output)
        .read()
        .selectExpr("source_file", "'ok' AS verdict")
    )
    lines = accepted_df.union(quarantine_table(spark, output).read().drop("line"))
    return lines.groupBy("source_file", "verdict").agg(F.count("*").alias("line_count"))
