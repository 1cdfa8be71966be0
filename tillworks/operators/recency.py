"""Compute recency from the latest date in the data, not today, so results are reproducible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.scratch import materialize


def with_age(
    df: DataFrame, date_col: str = "transaction_date", output_col: str = "age"
) -> DataFrame:
    """Materialize ``df`` and add the number of days from ``date_col`` to its overall maximum."""
    materialized = materialize(df, "dated")
    max_epoch_day = materialized.agg(F.unix_date(F.max(date_col))).first()[0]
    return materialized.withColumn(
        output_col, F.lit(max_epoch_day).cast("int") - F.unix_date(date_col)
    )
