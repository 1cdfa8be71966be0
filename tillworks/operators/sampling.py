"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.sources.scratch import materialize

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    one_in: int = 100,
    at_least: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Sample one in every ``one_in`` distinct rows per stratum, with a minimum of ``at_least``.

    Each sampled row gets a ``weight``: its stratum's size divided by the sample size. The rows
    with the lowest content hashes are selected, so the result is independent of row order and
    partitioning. They are located with a histogram of the hash's leading bits, and only the
    buckets that contribute to the sample are sorted, each independently.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    bucket = F.shiftright(row_hash, 64 - _BUCKET_BITS).alias("_bucket")
    stratum_window = Window.partitionBy(stratum_col)
    sample_size = (
        f"least(_rows, greatest({at_least}, (_rows + {one_in - 1}) div {one_in}))"
    )
    sample_buckets = (
        df.distinct()
        .groupBy(stratum_col, bucket)
        .agg(F.count("*").alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_bucket")) - F.col("_size"),
        )
        .withColumn("_rows", F.sum("_size").over(stratum_window))
        .withColumn("_quota", F.expr(sample_size))
        .filter("_before < _quota")
    )
    keys = [stratum_col, "_bucket"]
    bucket_window = Window.partitionBy(*keys).orderBy(row_hash, *df.columns)
    return (
        lookup(
            df.select("*", bucket),
            materialize(sample_buckets, "buckets"),
            keys,
            "inner",
        )
        .distinct()
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter("_before + _place <= _quota")
        .selectExpr(*df.columns, "_rows / _quota AS weight")
    )
