"""Streaming anomaly detection that scores each purchase against the purchase history.

The model counts how often each value occurs in each context, such as a price band for a product
or a city for a user. Each micro-batch is scored before it updates the model, so a burst of
anomalous purchases cannot skew its own baseline. Features are scaled so that a value of 1 in any
one of them reaches the default review threshold.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType

from tillworks.operators.joins import lookup
from tillworks.operators.purchases import with_event_time
from tillworks.schemas import PURCHASE, build_schema
from tillworks.session import run_concurrently
from tillworks.sources.versioned import AppendTable, SumTable
from tillworks.streaming.sinks import KEEP_RUNNING, Trigger, for_each_batch

REVIEW_THRESHOLD = 1.0

_BANDS_PER_DOUBLING = 4
_PRICE_BAND = f"IF(price > 0 AND price < double('inf'), floor(log2(price) * {_BANDS_PER_DOUBLING}), NULL)"
# Prior weight: in contexts with few purchases, prices are assumed to vary by about a factor of two.
_PRIOR_PURCHASES = 3
# Additive smoothing pseudocount for unseen values.
_SMOOTHING_COUNT = 0.1
# A learned feature triggers a review at these log odds of the typical versus the observed value.
_REVIEW_LOG_ODDS = 6
# Non-positive or infinite prices are anomalous regardless of history. A missing price scores half.
_PRICE_VALIDITY_SCORE = """CASE WHEN price IS NULL OR isnan(price) THEN 0.5D
                         WHEN price <= 0 OR price = double('inf') THEN 1D ELSE 0D END"""


def _distance_log_odds(profile: Column, band: Column) -> Column:
    """Return log odds of a typical price versus this one, assuming Laplace-distributed log prices."""
    return F.abs(band - profile.median) / profile.spread - 1


def _rarity_log_odds(profile: Column, value: Column) -> Column:
    """Return log odds of the most frequent value versus ``value``."""
    return _smoothed_log_ratio(value, profile.counts[value], profile.most)


def _smoothed_log_ratio(value: Column, count: Column, max_count: Column) -> Column:
    observed_count = F.when(value.isNotNull(), F.coalesce(count, F.lit(0)))
    return F.ln((max_count + _SMOOTHING_COUNT) / (observed_count + _SMOOTHING_COUNT))


def _scale_log_odds(log_odds: Column) -> Column:
    return F.greatest(log_odds / _REVIEW_LOG_ODDS, F.lit(0.0))


class _Feature(NamedTuple):
    name: str
    value: str
    log_odds: Callable[[Column, Column], Column]


_FEATURES_BY_CONTEXT = {
    "product": [_Feature("price_for_product", _PRICE_BAND, _distance_log_odds)],
    "user_id": [_Feature("price_for_user", _PRICE_BAND, _distance_log_odds)],
    "city": [_Feature("hour_for_city", "hour(event_time)", _rarity_log_odds)],
}
_FEATURE_COLUMNS = [
    "price_for_product",
    "price_for_user",
    "city_for_user",
    "hour_for_city",
    "kind_of_price",
]
# Unlike bands and hours, cities have unbounded cardinality, so their counts stay as rows instead
# of being collected into a profile.
_USER_CITY_KEYS = ["user_id", "city"]


def score_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table of purchases with features, their L2 norm ``score`` and the top feature."""
    feature_types = dict.fromkeys(_FEATURE_COLUMNS, DoubleType())
    schema = build_schema(
        PURCHASE,
        **feature_types,
        score=DoubleType(),
        reason=StringType(),
        review=BooleanType(),
    )
    return AppendTable(spark, f"{output}/scores", schema)


def start_anomaly_scoring(
    purchases: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger = KEEP_RUNNING,
    review_score: float = REVIEW_THRESHOLD,
) -> StreamingQuery:
    """Score each micro-batch, then update the model. Later purchases never change a score.

    A learned feature is 0 if its input is missing or its context has no history (cold start).
    """
    spark = purchases.sparkSession
    scores = score_table(spark, output)
    count_tables = {
        context: _get_count_table(spark, output, context)
        for context in _FEATURES_BY_CONTEXT
    }
    user_city_table = _get_user_city_table(spark, output)

    def score_and_update(batch: DataFrame, batch_id: int) -> None:
        scored = batch
        for context, count_table in count_tables.items():
            scored = _with_context_features(
                scored, context, _read_historical_counts(count_table, batch, context)
            )
        scored = _with_user_city_rarity(
            scored, _read_historical_counts(user_city_table, batch, "user_id")
        )
        # Commit scores first, so a replayed batch is never scored against counts that include it.
        scores.commit(_with_anomaly_score(scored, review_score), batch_id)
        count_updates = (
            partial(table.commit, _counts(batch, c), batch_id)
            for c, table in count_tables.items()
        )
        user_city_counts = (
            batch.select(*_USER_CITY_KEYS).na.drop().groupBy(*_USER_CITY_KEYS).count()
        )
        run_concurrently(
            spark,
            *count_updates,
            partial(user_city_table.commit, user_city_counts, batch_id),
        )

    events = with_event_time(purchases.select(*PURCHASE.names))
    return for_each_batch(events, score_and_update, checkpoint, trigger)


def _get_count_table(spark: SparkSession, output: str, context: str) -> SumTable:
    keys = {
        context: PURCHASE[context].dataType,
        "facet": StringType(),
        "value": IntegerType(),
    }
    schema = build_schema(**keys, count=LongType())
    return SumTable(
        spark, f"{output}/model/{context}", schema, list(keys), cluster_by=context
    )


def _get_user_city_table(spark: SparkSession, output: str) -> SumTable:
    schema = build_schema(
        **{key: PURCHASE[key].dataType for key in _USER_CITY_KEYS}, count=LongType()
    )
    return SumTable(
        spark,
        f"{output}/model/user_city",
        schema,
        _USER_CITY_KEYS,
        cluster_by="user_id",
    )


def _read_historical_counts(
    count_table: SumTable, batch: DataFrame, context: str
) -> DataFrame:
    """Read the stored counts for the ``context`` keys present in ``batch``."""
    batch_keys = batch.select(context).distinct()
    return count_table.read(
        narrow=partial(lookup, table=batch_keys, keys=[context], how="semi")
    )


def _counts(purchases: DataFrame, context: str) -> DataFrame:
    """Count the occurrences of each feature value per ``context`` key."""
    feature_structs = ", ".join(
        f"struct('{feature.name}' AS facet, int({feature.value}) AS value)"
        for feature in _FEATURES_BY_CONTEXT[context]
    )
    observations = purchases.selectExpr(
        context, f"inline(array({feature_structs}))"
    ).na.drop()
    return observations.groupBy(*observations.columns).count()


def _with_context_features(
    purchases: DataFrame, context: str, counts: DataFrame
) -> DataFrame:
    """Add the feature columns for one context using a single join against its profiles."""
    features = _FEATURES_BY_CONTEXT[context]
    pivot_exprs = (
        F.expr(f"first(profile) FILTER (WHERE facet = '{f.name}') {f.name}")
        for f in features
    )
    profiles = _build_profiles(counts, context).groupBy(context).agg(*pivot_exprs)
    log_odds = {
        f.name: f.log_odds(F.col(f.name), F.expr(f"int({f.value})")) for f in features
    }
    return lookup(purchases, profiles, [context]).withColumns(
        {name: _scale_log_odds(odds) for name, odds in log_odds.items()}
    )


def _with_user_city_rarity(purchases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the rarity of each purchase's city relative to the user's most frequent city."""
    max_counts = counts.groupBy("user_id").agg(F.max("count").alias("most"))
    joined = lookup(lookup(purchases, max_counts, ["user_id"]), counts, _USER_CITY_KEYS)
    log_odds = _smoothed_log_ratio(F.col("city"), F.col("count"), F.col("most"))
    return joined.withColumn("city_for_user", _scale_log_odds(log_odds)).drop(
        "count", "most"
    )


def _build_profiles(counts: DataFrame, context: str) -> DataFrame:
    """Compute counts, maximum count, median and mean absolute deviation per context and feature."""
    window = Window.partitionBy(context, "facet")
    count, value = F.col("count"), F.col("value")
    in_upper_half = 2 * F.sum(count).over(window.orderBy(value)) >= F.sum(count).over(
        window
    )
    total_deviation = F.sum(count * F.abs(value - F.col("median")))
    total_deviation += _PRIOR_PURCHASES * _BANDS_PER_DOUBLING
    spread = total_deviation / (F.sum(count) + _PRIOR_PURCHASES)
    profile = F.struct(
        F.map_from_entries(F.collect_list(F.struct(value, count))).alias("counts"),
        F.max(count).alias("most"),
        F.max("median").alias("median"),
        F.greatest(spread, F.lit(1)).alias("spread"),
    )
    return (
        counts.repartition(context)
        .withColumn("upper_value", F.when(in_upper_half, value))
        .withColumn("median", F.min("upper_value").over(window))
        .groupBy(context, "facet")
        .agg(profile.alias("profile"))
    )


def _with_anomaly_score(scored: DataFrame, review_score: float) -> DataFrame:
    sum_of_squares = " + ".join(
        f"{feature} * {feature}" for feature in _FEATURE_COLUMNS
    )
    feature_structs = ", ".join(
        f"struct({feature} AS size, '{feature}' AS facet)"
        for feature in _FEATURE_COLUMNS
    )
    return (
        scored.withColumn("kind_of_price", F.expr(_PRICE_VALIDITY_SCORE))
        .withColumn("score", F.expr(f"sqrt({sum_of_squares})"))
        .withColumn(
            "reason", F.expr(f"IF(score > 0, greatest({feature_structs}).facet, NULL)")
        )
        .withColumn("review", F.col("score") >= review_score)
    )
