"""Repeat-purchase propensity model.

A logistic regression is trained on features and labels from one period earlier, then applied to
the current features. This prevents data leakage from the prediction period.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.recency import with_age
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

# The last feature is recency relative to the customer's average interval between orders.
_FEATURES = (
    "recency",
    "tenure",
    "past_orders",
    "recent_orders",
    "recency * past_orders / (tenure + 1)",
)


class PropensityResult(NamedTuple):
    """Per-customer probabilities and their ROC AUC, which is None unless both classes occur."""

    customers: DataFrame
    area_under_roc: float | None


def predict_repeat_purchases(lines: DataFrame, days: int = 90) -> DataFrame:
    """Predict each customer's probability of buying within ``days`` after the last valid line."""
    return _score_customers(lines, 0, days).select(
        "customer_id", "past_orders", "probability"
    )


def backtest_repeat_purchases(lines: DataFrame, days: int = 90) -> PropensityResult:
    """Backtest on existing customers, holding out the last ``days`` of the valid order lines."""
    scored = _score_customers(lines, days, days)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return PropensityResult(
        scored.selectExpr(
            "customer_id", "past_orders", "label = 1 AS bought_again", "probability"
        ),
        evaluator.evaluate(scored) if _has_both_classes(scored) else None,
    )


def _score_customers(lines: DataFrame, days_ago: int, days: int) -> DataFrame:
    """Compute each customer's ``probability`` using only data available as of ``days_ago``."""
    orders = with_age(
        lines.select("customer_id", "transaction_id", "transaction_date").distinct()
    )
    training_df, scoring_df = run_concurrently(
        lines.sparkSession,
        lambda: materialize(
            _build_features_as_of(orders, days_ago + days, days), "training"
        ),
        lambda: materialize(_build_features_as_of(orders, days_ago, days), "customers"),
    )
    return scoring_df.withColumn("probability", _fit_probability_expr(training_df))


def _build_features_as_of(orders: DataFrame, days_ago: int, days: int) -> DataFrame:
    """Build customer features as of ``days_ago``, labelled by any purchase in the next ``days``."""
    return (
        orders.withColumn("age", F.col("age") - days_ago)
        .filter(f"age >= {-days}")
        .groupBy("customer_id", "transaction_id")
        .agg(
            F.expr("min(IF(age >= 0, age, NULL)) AS last_seen"),
            F.expr("max(age) AS first_seen"),
            F.expr("max(age < 0) AS came_later"),
        )
        .groupBy("customer_id")
        .agg(
            F.expr("min(last_seen) AS recency"),
            F.expr("max(first_seen) AS tenure"),
            F.expr("count(last_seen) AS past_orders"),
            F.expr(f"count_if(last_seen < {days}) AS recent_orders"),
            F.expr("double(max(came_later)) AS label"),
        )
        .filter("past_orders > 0")
    )


def _fit_probability_expr(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, constant unless both classes occur."""
    if not _has_both_classes(training_df):
        return F.lit(training_df.selectExpr("coalesce(max(label), 0.5D)").first()[0])
    log_features = [F.expr(f"log1p({feature})") for feature in _FEATURES]
    features_df = training_df.withColumn(
        "features", array_to_vector(F.array(*log_features))
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(features_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (x * weight for x, weight in zip(log_features, weights)), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def _has_both_classes(customers: DataFrame) -> bool:
    return bool(customers.selectExpr("min(label) < max(label)").first()[0])
