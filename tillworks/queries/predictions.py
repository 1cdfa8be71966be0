"""ML queries trained on the source tables. Holdout evaluation metrics are logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    anomalies,
    categories,
    forecast,
    propensity,
    recommendations,
    segments,
)
from tillworks.queries import _inputs

log = logging.getLogger(__name__)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments.

    Unlike rule-based scores, the segments are learned from the data.
    """
    return segments.customer_segments(_inputs.clean(spark, data_dir))


def category_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per category for the last four weeks.

    The model is trained only on earlier days, so this backtest measures out-of-sample accuracy.
    """
    result = forecast.backtest_revenue(_inputs.clean(spark, data_dir))
    log.info(
        "Absolute error %s, against %s for a flat mean",
        result.error,
        result.baseline_error,
    )
    return result.forecasts


def category_revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category for the four weeks after the data ends."""
    return forecast.forecast_revenue(_inputs.clean(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products to each customer.

    The last 90 days are held out to evaluate the model against a popularity baseline.
    """
    result = recommendations.backtest_recommendations(
        _inputs.load_valid_transactions(spark, data_dir)
    )
    customer_count = max(result.testable_customers, 1)
    log.info(
        "Hit rate %.3f, against %.3f for the most popular products",
        result.hits / customer_count,
        result.popularity_hits / customer_count,
    )
    return result.lists


def repeat_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each existing customer's purchase probability and outcome for the last 90 days.

    Customers with many past orders and a low probability are at risk of churn.
    """
    result = propensity.backtest_repeat_purchases(
        _inputs.load_valid_transactions(spark, data_dir)
    )
    log.info("Area under the ROC curve: %s", result.area_under_roc)
    return result.customers


def product_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name alone.

    This labels uncategorized products. A quarter of the labeled ones are held out for evaluation.
    """
    result = categories.classify_products(_inputs.clean(spark, data_dir))
    log.info("Accuracy on held-out products: %s", result.accuracy)
    return result.products


def purchase_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each purchase as it arrives.

    ``reason`` names the most anomalous feature, and ``review`` flags purchases for manual review.
    Purchases are streamed in eight micro-batches; the first has no history to use as a baseline.
    """
    job = anomalies.start_anomaly_scoring
    output = _inputs.stream_purchases(spark, data_dir, job, micro_batches=8)
    return anomalies.score_table(spark, output).read()
