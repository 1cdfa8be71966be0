"""RFM customer segmentation: k-means on standardised log recency, frequency and spend."""

import sys
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.reports.customers import customer_activity
from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

_RFM_COLUMNS = ("recency_days", "frequency", "spend")
_FEATURE_COLUMNS = ("x", "y", "z")
_RESTARTS = 3


def customer_segments(clean: DataFrame, k: int = 5, seed: int = 0) -> DataFrame:
    """Return each customer's activity and ``segment``, from 0 (lowest spend) to k - 1."""
    customers = customer_activity(clean)
    points = _standardize_features(customers)
    distinct_points = _deduplicate_points(points)
    if distinct_points.count() < 2:
        return customers.withColumn("segment", F.lit(0))

    fit_jobs = (
        partial(_fit_kmeans, distinct_points, k, seed + restart)
        for restart in range(_RESTARTS)
    )
    model = min(
        run_concurrently(clean.sparkSession, *fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    centroids = [tuple(reversed(centroid)) for centroid in model.clusterCenters()]
    spend_ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(
        points.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))
    )
    return predictions.select(
        *customers.columns, spend_ranks[F.col("prediction")].alias("segment")
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add the z-score of each log RFM metric. Infinite spend is capped at the largest float."""
    log_exprs = [
        f"ln(1 + least(double({metric}), {sys.float_info.max}D))"
        for metric in _RFM_COLUMNS
    ]
    stats = customers.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    )
    return customers.withColumns(
        {
            feature: (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
            for feature, expr, (mean, stddev) in zip(
                _FEATURE_COLUMNS, log_exprs, stats.first()
            )
        }
    )


def _deduplicate_points(points: DataFrame) -> DataFrame:
    """Return the distinct feature vectors, each weighted by its customer count."""
    point_counts = points.groupBy(*_FEATURE_COLUMNS).agg(
        F.count("*").alias("customers")
    )
    features = array_to_vector(F.array(*_FEATURE_COLUMNS)).alias("features")
    return materialize(point_counts.select(features, "customers"), "points")


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=k, seed=seed, weightCol="customers", initSteps=4, maxIter=100, tol=0.005
    )
    return kmeans.fit(points)
