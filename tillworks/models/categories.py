"""Predict product categories from product names.

Each word votes for the categories it appears in, weighted by the squared fraction of its products
in each category. Words that identify a product type therefore outweigh brand and model names,
which span many categories. Training is a count aggregation and prediction is a join.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.text import extract_words
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import ranking_order
from tillworks.reports.catalog import most_common_categories
from tillworks.sources.scratch import materialize

# Hold out a quarter of the products by name hash, so the split is deterministic.
_HOLDOUT_PREDICATE = "left(md5(product), 1) IN ('0', '1', '2', '3')"


class ClassificationResult(NamedTuple):
    """The predicted category of each product and the accuracy on the held-out set."""

    products: DataFrame
    accuracy: float | None


def classify_products(clean: DataFrame) -> ClassificationResult:
    """Train on three quarters of the labelled products and predict a category for all products."""
    products = most_common_categories(clean).selectExpr(
        "product",
        "category AS known_category",
        f"category IS NOT NULL AND {_HOLDOUT_PREDICATE} AS held_out",
    )
    products = materialize(products, "products")
    training = products.filter(
        "known_category IS NOT NULL AND NOT held_out"
    ).selectExpr("product", "known_category AS category")
    category_counts = training.groupBy("category").count()
    majority_class = category_counts.orderBy(
        *ranking_order("count", "category")
    ).first()
    fallback = F.lit(majority_class.category if majority_class else None)

    predictions = products.join(
        _predict_categories(products, _compute_word_votes(training)), "product", "left"
    ).select(
        *products.columns, F.coalesce("winner", fallback).alias("predicted_category")
    )
    predictions = materialize(predictions, "predictions")
    accuracy_expr = "avg(int(predicted_category <=> known_category))"
    return ClassificationResult(
        predictions, predictions.filter("held_out").selectExpr(accuracy_expr).first()[0]
    )


def _by_word(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "word", F.explode(F.array_distinct(extract_words("product")))
    )


def _compute_word_votes(training: DataFrame) -> DataFrame:
    """Compute votes as integers so ties are exact. The +1 smoothing down-weights rare words."""
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return (
        _by_word(training)
        .groupBy("word", "category")
        .count()
        .select("word", "category", F.floor(share * share * 1000).alias("votes"))
        .filter("votes > 0")
    )


def _predict_categories(products: DataFrame, votes: DataFrame) -> DataFrame:
    return (
        lookup(_by_word(products), votes, ["word"], "inner")
        .groupBy("product", "category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product")
        .agg(F.expr("min_by(category, struct(-votes, category)) AS winner"))
    )
