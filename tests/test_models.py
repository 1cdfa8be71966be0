"""Tests for model quality on held-out data and for data leakage into training."""

import hashlib
import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import shop
from tests.compare import assert_same_rows, collect_rows, sql_rows
from tillworks.models import anomalies
from tillworks.models.categories import classify_products
from tillworks.models.forecast import backtest_revenue, forecast_revenue
from tillworks.models.propensity import backtest_repeat_purchases
from tillworks.models.recommendations import (
    MIN_CONFIDENCE,
    backtest_recommendations,
    learn,
    recommend,
)
from tillworks.models.segments import customer_segments
from tillworks.operators.cleaning import clean_transactions
from tillworks.queries import predictions
from tillworks.schemas import PURCHASE
from tillworks.sources.tables import load_table
from tillworks.streaming.files import watch_parquet
from tillworks.streaming.sinks import DRAIN

CLEAN_WITH_AGE_SQL = "SELECT *, (SELECT max(transaction_date) FROM clean) - transaction_date AS age FROM clean"


@pytest.fixture(scope="module")
def clean(spark, sample_dir):
    return clean_transactions(load_table(spark, sample_dir, "raw_transactions"))


def drop_recent_days_except_last(clean, days: int):
    """Drop the last ``days`` days of rows, keeping the final day to preserve the date range."""
    age = F.datediff(
        F.lit(clean.agg(F.max("transaction_date")).first()[0]), "transaction_date"
    )
    return clean.where((age >= days) | (age == 0))


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_cost_is_close_to_best_of_ten_kmeans_runs(clean):
    segments_pdf = customer_segments(clean).toPandas()
    points = np.log1p(
        segments_pdf[["recency_days", "frequency", "spend"]].to_numpy(float)
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    costs = []
    for seed in range(10):
        labels = np.random.default_rng(seed).integers(5, size=len(points))
        for _ in range(100):
            labels = squared_distances(points, labels).argmin(axis=1)
        costs.append(squared_distances(points, labels).min(axis=1).sum())

    segments = segments_pdf.segment.to_numpy()
    distances = squared_distances(points, segments)
    assert set(segments) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.97
    assert distances[np.arange(len(points)), segments].sum() <= 1.1 * min(costs)
    assert np.log1p(segments_pdf.spend).groupby(segments).mean().is_monotonic_increasing


@pytest.mark.parametrize(
    "prices", [[5.0, 5.0], [1.0, 1.0, 1.01, 1.02, 1.03, shop.INFINITY]]
)
def test_small_input_gets_one_segment_per_distinct_spend(spark, tmp_path, prices):
    rows = [
        ("T", f"C{n}", "P", "K", price, 1, "2024-01-01")
        for n, price in enumerate(prices)
    ]
    result_df = predictions.customer_segments(
        spark, shop.write_tables(tmp_path, raw_transactions=rows)
    )
    expected = {(price, segment) for segment, price in enumerate(sorted(set(prices)))}
    assert set(collect_rows(result_df.select("spend", "segment"))) == expected


def test_forecast_beats_mean_baseline_without_leakage(clean):
    result = backtest_revenue(clean)
    forecasts_pdf = result.forecasts.toPandas()
    assert result.error == pytest.approx(
        (forecasts_pdf.actual - forecasts_pdf.forecast).abs().sum()
    )
    assert result.error < result.baseline_error
    assert set(forecasts_pdf.groupby("category", dropna=False).size()) == {28}
    masked_result_df = backtest_revenue(
        drop_recent_days_except_last(clean, 28)
    ).forecasts
    assert_same_rows(
        collect_rows(masked_result_df.drop("actual")),
        collect_rows(result.forecasts.drop("actual")),
    )


def test_forecast_error_is_20_percent_below_baseline_with_more_history(
    spark, data_root
):
    raw_df = load_table(spark, f"{data_root}/sf0.1", "raw_transactions")
    result = backtest_revenue(clean_transactions(raw_df))
    assert result.error <= 0.8 * result.baseline_error


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    daily_df = spark.range(70).selectExpr(
        "string(NULL) AS category",
        "date_add(DATE '2024-01-01', int(id)) AS transaction_date",
        "IF(id = 60, double('inf'), 10D * (id % 7 + 1)) AS total_amount",
    )
    forecasts = (
        forecast_revenue(daily_df, horizon=8).orderBy("transaction_date").collect()
    )
    assert [row.forecast for row in forecasts] == pytest.approx(
        [10, 20, 30, 40, 50, 60, 70, 10]
    )


def test_propensity_model_meets_auc_threshold_without_leakage(clean, sample_dir):
    result = backtest_repeat_purchases(clean)
    expected = sql_rows(
        sample_dir,
        "SELECT customer_id, count(DISTINCT transaction_id) FILTER (age >= 90), min(age) < 90 "
        f"FROM ({CLEAN_WITH_AGE_SQL}) GROUP BY ALL HAVING max(age) >= 90",
    )
    assert_same_rows(collect_rows(result.customers.drop("probability")), expected)

    scores_pdf = result.customers.toPandas()
    positives = scores_pdf.bought_again.sum()
    negatives = (~scores_pdf.bought_again).sum()
    auc = (
        scores_pdf.probability.rank()[scores_pdf.bought_again].mean()
        - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.8 and result.area_under_roc == pytest.approx(auc, abs=0.01)
    assert scores_pdf.probability.mean() == pytest.approx(
        scores_pdf.bought_again.mean(), abs=0.1
    )

    masked_result_df = backtest_repeat_purchases(
        drop_recent_days_except_last(clean, 90)
    ).customers
    joined_pdf = scores_pdf.merge(
        masked_result_df.toPandas(), on="customer_id", how="outer"
    )
    assert np.allclose(joined_pdf.probability_x, joined_pdf.probability_y, atol=1e-6)


def test_repeat_buyers_have_higher_propensity_than_one_time_buyers(spark, tmp_path):
    def make_row(customer, day):
        return (
            f"T{day}",
            customer,
            None,
            None,
            1.0,
            1,
            str(date(2024, 1, 1) + timedelta(day)),
        )

    rows = [
        make_row(customer, day)
        for customer in ("", "a", "b")
        for day in range(0, 361, 20)
    ]
    rows += [make_row(f"once {day}", day) for day in range(0, 250, 10)] * 2 + [
        make_row("newcomer", 355)
    ]
    data_dir = shop.write_tables(tmp_path, raw_transactions=rows)
    customers = predictions.repeat_purchase_propensity(spark, data_dir).collect()
    assert Counter(
        (c.past_orders, c.bought_again, c.probability > 0.5) for c in customers
    ) == {
        (14, True, True): 3,
        (1, False, False): 25,
    }


def test_unlabeled_products_are_classified_by_tokens_or_majority_class(spark, tmp_path):
    labeled = {f"Acme Kettle {n}": "Kitchen" for n in range(30)}
    labeled |= {f"Acme Lamp {n}": "007" for n in range(12)}
    unlabeled = {
        "ZENITH  LAMP": "007",
        "Acme kettle, 2l": "Kitchen",
        "": "Kitchen",
        "42": "Kitchen",
    }
    rows = [
        ("T", "C", name, labeled.get(name, ""), 1.0, 1, "2024-01-01")
        for name in labeled | unlabeled
    ]
    data_dir = shop.write_tables(tmp_path, raw_transactions=rows)
    products_df = predictions.product_category_classifier(spark, data_dir)
    assert (
        dict(collect_rows(products_df.select("product", "predicted_category")))
        == labeled | unlabeled
    )


def test_classifier_meets_accuracy_threshold_without_label_leakage(clean, sample_dir):
    result = classify_products(clean)
    products_pdf = result.products.toPandas().set_index("product")
    labels = dict(
        sql_rows(sample_dir, "FROM usual_categories WHERE product IS NOT NULL")
    )
    held_out = [
        name for name in labels if hashlib.md5(name.encode()).hexdigest()[0] in "0123"
    ]
    assert products_pdf.known_category.dropna().to_dict() == labels
    assert set(products_pdf.index[products_pdf.held_out]) == set(held_out)
    assert set(products_pdf.predicted_category) <= set(
        products_pdf.known_category[~products_pdf.held_out].dropna()
    )
    accuracy = np.mean(
        [products_pdf.predicted_category[name] == labels[name] for name in held_out]
    )
    assert accuracy >= 0.85 and result.accuracy == pytest.approx(accuracy)

    masked_category = F.when(F.col("product").isin(held_out), "Hidden").otherwise(
        F.col("category")
    )
    masked_result_df = classify_products(
        clean.withColumn("category", masked_category)
    ).products
    predicted = dict(
        collect_rows(masked_result_df.select("product", "predicted_category"))
    )
    assert predicted == dict(products_pdf.predicted_category)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recommendations_are_unpurchased_complete_and_ranked(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_products = defaultdict(set)
    test_products = defaultdict(set)
    purchases_sql = f"SELECT customer_id, product, age FROM ({CLEAN_WITH_AGE_SQL}) WHERE product IS NOT NULL"
    for customer, product, age in sql_rows(data_dir, purchases_sql):
        (train_products if age >= 90 else test_products)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    by_popularity = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    raw_df = load_table(spark, data_dir, "raw_transactions")
    result = backtest_recommendations(clean_transactions(raw_df))
    recommended = defaultdict(list)
    for row in result.lists.orderBy(F.desc("score"), "product").collect():
        recommended[row.customer_id].append(row.product)
        assert row.position == len(recommended[row.customer_id]) and math.isfinite(
            row.score
        )
    assert set(recommended) <= set(train_products)

    eligible_customers = hits = popularity_hits = 0
    for customer, products in train_products.items():
        candidates = [product for product in by_popularity if product not in products]
        assert (
            len(set(recommended[customer]) & set(candidates))
            == len(recommended[customer])
            == len(candidates[:10])
        )
        eligible_customers += bool(test_products[customer] - products)
        hits += not test_products[customer].isdisjoint(recommended[customer])
        popularity_hits += not test_products[customer].isdisjoint(candidates[:10])
    assert result[1:] == (eligible_customers, hits, popularity_hits)
    if tables == "sample_dir":
        assert hits >= 1.25 * popularity_hits


def test_large_orders_produce_rules_without_enumerating_pairs(spark):
    """The two large orders share a billion product pairs, too many to enumerate in this test."""
    large_orders_df = spark.range(50_000).selectExpr(
        "explode(array('A', 'B')) AS order", "id AS product"
    )
    small_orders_df = spark.createDataFrame(
        [("C", 7), ("C", 8), ("D", 7)], "order string, product long"
    )
    lines_df = large_orders_df.union(small_orders_df).selectExpr(
        "order AS transaction_id", "order AS customer_id", "string(product) AS product"
    )
    model = learn(lines_df)
    assert model.rules.count() == 2
    top_df = recommend(model, k=1).select("customer_id", "product")
    assert sorted(collect_rows(top_df)) == [("C", "0"), ("D", "8")]
    assert model.bundle_rules.count() == 50_000


def create_order_lines_df(spark, orders: dict):
    """Create one row per product in each order, using the order ID as the customer ID."""
    rows = [
        (order_id, order_id, product)
        for order_id, products in orders.items()
        for product in products
    ]
    return spark.createDataFrame(
        rows, "transaction_id string, customer_id string, product string"
    )


@pytest.mark.parametrize("count, size", [(1000, 130), (2, 38)])
def test_recommends_products_that_cooccur_only_in_large_orders(spark, count, size):
    orders = {
        f"T{n}": ["A", "B", *(f"{n}-{i}" for i in range(size - 2))]
        for n in range(count)
    }
    recommendations_df = recommend(
        learn(create_order_lines_df(spark, orders | {"single": ["A"]})), k=1
    )
    (top_row,) = recommendations_df.where("customer_id = 'single'").collect()
    assert (top_row.product, top_row.score) == (
        "B",
        pytest.approx(count / (count + 6), abs=1e-6),
    )


def test_recommendations_match_brute_force_for_mixed_order_sizes(spark):
    rng = random.Random(3)
    products = [f"P{n}" for n in range(320)]
    sizes = [128, 129, 140, 200, 260, *(rng.randint(1, 6) for _ in range(150))]
    orders = {f"T{n}": set(rng.sample(products, size)) for n, size in enumerate(sizes)}
    popular_product = min(orders["T2"] & orders["T3"] & orders["T4"])
    orders |= {f"S{n}": {popular_product, rng.choice(products)} for n in range(250)}
    item_counts = Counter(product for order in orders.values() for product in order)
    pair_counts = Counter(
        (left, right) for order in orders.values() for left in order for right in order
    )

    def score_rule(antecedent, consequent):
        confidence = (
            pair_counts[antecedent, consequent] * 10**6 // (item_counts[antecedent] + 5)
        )
        return confidence * (
            pair_counts[antecedent, consequent] >= 2
            and confidence >= MIN_CONFIDENCE * 10**6
        )

    expected = {}
    for customer_id, order in orders.items():
        scores = {
            item: sum(score_rule(purchased, item) for purchased in order)
            for item in item_counts.keys() - order
        }
        top_items = sorted(
            scores, key=lambda item: (-scores[item], -item_counts[item], item)
        )[:10]
        expected |= {(customer_id, item): scores[item] for item in top_items}
    actual = {
        (row.customer_id, row.product): round(row.score * 10**6)
        * (row.score >= MIN_CONFIDENCE)
        for row in recommend(learn(create_order_lines_df(spark, orders))).collect()
    }
    assert actual == expected


@pytest.mark.parametrize(
    "query, report",
    [
        (predictions.category_revenue_forecast, "Absolute error"),
        (predictions.product_recommendations, "Hit rate"),
        (predictions.repeat_purchase_propensity, "Area under the ROC curve"),
        (predictions.product_category_classifier, "Accuracy on held-out products"),
    ],
)
def test_each_model_logs_its_evaluation_metric(
    spark, awkward_dir, caplog, query, report
):
    with caplog.at_level(logging.INFO, "tillworks"):
        query(spark, awkward_dir)
    (record,) = (
        record for record in caplog.records if record.name == predictions.__name__
    )
    assert record.getMessage().startswith(report)


def test_single_feature_anomalies_are_flagged_even_in_a_burst(spark, tmp_path):
    rng = random.Random(5)
    noon = "2025-06-17 12:00:00"

    def make_normal_purchase(user_id):
        product, price = rng.choice(
            [("Cable", 10), ("Lamp", 40), ("Chair", 80)][: user_id + 1]
        )
        timestamp = f"2025-06-17 {rng.randrange(9, 18):02}:00:00"
        return (
            user_id,
            product,
            price * rng.uniform(0.9, 1.1),
            f"City {user_id % 3}",
            timestamp,
        )

    # Each synthetic anomaly is unusual in one feature. The first occurs 300 times.
    burst_row = (None, "Cable", 200.0, "City 1", noon)
    expected_anomalies = {
        burst_row: "price_for_product",
        (0, "Chair", 80.0, "City 0", noon): "price_for_user",
        (2, "Lamp", 40.0, "City 0", noon): "city_for_user",
        (3, "Lamp", 40.0, "City 0", "2025-06-17 03:00:00"): "hour_for_city",
        (4, "Lamp", -40.0, "City 1", noon): "kind_of_price",
    }
    history_rows = [make_normal_purchase(n % 20) for n in range(2000)]
    incoming_rows = [
        *(make_normal_purchase(n % 20) for n in range(200)),
        *expected_anomalies,
        *[burst_row] * 299,
    ]
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    for rows in (history_rows, incoming_rows):
        spark.createDataFrame(rows, PURCHASE).write.mode("append").parquet(input_dir)
        stream = watch_parquet(spark, input_dir)
        anomalies.start_anomaly_scoring(
            stream, output_dir, checkpoint_dir, DRAIN
        ).awaitTermination()
    flagged_rows = (
        anomalies.score_table(spark, output_dir).read().where("review").collect()
    )
    assert {tuple(row)[:5]: row.reason for row in flagged_rows} == expected_anomalies
    assert len(flagged_rows) == 304 and all(
        row[row.reason] >= 1 for row in flagged_rows
    )


def test_unseen_city_does_not_collide_with_existing_city_counts(spark, tmp_path):
    city_counts = Counter({f"Town {n}": 1 + n % 3 for n in range(1500)} | {"Home": 100})
    incoming_cities = [*city_counts, *(f"Elsewhere {n}" for n in range(100))]
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("in", "out", "checkpoint")
    )
    for product, cities in (
        ("Cable", city_counts.elements()),
        ("Lamp", incoming_cities),
    ):
        rows = [(7, product, 10.0, city, None) for city in (*cities, *[None] * 200)]
        spark.createDataFrame(rows, PURCHASE).write.mode("append").parquet(input_dir)
        stream = watch_parquet(spark, input_dir)
        anomalies.start_anomaly_scoring(
            stream, output_dir, checkpoint_dir, DRAIN
        ).awaitTermination()
    scored_df = (
        anomalies.score_table(spark, output_dir).read().where("product = 'Lamp'")
    )
    expected = {
        city: math.log(100.1 / (city_counts[city] + 0.1)) / 6
        for city in incoming_cities
    } | {None: 0}
    assert {
        row.city: row.city_for_user for row in scored_df.collect()
    } == pytest.approx(expected)


def test_every_streamed_purchase_gets_one_finite_score(spark, awkward_dir):
    scored_df = predictions.purchase_anomaly_scores(spark, awkward_dir)
    landed_df = load_table(spark, awkward_dir, "landed_purchases").drop("landed_at")
    assert_same_rows(
        collect_rows(scored_df.select(*PURCHASE.names)), collect_rows(landed_df)
    )
    assert all(0 <= row.score < math.inf for row in scored_df.collect())
