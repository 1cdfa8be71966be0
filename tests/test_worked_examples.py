"""Tests for reports and boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests import shop
from tests.compare import assert_same_rows, collect_rows
from tillworks.queries import all_queries

START = datetime(2024, 5, 1, 23, 55)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        result_df = all_queries()[name](spark, shop.write_tables(tmp_path, **tables))
        return collect_rows(result_df.select(*columns or ["*"]))

    return run_query


def make_sale(
    month_day,
    price,
    quantity=1,
    product="P",
    customer="C",
    category="K",
    transaction_id="T",
):
    return (
        transaction_id,
        customer,
        product,
        category,
        price,
        quantity,
        f"2024-{month_day}",
    )


def timestamp_at(offset_seconds):
    return START + timedelta(seconds=offset_seconds)


def make_purchase(offset_seconds, price=1.0, user_id=1, city="A", landed=0):
    return (
        user_id,
        "P",
        price,
        city,
        str(timestamp_at(offset_seconds)),
        timestamp_at(landed),
    )


def test_revenue_bridge_reconciles_across_empty_month(run):
    sales = [make_sale("01-05", 10.0), make_sale("03-05", 10.0)]
    sales += [make_sale("04-05", 12.0, 3), make_sale("04-06", 5.0, product="Q")]
    assert sorted(run("monthly_revenue_bridge", raw_transactions=sales)) == [
        (date(2024, 1, 1), 0, 0, 0, 10, 0, 10),
        (date(2024, 2, 1), 10, 0, 0, 0, -10, 0),
        (date(2024, 3, 1), 0, 0, 0, 10, 0, 10),
        (date(2024, 4, 1), 10, 20, 6, 5, 0, 41),
    ]


def test_price_history_ignores_single_outlier_but_tracks_sustained_change(run):
    prices = [10.0, 1000.0, 10.0, 8.0, 10.0, 100.0, 100.0]
    sales = [
        make_sale(f"01-0{day}", price) for day, price in enumerate(prices, start=1)
    ]
    assert_same_rows(
        run("product_price_history", raw_transactions=sales),
        [
            ("P", date(2024, 1, 1), date(2024, 1, 3), 10.0, None),
            ("P", date(2024, 1, 4), date(2024, 1, 4), 8.0, -0.2),
            ("P", date(2024, 1, 5), date(2024, 1, 5), 10.0, 0.25),
            ("P", date(2024, 1, 6), None, 100.0, 9.0),
        ],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    revenues = {"a": 50.0, "b": 30.0, "c": 15.0, "d": 5.0}
    sales = [
        make_sale("01-01", price, product=name) for name, price in revenues.items()
    ]
    classes = run("product_abc_classes", "product", "abc_class", raw_transactions=sales)
    assert dict(classes) == {"a": "A", "b": "A", "c": "B", "d": "C"}


def test_rfm_quintile_scores_use_lowest_rank_for_ties(run):
    spend_by_customer = {"a": 1.0, "b": 1.0, "c": 2.0, "d": 3.0, "e": 3.0}
    sales = [
        make_sale(f"01-0{day}", spend_by_customer[name], customer=name)
        for day, name in enumerate(spend_by_customer, 1)
    ]
    columns = "customer_id", "r_score", "f_score", "m_score"
    assert sorted(run("customer_rfm_scores", *columns, raw_transactions=sales)) == [
        ("a", 1, 1, 1),
        ("b", 2, 1, 1),
        ("c", 3, 1, 3),
        ("d", 4, 1, 4),
        ("e", 5, 1, 4),
    ]


def test_gap_of_exactly_30_minutes_continues_session(run):
    purchases = [
        make_purchase(0),
        make_purchase(3600, landed=5),
        make_purchase(5401),
        make_purchase(1800, landed=10),
    ]
    assert sorted(run("stream_user_sessions", landed_purchases=purchases)) == [
        (1, timestamp_at(0), timestamp_at(3600), 3, 3.0),
        (1, timestamp_at(5401), timestamp_at(5401), 1, 1.0),
    ]


def test_city_hop_within_600_seconds_alerts_even_if_first_event_arrives_late(run):
    purchases = [
        make_purchase(600, city="B"),
        make_purchase(1201, city="C"),
        make_purchase(0, landed=5),
    ]
    assert run("stream_city_hop_alerts", landed_purchases=purchases) == [
        (1, timestamp_at(600), "B", timestamp_at(0), "A")
    ]


def test_outage_requires_twelve_empty_buckets(run):
    purchases = [make_purchase(9), make_purchase(129), make_purchase(250)]
    assert run("purchase_outages", landed_purchases=purchases) == [
        (timestamp_at(130), timestamp_at(250), 12)
    ]


def test_spike_must_exceed_quarter_of_revenue_in_previous_twelve_buckets(run):
    def make_city_purchases(city, price, seconds_before, purchase_count=5):
        burst = [
            make_purchase(second, price, city=city) for second in range(purchase_count)
        ]
        return [make_purchase(-seconds_before, 100.0, city=city), *burst]

    purchases = make_city_purchases("spike", 6.0, 3600) + make_city_purchases(
        "a quarter", 5.0, 3600
    )
    purchases += make_city_purchases("too long ago", 6.0, 3601) + make_city_purchases(
        "too few", 9.0, 3600, purchase_count=4
    )
    assert run("stream_revenue_spikes", landed_purchases=purchases) == [
        ("spike", timestamp_at(0), 5, 30, 100)
    ]


def test_drift_compares_each_delivery_with_history(run):
    history = [
        make_sale("01-01", price, category=name)
        for name, price in zip("AABB", (1, 1, 1, 0))
    ]
    drifted_sales = [
        make_sale("01-02", price, category=name)
        for name, price in zip("AAAC", (1, 1, 0, -1))
    ]
    deliveries = [
        *((*row, 1) for row in history),
        *((*row, 2) for row in drifted_sales),
    ]
    drift = run(
        "delivery_drift", raw_transactions=history, transaction_deliveries=deliveries
    )
    assert sorted(drift) == [(1, 4, 0.25, 0.25, 0), (2, 4, 0.5, 0.25, 0.5)]


def test_duplicate_purchases_after_first_count_as_resent(run):
    purchases = [make_purchase(0, 7.0, landed=delay) for delay in (5, 5, 95)]
    purchases += [make_purchase(0, 2.0), make_purchase(300, 3.0)]
    assert_same_rows(
        run("resent_purchase_impact", landed_purchases=purchases),
        [
            (date(2024, 5, 1), 4, 2, 23.0, 14.0, 90),
            (date(2024, 5, 2), 1, 0, 3.0, 0.0, 0),
        ],
    )
