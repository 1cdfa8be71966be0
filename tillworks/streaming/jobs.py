"""Registry of streaming jobs that read a single input directory, keyed by CLI name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.models import anomalies
from tillworks.sources.versioned import VersionedTable
from tillworks.streaming import (
    alerts,
    dashboard,
    dedupe,
    products,
    quarantine,
    revenue,
    users,
)
from tillworks.streaming.files import watch_csv, watch_lines, watch_parquet

Reader = Callable[[SparkSession, str], DataFrame]


class StreamingJobSpec(NamedTuple):
    """The functions to ``start`` a job, ``read`` its current result, and ``watch`` its input.

    If ``needs_clean`` is true, ``start`` also takes the cleaned transactions.
    """

    start: Callable[..., StreamingQuery]
    read: Reader
    watch: Callable[[SparkSession, str, int | None], DataFrame] = watch_parquet
    needs_clean: bool = False


def _make_table_reader(table: Callable[[SparkSession, str], VersionedTable]) -> Reader:
    return lambda spark, output: table(spark, output).read()


STREAMING_JOBS = {
    "dashboard": StreamingJobSpec(
        dashboard.start_panel_refresh, dashboard.current_panels
    ),
    "buckets": StreamingJobSpec(
        revenue.start_tumbling_revenue, _make_table_reader(revenue.bucket_table)
    ),
    "cities": StreamingJobSpec(
        revenue.start_sliding_city_revenue,
        _make_table_reader(revenue.city_window_table),
    ),
    "categories": StreamingJobSpec(
        revenue.start_category_revenue,
        _make_table_reader(revenue.category_day_table),
        needs_clean=True,
    ),
    "leaders": StreamingJobSpec(
        products.start_hourly_leaderboard,
        _make_table_reader(products.leaderboard_table),
    ),
    "heavy-products": StreamingJobSpec(
        products.start_heavy_products, products.heavy_products
    ),
    "profiles": StreamingJobSpec(
        users.start_user_profiles, _make_table_reader(users.profile_table)
    ),
    "sessions": StreamingJobSpec(
        users.start_sessions, _make_table_reader(users.session_table)
    ),
    "city-hops": StreamingJobSpec(
        alerts.start_city_hop_alerts, _make_table_reader(alerts.hop_table)
    ),
    "spikes": StreamingJobSpec(
        alerts.start_revenue_spikes, _make_table_reader(alerts.spike_table)
    ),
    "anomalies": StreamingJobSpec(
        anomalies.start_anomaly_scoring, _make_table_reader(anomalies.score_table)
    ),
    "dedupe": StreamingJobSpec(
        dedupe.start_purchase_dedupe, _make_table_reader(dedupe.distinct_purchase_table)
    ),
    "clean": StreamingJobSpec(
        dedupe.start_cleaning,
        _make_table_reader(dedupe.category_sales_table),
        watch_csv,
    ),
    "validate": StreamingJobSpec(
        quarantine.start_validation, quarantine.verdict_counts, watch_lines
    ),
}
