"""Registry of reports that read a single stored input, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import categories, forecast, propensity, recommendations, segments
from tillworks.operators.sampling import stratified_sample
from tillworks.plans.batch import read_clean_table
from tillworks.reports import (
    baskets,
    catalog,
    customers,
    estimates,
    live,
    quality,
    revenue,
)
from tillworks.sources.csv import read_csv_lines, read_raw_csv
from tillworks.sources.landed import read_landed

Reader = Callable[[SparkSession, str], DataFrame]
Report = Callable[[DataFrame], DataFrame]

_REPORTS_BY_INPUT: dict[Reader, dict[str, Report]] = {
    read_csv_lines: {"csv-audit": quality.csv_audit},
    read_raw_csv: {
        "column-profile": quality.column_profile,
        "cleaning-funnel": quality.cleaning_funnel,
        "rejected-rows": quality.rejected_rows,
    },
    read_clean_table: {
        "id-conflicts": quality.id_conflicts,
        "product-ranking": catalog.product_ranking,
        "abc-classes": catalog.abc_classes,
        "name-variants": catalog.name_variants,
        "filled-categories": catalog.revenue_with_filled_categories,
        "price-outliers": lambda df: catalog.price_outliers(
            df, catalog.median_prices(df)
        ),
        "price-history": catalog.price_history,
        "price-elasticity": catalog.price_elasticity,
        "daily-revenue": revenue.daily_category_revenue,
        "monthly-growth": revenue.monthly_category_growth,
        "revenue-bridge": revenue.revenue_bridge,
        "revenue-rollup": revenue.revenue_rollup,
        "category-leaders": revenue.top_products_per_category,
        "order-values": revenue.order_value_percentiles,
        "rfm-scores": customers.rfm_scores,
        "order-history": customers.order_history,
        "cohorts": customers.cohort_retention,
        "pair-rules": baskets.pair_rules,
        "frequent-sets": baskets.frequent_product_sets,
        "affinity-rank": baskets.affinity_rank,
        "product-families": baskets.product_families,
        "similar-products": baskets.similar_products,
        "active-customers": estimates.rolling_active_customers,
        "amount-quantiles": estimates.amount_quantiles,
        "sample": lambda df: stratified_sample(df, "category"),
        "segments": segments.customer_segments,
        "forecast": forecast.forecast_revenue,
        "recommendations": lambda df: recommendations.recommend(
            recommendations.learn(df)
        ),
        "repeat-purchases": propensity.predict_repeat_purchases,
        "categories": lambda df: categories.classify_products(df).products,
    },
    read_landed: {"outages": live.outages, "city-trend": live.city_trend},
}
REPORTS: dict[str, tuple[Reader, Report]] = {
    name: (reader, report)
    for reader, reports in _REPORTS_BY_INPUT.items()
    for name, report in reports.items()
}


def run_report(spark: SparkSession, name: str, input_path: str) -> DataFrame:
    """Run the named report on the CSV exports, clean table or landed data at ``input_path``."""
    reader, report = REPORTS[name]
    return report(reader(spark, input_path))
