"""Sales metrics and reports over the cleaned transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import frames, sales
from tillworks.operators.sampling import stratified_sample
from tillworks.queries import _inputs
from tillworks.reports import baskets, catalog, customers, estimates, revenue
from tillworks.sources.scratch import materialize


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all cleaned transactions."""
    return sales.total_revenue(_inputs.clean(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per category."""
    return sales.revenue_by_category(_inputs.clean(spark, data_dir))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by descending revenue."""
    return sales.category_ranking(_inputs.clean(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold."""
    return sales.top_products(_inputs.clean(spark, data_dir))


def units_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by units sold.

    Unlike the published top-five and top-ten lists, this includes the long tail.
    """
    return catalog.product_ranking(_inputs.clean(spark, data_dir))


def avg_transaction_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order line amount per customer."""
    return sales.avg_transaction_by_customer(_inputs.clean(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the customer averages."""
    return frames.preview(avg_transaction_by_customer(spark, data_dir))


def stratified_transaction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted 1% sample stratified by category, with a 100-row minimum per category.

    The sample is deterministic, keeps rare categories represented and is small enough to explore
    in a notebook.
    """
    return stratified_sample(
        _inputs.load_valid_transactions(spark, data_dir), "category"
    )


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category, with a moving average and a running total.

    The seven-day average smooths out the strong weekly seasonality.
    """
    return revenue.daily_category_revenue(_inputs.clean(spark, data_dir))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, revenue share and growth per category.

    Growth is month-over-month and year-over-year by calendar month, and is null if the category
    had no sales in the comparison month.
    """
    return revenue.monthly_category_growth(_inputs.clean(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly revenue change into volume, price, new-product and lost-product effects."""
    return revenue.revenue_bridge(_inputs.clean(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, units and buyers by month, category and product, with a grand total.

    Distinct buyer counts are not additive, so a drill-down needs every level computed.
    """
    return revenue.revenue_rollup(_inputs.clean(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month.

    The overall top ten underrepresents smaller categories.
    """
    return revenue.top_products_per_category(_inputs.clean(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly percentiles of order value.

    Unlike an average, they show the spread of the distribution.
    """
    return revenue.order_value_percentiles(_inputs.clean(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative revenue share.

    Class A covers the first 80% of revenue and B the next 15%, which helps prioritize inventory.
    """
    return catalog.abc_classes(_inputs.clean(spark, data_dir))


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product name variants to their most common spelling.

    Rankings match names exactly, so case, whitespace and Unicode variants can lower a rank.
    """
    return catalog.name_variants(_inputs.clean(spark, data_dir))


def fill_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category revenue after imputing missing categories with each product's mode.

    Imputed rows are also reported separately, and total revenue does not change.
    """
    return catalog.revenue_with_filled_categories(_inputs.clean(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows whose price is an outlier relative to the product's median.

    A price off by more than a factor of four usually indicates a misplaced decimal point.
    """
    medians = catalog.median_prices(_inputs.clean(spark, data_dir))
    # Deduplicating the few outliers gives the same rows as deduplicating the whole table again.
    return catalog.price_outliers(
        _inputs.load_valid_transactions(spark, data_dir), medians
    ).distinct()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals (SCD Type 2)."""
    return catalog.price_history(_inputs.clean(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand per category.

    A value of -0.5 means a 10% higher price is associated with about 5% fewer units per line.
    """
    return catalog.price_elasticity(_inputs.clean(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer.

    Scores range from 1 to 5 relative to all other customers and support simple targeting.
    """
    return customers.rfm_scores(_inputs.clean(spark, data_dir))


def customer_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's orders, numbered chronologically.

    Includes days between orders and cumulative spend as inputs for loyalty analysis.
    """
    return customers.order_history(_inputs.clean(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort.

    Comparing cohorts at the same age separates retention gains from acquisition growth.
    """
    return customers.cohort_retention(_inputs.clean(spark, data_dir))


def basket_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return association rules for co-purchased product pairs, with support, confidence and lift.

    A lift well above 1 means the pair co-occurs more often than popularity alone would explain.
    """
    return baskets.pair_rules(_inputs.load_valid_transactions(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets of products ordered together.

    Itemsets of any size are included as bundle candidates.
    """
    return baskets.frequent_product_sets(
        _inputs.load_valid_transactions(spark, data_dir)
    )


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph.

    A central product drives sales of other products, which its own revenue does not reflect.
    """
    return baskets.affinity_rank(_inputs.load_valid_transactions(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families: connected components over strong co-purchase edges.

    Families reflect purchasing patterns, regardless of the assigned categories.
    """
    return baskets.product_families(_inputs.load_valid_transactions(spark, data_dir))


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with similar sets of buyers.

    Unlike basket pairs, the products need not appear in the same order.
    """
    return baskets.similar_products(_inputs.load_valid_transactions(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category and period from materialized monthly sketches.

    Sketches merge without double counting, so longer periods need no additional scan.
    """
    sketches = estimates.monthly_buyer_sketches(
        _inputs.load_valid_transactions(spark, data_dir)
    )
    return estimates.buyers_by_period(materialize(sketches, "sketches"))


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 7- and 30-day windows for each day with sales.

    Exact counts would require exploding every customer across each day of each window.
    """
    return estimates.rolling_active_customers(
        _inputs.load_valid_transactions(spark, data_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of order line amounts per category.

    Each quantile is an observed amount, found without a full sort of the category.
    """
    return estimates.amount_quantiles(_inputs.clean(spark, data_dir))
