"""Product catalog reports: rankings, name variants, categories and prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents
from tillworks.functions.text import match_key
from tillworks.operators import sales
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import (
    ranking_order,
    with_running_totals,
    with_position,
)
from tillworks.operators.quantiles import discrete_percentile, rank_distinct_values
from tillworks.sources.scratch import materialize


def product_ranking(clean: DataFrame) -> DataFrame:
    """Rank all products by units sold."""
    return with_position(sales.units_by_product(clean), sales.units_sort_order())


def abc_classes(
    clean: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products.

    Revenue is accumulated in whole cents, so the floating-point sums are exact in any order.
    """
    revenue = clean.groupBy("product").agg(
        to_cents(F.sum("total_amount")).alias("revenue")
    )
    sums = {"products": F.lit(1), "cents": F.expr("rint(revenue * 100)")}
    return with_running_totals(
        revenue, ranking_order("revenue", "product"), sums
    ).selectExpr(
        "product",
        "revenue",
        "products_before + 1 AS position",
        "try_divide(cents_before + rint(revenue * 100), cents_overall) AS cumulative_share",
        f"""CASE WHEN cents_before * 100 < cents_overall * {a_percent} THEN 'A'
                 WHEN cents_before * 100 < cents_overall * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def name_variants(clean: DataFrame) -> DataFrame:
    """Map product name variants to their most common spelling, ``usual_name``."""
    spellings = (
        clean.filter("product IS NOT NULL")
        .groupBy("product")
        .agg(*sales.sales_totals())
        .withColumn("match_key", match_key("product"))
    )
    key_window = Window.partitionBy("match_key")
    return (
        spellings.select(
            "product",
            "match_key",
            F.min_by("product", _most_frequent_first("product"))
            .over(key_window)
            .alias("usual_name"),
            "row_count",
            F.sum("total_quantity").over(key_window).alias("merged_quantity"),
            F.count("*").over(key_window).alias("spellings"),
        )
        .filter("spellings > 1")
        .drop("spellings")
    )


def most_common_categories(clean: DataFrame) -> DataFrame:
    """Return the most common ``category`` of each non-null product, or null if it has none."""
    product_sales = _sales_by_product_category(clean).filter("product IS NOT NULL")
    category_mode = F.min_by("category", _most_frequent_first("category"))
    return product_sales.groupBy("product").agg(category_mode.alias("category"))


def revenue_with_filled_categories(clean: DataFrame) -> DataFrame:
    """Return category revenue after imputing missing categories with each product's mode."""
    category_mode = F.min_by("category", _most_frequent_first("category")).over(
        Window.partitionBy("product")
    )
    return (
        _sales_by_product_category(clean)
        .withColumn(
            "filled",
            F.when(F.expr("category IS NULL AND product IS NOT NULL"), category_mode),
        )
        .groupBy(F.coalesce("category", "filled").alias("category"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("total_revenue").alias("total_revenue"),
            F.expr("sum(IF(filled IS NULL, 0, row_count)) AS filled_rows"),
            F.expr("sum(IF(filled IS NULL, 0, total_revenue)) AS filled_revenue"),
        )
    )


def get_top_category(clean: DataFrame) -> str | None:
    """Return the non-empty category name with the highest revenue, or None if there is none."""
    top_row = sales.category_ranking(clean.filter("category != ''")).first()
    return top_row.category if top_row else None


def median_prices(clean: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute the exact lower median price of each product with at least ``min_rows`` rows."""
    return (
        rank_distinct_values(clean.filter("product IS NOT NULL"), ["product"], "price")
        .filter(f"values_overall >= {min_rows}")
        .groupBy("product")
        .agg(discrete_percentile("price", 50).alias("median_price"))
    )


def price_outliers(
    lines: DataFrame, medians: DataFrame, factor: float = 4
) -> DataFrame:
    """Return order lines priced more than ``factor`` times above or below the product's median."""
    return (
        lookup(lines.filter("product IS NOT NULL"), medians, ["product"], "inner")
        .filter(f"price > median_price * {factor} OR price < median_price / {factor}")
        .withColumn("price_ratio", F.expr("price / median_price"))
    )


def price_history(clean: DataFrame, factor: float = 4) -> DataFrame:
    """Build each product's price intervals (SCD Type 2), with the change from the previous price.

    The daily price is that day's mode. An interval supported by a single line, priced more than
    ``factor`` times above or below the product's median, is dropped as a data entry error. Each
    interval ends the day before the next begins; the current one has a null ``valid_to``.
    """
    date_window = Window.partitionBy("product").orderBy("valid_from")
    lines = clean.filter("product IS NOT NULL").select(
        "product", "transaction_date", "price"
    )
    lines = materialize(lines, "prices")
    daily_prices = (
        lines.groupBy("product", F.col("transaction_date").alias("valid_from"), "price")
        .agg(F.count("*").alias("row_count"))
        .groupBy("product", "valid_from")
        .agg(
            F.min_by("price", _most_frequent_first("price")).alias("price"),
            F.max("row_count").alias("row_count"),
        )
    )
    price = F.col("price")
    matches_adjacent = (price == F.lag(price).over(date_window)) | (
        price == F.lead(price).over(date_window)
    )
    is_in_range = price.between(
        F.col("median_price") / factor, F.col("median_price") * factor
    )
    return (
        daily_prices.join(median_prices(lines, min_rows=1), "product")
        .withColumn(
            "is_trusted", is_in_range | matches_adjacent | (F.col("row_count") > 1)
        )
        .filter("is_trusted")
        .withColumn("previous", F.lag("price").over(date_window))
        .filter("price IS DISTINCT FROM previous")
        .select(
            "product",
            "valid_from",
            F.date_sub(F.lead("valid_from").over(date_window), 1).alias("valid_to"),
            "price",
            F.expr("price / previous - 1 AS change"),
        )
    )


def price_elasticity(clean: DataFrame, min_rows: int = 100) -> DataFrame:
    """Estimate elasticity per category: the slope of log quantity on log price, demeaned by product.

    Centred sums of squares are aggregated directly, which avoids joining the means back.
    """
    product_stats = (
        clean.filter("product IS NOT NULL")
        .groupBy("category", "product")
        .agg(
            F.count("*").alias("row_count"),
            F.expr("min(price) < max(price) AS price_varies"),
            F.expr("regr_sxy(ln(quantity), ln(price)) AS xy"),
            F.expr("regr_sxx(ln(quantity), ln(price)) AS xx"),
        )
    )
    return (
        product_stats.filter("price_varies")
        .groupBy("category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("products"),
            F.expr("try_divide(sum(xy), sum(xx)) AS elasticity"),
        )
        .filter(f"row_count >= {min_rows}")
    )


def _sales_by_product_category(clean: DataFrame) -> DataFrame:
    """Aggregate sales by product and category, treating an empty category as null."""
    category = F.expr("nullif(category, '') AS category")
    return clean.groupBy("product", category).agg(*sales.sales_totals())


def _most_frequent_first(column: str) -> Column:
    """Build a ``min_by`` sort key: highest row count, then smallest value. Nulls are ignored."""
    return F.expr(f"IF({column} IS NULL, NULL, struct(-row_count, {column}))")
