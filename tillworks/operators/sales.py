"""Sales metrics that the batch pipeline publishes from the clean table.

A null category or product forms its own group, so group totals always sum to the grand total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents
from tillworks.operators.ordering import ranking_order


def total_revenue(clean: DataFrame) -> DataFrame:
    """Return one row with the total revenue, which is null for empty input."""
    return clean.agg(F.sum("total_amount").alias("total_revenue"))


def revenue_by_category(
    clean: DataFrame, output_col: str = "total_revenue"
) -> DataFrame:
    """Compute total revenue per category as ``output_col``."""
    return clean.groupBy("category").agg(F.sum("total_amount").alias(output_col))


def units_by_product(clean: DataFrame) -> DataFrame:
    """Compute total quantity per product."""
    return clean.groupBy("product").agg(F.sum("quantity").alias("total_quantity"))


def avg_transaction_by_customer(clean: DataFrame) -> DataFrame:
    """Compute the average order line amount per customer, excluding erased (null) customers."""
    identified = clean.filter("customer_id IS NOT NULL")
    return identified.groupBy("customer_id").agg(
        F.avg("total_amount").alias("avg_transaction_value")
    )


def sales_totals() -> list[Column]:
    """Return aggregate expressions for the row count, quantity and revenue of clean rows."""
    return [
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def aggregate_orders(clean: DataFrame) -> DataFrame:
    """Compute each order's value. Order IDs are reused, so the key includes customer and date."""
    keys = ["customer_id", "transaction_id", "transaction_date"]
    return clean.groupBy(*keys).agg(F.sum("total_amount").alias("order_value"))


def units_sort_order() -> list[Column]:
    """Return sort keys that rank products by total quantity descending."""
    return ranking_order("total_quantity", "product")


def revenue_sort_order(
    revenue_col: str = "total_revenue", tiebreaker_col: str = "category"
) -> list[Column]:
    """Return sort keys that rank by revenue descending, compared in cents."""
    return ranking_order(to_cents(revenue_col), tiebreaker_col)


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products sorted by quantity. Each task keeps only its local top ``k``."""
    return units_by_product(clean).orderBy(*units_sort_order()).limit(k)


def category_ranking(
    clean: DataFrame, output_col: str = "category_revenue"
) -> DataFrame:
    """Return all categories sorted by revenue descending."""
    return revenue_by_category(clean, output_col).orderBy(
        *revenue_sort_order(output_col)
    )
