"""Batch reports on revenue over time.

Rows are aggregated by day or month first, so window functions only process small inputs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.times import month_start
from tillworks.operators import sales
from tillworks.operators.ordering import top_per_group
from tillworks.operators.quantiles import interpolated_percentile, rank_distinct_values
from tillworks.sources.scratch import materialize

PERCENTILES = (25, 50, 90, 99)


def daily_category_revenue(clean: DataFrame) -> DataFrame:
    """Return daily revenue per category with a 7-calendar-day moving average and running total."""
    daily_window = Window.partitionBy("category").orderBy(
        F.unix_date("transaction_date")
    )
    return (
        clean.groupBy("category", "transaction_date")
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "avg_7_days": F.sum("revenue").over(daily_window.rangeBetween(-6, 0))
                / 7,
                "running_revenue": F.sum("revenue").over(daily_window),
            }
        )
    )


def monthly_category_growth(clean: DataFrame) -> DataFrame:
    """Return monthly category revenue, its share, and month-over-month and year-over-year ratios."""
    monthly_window = Window.partitionBy("category").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    denominator_windows = {
        "share": Window.partitionBy("month"),
        "month_ratio": monthly_window.rangeBetween(-1, -1),
        "year_ratio": monthly_window.rangeBetween(-12, -12),
    }
    ratios = {
        name: F.try_divide("revenue", F.sum("revenue").over(window))
        for name, window in denominator_windows.items()
    }
    return (
        clean.groupBy("category", month_start("transaction_date"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumns(ratios)
    )


def revenue_bridge(clean: DataFrame) -> DataFrame:
    """Break down each month's revenue change from the previous calendar month.

    For products sold in both months, the change splits into ``volume_effect``, at the previous
    average price, and ``price_effect``. Other products count as ``new_products`` or, negatively,
    ``lost_products``. The four components sum to ``revenue - previous_revenue``. The first month of
    a gap in sales also gets a row, so all changes sum to the revenue of the last month with sales.
    """
    monthly_sales_df = clean.groupBy(month_start("transaction_date"), "product").agg(
        *sales.sales_totals()
    )
    comparison_df = (
        monthly_sales_df.withColumn("lag", F.expr("explode(array(0, 1))"))
        .groupBy(F.add_months("month", "lag").alias("month"), "product")
        .agg(
            F.expr("sum(IF(lag = 0, total_revenue, 0)) AS revenue"),
            F.expr("sum(IF(lag = 1, total_revenue, 0)) AS previous"),
            F.expr("sum(total_quantity) FILTER (WHERE lag = 0) AS units"),
            F.expr("sum(total_quantity) FILTER (WHERE lag = 1) AS previous_units"),
        )
        .withColumn("at_old_price", F.expr("units * previous / previous_units"))
    )
    return (
        comparison_df.groupBy("month")
        .agg(
            F.sum("previous").alias("previous_revenue"),
            F.expr("coalesce(sum(at_old_price - previous), 0) AS volume_effect"),
            F.expr("coalesce(sum(revenue - at_old_price), 0) AS price_effect"),
            F.expr("sum(IF(previous_units IS NULL, revenue, 0)) AS new_products"),
            F.expr("sum(IF(units IS NULL, -previous, 0)) AS lost_products"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn(
            "is_past_the_end", F.lead("month").over(Window.orderBy("month")).isNull()
        )
        .filter("NOT is_past_the_end")
        .drop("is_past_the_end")
    )


def revenue_rollup(clean: DataFrame) -> DataFrame:
    """Roll up revenue, units and customers by ``level``: 0 total, 1 month, 2 category, 3 product."""
    rollup_keys = ("month", "category", "product")
    return (
        clean.select("*", month_start("transaction_date"))
        .rollup(*rollup_keys)
        .agg(
            (len(rollup_keys) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select("level", *rollup_keys, "revenue", "total_quantity", "customers")
    )


def top_products_per_category(clean: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by units sold for each month and category."""
    monthly_sales_df = clean.groupBy(
        month_start("transaction_date"), "category", "product"
    ).agg(
        F.sum("quantity").alias("total_quantity"),
        F.sum("total_amount").alias("revenue"),
    )
    return top_per_group(
        monthly_sales_df, ["month", "category"], sales.units_sort_order(), k
    ).select("month", "category", "position", "product", "total_quantity", "revenue")


def order_value_percentiles(clean: DataFrame) -> DataFrame:
    """Return each month's order count, mean order value and exact interpolated percentiles."""
    orders_df = sales.aggregate_orders(clean).select(
        month_start("transaction_date"), "order_value"
    )
    # A recomputed floating-point sum may differ slightly and be shuffled to another partition.
    orders_df = materialize(orders_df, "orders")
    return (
        rank_distinct_values(orders_df, ["month"], "order_value")
        .groupBy("month")
        .agg(
            F.sum("copies").alias("order_count"),
            F.expr("sum(order_value * copies) / sum(copies) AS mean_value"),
            *(
                interpolated_percentile("order_value", p).alias(f"p{p}")
                for p in PERCENTILES
            ),
        )
    )
