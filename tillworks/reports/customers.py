"""Customer reports for the batch pipeline.

The data may be skewed: one customer, such as a guest account, can account for most rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import to_cents
from tillworks.functions.times import month_start
from tillworks.operators import sales
from tillworks.operators.ordering import with_running_totals
from tillworks.operators.quantiles import discrete_percentile, rank_distinct_values
from tillworks.operators.recency import with_age


def customer_activity(clean: DataFrame) -> DataFrame:
    """Compute recency, distinct order count and total spend per customer.

    Recency is measured in days, relative to the latest purchase in the dataset.
    """
    totals = clean.groupBy("customer_id").agg(
        F.max("transaction_date").alias("last_date"),
        F.count_distinct("transaction_id").alias("frequency"),
        F.sum("total_amount").alias("spend"),
    )
    return with_age(totals, "last_date", "recency_days").select(
        "customer_id", "recency_days", "frequency", "spend"
    )


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 by quintile of recency, frequency and monetary value (RFM).

    A customer outranks k fifths of all customers exactly when their value exceeds the k-th
    quintile cutoff, so twelve exact cutoffs replace three global rankings.
    """
    customers = customer_activity(clean).withColumn("spend", to_cents("spend"))
    metrics = {"r_score": "-recency_days", "f_score": "frequency", "m_score": "spend"}
    values = customers.selectExpr(
        *(f"double({expr}) AS {name}" for name, expr in metrics.items())
    )
    quintiles = dict(
        rank_distinct_values(
            values.unpivot([], list(metrics), "score", "merit"), ["score"], "merit"
        )
        .groupBy("score")
        .agg(
            F.array(
                *(discrete_percentile("merit", percent) for percent in (20, 40, 60, 80))
            )
        )
        .collect()
    )

    def compute_score(name: str) -> Column:
        above_cutoffs = (
            F.expr(metrics[name]) > cutoff for cutoff in quintiles.get(name, [])
        )
        return sum((is_above.cast("int") for is_above in above_cutoffs), F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def order_history(clean: DataFrame) -> DataFrame:
    """Number each customer's orders, adding days since the previous order and cumulative spend."""
    orders = with_running_totals(
        sales.aggregate_orders(clean),
        order=["transaction_date", "transaction_id"],
        sums={"orders": F.lit(1), "spend": "order_value"},
        maxima={"date": "transaction_date"},
        by=["customer_id"],
    )
    return orders.selectExpr(
        "customer_id",
        "transaction_id",
        "transaction_date",
        "orders_before + 1 AS order_no",
        "order_value",
        "datediff(transaction_date, date_before) AS days_since_previous",
        "spend_before + order_value AS spend_to_date",
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        clean.groupBy("customer_id", month_start("transaction_date"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_window = Window.partitionBy("cohort_month")
    months_since = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    return (
        active_months.groupBy(
            "cohort_month", F.expr(months_since).alias("months_since")
        )
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", F.max("active_customers").over(cohort_window))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )
