"""Forecast daily revenue per category as its recent weekly level times weekday seasonality.

Both components use medians to be robust to outliers such as promotions or days with no sales.
Seasonality is shared across categories because small ones are too noisy to estimate separately.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import lookup
from tillworks.operators.recency import with_age
from tillworks.sources.scratch import materialize

LEVEL_WEEKS = 8
SEASONALITY_WEEKS = 52
BASELINE_DAYS = 28


class BacktestResult(NamedTuple):
    """Forecasts and actuals, with total absolute errors for the model and a recent-mean baseline."""

    forecasts: DataFrame
    error: float | None
    baseline_error: float | None


def backtest_revenue(clean: DataFrame, horizon: int = 28) -> BacktestResult:
    """Hold out the last ``horizon`` days and forecast them from the earlier history."""
    daily_revenue = _aggregate_daily_revenue(clean)
    history = daily_revenue.filter(f"age >= {horizon}").withColumn(
        "age", F.col("age") - horizon
    )
    actuals = daily_revenue.filter(f"age < {horizon}").drop("age")
    backtest = lookup(
        _forecast(history, horizon), actuals, ["category", "transaction_date"]
    )
    backtest = materialize(
        backtest.selectExpr("*", "coalesce(revenue, 0) AS actual"), "backtest"
    )
    errors = backtest.selectExpr(
        "sum(abs(actual - forecast))", "sum(abs(actual - baseline))"
    ).first()
    return BacktestResult(
        backtest.select("category", "transaction_date", "actual", "forecast"), *errors
    )


def forecast_revenue(clean: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the ``horizon`` days after the latest transaction date in ``clean``."""
    return _forecast(_aggregate_daily_revenue(clean), horizon).drop("baseline")


def _aggregate_daily_revenue(clean: DataFrame) -> DataFrame:
    revenue = F.sum("total_amount").alias("revenue")
    return with_age(clean.groupBy("category", "transaction_date").agg(revenue))


def _forecast(history: DataFrame, horizon: int) -> DataFrame:
    """Forecast each category for the ``horizon`` days after the forecast origin (age 0)."""
    history = history.withColumn(
        "revenue", F.expr("IF(revenue < double('inf'), revenue, 0)")
    )
    complete_weeks = history.selectExpr("(max(age) + 1) div 7").first()[0] or 0
    weekday_shares = F.lit(
        _compute_weekday_shares(history, min(complete_weeks, SEASONALITY_WEEKS))
    )
    level_weeks = min(max(complete_weeks, 1), LEVEL_WEEKS)
    weekly_sums = ", ".join(
        f"sum(IF(age div 7 = {week}, revenue, 0))" for week in range(level_weeks)
    )
    level = F.expr(
        f"(weekly[{(level_weeks - 1) // 2}] + weekly[{level_weeks // 2}]) / 2"
    )
    return (
        history.groupBy("category")
        .agg(
            F.expr(f"sort_array(array({weekly_sums})) AS weekly"),
            F.expr(
                f"sum(IF(age < {BASELINE_DAYS}, revenue, 0)) / {BASELINE_DAYS} AS baseline"
            ),
            F.expr("max(date_add(transaction_date, age)) AS origin"),
        )
        .withColumn("ahead", F.expr(f"explode(sequence(1, {horizon}))"))
        .withColumn("transaction_date", F.date_add("origin", "ahead"))
        .withColumn("forecast", level * weekday_shares[F.weekday("transaction_date")])
        .select("category", "transaction_date", "forecast", "baseline")
    )


def _compute_weekday_shares(history: DataFrame, weeks: int) -> list[float]:
    """Return normalized median revenue shares for Monday to Sunday; uniform without history."""
    medians = dict(
        history.filter(f"age < {7 * weeks} AND revenue > 0")
        .groupBy(
            F.expr("age div 7 AS week"), F.weekday("transaction_date").alias("weekday")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "share",
            F.col("revenue") / F.sum("revenue").over(Window.partitionBy("week")),
        )
        .groupBy("weekday")
        .agg(F.median("share"))
        .collect()
    )
    total = sum(medians.values())
    return [
        medians.get(weekday, 0.0) / total if total else 1 / 7 for weekday in range(7)
    ]
