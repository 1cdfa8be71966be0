"""Point-in-time snapshots of all landed purchases, as rows or as dashboard panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.money import whole_currency
from tillworks.operators.panels import build_panels, summarize
from tillworks.operators.purchases import LATEST_ROWS, TimeBounds, with_event_time
from tillworks.sources.landed import read_landed
from tillworks.sources.scratch import materialize

_TILE_SYMBOLS = {
    "total_transactions": "",
    "total_revenue": "$",
    "avg_transaction": "$",
    "unique_cities": "",
}


def landed_snapshot(
    spark: SparkSession, landed_path: str, strict: bool = False
) -> DataFrame:
    """Read committed purchases and add ``event_time``. If ``strict``, invalid timestamps raise."""
    return with_event_time(read_landed(spark, landed_path), strict)


def dashboard_snapshot(
    spark: SparkSession, landed_path: str, trend_bounds: TimeBounds | None = None
) -> DataFrame:
    """Build all dashboard panels from the files committed at call time.

    A missing or empty directory yields zero counts and no rows in the other panels.
    """
    summary_df = materialize(summarize(read_landed(spark, landed_path)), "summary")
    return build_panels(summary_df, trend_bounds)


def show_dashboard(panels_df: DataFrame) -> None:
    """Print the KPI tiles, top cities and products, recent revenue trend and latest purchases."""

    def get_panel(name: str, order_by: ColumnOrName = "position") -> DataFrame:
        return panels_df.filter(F.col("panel") == name).orderBy(order_by)

    kpis_df = panels_df.groupBy().pivot("panel", list(_TILE_SYMBOLS)).max("value")
    tile_columns = (
        whole_currency(name, symbol).alias(name)
        for name, symbol in _TILE_SYMBOLS.items()
    )
    kpis_df.select(*tile_columns).show()
    for dimension in ("city", "product"):
        get_panel(dimension).selectExpr("position", dimension, "value AS revenue").show(
            truncate=60
        )
    get_panel("trend", F.desc("position")).selectExpr(
        "event_time", "value AS revenue"
    ).show()
    latest_df = (
        get_panel("latest")
        .withColumnRenamed("value", "price")
        .drop("panel", "position")
    )
    latest_df.show(LATEST_ROWS, truncate=60)
