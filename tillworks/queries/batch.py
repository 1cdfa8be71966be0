"""Queries that run the batch pipeline's jobs and return their output tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.times import month_start
from tillworks.operators import sales
from tillworks.operators.frames import cached, union_batches
from tillworks.operators.ordering import with_position
from tillworks.plans import batch, erasure, repair, serving
from tillworks.plans.deliveries import Warehouse
from tillworks.plans.star import StarSchema
from tillworks.queries import _inputs
from tillworks.reports.catalog import get_top_category
from tillworks.sources.category_table import read_category_table, replace_category_table
from tillworks.sources.csv import read_serving_csv, overwrite_serving_csv
from tillworks.sources.parquet import (
    read_parquet,
    replace_parquet,
    overwrite_partitioned,
)
from tillworks.sources.scratch import materialize, new_scratch_path
from tillworks.sources.tables import load_table


def batch_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the CSV exports and return its curated tables and row counts.

    The result has one row per output and name: category revenue, the top five products, each
    customer's average, and the raw, clean and removed counts under ``audit``.
    """
    output_dir = new_scratch_path(spark, "batch")
    counts = batch.run_batch(
        spark, _inputs.prepare_csv_folder(spark, data_dir), output_dir
    )
    audit_df = spark.range(1).select(
        *(F.lit(count).alias(name) for name, count in counts._asdict().items())
    )
    curated_tables = batch.BatchTables(spark, output_dir).all_curated()
    return _union_with_label(
        "output",
        curated_tables | {"audit": audit_df.unpivot([], None, "name", "value")},
    )


def batch_etl_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the five tables after a second batch run, on the deliveries, fails and is rerun.

    Row counts and totals must reflect only the deliveries: rerunning the job is enough to recover
    from a failure.
    """
    tables = batch.BatchTables(spark, new_scratch_path(spark, "batch"))
    batch.publish_batch(_inputs.load_raw_transactions(spark, data_dir), tables)
    deliveries_df = load_table(spark, data_dir, "transaction_deliveries").drop(
        "delivery_no"
    )
    # Simulate a run that fails after writing its first table.
    batch.overwrite_clean_table(deliveries_df, tables.clean_path)
    batch.publish_batch(deliveries_df, tables)
    return tables.describe()


def serving_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and read back its four CSV tables, adding positions to both rankings.

    Spreadsheets and BI tools consume these files: total revenue, the top ten products, category
    revenue and customer averages.
    """
    clean_path = _inputs.prepare_clean_table(spark, data_dir)
    served = serving.run_serving(
        spark, clean_path, new_scratch_path(spark, "serving")
    )._asdict()
    rankings = {name: served.pop(name) for name in ("top_products", "category_revenue")}
    ranked_df = with_position(
        _union_with_label("kpi", rankings),
        sales.revenue_sort_order("value", "name"),
        by=["kpi"],
    )
    return union_batches(ranked_df, _union_with_label("kpi", served)).select(
        "kpi", "name", "position", "value"
    )


def category_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category chart data, computed from the stored clean table.

    Rendering is left to downstream tools.
    """
    return serving.category_chart(spark, _inputs.prepare_clean_table(spark, data_dir))


def raw_to_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the CSV exports and return the published KPIs.

    This is the nightly run in one call: the batch, serving and chart jobs in sequence.
    """
    exports_dir = _inputs.prepare_csv_folder(spark, data_dir)
    result = serving.run_batch_flow(
        spark, exports_dir, new_scratch_path(spark, "batch")
    )
    return _union_with_label("kpi", result.served._asdict())


def category_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the category-partitioned table, read it back and summarize each partition.

    Null and empty categories are both read back as null; all other names round-trip unchanged.
    """
    return (
        read_category_table(spark, _prepare_category_table(spark, data_dir))
        .groupBy("category")
        .agg(
            *sales.sales_totals(),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )


def category_slice_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product totals for the top category, read from that category's partition only.

    The table is partitioned by category to support this kind of drill-down.
    """
    path = _prepare_category_table(spark, data_dir)
    table_df = read_category_table(spark, path)
    top_category = get_top_category(table_df)
    category_df = (
        table_df.limit(0)
        if top_category is None
        else read_category_table(spark, path, top_category)
    )
    return category_df.groupBy("category", "product").agg(*sales.sales_totals())


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored clean table, inferring the schema from its Parquet files."""
    return read_parquet(spark, _inputs.prepare_clean_table(spark, data_dir))


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write units per product, overwrite them with deduplicated totals and read the result."""
    path = new_scratch_path(spark, "units")
    replace_parquet(
        sales.units_by_product(_inputs.load_valid_transactions(spark, data_dir)), path
    )
    replace_parquet(sales.units_by_product(_inputs.clean(spark, data_dir)), path)
    return read_parquet(spark, path)


def parquet_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table partitioned by month and read it back."""
    clean_df = _inputs.clean(spark, data_dir).select(
        "*", month_start("transaction_date")
    )
    path = new_scratch_path(spark, "by-month")
    overwrite_partitioned(clean_df, path, ["month"])
    return read_parquet(spark, path, clean_df.schema)


def csv_serving_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip units per product through CSV with a header row, preserving product names."""
    units_df = sales.units_by_product(_inputs.clean(spark, data_dir))
    path = new_scratch_path(spark, "units")
    overwrite_serving_csv(units_df, path)
    return read_serving_csv(spark, path, units_df.schema)


def cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the three curated tables from one cached DataFrame and return their union."""
    with cached(_inputs.clean(spark, data_dir)) as clean_df:
        curated_tables = {
            name: materialize(df, name)
            for name, df in batch.build_curated_tables(clean_df).items()
        }
    return _union_with_label("output", curated_tables)


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each delivery into the clean table and return the result.

    The rows match a full rebuild, each tagged with the delivery that added it, but only new rows
    are written.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for delivery_no, raw_df in _iter_loads(spark, data_dir):
        warehouse.merge_clean(raw_df, delivery_no)
    return warehouse.clean_rows()


def incremental_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery's customers and return the customer averages.

    Counts and totals are stored rather than means, so the averages match a full rebuild.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for delivery_no, raw_df in _iter_loads(spark, data_dir):
        warehouse.merge_clean(raw_df, delivery_no)
        warehouse.upsert_customers()
    return warehouse.customer_averages()


def incremental_revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of daily category revenue restatements caused by each delivery.

    Late-arriving rows change days that were already reported; the log records which days changed,
    when and by how much.
    """
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    for delivery_no, raw_df in _iter_loads(spark, data_dir):
        warehouse.merge_clean(raw_df, delivery_no)
        warehouse.restate_revenue()
    return warehouse.restatements.read()


def sales_star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all star schema loads and return the fact row count and revenue per dimension member.

    BI tools join on the integer keys, which stay stable across deliveries.
    """
    star_schema = StarSchema(spark, new_scratch_path(spark, "warehouse"))
    for delivery_no, raw_df in _iter_loads(spark, data_dir):
        star_schema.load(raw_df, delivery_no)
    return star_schema.member_totals()


def quarantine_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair outcome of each order line rejected only for its date format.

    Repairable rows that are not duplicates are added to the clean and curated tables.
    """
    raw_df = _inputs.load_raw_transactions(spark, data_dir)
    tables = batch.BatchTables(spark, new_scratch_path(spark, "shop"))
    quarantine = repair.Quarantine(spark, new_scratch_path(spark, "quarantine"))
    batch.publish_batch(raw_df, tables)
    quarantine.replace(raw_df)
    return repair.repair_dates(tables, quarantine)


def customer_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers who have been inactive for a year and return the published clean table.

    Their rows are retained with the IDs removed, so revenue and units are unchanged.
    """
    output_dir = new_scratch_path(spark, "shop")
    tables = batch.BatchTables(spark, output_dir)
    serving_dir = new_scratch_path(spark, "serving")
    batch.publish_batch(_inputs.load_raw_transactions(spark, data_dir), tables)
    serving.run_serving(spark, tables.clean_path, serving_dir)
    erasure.erase_customers(
        spark, output_dir, serving_dir, erasure.inactive_customers(tables.clean())
    )
    return tables.clean()


def _iter_loads(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[int | None, DataFrame]]:
    """Yield ``(delivery_no, df)`` for the initial load, then for each delivery in order."""
    yield None, _inputs.load_raw_transactions(spark, data_dir)
    deliveries_df = load_table(spark, data_dir, "transaction_deliveries")
    for (delivery_no,) in sorted(
        deliveries_df.select("delivery_no").distinct().collect()
    ):
        yield delivery_no, deliveries_df.filter(f"delivery_no = {delivery_no}").drop(
            "delivery_no"
        )


def _prepare_category_table(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "by-category")
    replace_category_table(_inputs.clean(spark, data_dir), path)
    return path


def _union_with_label(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``tables``, tagging each row with its table's key in ``label_col``.

    Each table has an optional name column followed by a metric column.
    """

    def normalize_and_label(key: str, df: DataFrame) -> DataFrame:
        *name_cols, metric_col = df.columns
        return df.selectExpr(
            f"'{key}' AS {label_col}",
            f"string({name_cols[0] if name_cols else 'NULL'}) AS name",
            f"double({metric_col}) AS value",
        )

    return union_batches(*(normalize_and_label(key, df) for key, df in tables.items()))
