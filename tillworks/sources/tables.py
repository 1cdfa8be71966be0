"""Source tables, stored in a single directory as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    "raw_transactions": schemas.RAW_TRANSACTION,
    "transaction_deliveries": schemas.DELIVERED_TRANSACTION,
    "transaction_csv_lines": schemas.FILE_LINE,
    "landed_purchases": schemas.LANDED_PURCHASE,
    "legacy_purchases": schemas.LEGACY_PURCHASE,
    "purchase_json_lines": schemas.ARRIVED_FILE_LINE,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a source table from ``data_dir`` with its registered schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
