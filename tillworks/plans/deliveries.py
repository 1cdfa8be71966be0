"""Incrementally load deliveries into the clean table without a full rebuild.

Each table gets one commit per delivery, versioned by ``delivery_no``. Downstream tables catch up
with the clean table's commits, so the next load completes any work left by an interrupted one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType

from tillworks.operators.cleaning import (
    clean_transactions,
    anti_join_by_digest,
    row_digest,
)
from tillworks.operators.joins import lookup
from tillworks.schemas import CLEAN_TRANSACTION, build_schema
from tillworks.sources.scratch import materialize, scratch_scope
from tillworks.sources.versioned import AppendTable, UpsertTable

# Lower than any delivery number.
_INITIAL_LOAD_VERSION = -(2**31) - 1
_DAY_KEYS = ("transaction_date", "category")
# Parquet falls back to plain encoding once a column's dictionary exceeds this size. The default
# of 1 MB holds only about 30,000 product names.
_LARGE_DICTIONARY_OPTIONS = {"parquet.dictionary.page.size": str(8 << 20)}


class Warehouse:
    """The clean table and its downstream tables, stored under one directory.

    A ``delivery_no`` of None denotes the initial load. Deliveries must arrive in ascending order.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        # Compaction is disabled so the commit directories record exactly which deliveries were loaded.
        self.clean = AppendTable(
            spark,
            f"{base_path}/clean",
            build_schema(
                CLEAN_TRANSACTION, delivery_no=IntegerType(), row_digest=BinaryType()
            ),
            fold_every=None,
            write_options=_LARGE_DICTIONARY_OPTIONS,
        )
        self.customers = UpsertTable(
            spark,
            f"{base_path}/customers",
            "customer_id string, row_count long, total_amount double, last_delivery int",
            keys=["customer_id"],
        )
        # Each row records its most recent change, which feeds the restatement log.
        self.daily_revenue = UpsertTable(
            spark,
            f"{base_path}/daily_revenue",
            "transaction_date date, category string, revenue double, "
            "delivery_no int, added_rows long, revenue_before double",
            keys=_DAY_KEYS,
            fold_every=None,
        )
        self.restatements = AppendTable(
            spark,
            f"{base_path}/restatements",
            "delivery_no int, transaction_date date, category string, added_rows long, "
            "revenue_before double, revenue_after double",
            fold_every=None,
        )

    def load(self, raw: DataFrame, delivery_no: int | None) -> None:
        """Load one delivery of raw transactions into all tables."""
        self.merge_clean(raw, delivery_no)
        self.upsert_customers()
        self.restate_revenue()

    def merge_clean(self, raw: DataFrame, delivery_no: int | None) -> None:
        """Append the delivery's valid, deduplicated rows that are not already in the clean table.

        Every row is stored with its digest, so only that column is read from the existing data.
        """
        version = _INITIAL_LOAD_VERSION if delivery_no is None else delivery_no
        loaded_versions = self.clean.versions()
        if version in loaded_versions:
            return
        if loaded_versions and version < loaded_versions[-1]:
            raise ValueError(
                f"Delivery {delivery_no} cannot be loaded after delivery {loaded_versions[-1]}"
            )
        new_rows = clean_transactions(raw).select("*", row_digest())
        with scratch_scope(self.spark):
            if loaded_versions:
                new_rows = anti_join_by_digest(
                    materialize(new_rows, "delivery"), self.clean.read()
                )
            sorted_rows = new_rows.sortWithinPartitions("transaction_date")
            self.clean.commit(
                sorted_rows.withColumn("delivery_no", F.lit(delivery_no)), version
            )

    def upsert_customers(self) -> None:
        """Upsert totals for only the customers affected by each newly merged delivery."""
        self.customers.follow(self.clean, self._customer_totals)

    def restate_revenue(self) -> None:
        """Update the dates affected by each newly merged delivery and log the restatements."""
        self.daily_revenue.follow(self.clean, self._daily_totals)
        self.restatements.follow(self.daily_revenue, _build_restatement_log)

    def clean_rows(self) -> DataFrame:
        """Return all clean rows, each with the number of the delivery that added it."""
        return self.clean.read().drop("row_digest")

    def customer_averages(self) -> DataFrame:
        """Return each customer's row count, average amount and last delivery that added a row."""
        return self.customers.read().selectExpr(
            "customer_id",
            "row_count",
            "total_amount / row_count AS avg_transaction_value",
            "last_delivery",
        )

    def _customer_totals(self, new_rows: DataFrame) -> DataFrame:
        affected_ids = new_rows.select("customer_id").distinct()
        existing = self.customers.read(
            narrow=lambda df: df.join(affected_ids, "customer_id", "semi")
        )
        return (
            existing.union(
                new_rows.selectExpr("customer_id", "1L", "total_amount", "delivery_no")
            )
            .groupBy("customer_id")
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("total_amount").alias("total_amount"),
                F.max("last_delivery").alias("last_delivery"),
            )
        )

    def _daily_totals(self, new_rows: DataFrame) -> DataFrame:
        daily_deltas = new_rows.groupBy("delivery_no", *_DAY_KEYS).agg(
            F.count("*").alias("added_rows"),
            F.sum("total_amount").alias("added_revenue"),
        )
        existing = self.daily_revenue.read().selectExpr(
            *_DAY_KEYS, "revenue AS revenue_before"
        )
        return lookup(daily_deltas, existing, _DAY_KEYS).selectExpr(
            "*", "coalesce(revenue_before, 0) + added_revenue AS revenue"
        )


def _build_restatement_log(changed_days: DataFrame) -> DataFrame:
    restated = changed_days.filter("delivery_no IS NOT NULL")
    return restated.withColumnRenamed("revenue", "revenue_after")
