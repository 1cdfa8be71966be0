"""Sales star schema for BI tools: a fact table and four dimensions with stable integer keys.

The tables are loaded incrementally from the warehouse's clean table, one commit per load.
Dimensions are append-only, so keys never change, and an interrupted load is completed by the next.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators.frames import union_batches
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_position
from tillworks.operators.ranges import explode_range
from tillworks.plans.deliveries import Warehouse
from tillworks.session import run_concurrently
from tillworks.sources.scratch import scratch_scope
from tillworks.sources.versioned import AppendTable

# Dimensions that use surrogate keys, mapped to their natural key column.
_SURROGATE_KEY_DIMENSIONS = {
    "customer": "customer_id",
    "product": "product",
    "category": "category",
}
_DIMENSIONS = (*_SURROGATE_KEY_DIMENSIONS, "date")
_MEMBER_KEY = ["dimension", "member_key"]
_FACT_SCHEMA = (
    "transaction_id string, customer_key long, product_key long, category_key long, "
    "date_key long, price double, quantity int, total_amount double"
)


class StarSchema:
    """Fact and dimension tables, stored in one directory alongside their source clean table.

    Customer, product and category surrogate keys start at 1 and are assigned by load, then by
    name; a null name gets key 0. The date dimension covers every day from the first sale to the
    last, with yyyyMMdd integer keys.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._warehouse = Warehouse(spark, base_dir)
        self.facts = AppendTable(
            spark, f"{base_dir}/star/sales", _FACT_SCHEMA, cluster_by="date_key"
        )
        self.dimensions = {
            name: AppendTable(
                spark, f"{base_dir}/star/{name}", "member_key long, name string"
            )
            for name in _DIMENSIONS
        }

    def load(self, raw_df: DataFrame, delivery_no: int | None) -> None:
        """Append one load's new members and facts. See :class:`Warehouse` for load numbering."""
        spark = raw_df.sparkSession
        clean_table = self._warehouse.clean
        self._warehouse.merge_clean(raw_df, delivery_no)
        member_builders = {
            name: partial(self._new_members, name) for name in _SURROGATE_KEY_DIMENSIONS
        }
        member_builders["date"] = self._new_days
        with scratch_scope(spark):
            load_tasks = (
                partial(self.dimensions[name].follow, clean_table, builder)
                for name, builder in member_builders.items()
            )
            run_concurrently(spark, *load_tasks)
            self.facts.follow(clean_table, self._new_facts, audit=self.validate)

    def member_totals(self) -> DataFrame:
        """Return the fact row count and revenue for every member of every dimension."""
        totals_df = self._members().join(
            _totals_by_key(self.facts.read()), _MEMBER_KEY, "left"
        )
        return totals_df.selectExpr(
            *_MEMBER_KEY,
            "name",
            "coalesce(fact_rows, 0) AS fact_rows",
            "coalesce(revenue, 0) AS revenue",
        )

    def validate(self, facts_df: DataFrame) -> None:
        """Raise ``ValueError`` unless each fact row matches exactly one member per dimension."""
        unique_keys_df = (
            self._members().groupBy(*_MEMBER_KEY).count().filter("count = 1")
        )
        if (
            violation := _totals_by_key(facts_df)
            .join(unique_keys_df, _MEMBER_KEY, "anti")
            .first()
        ):
            raise ValueError(
                f"No single {violation.dimension} has the key {violation.member_key}"
            )

    def _members(self) -> DataFrame:
        tables = self.dimensions.items()
        return union_batches(
            *(
                table.read().withColumn("dimension", F.lit(name))
                for name, table in tables
            )
        )

    def _new_members(self, dimension: str, batch_df: DataFrame) -> DataFrame:
        existing_df = self.dimensions[dimension].read()
        max_key = existing_df.agg(F.max("member_key")).first()[0] or 0
        names_df = batch_df.select(
            F.col(_SURROGATE_KEY_DIMENSIONS[dimension]).alias("name")
        ).distinct()
        new_members_df = with_position(
            lookup(names_df, existing_df, ["name"], "anti"), [F.asc_nulls_last("name")]
        )
        return new_members_df.selectExpr(
            f"IF(name IS NULL, 0, {max_key} + position) AS member_key", "name"
        )

    def _new_days(self, batch_df: DataFrame) -> DataFrame:
        existing_df = self.dimensions["date"].read()
        dates_df = batch_df.select("transaction_date").union(
            existing_df.selectExpr("date(name)")
        )
        epoch_day = F.unix_date("transaction_date")
        bounds_df = dates_df.agg(
            F.min(epoch_day).alias("first"), F.max(epoch_day).alias("last")
        )
        date_col = F.date_from_unix_date(F.col("day").cast("int"))
        days_df = explode_range(bounds_df, "first", "last", "day")
        members_df = days_df.select(
            _date_key(date_col).alias("member_key"),
            date_col.cast("string").alias("name"),
        )
        return members_df.join(existing_df, "member_key", "anti").hint("rebalance")

    def _new_facts(self, batch_df: DataFrame) -> DataFrame:
        facts_df = batch_df.withColumn("date_key", _date_key(F.col("transaction_date")))
        # Join customers last: that join is the most likely to shuffle, and by then the other
        # dimensions' names have been reduced to integer keys.
        for dimension, natural_key in reversed(_SURROGATE_KEY_DIMENSIONS.items()):
            members_df = (
                self.dimensions[dimension].read().toDF(f"{dimension}_key", natural_key)
            )
            facts_df = lookup(facts_df, members_df, [natural_key])
        return facts_df.select(*self.facts.schema.names)


def _date_key(date_col: Column) -> Column:
    return (
        F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("long")


def _totals_by_key(facts_df: DataFrame) -> DataFrame:
    foreign_keys = [F.col(f"{name}_key").alias(name) for name in _DIMENSIONS]
    return (
        facts_df.unpivot("total_amount", foreign_keys, *_MEMBER_KEY)
        .groupBy(*_MEMBER_KEY)
        .agg(F.count("*").alias("fact_rows"), F.sum("total_amount").alias("revenue"))
    )
