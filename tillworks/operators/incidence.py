"""Index of item-group memberships, such as products in baskets or in purchase histories.

Group sizes are skewed: most are small, but one, such as a guest account, may contain nearly every
item. Operators that use this index handle large groups separately to avoid quadratic cost.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.session import run_concurrently
from tillworks.sources.scratch import materialize

SMALL_GROUP_LIMIT = 128


@dataclass(frozen=True)
class IncidenceIndex:
    """Distinct item-group memberships, with items encoded as numeric IDs.

    Attributes:
        items: item, name and ``item_groups``, the number of groups containing the item.
        small: group, item and item_groups, for groups up to the size limit.
        crowded: the same columns plus ``crowd`` (group size) for larger groups, or None if absent.
        group_count: the total number of groups.
    """

    items: DataFrame
    small: DataFrame
    crowded: DataFrame | None
    group_count: int

    def members(self) -> DataFrame:
        """Return all (group, item) memberships."""
        small = self.small.select("group", "item")
        return (
            small
            if self.crowded is None
            else small.union(self.crowded.select("group", "item"))
        )

    def named(self, df: DataFrame, **columns: str) -> DataFrame:
        """Replace item IDs with their names, e.g. ``named(df, item="product")``."""
        for id_col, name_col in columns.items():
            names = self.items.selectExpr(f"item AS {id_col}", f"name AS {name_col}")
            df = df.join(names, id_col).drop(id_col)
        return df


def build_incidence_index(
    df: DataFrame,
    group_col: str,
    item_col: str,
    min_groups: int = 1,
    small_group_limit: int = SMALL_GROUP_LIMIT,
) -> IncidenceIndex:
    """Index the non-null pairs of ``group_col`` and ``item_col`` in ``df``.

    Items in fewer than ``min_groups`` groups stay in ``items``, but their memberships are dropped.
    """
    pairs = df.selectExpr(f"{group_col} AS `group`", f"{item_col} AS name").na.drop()
    pairs = materialize(pairs.distinct(), "memberships")
    item_counts = pairs.groupBy("name").agg(F.count("*").alias("item_groups"))
    # One row per large group, plus one row with a null group key for all small groups.
    sizes = (
        pairs.groupBy("group")
        .count()
        .groupBy(F.expr(f"IF(count > {small_group_limit}, `group`, NULL) AS `group`"))
        .agg(F.max("count").alias("crowd"), F.count("*").alias("groups"))
    )
    items, sizes = run_concurrently(
        df.sparkSession,
        lambda: materialize(
            item_counts.withColumn("item", F.monotonically_increasing_id()), "items"
        ),
        lambda: materialize(sizes, "sizes"),
    )
    group_count, large_group_count = sizes.agg(
        F.sum("groups"), F.count("group")
    ).first()

    def encode_items(memberships: DataFrame) -> DataFrame:
        return memberships.join(
            items.filter(f"item_groups >= {min_groups}"), "name"
        ).drop("name")

    if not large_group_count:
        return IncidenceIndex(items, encode_items(pairs), None, group_count or 0)
    large_groups = materialize(
        encode_items(pairs.join(sizes.drop("groups"), "group")), "crowded"
    )
    return IncidenceIndex(
        items,
        encode_items(pairs.join(sizes, "group", "anti")),
        large_groups,
        group_count,
    )
