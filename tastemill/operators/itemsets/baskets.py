"""Basket construction, single-item support counts and minimum support thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tastemill.plans.ordering import collect_ordered_lists
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import hash_shard, repartition_by_size

# Number of salt buckets per item, so that a hot item's rows are not all counted in one task.
_ITEM_SHARDS = 8


@dataclass(frozen=True)
class RelativeSupport:
    """A minimum support of `percent` of the baskets, rounded up, and no lower than `floor`."""

    percent: int
    floor: int = 1

    def count(self, n_baskets: int) -> int:
        """Return the absolute minimum support for `n_baskets` baskets."""
        return max(self.floor, (n_baskets * self.percent + 99) // 100)

    def per_segment(self, baskets: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return each segment's `n_baskets` and `min_support`."""
        threshold = expr(
            f"greatest({self.floor}, (n_baskets * {self.percent} + 99) div 100)"
        )
        return materialize(
            count_baskets_by_segment(baskets, by).withColumn("min_support", threshold)
        )


def make_baskets(
    df: DataFrame, basket_col: str, item_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build deduplicated baskets from two columns of `df`, keeping the segment columns `by`."""
    basket_items = df.select(
        *by, col(basket_col).alias("basket"), col(item_col).alias("item")
    )
    return materialize(repartition_by_size(basket_items, "basket", "item").distinct())


def count_baskets(baskets: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return _distinct_baskets(baskets, []).count()


def count_baskets_by_segment(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each segment's `n_baskets`."""
    return (
        _distinct_baskets(baskets, by)
        .groupBy(*by)
        .agg(F.count("basket").alias("n_baskets"))
    )


def compute_item_supports(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `support` of each individual item."""
    salted = repartition_by_size(
        baskets, *by, "item", hash_shard(lit(_ITEM_SHARDS), "basket")
    )
    return salted.groupBy(*by, "item").agg(F.count("*").alias("support"))


def find_frequent_items(baskets: DataFrame, min_support: int) -> DataFrame:
    """Return the items whose support is at least `min_support`."""
    return compute_item_supports(baskets).filter(col("support") >= min_support)


def format_baskets(baskets: DataFrame, min_support: int) -> DataFrame:
    """Format each basket as text: all `items`, and only the `frequent` ones (null if none)."""
    with_support = baskets.join(
        materialize(find_frequent_items(baskets, min_support)), "item", "left"
    )
    frequent_item = when(col("support").isNotNull(), col("item"))
    item_lists = collect_ordered_lists(
        with_support,
        ["basket"],
        ["item"],
        ",",
        items=col("item"),
        frequent=frequent_item,
    )
    return item_lists.withColumnRenamed("n_entries", "n_items")


def _distinct_baskets(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per basket. A basket's rows span many files, so repartition first; otherwise
    each scan task's partial aggregation would hold most of the baskets."""
    return repartition_by_size(baskets.select(*by, "basket"), *by, "basket").distinct()
