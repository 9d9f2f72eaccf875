"""Projected databases for itemset mining and support counting.

Items are ordered by ascending support. For each basket containing a `prefix`, that prefix's
database stores the basket's subsequent items as a `tail`. Duplicate tails are merged into one row
with a `weight`. Each itemset is processed under its rarest item, so very popular items have almost
empty databases.

With `whole=True`, each row also stores the `passed` items: earlier items that are not in the prefix.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tastemill.plans.limits import BASKET_ITEMS, BROADCAST_BYTES
from tastemill.plans.scratch import materialize, materialize_with_count
from tastemill.plans.skew import find_oversized_groups, repartition_wide

# Returns the links to keep: pairs of an `item` and a later `partner`. Receives the unmerged
# databases of all baskets to count pairs in when those are cheap to compute, and None otherwise.
LinksFn = Callable[[DataFrame | None], DataFrame]

_LINK_BYTES = 32


def build_projected_databases(
    baskets: DataFrame,
    n_items: int,
    keys: Sequence[str],
    find_links: LinksFn,
    whole: bool = False,
) -> DataFrame:
    """Build the projected database of each single item, separately for each value of `keys`.

    `baskets` holds the basket rows of `n_items` distinct items, each with the item's `support`.
    Items that `find_links` does not pair with the prefix are pruned before the tails are shuffled,
    unless there are too many links to broadcast. Oversized baskets are never collected into an
    array; their tails are built by joining on the links. Rows with no items are dropped.
    """
    basket_keys = [*keys, "basket"]
    max_items = BASKET_ITEMS.of(baskets)
    long_baskets = (
        find_oversized_groups(baskets, basket_keys, max_items)
        if n_items > max_items
        else None
    )
    short_rows = (
        baskets
        if long_baskets is None
        else baskets.join(long_baskets, basket_keys, "left_anti")
    )

    sorted_items = _collect_items_by_support("support").alias("tail")
    basket_arrays = (
        repartition_wide(short_rows, *basket_keys)
        .groupBy(*basket_keys)
        .agg(sorted_items)
        .drop("basket")
    )
    empty_array = F.slice("tail", 1, 0)
    projected = extend_prefixes(
        basket_arrays.withColumns({"prefix": empty_array, "passed": empty_array}), whole
    )
    if n_items <= max_items:
        links, n_links = find_links(projected), n_items**2
    else:
        links, n_links = materialize_with_count(find_links(None))
    partners = links.select(*keys, "item", "partner", lit(True).alias("is_later"))
    if whole:
        partners = partners.union(links.select(*keys, "partner", "item", lit(False)))
    if n_links * _LINK_BYTES <= BROADCAST_BYTES.of(baskets):
        partners_by_prefix = partners.groupBy(*keys, array("item").alias("prefix"))
        partner_lookup = broadcast(
            partners_by_prefix.agg(collect_list("partner").alias("useful"))
        )
        projected = prune_items(projected.join(partner_lookup, [*keys, "prefix"]))
    if long_baskets is not None:
        long_rows = materialize(baskets.join(long_baskets, basket_keys, "left_semi"))
        projected = projected.unionByName(
            long_rows.join(partners, [*keys, "item"])
            .selectExpr(
                *basket_keys, "array(item) AS prefix", "partner AS item", "is_later"
            )
            .join(long_rows, [*basket_keys, "item"])
            .groupBy(*basket_keys, "prefix")
            .agg(
                _collect_items_by_support("support", col("is_later")).alias("tail"),
                _collect_items_by_support("support", ~col("is_later")).alias("passed"),
            )
            .drop("basket")
        )
    return merge_duplicate_rows(projected.withColumn("weight", lit(1)))


def extend_prefixes(projected: DataFrame, whole: bool) -> DataFrame:
    """Emit one row per `tail` item, appending it to `prefix` and keeping the later items as `tail`."""
    passed = (
        concat("passed", F.slice("tail", 1, col("_at"))) if whole else col("passed")
    )
    updated_columns = {
        "prefix": concat("prefix", array("_item")),
        "passed": passed,
        "tail": F.slice("tail", col("_at") + 2, size("tail")),
    }
    exploded = projected.select("*", posexplode("tail").alias("_at", "_item"))
    return exploded.withColumns(updated_columns).drop("_at", "_item")


def prune_items(projected: DataFrame) -> DataFrame:
    """Intersect `tail` and `passed` with the `useful` array, then drop that column."""
    pruned_columns = {
        name: array_intersect(name, "useful") for name in ("tail", "passed")
    }
    return projected.withColumns(pruned_columns).drop("useful")


def merge_duplicate_rows(projected: DataFrame) -> DataFrame:
    """Merge duplicate rows by summing their weights, and drop rows with no items."""
    group_keys = [name for name in projected.columns if name != "weight"]
    non_empty = projected.filter(row_item_count() > 0)
    return non_empty.groupBy(*group_keys).agg(F.sum("weight").alias("weight"))


def row_item_count() -> Column:
    """Return the total number of items in a row's `tail` and `passed` arrays."""
    return size("tail") + size("passed")


def with_rarest_first(
    itemsets: DataFrame, items_col: str, supports: DataFrame
) -> DataFrame:
    """Add `rarest_first`, the `items_col` array sorted in projection order. Rows must be distinct."""
    return (
        itemsets.withColumn("item", explode(items_col))
        .join(supports.select("item", col("support").alias("_support")), "item", "left")
        .groupBy(*itemsets.columns)
        .agg(_collect_items_by_support("_support").alias("rarest_first"))
    )


def is_subset(subset: Column, whole: Column) -> Column:
    """Return whether every element of `subset` is in `whole`, including when the sets are equal."""
    return size(array_except(subset, whole)) == 0


def _collect_items_by_support(
    support_col: str, condition: Column | None = None
) -> Column:
    entry = struct(support_col, "item")
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["item"]
