"""Long pattern mining: large closed itemsets that occur in only a few baskets.

At such low support there are too many frequent itemsets to enumerate. However, few baskets share
many items, so the data is transposed: the baskets containing a pattern form a closed set whose
support is the pattern's length (Pan et al., 2003).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tastemill.operators.itemsets.baskets import find_frequent_items
from tastemill.operators.itemsets.mining import mine_closed_itemsets
from tastemill.plans.ordering import collect_ordered_lists
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import HotKeys


def mine_long_closed_patterns(
    baskets: DataFrame, min_size: int, min_support: int
) -> DataFrame:
    """Return all closed itemsets that have at least `min_size` items and occur in at least
    `min_support` baskets.

    Each row has the sorted `items` and the baskets containing them (`holders`) as comma-separated
    strings, with their respective counts in `set_size` and `support`.
    """
    if min(min_size, min_support) < 1:
        raise ValueError("min_size and min_support must be at least 1")
    frequent_items = find_frequent_items(baskets, min_support)
    frequent_rows = HotKeys.find(baskets, "item").join(
        baskets, frequent_items, "left_semi"
    )
    basket_groups = _group_duplicate_baskets(frequent_rows, min_size)
    deduplicated = frequent_rows.join(
        basket_groups.filter("basket = kind"), "basket", "left_semi"
    )
    transposed = materialize(
        deduplicated.select("basket", "item").toDF("item", "basket")
    )
    patterns = materialize(
        mine_closed_itemsets(transposed, min_size).withColumn(
            "pattern", monotonically_increasing_id()
        )
    )
    pattern_groups = patterns.select(
        "pattern", size("items").alias("n"), explode("items").alias("kind")
    )
    supports = (
        pattern_groups.join(basket_groups.groupBy("kind").count(), "kind")
        .groupBy("pattern")
        .sum("count")
    )
    pattern_groups = materialize(
        pattern_groups.join(
            supports.filter(supports[1] >= min_support), "pattern", "semi"
        )
    )

    item_counts = (
        pattern_groups.join(transposed.toDF("kind", "item"), "kind")
        .groupBy("pattern", "n", "item")
        .count()
    )
    pattern_items = materialize(item_counts.filter("count = n"))
    pattern_baskets = materialize(pattern_groups.join(basket_groups, "kind"))
    item_lists = collect_ordered_lists(
        pattern_items, ["pattern"], ["item"], ",", items=col("item")
    )
    basket_lists = collect_ordered_lists(
        pattern_baskets, ["pattern"], ["basket"], ",", holders=col("basket")
    )
    return (
        item_lists.selectExpr("pattern", "items", "int(n_entries) AS set_size")
        .join(basket_lists.withColumnRenamed("n_entries", "support"), "pattern")
        .drop("pattern")
    )


def _group_duplicate_baskets(baskets: DataFrame, min_size: int) -> DataFrame:
    """Map each `basket` of at least `min_size` items to `kind`, the lowest basket ID with the same
    items by 128-bit digest. Only these representatives are mined, so duplicates add no mining cost.
    """
    digest_halves = [
        bit_xor(xxhash64(lit(seed), "item")).alias(f"half_{seed}") for seed in (0, 1)
    ]
    digests = baskets.groupBy("basket").agg(count("*").alias("size"), *digest_halves)
    long_baskets = materialize(digests.filter(col("size") >= min_size))
    digest_keys = ["size", "half_0", "half_1"]
    representatives = materialize(
        long_baskets.groupBy(*digest_keys).agg(F.min("basket").alias("kind"))
    )
    return materialize(
        long_baskets.join(representatives, digest_keys).select("basket", "kind")
    )
