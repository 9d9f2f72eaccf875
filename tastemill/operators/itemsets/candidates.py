"""Candidate generation and support counting for the A-Priori and SON algorithms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
)

from tastemill.operators.itemsets.baskets import (
    compute_item_supports,
    count_baskets_by_segment,
)
from tastemill.operators.itemsets.mining import mine_frequent_itemsets
from tastemill.operators.itemsets.projections import (
    is_subset,
    build_projected_databases,
    with_rarest_first,
)
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.plans.skew import repartition_by_keys, tiled_join

_MIN_CHUNK_SUPPORT = 5


def generate_next_candidates(
    frequent_itemsets: DataFrame, size: int, supports: DataFrame
) -> DataFrame:
    """Generate candidate itemsets of length `size + 1` (Agrawal and Srikant, 1994).

    `frequent_itemsets` holds the frequent itemsets of length `size`, which must be at least 2. A
    candidate is kept only if all its subsets of that length are frequent. The self-join key is the
    rarest items according to the single-item `supports`, because few itemsets share those.
    """
    if size < 2:
        raise ValueError("pairs are found with frequent_pairs, not from candidates")
    prefixes = materialize(
        with_rarest_first(
            frequent_itemsets.select("items"), "items", materialize(supports)
        ).select(
            F.slice("rarest_first", 1, size - 1).alias("stem"),
            element_at("rarest_first", size).alias("last"),
        )
    )
    left, right = (prefixes.withColumnRenamed("last", side) for side in ("a", "b"))
    candidates = (
        tiled_join(left, right, ["stem"], group_rows=prefixes)
        .filter("a < b")
        .withColumn("items", sort_array(concat("stem", array("a", "b"))))
    )
    frequent_subsets = frequent_itemsets.select(col("items").alias("subset"))
    for position in range(size - 1):
        subset = array_remove("items", col("stem")[position])
        candidates = candidates.join(
            frequent_subsets, subset == col("subset"), "left_semi"
        )
    return candidates.select("items")


def find_son_candidates(
    baskets: DataFrame, min_support: int, n_chunks: int
) -> DataFrame:
    """Run the first pass of SON (Savasere, Omiecinski and Navathe, 1995).

    Returns the itemsets that are frequent in at least one chunk, with the number of such chunks in
    the `n_chunks` column. Each chunk's threshold is scaled to its share of the baskets, so there
    are no false negatives. `count_candidates` is the second pass.
    """
    chunked = baskets.withColumn("chunk", pmod("basket", lit(n_chunks)))
    chunk_sizes, metrics = materialize_with_metrics(
        count_baskets_by_segment(chunked, ["chunk"]), n=F.sum("n_baskets")
    )
    n_total = metrics["n"] or 1
    chunk_threshold = expr(
        f"(cast(n_baskets AS decimal(19)) * {min_support} + {n_total - 1}) div {n_total}"
    )
    local_itemsets = mine_frequent_itemsets(
        chunked, chunk_sizes.withColumn("min_support", chunk_threshold), ["chunk"]
    )
    return local_itemsets.groupBy("items").agg(count("*").cast("int").alias("n_chunks"))


def mine_son_itemsets(baskets: DataFrame, min_support: int, n_chunks: int) -> DataFrame:
    """Run both passes of SON, producing the same result as `mine_frequent_itemsets`.

    Uses fewer chunks if the per-chunk threshold would be so low that almost any itemset meets it.
    """
    n_chunks = max(1, min(n_chunks, min_support // _MIN_CHUNK_SUPPORT))
    candidates = find_son_candidates(baskets, min_support, n_chunks).select("items")
    return count_candidates(baskets, candidates).filter(col("support") >= min_support)


def count_candidates(baskets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add the exact `support`, which may be 0, to each distinct candidate in the `items` column.

    Each candidate is checked only against the baskets that contain its two rarest items.
    """
    candidates = materialize(candidates)
    candidate_items = candidates.select(explode("items").alias("item")).distinct()
    supports, n_items = materialize_with_count(
        compute_item_supports(baskets).join(candidate_items, "item")
    )
    multi_item_candidates = materialize(
        with_rarest_first(
            candidates.filter(F.size("items") > 1), "items", supports
        ).select(
            "items",
            col("rarest_first")[0].alias("item"),
            F.slice("rarest_first", 2, F.size("items")).alias("others"),
        )
    )

    def find_links(_: DataFrame | None) -> DataFrame:
        return multi_item_candidates.select(
            "item", explode("others").alias("partner")
        ).distinct()

    projected = build_projected_databases(
        baskets.join(supports, "item"), n_items, [], find_links
    )
    candidate_supports = (
        repartition_by_keys(projected, "prefix", "tail")
        .select(
            col("prefix")[0].alias("item"),
            explode("tail").alias("next"),
            "tail",
            "weight",
        )
        .join(
            multi_item_candidates.withColumn("next", col("others")[0]), ["item", "next"]
        )
        .filter(is_subset(col("others"), col("tail")))
        .groupBy("items")
        .agg(F.sum("weight").alias("support"))
        .unionByName(supports.select(array("item").alias("items"), "support"))
    )
    return candidates.join(candidate_supports, "items", "left").fillna({"support": 0})
