"""Itemset lift, association rules and recommendations derived from frequent itemsets.

`itemsets` must be a materialized result of `mine_frequent_itemsets`, so that every subset of an
itemset is also present.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_remove,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    shiftright,
)

from tastemill.functions.arrays import nth_combination, n_combinations
from tastemill.operators.itemsets.projections import is_subset, with_rarest_first
from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import repartition_wide, replicate_with_ranks


def compute_itemset_lift(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """Compute `lift` for itemsets of two or more items, relative to the highest `expected_support`
    of any split into two independent parts. A lift above 1 means no split explains the support.
    """
    supports = itemsets.select("items", "support")
    items = col("items")
    size = F.size("items")
    k = col("k")
    split_sizes = explode(sequence(lit(1), shiftright(size, 1)))
    itemsets_with_k = supports.filter(size > 1).withColumn("k", split_sizes)
    splits = (
        replicate_with_ranks(itemsets_with_k, n_combinations(size, k), "rank")
        .withColumn("part", nth_combination(items, k, col("rank")))
        .withColumn("rest", array_except("items", "part"))
    )
    for side in ("part", "rest"):
        splits = splits.join(supports.toDF(side, f"{side}_support"), side)
    expected_support = (
        col("part_support").cast("double") * col("rest_support") / n_baskets
    )
    return (
        splits.groupBy("items", "support")
        .agg(F.max(expected_support).alias("expected_support"))
        .withColumn("lift", col("support") / col("expected_support"))
    )


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float = 0.5
) -> DataFrame:
    """Generate rules from an `antecedent` itemset to one `consequent` item, with confidence and lift."""
    antecedents = itemsets.select("items", "support").toDF(
        "antecedent", "antecedent_support"
    )
    consequents = _get_single_item_supports(itemsets).toDF(
        "consequent", "consequent_support"
    )
    confidence = col("support") / col("antecedent_support")
    lift = confidence / (col("consequent_support") / n_baskets)
    return (
        _leave_one_out_splits(itemsets)
        .join(antecedents, "antecedent")
        .filter(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "support",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def recommend_items(
    baskets: DataFrame, itemsets: DataFrame, rules: DataFrame, k: int = 3
) -> DataFrame:
    """Recommend the top `k` items not already in each basket, ranked by rule confidence.

    Only a basket's frequent items are collected, and it is checked only against rules whose rarest
    antecedent item it contains. At a support threshold of p%, there are at most 100 / p times the
    mean basket size frequent items, which bounds the array regardless of any one basket's size.
    """
    supports = _get_single_item_supports(itemsets)
    rules = rules.select("antecedent", "consequent", "confidence")
    rules_with_order = with_rarest_first(rules, "antecedent", supports)
    rules_by_rarest_item = materialize(
        rules_with_order.withColumn("item", col("rarest_first")[0])
    )
    scored_items = (
        repartition_wide(baskets.join(supports, "item", "left_semi"), "basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("held"))
        .withColumn("item", explode("held"))
        .join(rules_by_rarest_item, "item")
        .filter(~array_contains("held", col("consequent")))
        .filter(is_subset(col("antecedent"), col("held")))
        .groupBy("basket", col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
    )
    return top_k(scored_items, ["basket"], [desc("confidence"), "item"], k, "rank")


def _get_single_item_supports(itemsets: DataFrame) -> DataFrame:
    return itemsets.filter(F.size("items") == 1).select(
        col("items")[0].alias("item"), "support"
    )


def _leave_one_out_splits(itemsets: DataFrame) -> DataFrame:
    """Split each itemset of two or more items into every (antecedent, single consequent) pair."""
    return (
        itemsets.filter(F.size("items") > 1)
        .withColumn("consequent", explode("items"))
        .select(
            array_remove("items", col("consequent")).alias("antecedent"),
            "consequent",
            "support",
        )
    )
