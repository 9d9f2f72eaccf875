"""Projected databases built from baskets encoded as 64-bit bitmasks.

A high support threshold leaves few frequent items, regardless of the number of baskets. With one
bit per item, each basket is aggregated with a bitwise OR, and duplicate baskets are merged before
any tails or pairs are generated. Tails are pruned and merged as integers, then decoded to arrays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
)

from tastemill.plans.limits import BASKET_ITEMS
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import repartition_by_size

MASK_BITS = 64


def fits_in_bitmasks(items: DataFrame, n_items: int, by: Sequence[str]) -> bool:
    """Return whether the frequent items can be broadcast and fit in one bitmask per segment."""
    if n_items > BASKET_ITEMS.of(items):
        return False
    if n_items <= MASK_BITS or not by:
        return n_items <= MASK_BITS
    return items.groupBy(*by).count().filter(col("count") > MASK_BITS).isEmpty()


def project_bitmasks(
    baskets: DataFrame, items: DataFrame, by: Sequence[str], whole: bool
) -> DataFrame:
    """Build each frequent item's projected database, pruning items that form no frequent pair with it.

    `items` must be materialized, have `support` and `min_support` columns, and satisfy
    `fits_in_bitmasks`.
    """
    keys = [*by, "min_support"]
    sort_columns = ("support", "item")
    bit_index = row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns)) - 1
    frequent_rows = baskets.join(
        broadcast(items.withColumn("at", bit_index)), [*by, "item"]
    )
    masks = materialize(
        repartition_by_size(frequent_rows, "basket")
        .groupBy(*keys, "basket")
        .agg(_aggregate_bitmask("at").alias("mask"))
        .filter(bit_count("mask") > 1)
        .groupBy(*keys, "mask")
        .agg(count("*").alias("weight"))
    )
    projection_mask = "~shiftleft(1L, at)" if whole else "shiftleft(-2L, at)"
    repartitioned = repartition_by_size(masks, "mask")
    projected = _by_bit(repartitioned, "at").withColumn(
        "mask", expr(f"mask & {projection_mask}")
    )
    partners = (
        _by_bit(projected, "partner")
        .groupBy(*keys, "at", "partner")
        .agg(F.sum("weight").alias("support"))
        .filter("support >= min_support")
        .groupBy(*keys, "at")
        .agg(_aggregate_bitmask("partner").alias("useful"))
    )
    pruned = (
        projected.join(broadcast(partners), [*keys, "at"])
        .groupBy(*keys, "at", expr("mask & useful").alias("mask"))
        .agg(F.sum("weight").alias("weight"))
        .filter("mask != 0")
    )
    sorted_items = sort_array(collect_list(struct(*sort_columns)))["item"].alias(
        "names"
    )
    prefix_bit = col("at")
    empty_array = F.slice("names", 1, 0)
    return pruned.join(broadcast(items.groupBy(*keys).agg(sorted_items)), keys).select(
        *keys,
        F.slice("names", prefix_bit + 1, 1).alias("prefix"),
        _decode_bitmask(prefix_bit + 1, lit(MASK_BITS)).alias("tail"),
        (_decode_bitmask(lit(0), prefix_bit) if whole else empty_array).alias("passed"),
        "weight",
    )


def _aggregate_bitmask(place: str) -> Column:
    return expr(f"bit_or(shiftleft(1L, {place}))")


def _by_bit(rows: DataFrame, place: str) -> DataFrame:
    """Explode to one row per set bit of `mask`, with the bit index in the column named by `place`."""
    bit_indices = explode(sequence(lit(0), lit(MASK_BITS - 1)))
    return rows.withColumn(place, bit_indices).filter(bit_get("mask", place) == 1)


def _decode_bitmask(first: Column, n_bits: Column) -> Column:
    """Decode `n_bits` bits of `mask`, starting at bit `first`, into the matching items of `names`."""
    items = F.slice("names", first + 1, n_bits)
    return F.filter(items, lambda _, offset: bit_get("mask", first + offset) == 1)
