"""Find pairs of overlapping sets: users with movies in common, or movies with raters in common.

A self-join on the element is quadratic in the number of sets that contain it, so a single popular
movie would pair every user with every other. However, two sets that share `t` elements still match
if each withholds its `t - 1` most frequent elements from the join (prefix filtering; Chaudhuri,
Ganti and Kaushik, 2006). The withheld elements are looked up afterwards, and only for pairs that
could still reach `t`. The result is exact, and no set is ever collected into one row or task.

Sets are represented as distinct rows of `set_id` and `element`, with an optional `value`.
"""

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from tastemill.functions.stats import total
from tastemill.plans.limits import CROWD_SIZE
from tastemill.plans.ordering import top_k
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import (
    fan_out_join,
    repartition_by_keys,
    tiled_join,
    get_wide_partition_count,
)

# Given the two sets' values for a shared element, returns the named terms to sum per pair.
TermsFn = Callable[[Column, Column], dict[str, Column]]
JoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

SET_PAIR = ["a", "b"]

# Cost of looking up one withheld element, measured in join rows.
_LOOKUP_COST = 2


def to_set_rows(
    df: DataFrame, set_id: str, element: str, value: str | None = None
) -> DataFrame:
    """Select and rename columns to match the schema this module expects."""
    column_mapping = {"set_id": set_id, "element": element, "value": value}
    return df.select(
        *[col(old).alias(new) for new, old in column_mapping.items() if old]
    )


def compute_set_sizes(sets: DataFrame) -> DataFrame:
    """Return the number of elements in each set as `size`."""
    return sets.groupBy("set_id").agg(count("*").alias("size"))


def find_overlapping_pairs(
    sets: DataFrame,
    min_shared: int,
    terms: TermsFn | None = None,
    focus: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs `a` < `b` with `n_common` >= `min_shared`, and the sums of `terms`.

    If `focus`, a DataFrame of `set_id`, is given, only pairs that include at least one of those
    sets are generated. `sets` is read more than once, so it should be materialized.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    meets_threshold = col("n_common") >= min_shared
    element_counts = sets.groupBy("element").agg(count("*").alias("n_sets"))
    hot_elements, skew_metrics = materialize_with_metrics(
        element_counts.filter(col("n_sets") > CROWD_SIZE.of(sets)),
        work=F.sum(F.pow("n_sets", 2)),
    )
    # Each join task holds a total for every pair it generates, so more sets need more tasks.
    n_tasks = get_wide_partition_count(sets)
    if not skew_metrics["work"]:
        join = functools.partial(fan_out_join, n_tasks=n_tasks)
        return aggregate_pair_totals(co_occurrences(sets, focus, join), terms).filter(
            meets_threshold
        )

    hot_rows = sets.join(hot_elements, "element")
    withheld, withheld_metrics = materialize_with_metrics(
        _most_common_elements(hot_rows, min_shared - 1),
        share=total("work") / skew_metrics["work"],
        per_set=coalesce(avg(size("withheld")), lit(0.0)),
    )
    if not _withholding_pays(withheld_metrics["share"], withheld_metrics["per_set"]):
        all_rows = sets if focus is None else None
        join = functools.partial(tiled_join, group_rows=all_rows, n_tasks=n_tasks)
        return aggregate_pair_totals(co_occurrences(sets, focus, join), terms).filter(
            meets_threshold
        )

    # A pair's slack is an upper bound on the number of shared elements the join missed.
    slack = F.max(least("slack_a", "slack_b")).alias("slack")
    remaining_hot_rows = (
        _exclude_withheld(hot_rows, withheld) if focus is None else None
    )
    join = functools.partial(tiled_join, group_rows=remaining_hot_rows, n_tasks=n_tasks)
    partial_totals = aggregate_pair_totals(
        co_occurrences(_exclude_withheld(sets, withheld), focus, join), terms, slack
    )
    candidates = materialize(
        partial_totals.filter(col("n_common") + col("slack") >= min_shared)
    )

    complete, incomplete = (
        candidates.filter(condition).drop("slack")
        for condition in ("slack = 0", "slack > 0")
    )
    withheld_totals = aggregate_pair_totals(
        _find_withheld_matches(incomplete, withheld, hot_rows.drop("n_sets")), terms
    )
    return complete.unionByName(
        merge_pair_totals(incomplete, withheld_totals).filter(meets_threshold)
    )


def co_occurrences(
    sets: DataFrame, focus: DataFrame | None = None, join: JoinFn | None = None
) -> DataFrame:
    """Return one row per `element` and pair of sets `a` < `b` that contain it, tiling hot elements.

    Any additional column `x` of `sets` appears as `x_a` and `x_b`. The result is quadratic in the
    number of sets per element, so use `find_overlapping_pairs` or `find_shared_elements` when only
    some pairs are needed.
    """
    extra_cols = [name for name in sets.columns if name not in ("set_id", "element")]

    def join_on_element(left: DataFrame, right: DataFrame) -> DataFrame:
        left = _rename_for_side(left, "a", extra_cols)
        right = _rename_for_side(right, "b", extra_cols)
        if join:
            return join(left, right, ["element"])
        return tiled_join(left, right, ["element"], sets if focus is None else None)

    is_ordered = col("a") < col("b")
    if focus is None:
        return join_on_element(sets, sets).filter(is_ordered)

    focus = materialize(focus.select("set_id", lit(True).alias("_in_focus")).distinct())
    flagged = sets.join(focus, "set_id", "left")
    joined = join_on_element(sets.join(focus, "set_id", "left_semi"), flagged)
    deduplicated = joined.filter(is_ordered | col("_in_focus").isNull()).drop(
        "_in_focus"
    )
    return _swap_sides_unless(deduplicated, is_ordered, extra_cols)


def aggregate_pair_totals(
    matches: DataFrame, terms: TermsFn | None = None, *extra_aggs: Column
) -> DataFrame:
    """Aggregate shared elements to one row per pair, with `n_common` and the sums of `terms`."""
    named_terms = terms(col("value_a"), col("value_b")) if terms else {}
    sums = [F.sum(term).alias(name) for name, term in named_terms.items()]
    return matches.groupBy(*SET_PAIR).agg(
        count("*").alias("n_common"), *sums, *extra_aggs
    )


def merge_pair_totals(totals: DataFrame, others: DataFrame) -> DataFrame:
    """Sum two results of `aggregate_pair_totals` that cover disjoint elements."""
    sums = [F.sum(name).alias(name) for name in totals.columns if name not in SET_PAIR]
    return totals.unionByName(others).groupBy(*SET_PAIR).agg(*sums)


def with_set_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add `size_a` and `size_b` to `pairs` from the materialized result of `compute_set_sizes`."""
    for side in SET_PAIR:
        pairs = pairs.join(_rename_for_side(sizes, side, ["size"]), side)
    return pairs


def find_shared_elements(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return the `co_occurrences` rows for only `pairs`, which must have `size_a` and `size_b`.

    For each pair, the elements of the smaller set are looked up in the larger one.
    """
    extra_cols = [name for name in sets.columns if name not in ("set_id", "element")]
    is_unswapped = col("_unswapped")
    flagged = pairs.select(
        *SET_PAIR, (col("size_a") <= col("size_b")).alias("_unswapped")
    )
    matches = (
        repartition_by_keys(_swap_sides_unless(flagged, is_unswapped, []), *SET_PAIR)
        .join(_rename_for_side(sets, "a", extra_cols), "a")
        .join(_rename_for_side(sets, "b", extra_cols), ["b", "element"])
    )
    return _swap_sides_unless(matches, is_unswapped, extra_cols).drop("_unswapped")


def _rename_for_side(
    sets: DataFrame, side: str, extra_cols: Sequence[str]
) -> DataFrame:
    return sets.withColumnsRenamed(
        {"set_id": side, **{name: f"{name}_{side}" for name in extra_cols}}
    )


def _swap_sides_unless(
    pairs: DataFrame, keep_order: Column, extra_cols: Sequence[str]
) -> DataFrame:
    """Swap the two sides of each pair, except where `keep_order` is true."""
    swapped_cols = {}
    for col_a, col_b in [
        SET_PAIR,
        *[(f"{name}_a", f"{name}_b") for name in extra_cols],
    ]:
        swapped_cols[col_a] = when(keep_order, col(col_a)).otherwise(col(col_b))
        swapped_cols[col_b] = when(keep_order, col(col_b)).otherwise(col(col_a))
    return pairs.withColumns(swapped_cols)


def _most_common_elements(hot_rows: DataFrame, n: int) -> DataFrame:
    """Return each set's `n` most frequent hot elements as `withheld`, their join cost as `work`,
    and how far down the frequency order they extend as `reach`.

    Of two sets, the one with the smaller `reach` has withheld every shared element that either
    withheld: it either has fewer than `n` hot elements and withheld them all, or has a rarer cutoff.
    """
    element_struct = struct(
        *[name for name in hot_rows.columns if name in ("element", "value")]
    )
    reach = struct(
        count("*").alias("n"), F.min(struct("n_sets", "element")).alias("rarest")
    )
    return (
        top_k(hot_rows, ["set_id"], [desc("n_sets"), desc("element")], n, "_rank")
        .groupBy("set_id")
        .agg(
            collect_list(element_struct).alias("withheld"),
            F.sum(col("n_sets").cast("double")).alias("work"),
            reach.alias("reach"),
        )
    )


def _withholding_pays(share: float, per_set: float) -> bool:
    """Return whether the prefix-filtered join plus its lookups is cheaper than the full join.

    On dense data it is not. Filtering removes the fraction `share` of the work from each side of
    the join on the hot elements.
    """
    return (1 - share) ** 2 * (1 + _LOOKUP_COST * per_set) < 1


def _exclude_withheld(sets: DataFrame, withheld: DataFrame) -> DataFrame:
    """Filter out withheld rows and add each set's number of withheld elements as `slack`."""
    withheld_elements = col("withheld.element")
    return (
        sets.join(withheld, "set_id", "left")
        .filter(
            withheld_elements.isNull()
            | ~array_contains(withheld_elements, col("element"))
        )
        .select(
            *sets.columns,
            coalesce(array_size(withheld_elements), lit(0)).alias("slack"),
        )
    )


def _find_withheld_matches(
    pairs: DataFrame, withheld: DataFrame, hot_rows: DataFrame
) -> DataFrame:
    """Return the shared elements of `pairs` that were withheld from the join."""
    extra_cols = [name for name in hot_rows.columns if name == "value"]
    pairs = repartition_by_keys(pairs.select(*SET_PAIR), *SET_PAIR)
    for side in SET_PAIR:
        pairs = pairs.join(
            _rename_for_side(withheld, side, ["withheld", "reach"]), side
        )
    is_unswapped = col("_unswapped")
    flagged = pairs.withColumn("_unswapped", col("reach_a") <= col("reach_b"))
    matches = (
        _swap_sides_unless(flagged, is_unswapped, ["withheld"])
        .select(*SET_PAIR, "_unswapped", inline("withheld_a"))
        .withColumnRenamed("value", "value_a")
        .join(_rename_for_side(hot_rows, "b", extra_cols), ["b", "element"])
    )
    return _swap_sides_unless(matches, is_unswapped, extra_cols)
