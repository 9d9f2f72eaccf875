"""Array combinations and subsets by rank, at a cost independent of how many there are."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    getbit,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)


def n_combinations(n: Column, k: Column | int) -> Column:
    """Return the binomial coefficient `n` choose `k`, or 0 if `k` is out of range."""
    n_terms = when(n - k > k, k).otherwise(n - k)
    steps = F.slice(sequence(lit(1), greatest(n_terms, lit(1))), 1, n_terms.cast("int"))
    binomial = aggregate(
        steps, lit(1).cast("long"), lambda acc, i: _int_divide(acc * (n - i + 1), i)
    )
    return when(n_terms < 0, 0).otherwise(binomial)


def nth_combination(items: Column, k: Column | int, rank: Column) -> Column:
    """Return the `k`-combination of `items` at the zero-based `rank`, preserving element order.

    Combinations are ranked lexicographically by position: at each step, those that include the
    next element come first.
    """

    def make_state(
        chosen: Column, rank: Column, n_candidates: Column, n_remaining: Column
    ) -> Column:
        fields = {
            "chosen": chosen,
            "rank": rank,
            "ways": n_candidates,
            "n_left": n_remaining,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def update_state(acc: Column, item: Column) -> Column:
        n_with_item = _int_divide(acc.ways * (k - size(acc.chosen)), acc.n_left)
        included = make_state(
            concat(acc.chosen, array(item)), acc["rank"], n_with_item, acc.n_left - 1
        )
        excluded = make_state(
            acc.chosen,
            acc["rank"] - n_with_item,
            acc.ways - n_with_item,
            acc.n_left - 1,
        )
        return when(acc["rank"] < n_with_item, included).otherwise(excluded)

    n = size(items)
    initial_state = make_state(
        F.slice(items, 1, 0), rank.cast("long"), n_combinations(n, k), n
    )
    return aggregate(items, initial_state, update_state).chosen


def combinations(items: Column, k: Column | int) -> Column:
    """Return all `k`-combinations of `items` as one array. For large counts, use `nth_combination`
    with `plans.skew.replicate_with_ranks` to produce one row per combination instead.
    """
    count = n_combinations(size(items), k)
    ranks = when(count == 0, array()).otherwise(sequence(lit(0), count - 1))
    return transform(ranks, lambda rank: nth_combination(items, k, rank))


def nth_subset(items: Column, rank: Column) -> Column:
    """Return the subset of `items` selected by using `rank` as a bitmask over element indices."""
    return F.filter(items, lambda _, index: getbit(rank, index) == 1)


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
