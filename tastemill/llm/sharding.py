"""Partition ordered, indivisible groups of rows into shards, minimizing the maximum shard size.

Prefix sums of the sizes give each group an offset range. A binary search finds the smallest
capacity at which greedy packing fits all groups into the given number of shards, and that packing
defines the shard boundaries. Two refinements balance the other shards without growing the largest:

- The search is over the sum of all capacities, which differ by at most one. This keeps the last
  shards from being empty when groups have equal sizes.
- A group that exceeds the capacity gets its own shard and does not raise the others' capacity.

Packing runs on a summary that merges adjacent groups into spans, rather than on all groups, once
with optimistic and once with pessimistic assumptions about each span. The summary is then refined
around the resulting boundaries until both runs agree. It is all built from DataFrame expressions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    floor,
    get,
    greatest,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
)

from tastemill.llm.frames import (
    count_leading,
    let,
    long_array,
    int_divide,
    join_as_struct,
    with_group_aggregates,
    with_prefix_sums,
)
from tastemill.plans.scratch import materialize, materialize_with_metrics


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size_col: str = "size",
    group_col: str = "group",
    id_col: str = "doc_id",
    summary_spans: int = 1 << 15,
) -> DataFrame:
    """Add `shard` and `slot` (position within the shard) columns, both 0-based and contiguous.

    Rows in the same group go to the same shard. Groups are ordered by their minimum id, and rows
    within a group by id, nulls first. The result minimizes the maximum shard size for that order.
    With fewer groups than shards, the last shards are empty. `summary_spans` sets the resolution of
    each pass's summary, which affects the number of passes but not the result.

    All columns go through the sort, so pass narrow rows, such as ids with digests and byte counts,
    and write the full contents with `write_shards`. Existing `shard` or `slot` columns are
    replaced. Rows with a null group form one group, a null or negative size counts as 0, duplicate
    rows each get a slot, and an empty input gives an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_rows = materialize(
        df.select(
            struct("*").alias("row"),
            col(id_col).alias("id"),
            col(group_col).alias("group"),
            greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        )
    )
    with_min_id = with_group_aggregates(keyed_rows, "group", "id", leader=F.min("id"))
    with_offsets = with_prefix_sums(
        with_min_id, ["leader", "group", "id", "size"], start=col("size"), index=lit(1)
    )
    groups, metrics = materialize_with_metrics(
        with_offsets.groupBy("group")
        .agg(
            F.min("index").alias("index"),
            F.min("start").alias("start"),
            F.max(col("start") + col("size")).alias("end"),
        )
        .drop("group"),
        total=F.max("end"),
    )
    boundaries = _find_minimax_boundaries(
        groups, metrics["total"] or 0, n_shards, summary_spans
    )

    per_shard = groups.groupBy(_count_at_most(boundaries, col("start")).alias("shard"))
    start_indices = sorted(
        start_index for _, start_index in per_shard.agg(F.min("index")).take(n_shards)
    )
    shard = _count_at_most(start_indices, col("index")) - 1
    slot = col("index") - get(long_array(start_indices), col("shard"))
    output_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        with_offsets.withColumn("shard", shard)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    docs: DataFrame, assignments: DataFrame, path: str, id_col: str = "doc_id"
) -> None:
    """Write `docs` as Parquet to the new directory `path`, partitioned by shard.

    `assignments` is the output of `assign_shards` for the document ids, which must be unique and
    non-null. Rows are sorted by slot, and a large shard is written by multiple tasks.
    """
    shard_lookup = assignments.select(col(id_col).alias("id"), "shard", "slot")
    joined, assignment_col = join_as_struct(docs, shard_lookup, id_col, "inner")
    sharded = joined.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    )
    sharded.drop(assignment_col).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _count_at_most(sorted_values: list[int], value: Column) -> Column:
    return count_leading(
        long_array(sorted_values), lambda x: x <= value, len(sorted_values)
    )


def _find_minimax_boundaries(
    groups: DataFrame, total_size: int, n_shards: int, summary_spans: int
) -> list[int]:
    """Return the start offset of each shard after the first."""
    breakpoints = [0, total_size + 1]
    prev_uncertainty = 2 * total_size
    while total_size:
        n_buckets = max(summary_spans // len(breakpoints), 2)
        packer = _GreedyPacker(
            total_size, n_shards, max_spans=2 * n_buckets * len(breakpoints)
        )
        low, high, min_offsets, max_offsets = packer.bounds(
            _summarize_groups(groups, breakpoints, n_buckets)
        ).first()
        if low == high and min_offsets == max_offsets:
            return [boundary for boundary in min_offsets[1:] if boundary < total_size]
        # Offset ranges in which each shard may reach its capacity.
        range_starts = [
            min(offset + low // n_shards, total_size) for offset in min_offsets[:-1]
        ]
        range_ends = [
            min(offset + high // n_shards + 2, total_size)
            for offset in max_offsets[:-1]
        ]
        breakpoints = sorted({0, *range_starts, *range_ends, total_size + 1})
        uncertainty = sum(range_ends) - sum(range_starts)
        if 2 * uncertainty > prev_uncertainty:
            summary_spans *= 2
        prev_uncertainty = min(uncertainty, prev_uncertainty)
    return []


def _summarize_groups(
    groups: DataFrame, breakpoints: list[int], n_buckets: int
) -> DataFrame:
    """Return one row of `spans` covering all offsets, each with `start`, `end` and `n_groups`.

    Each interval between breakpoints is split into `n_buckets` equal-width buckets. Groups within
    one bucket merge into a span, and a group that crosses a bucket boundary gets its own span.
    """

    def get_bucket(offset: Column) -> Column:
        def get_bucket_in_interval(interval_index: Column) -> Column:
            start, end = (
                get(long_array(breakpoints), interval_index + delta)
                for delta in (-1, 0)
            )
            return interval_index * n_buckets + floor(
                (offset - start) / (end - start) * n_buckets
            )

        return let(
            _count_at_most(breakpoints, offset).cast("long"), get_bucket_in_interval
        )

    spans = groups.groupBy(
        get_bucket(col("start")).alias("from"), get_bucket(col("end")).alias("to")
    ).agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        count("*").alias("n_groups"),
    )
    span_list = collect_list(struct("start", "end", "n_groups"))
    return spans.filter("start < end").agg(sort_array(span_list).alias("spans"))


@dataclass(frozen=True)
class _GreedyPacker:
    """Greedy packing over a span summary, with a capacity budget split evenly across shards.

    Optimistic packing (`hopeful=True`) gives upper bounds on the exact shard boundaries, and
    pessimistic packing gives lower bounds.
    """

    total: int
    n_shards: int
    max_spans: int

    def bounds(self, summary: DataFrame) -> DataFrame:
        """Return lower and upper bounds on the minimum budget (`low`, `high`) and on the resulting
        shard boundaries (`early`, `late`)."""
        budgets = summary.withColumns(
            {
                "low": self.smallest_budget(hopeful=True),
                "high": self.smallest_budget(hopeful=False),
            }
        )
        min_offsets = let(col("low"), lambda budget: self.stops(budget, hopeful=False))
        max_offsets = let(col("high"), lambda budget: self.stops(budget, hopeful=True))
        return budgets.select(
            "low", "high", min_offsets.alias("early"), max_offsets.alias("late")
        )

    def smallest_budget(self, hopeful: bool) -> Column:
        """Binary-search for the minimum budget at which all groups fit into the shards."""
        max_budget = self.total * self.n_shards

        def bisect_step(interval: Column, _: Column) -> Column:
            low, high = interval[0], interval[1]

            def narrow_interval(mid: Column) -> Column:
                end = aggregate(
                    self._shards(),
                    lit(0).cast("long"),
                    lambda offset, shard: self._next_stop(offset, shard, mid, hopeful),
                )
                lower_half = array(low, mid)
                upper_half = array(mid + 1, high)
                return when(end >= self.total, lower_half).otherwise(upper_half)

            return let(low + shiftright(high - low, 1), narrow_interval)

        iterations = sequence(lit(1), lit(max_budget.bit_length()))
        return aggregate(
            iterations, long_array([0, min(max_budget, 1 << 62)]), bisect_step
        )[1]

    def stops(self, budget: Column, hopeful: bool) -> Column:
        """Return the start offset of each shard, followed by the end offset of the last."""

        def append_boundary(acc: Column, shard: Column) -> Column:
            boundary = self._next_stop(element_at(acc, -1), shard, budget, hopeful)
            return array_append(acc, boundary)

        return aggregate(self._shards(), long_array([0]), append_boundary)

    def _shards(self) -> Column:
        return sequence(lit(0), lit(self.n_shards - 1))

    def _next_stop(
        self, offset: Column, shard: Column, budget: Column, hopeful: bool
    ) -> Column:
        def get_boundary_in_span(span: Column) -> Column:
            start, end = span["start"], span["end"]
            estimate = end if hopeful else greatest(start, offset)
            return (
                when(span["n_groups"] > 1, estimate)
                .when(start > offset, start)
                .otherwise(end)
            )

        def find_boundary(limit: Column) -> Column:
            spans = col("spans")
            n_spans = count_leading(
                spans, lambda span: span["start"] <= limit, self.max_spans
            )
            return when(
                limit < self.total, let(spans[n_spans - 1], get_boundary_in_span)
            ).otherwise(self.total)

        capacity = int_divide(budget + (self.n_shards - 1) - shard, self.n_shards)
        return let(offset + capacity, find_boundary)
