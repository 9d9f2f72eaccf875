"""Sample sources to target weights and partition the resulting mix into shuffled shards.

1. Convert the weights to a target word count per source, subject to a limit on repeats.
2. Concatenate independently shuffled epochs of each source's documents until its target is reached.
   Split that stream into blocks of equal word count; their number is the source's exact quota.
3. Split the quotas down a binary tree over the shards. Each node divides its blocks between its two
   children with one multivariate hypergeometric draw, so the shards are distributed as if all
   blocks had been shuffled globally, although each step only handles counts.
4. Give each shard its own range of every source's blocks, and shuffle the documents within it.

Every step is a DataFrame expression and all randomness is a seeded hash, so runs are deterministic.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    posexplode,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tastemill.llm.frames import (
    let,
    deduplicate_by_id,
    int_divide,
    join_as_struct,
    with_prefix_sums,
)
from tastemill.llm.words import word_count
from tastemill.plans.scratch import materialize, materialize_with_metrics
from tastemill.plans.skew import repartition_by_keys

SourceWeights = Mapping[str | None, float] | Column
# Broadcasts or materializes a table with one row per source before joining it to the documents.
PerSource = Callable[[DataFrame], DataFrame]

# Number of tree levels expanded in one stage before the nodes are repartitioned.
_LEVELS_PER_STAGE = 8

# Maximum number of sources for which the per-source tables are broadcast.
_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class MixConfig:
    """Size and sharding settings for a mix.

    The mix has `scale` times the corpus word count, but no source contributes more than
    `max_repeats` times its own. It has `min_shards` shards, or more if a shard would exceed
    `shard_words`. Shards get the same number of blocks of `block_words` words, to within one.
    Documents are never split; each belongs to the block in which it starts.
    """

    scale: float = 1.0
    max_repeats: float = 1.0
    min_shards: int = 64
    shard_words: int = 50_000_000
    block_words: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.scale,
            self.max_repeats,
            self.min_shards,
            self.shard_words,
            self.block_words,
        )
        if min(sizes) <= 0:
            raise ValueError("the sizes of a recipe must be positive")


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan of a mix, without the document text.

    `documents` has each `id` with its `size` in words, its `source`, and that source's
    `source_size` and `target`. `draws` has one row per sampled occurrence of a document: `id`,
    `size`, `epoch` (number of earlier occurrences), `shard`, and zero-based `position` in the shard.
    """

    documents: DataFrame
    draws: DataFrame
    n_shards: int


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Plan how often each document is sampled, and the shard and position of each occurrence.

    `weights` maps sources to numbers, or is an expression over one row per source with `source` and
    `source_size`, such as `sqrt("source_size")`. Sources with a missing or non-positive weight are
    excluded. A source's sampled word count is within half a document of its target. Sources may be
    arbitrarily skewed, but should number in the thousands rather than millions.

    Null is a valid source. Null, empty and blank texts have size 0 and are never sampled; long
    texts are never truncated. Rows with a null id are ignored. Rows that share an id are
    deduplicated by keeping the greatest text; identical texts with different ids are distinct
    documents. Other columns are ignored, and an empty table gives an empty mix.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    return _build_plan(docs, weights, config, id_col, text_col, source_col)


def mix_documents(
    docs: DataFrame,
    weights: SourceWeights,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    place_col: str = "place",
) -> DataFrame:
    """Return a row of `docs` per draw of `plan_mix`, partitioned by shard and sorted by position.

    `place_col` is a struct of `shard`, `position` and `epoch`; it replaces any column of that name.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    plan = _build_plan(docs, weights, config, id_col, text_col, source_col)
    sampled, draw_col = join_as_struct(docs, plan.draws, id_col, "inner")
    placement = struct(
        *[col(draw_col)[name].alias(name) for name in ("shard", "position", "epoch")]
    )
    with_placement = sampled.withColumn(place_col, placement).drop(draw_col)
    shards = with_placement.repartitionById(plan.n_shards, col(place_col)["shard"])
    return shards.sortWithinPartitions(col(place_col)["position"])


def cycling_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources, ordered by name with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), source_index % len(weights))


def _build_plan(
    docs: DataFrame,
    weights: SourceWeights,
    config: MixConfig,
    id_col: str,
    text_col: str,
    source_col: str,
) -> MixPlan:
    sizes = materialize(
        docs.filter(col(id_col).isNotNull()).select(
            col(id_col).alias("id"),
            col(source_col).cast("string").alias("source"),
            word_count(text_col).alias("size"),
        )
    )
    weighted = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", _weight_column(weights))
    )
    sources, metrics = materialize_with_metrics(
        _with_quotas(_with_targets(weighted, config), config),
        n_blocks=F.sum("quota"),
        n_sources=F.count("*"),
    )
    prepare_lookup = (
        broadcast if metrics["n_sources"] <= _BROADCAST_SOURCES else materialize
    )
    n_words = (metrics["n_blocks"] or 0) * config.block_words
    n_shards = max(config.min_shards, -(-n_words // config.shard_words))

    source_lookup = prepare_lookup(sources.withColumnRenamed("source", "name"))
    documents = sizes.join(source_lookup, col("source").eqNullSafe(col("name")))
    # Blocks are exploded from one row, so the planner would underestimate and broadcast them.
    blocks = assign_blocks_to_shards(sources, n_shards, config.seed).hint("merge")
    sharded = _sample_blocks(documents, config, prepare_lookup).join(
        blocks, ["source_no", "block"]
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(config.seed), "shard", "epoch", "id"), "id", "epoch"
    )
    position = (row_number().over(shuffle_window) - 1).cast("long").alias("position")
    return MixPlan(
        documents.select("id", "size", "source", "source_size", "target"),
        sharded.select("id", "size", "epoch", "shard", position),
        n_shards,
    )


def _weight_column(weights: SourceWeights) -> Column:
    if isinstance(weights, Mapping):
        source = col("source")
        cases = [when(source.eqNullSafe(name), float(w)) for name, w in weights.items()]
        weights = coalesce(*cases, lit(0.0))
    return greatest(nanvl(weights.cast("double"), lit(0.0)), lit(0.0))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate `target` word counts by weight, redistributing whatever exceeds a source's capacity.

    Uses water-filling: with sources ordered by capacity per weight, each computes the words per
    unit of weight if all preceding sources were exhausted. The maximum is the actual level.
    """
    capacity = col("source_size") * float(config.max_repeats)
    by_exhaustion = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    preceding = by_exhaustion.rowsBetween(Window.unboundedPreceding, -1)
    remaining = by_exhaustion.rowsBetween(0, Window.unboundedFollowing)
    all_sources = by_exhaustion.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_target = F.sum("source_size").over(all_sources) * float(config.scale)
    allocated = coalesce(F.sum(capacity).over(preceding), lit(0.0))
    level = try_divide(total_target - allocated, F.sum("weight").over(remaining))
    share = col("weight") * coalesce(F.max("level").over(all_sources), lit(0.0))
    return sources.withColumn("level", level).withColumn(
        "target", least(capacity, share)
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's index `source_no`, its `quota` of blocks, the `passes` (epochs) it needs,
    and `stream_start`, its word offset when the streams of all sources are concatenated.
    """
    by_name = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, 0)
    passes = coalesce(ceil(try_divide("target", "source_size")), lit(0))
    stream_size = passes * col("source_size")
    return sources.select(
        "source",
        "source_size",
        "target",
        (row_number().over(by_name) - 1).alias("source_no"),
        ceil(col("target") / config.block_words).alias("quota"),
        passes.cast("int").alias("passes"),
        (F.sum(stream_size).over(by_name) - stream_size).alias("stream_start"),
    )


def _sample_blocks(
    documents: DataFrame, config: MixConfig, prepare_lookup: PerSource
) -> DataFrame:
    """Sample document occurrences to meet each source's target, and assign each a `block`."""
    epoch = explode(sequence(lit(0), col("passes") - 1)).alias("epoch")
    occurrences = documents.filter("size > 0 AND passes > 0").select(
        "id", "size", "source_no", "target", "stream_start", epoch
    )
    sort_keys = ["source_no", "epoch", xxhash64(lit(config.seed), "epoch", "id"), "id"]
    streams = with_prefix_sums(occurrences, sort_keys, offset=col("size")).selectExpr(
        "source_no", "target", "offset - stream_start AS start", "id", "size", "epoch"
    )
    streams = materialize(streams)
    fits = col("start") + col("size") <= col("target")
    sampled = streams.filter(fits).unionByName(
        _select_gap_fillers(streams.filter(~fits), prepare_lookup)
    )
    return sampled.withColumn("block", int_divide(col("start"), config.block_words))


def _select_gap_fillers(overflow: DataFrame, prepare_lookup: PerSource) -> DataFrame:
    """Fill the gap to each source's target with whichever ends closer to it: the document that
    crosses the target, or a run of later documents that are each no longer than the gap.
    """
    crossing = overflow.filter("start <= target")
    gaps = prepare_lookup(crossing.select("source_no", col("start").alias("gap_start")))
    candidates = overflow.join(gaps, "source_no").filter("gap_start + size <= target")
    packed = with_prefix_sums(candidates, ["source_no", "start"], offset=col("size"))
    base_offsets = prepare_lookup(
        packed.groupBy("source_no").agg(F.min("offset").alias("base"))
    )
    fillers = materialize(
        packed.join(base_offsets, "source_no")
        .withColumn("start", expr("gap_start + offset - base"))
        .filter("start + size / 2 < target")
        .select(*overflow.columns)
    )
    end_offsets = fillers.groupBy("source_no").agg(
        F.max(expr("start + size")).alias("filled")
    )
    is_closer = expr("start + size - target < abs(target - coalesce(filled, start))")
    closer_docs = (
        crossing.join(end_offsets, "source_no", "left")
        .filter(is_closer)
        .select(*overflow.columns)
    )
    return fillers.join(
        prepare_lookup(closer_docs), "source_no", "left_anti"
    ).unionByName(closer_docs)


def assign_blocks_to_shards(sources: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Return the `shard` of every `block` of each `source_no`, given each source's block `quota`.

    A tree node covers the shards in [`low`, `high`) and holds, for source `i`, the `counts[i]`
    consecutive blocks starting at `firsts[i]`.
    """
    quotas = sort_array(collect_list(struct("source_no", "quota")))["quota"]
    nodes = sources.agg(quotas.alias("counts")).select(
        lit(0).alias("low"),
        lit(n_shards).alias("high"),
        transform("counts", lambda count: count * 0).alias("firsts"),
        "counts",
    )
    children = inline(_split_node(seed))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter("low < high")
        if level % _LEVELS_PER_STAGE == 0:
            nodes = repartition_by_keys(nodes, "low")
    block_ranges = repartition_by_keys(nodes, "low").select(
        col("low").alias("shard"),
        posexplode(arrays_zip("firsts", "counts")).alias("source_no", "share"),
    )
    first = col("share.firsts")
    count = col("share.counts")
    block = explode(sequence(first, first + count - 1)).alias("block")
    return block_ranges.filter(count > 0).select("shard", "source_no", block)


def _split_node(seed: int) -> Column:
    """Split a node in two. The left child samples blocks in proportion to its number of shards."""
    low, high, firsts, counts = map(col, ("low", "high", "firsts", "counts"))
    middle = shiftright(low + high, 1)
    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    left_total = int_divide(total * (middle - low), high - low)

    def make_node(*fields: Column) -> Column:
        return struct(
            *map(lambda f, n: f.alias(n), fields, ("low", "high", "firsts", "counts"))
        )

    def make_children(left_counts: Column) -> Column:
        right_firsts = zip_with(firsts, left_counts, lambda first, n: first + n)
        right_counts = zip_with(counts, left_counts, lambda count, n: count - n)
        return array(
            make_node(low, middle, firsts, left_counts),
            make_node(middle, high, right_firsts, right_counts),
        )

    node_seed = xxhash64(lit(seed), low, high)
    return let(
        _multivariate_hypergeometric(counts, total, left_total, node_seed),
        make_children,
    )


def _multivariate_hypergeometric(
    counts: Column, total: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for `n_draws` draws without replacement, one category at a time."""

    def make_state(population: Column, draws: Column, samples: Column) -> Column:
        return struct(
            population.alias("pool"), draws.alias("draws"), samples.alias("taken")
        )

    def sample_category(state: Column, count: Column) -> Column:
        population = state["pool"]
        draws = state["draws"]
        samples = state["taken"]
        return let(
            hypergeometric(population, count, draws, xxhash64(seed, F.size(samples))),
            lambda n: make_state(
                population - count, draws - n, array_append(samples, n)
            ),
        )

    initial_state = make_state(total, n_draws, array().cast("array<long>"))
    return aggregate(counts, initial_state, sample_category)["taken"]


def hypergeometric(
    population: Column, n_marked: Column, n_draws: Column, seed: Column
) -> Column:
    """Sample how many of `n_marked` items in `population` occur in `n_draws` without replacement.

    Uses weighted reservoir sampling: each outcome replaces the current choice with a probability
    equal to its share of the cumulative mass. The skipped tails have a total mass under 10^-12.
    """
    size = greatest(population, lit(1))
    mean = n_marked / size * n_draws
    margin = 8 * sqrt(mean * (1 - n_marked / size)) + 16
    lower = greatest(lit(0), n_draws + n_marked - population, floor(mean - margin))
    upper = least(n_draws, n_marked, ceil(mean + margin))

    def update_state(state: Column, n: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(seed, n), 11) / float(1 << 53)
        choice = when(uniform < state["share"], n).otherwise(state["choice"])
        pmf_ratio = (
            (n_marked - n)
            / (n + 1)
            * (n_draws - n)
            / (population - n_marked - n_draws + n + 1)
        )
        odds = state["share"] * pmf_ratio
        return struct(choice.alias("choice"), (odds / (1 + odds)).alias("share"))

    initial_state = struct(lower.alias("choice"), lit(1.0).alias("share"))
    return aggregate(sequence(lower, upper), initial_state, update_state)["choice"]
