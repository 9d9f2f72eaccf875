"""User-user and movie-movie similarity, based on rating correlation or set overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    shiftleft,
    size,
    stack,
    xxhash64,
)

from tastemill.functions.stats import correlation_terms, pearson
from tastemill.operators.overlap import (
    SET_PAIR,
    to_set_rows,
    co_occurrences,
    find_overlapping_pairs,
    aggregate_pair_totals,
    compute_set_sizes,
    find_shared_elements,
    with_set_sizes,
)
from tastemill.plans.limits import KEY_ROWS
from tastemill.plans.ordering import collect_ordered_lists, top_k
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import hash_shard, repartition_by_keys

# Number of low bits in each MinHash value that identify its source element.
_FINGERPRINT_BITS = 16


def compute_correlations(
    ratings: DataFrame, id_col: str, element_col: str, min_shared: int = 2
) -> DataFrame:
    """Compute Pearson correlations between ids in `id_col` over their shared `element_col` ids.

    Returns `a` < `b`, `n_common`, each side's mean over the shared ids, and the `weight`.
    `ratings` must be a materialized table with one row per user and movie.
    """
    sets = to_set_rows(
        ratings.withColumn("rating", col("rating").cast("double")),
        id_col,
        element_col,
        "rating",
    )
    return find_overlapping_pairs(sets, min_shared, correlation_terms).select(
        *SET_PAIR,
        "n_common",
        (col("sum_x") / col("n_common")).alias("mean_a"),
        (col("sum_y") / col("n_common")).alias("mean_b"),
        pearson().alias("weight"),
    )


def select_most_similar(weights: DataFrame, k: int) -> DataFrame:
    """Select each `a`'s top `k` positively correlated neighbors `b` from `compute_correlations`."""
    symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias(*SET_PAIR)
    neighbors = weights.filter(col("weight") > 0).select(
        symmetric_pairs, "n_common", "weight"
    )
    return top_k(neighbors, ["a"], [desc("weight"), "b"], k, "rank")


def find_large_overlaps(sets: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs of sets with at least `min_shared` common elements. Each row has the `shared`
    elements, the union size, and whether one set is `contained` in the other."""
    sets = materialize(sets)
    sizes = materialize(compute_set_sizes(sets).filter(col("size") >= min_shared))
    eligible_sets = materialize(sets.join(sizes, "set_id", "left_semi"))
    pairs = with_set_sizes(find_overlapping_pairs(eligible_sets, min_shared), sizes)
    shared_elements = materialize(find_shared_elements(pairs, eligible_sets))
    shared_lists = collect_ordered_lists(
        shared_elements, SET_PAIR, ["element"], ",", shared=col("element")
    )
    n_common = col("n_entries")
    return with_set_sizes(shared_lists, sizes).select(
        *SET_PAIR,
        n_common.alias("n_common"),
        (col("size_a") + col("size_b") - n_common).alias("n_union"),
        "shared",
        (n_common == least("size_a", "size_b")).alias("contained"),
    )


def find_near_duplicate_sets(
    sets: DataFrame,
    min_jaccard: float = 0.6,
    min_shared: int = 3,
    bands: int = 40,
    band_size: int = 4,
) -> DataFrame:
    """Find pairs of sets with a Jaccard similarity of at least `min_jaccard`, using MinHash LSH.

    Candidates match on at least one signature band and are then verified, so every returned
    `n_common` and `jaccard` is exact, but some pairs may be missed. Recall at similarity s is about
    1 - (1 - s ** band_size) ** bands: by default 99.5% at 0.6, and higher above that.
    """
    sets = materialize(sets)
    sizes = materialize(compute_set_sizes(sets).filter(col("size") >= min_shared))
    buckets = materialize(
        _assign_lsh_buckets(sets.join(sizes, "set_id"), min_shared, bands, band_size)
    )
    candidates = with_set_sizes(
        co_occurrences(buckets).select(*SET_PAIR).distinct(), sizes
    )
    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    overlap_counts = aggregate_pair_totals(
        find_shared_elements(candidates.filter(size_ratio >= min_jaccard), sets)
    )
    jaccard = col("n_common") / (col("size_a") + col("size_b") - col("n_common"))
    return (
        with_set_sizes(overlap_counts.filter(col("n_common") >= min_shared), sizes)
        .select(*SET_PAIR, "n_common", jaccard.alias("jaccard"))
        .filter(col("jaccard") >= min_jaccard)
    )


def _assign_lsh_buckets(
    sets: DataFrame, min_shared: int, bands: int, band_size: int
) -> DataFrame:
    """Return each set's LSH bucket per band as `element`. Input rows must have the set's `size`."""
    n_shards = ceil(col("size") * bands / KEY_ROWS.of(sets))
    fingerprint = pmod(xxhash64("element"), lit(1 << _FINGERPRINT_BITS))
    min_hashes = [
        F.min(
            shiftleft(xxhash64("element", "band", lit(i)), _FINGERPRINT_BITS)
            + fingerprint
        )
        for i in range(band_size)
    ]
    signatures = (
        repartition_by_keys(sets, "set_id", hash_shard(n_shards, "element"))
        .withColumn("band", explode(lit(list(range(bands)))))
        .groupBy("set_id", "band")
        .agg(*[min_hash.alias(f"min_{i}") for i, min_hash in enumerate(min_hashes)])
    )
    signature = [col(f"min_{i}") for i in range(band_size)]
    source_fingerprints = array(
        *[pmod(value, lit(1 << _FINGERPRINT_BITS)) for value in signature]
    )
    # A band whose hashes all come from one element would put a popular movie's raters in one bucket.
    is_selective = size(array_distinct(source_fingerprints)) >= min(
        2, min_shared, band_size
    )
    return signatures.filter(is_selective).select(
        "set_id", xxhash64(*signature).alias("element")
    )
