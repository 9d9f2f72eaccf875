"""Top-k user similarity search that avoids enumerating every pair of users who share a movie."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tastemill.functions.stats import correlation_terms, pearson
from tastemill.kernels.neighbors import SelectionRule
from tastemill.operators.overlap import SET_PAIR, to_set_rows, find_overlapping_pairs
from tastemill.operators.prediction.neighborhoods import (
    Audience,
    extract_shortlist_totals,
)
from tastemill.operators.ratings import RATING_KEY
from tastemill.operators.similarity import compute_correlations, select_most_similar
from tastemill.plans.scratch import materialize


def find_most_similar_users(ratings: DataFrame, k: int, min_shared: int) -> DataFrame:
    """Return each user's `k` most similar users among those sharing at least `min_shared` movies.

    Equivalent to applying `select_most_similar` to the output of `compute_correlations`. Blocks
    produce each user's top neighbors, plus any with whom they may also share a popular movie. Pairs
    that share enough popular movies, and pairs involving users too large for a block, are added
    separately. `ratings` must be materialized, with one row per user and movie.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    ratings = ratings.withColumn("rating", col("rating").cast("double"))
    audience = Audience(ratings)
    blocks = audience.circles
    if blocks is None:
        return select_most_similar(
            compute_correlations(ratings, *RATING_KEY, min_shared), k
        )

    shortlists = materialize(
        blocks.shortlists(SelectionRule(k, positive_only=True, min_shared=min_shared))
    )
    totals = extract_shortlist_totals(shortlists)
    if audience.popular is not None:
        is_pending = col("neighbor_rank").isNull()
        niche_totals = materialize(
            extract_shortlist_totals(shortlists.filter(is_pending)).dropDuplicates(
                SET_PAIR
            )
        )
        popular_pairs = find_overlapping_pairs(
            to_set_rows(audience.popular, *RATING_KEY), min_shared
        )
        merged_totals = audience.completed(
            niche_totals, niche_totals[SET_PAIR].union(popular_pairs[SET_PAIR])
        )
        totals = extract_shortlist_totals(shortlists.filter(~is_pending)).unionByName(
            merged_totals
        )
    if blocks.oversized is not None:
        user_sets = to_set_rows(ratings, *RATING_KEY, "rating")
        oversized_users = blocks.oversized.toDF("set_id")
        oversized_totals = find_overlapping_pairs(
            user_sets, min_shared, correlation_terms, oversized_users
        )
        # No block aggregates the niche movies of two oversized users, so replace their totals.
        totals = totals.join(oversized_users.toDF("a"), "a", "left_anti").unionByName(
            oversized_totals
        )
    eligible_pairs = totals.filter(col("n_common") >= min_shared)
    weights = eligible_pairs.select(*SET_PAIR, "n_common", pearson().alias("weight"))
    return select_most_similar(weights.dropDuplicates(SET_PAIR), k)
