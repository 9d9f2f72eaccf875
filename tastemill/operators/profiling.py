"""Profiling and data quality checks to run on a ratings table before more expensive jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    try_divide,
    when,
)

from tastemill.errors import DataQualityError
from tastemill.functions.stats import total
from tastemill.operators.means import (
    GENDERS,
    explode_genres,
    compute_rating_totals,
    with_gender,
)
from tastemill.operators.ratings import (
    RATING_KEY,
    RatingScale,
    explode_by_entity,
    get_rated_pairs,
)
from tastemill.plans.scratch import materialize
from tastemill.plans.skew import HotKeys, repartition_by_size

_VIOLATION_COLUMNS = ("null_rating", "bad_rating", "unknown_user", "unknown_movie")


def audit_integrity(
    ratings: DataFrame,
    users: DataFrame,
    movies: DataFrame,
    scale: RatingScale,
    strict: bool = False,
) -> DataFrame:
    """Return one row with counts of invalid ratings, unknown ids and duplicates.

    With `strict`, a null or out-of-range rating or an unknown id raises `DataQualityError`.
    """
    n_copies = col("n_copies")
    pair_counts = (
        ratings.groupBy(*ratings.columns)
        .agg(count("*").alias("n_copies"))
        .groupBy(*RATING_KEY)
        .agg(
            F.sum(n_copies).alias("n_rows"),
            count("*").alias("n_distinct"),
            F.sum(when(col("rating").isNull(), n_copies)).alias("n_null"),
            F.sum(when(~scale.admits(), n_copies)).alias("n_bad"),
        )
    )
    count_cols = ["n_rows", "n_distinct", "n_null", "n_bad"]
    entity_counts = (
        explode_by_entity(pair_counts, *count_cols)
        .groupBy("entity", "entity_id")
        .agg(
            count("*").alias("n_pairs"),
            *[F.sum(name).alias(name) for name in count_cols],
        )
    )
    known_ids = (
        users.select(lit("user"), "user_id", lit(True))
        .union(movies.select(lit("movie"), "movie_id", lit(True)))
        .toDF("entity", "entity_id", "listed")
    )

    # Sum over the user rows only, so that each rating is counted once.
    is_user = col("entity") == "user"
    is_unknown = col("listed").isNull()
    totals = {
        name: total(when(is_user, col(name))) for name in [*count_cols, "n_pairs"]
    }
    audit = entity_counts.join(known_ids, ["entity", "entity_id"], "left").agg(
        totals["n_rows"].alias("n_rows"),
        totals["n_null"].alias("null_rating"),
        totals["n_bad"].alias("bad_rating"),
        total(when(is_user & is_unknown, col("n_rows"))).alias("unknown_user"),
        total(when(~is_user & is_unknown, col("n_rows"))).alias("unknown_movie"),
        (totals["n_rows"] - totals["n_distinct"]).alias("repeated_rows"),
        (totals["n_rows"] - totals["n_pairs"]).alias("repeated_keys"),
    )
    if strict:
        audit = materialize(audit)
        violations = {
            name: n
            for name, n in audit.select(*_VIOLATION_COLUMNS).first().asDict().items()
            if n
        }
        if violations:
            raise DataQualityError(f"the ratings fail the audit: {violations}")
    return audit


def summarize_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Return one row with the size and density of the rating matrix, and `n_co_ratings`: the
    number of rows produced by pairing the raters of each movie."""
    entity_stats = (
        explode_by_entity(
            compute_rating_totals(
                repartition_by_size(ratings, *RATING_KEY), *RATING_KEY
            ),
            "n_ratings",
            "rating_sum",
        )
        .groupBy("entity", "entity_id")
        .agg(
            count("*").alias("partners"),
            F.sum("n_ratings").alias("rows"),
            F.sum("rating_sum").alias("stars"),
        )
    )
    is_movie = col("entity") == "movie"
    n_users = count_if(~is_movie)
    n_movies = count_if(is_movie)
    n_ratings, n_pairs, rating_sum, n_co_ratings = (
        total(when(is_movie, F.expr(expr)))
        for expr in ("rows", "partners", "stars", "partners * (partners - 1) div 2")
    )
    return entity_stats.agg(
        n_ratings.alias("n_ratings"),
        try_divide(rating_sum, n_ratings).alias("avg_rating"),
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        n_pairs.alias("n_pairs"),
        try_divide(n_pairs, n_users.cast("double") * n_movies).alias("density"),
        n_co_ratings.alias("n_co_ratings"),
    )


def estimate_genre_audiences(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the row count and approximate distinct raters per individual genre and gender.

    Each task keeps one HyperLogLog sketch per group; 2**14 registers give an error near 0.8%.
    """
    approx_raters = hll_sketch_estimate(hll_sketch_agg("user_id", 14))
    return (
        HotKeys.find(ratings, "movie_id")
        .join(
            with_gender(ratings.select(*RATING_KEY), users, GENDERS),
            explode_genres(movies),
        )
        .groupBy("genre", "gender")
        .agg(count("*").alias("n_rows"), approx_raters.alias("approx_raters"))
    )


def estimate_heavy_hitters(ratings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every movie with at least `min_share` of the rows, and none below 0.8 * `min_share`.

    Uses a fixed-size frequent-items sketch built in a single pass. Its count error is less than
    0.1 * `min_share` times the total row count.
    """
    cutoff = 0.9 * min_share
    top_movies = F.expr(
        f"approx_top_k(movie_id, {int(2 / min_share)}, {int(50 / min_share)})"
    )
    return (
        ratings.agg(top_movies.alias("top"), count("*").alias("n_rows"))
        .select("n_rows", inline("top"))
        .filter(col("count") >= col("n_rows") * cutoff)
        .select(col("item").alias("movie_id"), col("count").alias("approx_rows"))
    )


def compute_support_quantiles(
    ratings: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute quantiles of movies per user (`basket_size`) and users per movie (`movie_support`).

    Counts that sum to n have fewer than sqrt(2n) distinct values, so the frequency table Spark
    builds for exact quantiles stays small and no sketch is needed.
    """
    metric = when(col("entity") == "user", "basket_size").otherwise("movie_support")
    quantiles = array(
        *[
            F.expr(f"percentile_disc({p / 100}) WITHIN GROUP (ORDER BY count)")
            for p in percentiles
        ]
    ).cast("array<bigint>")
    return (
        explode_by_entity(get_rated_pairs(ratings))
        .groupBy("entity", "entity_id")
        .count()
        .groupBy(metric.alias("metric"))
        .agg(quantiles.alias("approx_value"))
        .withColumn("pct", lit(list(percentiles)))
        .select("metric", inline(arrays_zip("pct", "approx_value")))
    )
