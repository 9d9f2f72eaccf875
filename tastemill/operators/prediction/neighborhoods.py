"""Nearest-neighbor search for the raters of a target movie who are most similar to a user.

A candidate is any rater of the target who shares a movie with the user. Enumerating them all is
quadratic in a movie's rater count, so movies are split into popular and niche (long-tail) ones. For
a popular target, only three kinds of candidate can reach the top k, and only those are generated:
raters who share a niche movie with the user, raters who share two popular movies, and the first few
ids of the rest, who share a single movie and therefore all have weight 0.

Raters of niche movies are paired within the blocks of `Circles`, which finalize every neighbor list
that no popular movie affects. The remaining lists are completed with joins. Joins also handle the
entire search for users too large for a block, and for data so dense that some niche movies still
have many raters.

A route is a pair of a popular target and another popular movie, `via`, that both the user and the
rater have rated. A route's raters are computed once, regardless of how many users request it.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    max_by,
    stack,
    struct,
)

from tastemill.functions.stats import correlation_terms, pearson
from tastemill.kernels.neighbors import SUM_COLUMNS, SelectionRule
from tastemill.operators.overlap import (
    SET_PAIR,
    merge_pair_totals,
    to_set_rows,
    co_occurrences,
    aggregate_pair_totals,
    compute_set_sizes,
    find_shared_elements,
    with_set_sizes,
)
from tastemill.operators.prediction.circles import (
    Circles,
    ExpandFn,
    cluster_movies_by_raters,
)
from tastemill.operators.ratings import RATING_KEY
from tastemill.plans.limits import CROWD_SIZE
from tastemill.plans.ordering import SortOrder, top_k
from tastemill.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from tastemill.plans.skew import HotKeys, fan_out_join, repartition_by_keys, tiled_join

_CANDIDATE = [*RATING_KEY, "neighbor_id", "neighbor_rating"]
_ROUTE = ["movie_id", "via"]

_MAX_POPULAR_PER_USER = 2.5
_DOMINANT_SHARE = 0.1


def find_most_similar_raters(
    train: DataFrame,
    targets: DataFrame,
    k: int,
    positive_only: bool = False,
    audience: "Audience | None" = None,
) -> DataFrame:
    """Return each target's top `k` candidates by Pearson `weight`, breaking ties by smaller id.

    The result has `neighbor_id`, `neighbor_rating`, `n_common`, `weight` and `neighbor_rank`.
    `train` must be materialized, with one rating per user and movie. `targets` must be distinct and
    disjoint from `train`. Searches over the same two tables can reuse one `audience`.
    """
    order = [desc("weight"), "neighbor_id"]
    audience = audience or Audience(train, targets)
    search = _NeighborSearch(audience, SelectionRule(k, positive_only=positive_only))
    if search.is_settled:
        return search.settled
    scored = search.weighed(search.listed_raters())
    if positive_only:
        scored = scored.filter(col("weight") > 0)
    top_neighbors = top_k(scored, RATING_KEY, order, k, "neighbor_rank")
    if positive_only or audience.popular is None:
        return search.with_settled(top_neighbors)
    top_neighbors = materialize(top_neighbors.drop("neighbor_rank"))
    candidates = top_neighbors.unionByName(
        search.weightless_candidates(top_neighbors, k)
    )
    return search.with_settled(top_k(candidates, RATING_KEY, order, k, "neighbor_rank"))


def find_highest_id_raters(
    train: DataFrame, targets: DataFrame, k: int, audience: "Audience | None" = None
) -> DataFrame:
    """Return each target's `k` highest-id candidates, among those with an id above the user's.

    `weight` is the correlation over the distinct pairs of rating values that the two users share.
    """
    audience = audience or Audience(train, targets)
    search = _NeighborSearch(audience, SelectionRule(k, by_id=True))
    if search.is_settled:
        return search.settled.select(*_CANDIDATE, "neighbor_rank", "weight")
    candidates = search.weighed(search.niche_target_raters()).select(*_CANDIDATE)
    if audience.popular is not None:
        popular_targets = audience.popular_targets.withColumn("depth", lit(k))
        top_route_raters = audience.first_on_routes(
            popular_targets, [desc("neighbor_id")], k
        )
        candidates = (
            candidates.union(search.raters_via_niche())
            .union(top_route_raters)
            .distinct()
        )
    eligible = candidates.filter(col("neighbor_id") > col("user_id"))
    neighbors = _with_pair_key(
        materialize(
            top_k(eligible, RATING_KEY, [desc("neighbor_id")], k, "neighbor_rank")
        )
    )

    user_sets = _to_user_sets(train)
    pairs = with_set_sizes(
        neighbors.select(*SET_PAIR).distinct(),
        materialize(compute_set_sizes(user_sets)),
    )
    rating_pairs = find_shared_elements(pairs, user_sets).drop("element").distinct()
    weights = aggregate_pair_totals(rating_pairs, correlation_terms).select(
        *SET_PAIR, pearson().alias("weight")
    )
    return search.with_settled(neighbors.join(weights, SET_PAIR).drop(*SET_PAIR))


def extract_shortlist_totals(shortlists: DataFrame) -> DataFrame:
    """Extract the sums from `Circles.shortlists` rows by pair `a` < `b`, without deduplicating."""
    return _with_pair_key(shortlists.filter("n_common > 0")).select(
        *SET_PAIR, "n_common", *SUM_COLUMNS
    )


def _to_user_sets(ratings: DataFrame) -> DataFrame:
    return to_set_rows(ratings, "user_id", "movie_id", "rating")


def _rename_as_neighbors(ratings: DataFrame) -> DataFrame:
    return ratings.withColumnsRenamed(
        {"user_id": "neighbor_id", "rating": "neighbor_rating"}
    )


def _with_pair_key(candidates: DataFrame) -> DataFrame:
    """Add the user and neighbor ids as the canonical pair key `a` < `b`."""
    id_cols = ("user_id", "neighbor_id")
    return candidates.withColumns({"a": least(*id_cols), "b": greatest(*id_cols)})


def _select_popular_movies(
    train: DataFrame, crowds: DataFrame, hot_movies: HotKeys
) -> tuple[DataFrame | None, bool]:
    """Return the movies to treat as popular, if any, and whether the remaining data is dense.

    `crowds` holds the movies above the rater-count threshold. The number of routes grows quickly
    with the popular movies per user. When users have many, most users are candidates for each other
    anyway, so only the movies that dominate the pair count are treated as popular.
    """
    n_raters = col("n_rows").cast("double")
    popular_per_user, total_pairs = (
        hot_movies.join(train, crowds)
        .agg(count("*") / approx_count_distinct("user_id"), F.sum(n_raters))
        .first()
    )
    if popular_per_user <= _MAX_POPULAR_PER_USER:
        return crowds, False
    dominant_movies, n_dominant = materialize_with_count(
        crowds.filter(n_raters**2 > _DOMINANT_SHARE * total_pairs)
    )
    return dominant_movies if n_dominant else None, True


class Audience:
    """Training ratings split by niche and popular movies, and partitioned into `circles` unless
    the data is dense. If `targets` is omitted, neighbors are searched for every user.

    If `expand_fn` is given, each row of both tables represents the copies that it expands to. All
    copies of a movie share the same classification as popular or niche.
    """

    def __init__(
        self,
        train: DataFrame,
        targets: DataFrame | None = None,
        expand_fn: ExpandFn | None = None,
    ) -> None:
        if expand_fn is None:
            train = train.select(*RATING_KEY, "rating")
            targets = None if targets is None else targets.select(*RATING_KEY)
        self._train = train
        self._targets = targets
        self.unfold = expand_fn
        self._popular_movies, self.is_dense = None, False
        self._blockbusters = HotKeys("movie_id", {})
        has_many_raters = col("n_rows") > CROWD_SIZE.of(train)
        movies, metrics = materialize_with_metrics(
            cluster_movies_by_raters(train), crowds=count_if(has_many_raters)
        )
        if metrics["crowds"]:
            frequent_movies = materialize(movies.filter(has_many_raters).drop("label"))
            self._blockbusters = HotKeys.find(
                frequent_movies, "movie_id", F.max("n_rows")
            )
            self._popular_movies, self.is_dense = _select_popular_movies(
                train, frequent_movies, self._blockbusters
            )
        self.circles = None
        if not self.is_dense:
            self.circles = Circles.of(train, targets, movies, self._blockbusters)

    def _unfolded(self, df: DataFrame) -> DataFrame:
        """Expand rows if configured, materializing them so Spark knows their size for joins."""
        return materialize(self.unfold(df).drop("copy")) if self.unfold else df

    @functools.cached_property
    def niche(self) -> DataFrame:
        """Ratings of niche movies, whose raters are paired directly."""
        ratings = self._train
        if self._popular_movies is not None:
            ratings = self._blockbusters.join(
                ratings, self._popular_movies, "left_anti"
            )
        return self._unfolded(ratings)

    @functools.cached_property
    def popular(self) -> DataFrame | None:
        """Ratings of popular movies; `is_top` flags each user's most popular movie."""
        if self._popular_movies is None:
            return None
        ratings = self._unfolded(
            self._blockbusters.join(self._train, self._popular_movies)
        )
        top_movie = max_by("movie_id", struct("n_rows", "movie_id")).alias("top")
        top_movie_by_user = materialize(ratings.groupBy("user_id").agg(top_movie))
        is_top = (col("movie_id") == col("top")).alias("is_top")
        return materialize(
            ratings.join(top_movie_by_user, "user_id").select(
                *RATING_KEY, "rating", is_top
            )
        )

    @functools.cached_property
    def popular_targets(self) -> DataFrame:
        """The targets whose movie is popular."""
        targets = self._blockbusters.join(
            self._targets, self._popular_movies, "left_semi"
        )
        return self._unfolded(targets)

    @functools.cached_property
    def unplaced_targets(self) -> DataFrame | None:
        """The targets not assigned to any block, if there are any."""
        if self.circles is None:
            return self._unfolded(self._targets)
        if self.circles.oversized is None:
            return None
        return self._unfolded(
            self._targets.join(self.circles.oversized, "user_id", "left_semi")
        )

    @functools.cached_property
    def _popular_sizes(self) -> DataFrame:
        return materialize(compute_set_sizes(_to_user_sets(self.popular)))

    def completed(self, niche_totals: DataFrame, pairs: DataFrame) -> DataFrame:
        """Merge `niche_totals` with the sums over the popular movies shared by each of `pairs`."""
        if self.popular is None:
            return niche_totals
        sized_pairs = with_set_sizes(pairs.select(*SET_PAIR), self._popular_sizes)
        shared_popular = find_shared_elements(
            sized_pairs.distinct(), _to_user_sets(self.popular)
        )
        return merge_pair_totals(
            niche_totals, aggregate_pair_totals(shared_popular, correlation_terms)
        )

    @functools.cached_property
    def _asked_routes(self) -> DataFrame:
        """The requested routes: each popular target with every popular movie its user rated."""
        return materialize(tiled_join(self.popular_targets, self._via(), ["user_id"]))

    @functools.cached_property
    def _route_raters(self) -> DataFrame:
        """The users who rated both movies of each requested route."""
        routes = self._asked_routes.select(*_ROUTE).distinct()
        hot_keys = (
            HotKeys.find(self.popular, "movie_id")
            if self.unfold
            else self._blockbusters
        )
        target_ratings = hot_keys.join(
            self.popular, self._asked_routes.select("movie_id").distinct(), "left_semi"
        )
        co_ratings = tiled_join(target_ratings.drop("is_top"), self._via(), ["user_id"])
        return materialize(
            _rename_as_neighbors(hot_keys.join(co_ratings, routes, also_on=["via"]))
        )

    def _via(self) -> DataFrame:
        return self.popular.select("user_id", col("movie_id").alias("via"), "is_top")

    def raters_via_two(self) -> DataFrame:
        """Return the raters of popular targets who may share two popular movies with the user.

        This is prefix filtering: users who share two popular movies must share one that is neither
        user's most popular.
        """
        requests, raters = (
            side.filter(~col("is_top")).drop("is_top")
            for side in (self._asked_routes, self._route_raters)
        )
        return tiled_join(requests, raters, _ROUTE).select(*_CANDIDATE)

    def first_on_routes(
        self, targets: DataFrame, order: SortOrder, deepest: int
    ) -> DataFrame:
        """Return the first `depth` raters of each route, for each popular target in `targets`."""
        top_raters = top_k(
            self._route_raters.drop("is_top"), _ROUTE, order, deepest, "place"
        )
        # A movie with few raters can still be a frequent target, so detect skew on the requests.
        hot_keys = HotKeys.find(self._asked_routes, "movie_id")
        matches = hot_keys.join(
            self._asked_routes.join(targets, RATING_KEY),
            materialize(top_raters),
            also_on=["via"],
        )
        return matches.filter(col("place") <= col("depth")).select(*_CANDIDATE)


class _NeighborSearch:
    """A single search over an `Audience`. `settled` holds the neighbor lists finalized in blocks,
    and the methods generate candidates for the pending ones. `is_settled` means none are pending.
    """

    def __init__(self, audience: Audience, rule: SelectionRule) -> None:
        self._audience = audience
        self.settled = None
        self._unsettled = None
        self.is_settled = False
        if audience.circles is None:
            return
        is_pending = col("neighbor_rank").isNull()
        shortlists, metrics = materialize_with_metrics(
            audience.circles.shortlists(rule, audience.unfold),
            n_open=count_if(is_pending),
        )
        ranked = shortlists.filter(~is_pending).withColumn("weight", pearson())
        self.settled = ranked.select(*_CANDIDATE, "n_common", "weight", "neighbor_rank")
        if metrics["n_open"] or audience.popular is not None:
            self._unsettled = materialize(shortlists.filter(is_pending))
        self.is_settled = self._unsettled is None and audience.unplaced_targets is None

    def with_settled(self, others: DataFrame) -> DataFrame:
        """Union the other targets' completed neighbor lists with those finalized in blocks."""
        return (
            others
            if self.settled is None
            else others.union(self.settled[others.columns])
        )

    @functools.cached_property
    def niche_totals(self) -> DataFrame:
        """Correlation sums over shared niche movies, for every pair a pending list may contain."""
        audience, totals = self._audience, None
        if audience.unplaced_targets is not None:
            query_users = audience.unplaced_targets.select(
                col("user_id").alias("set_id")
            )
            join_fn = tiled_join if audience.is_dense else fan_out_join
            matches = co_occurrences(
                _to_user_sets(audience.niche), query_users, join_fn
            )
            totals = aggregate_pair_totals(matches, correlation_terms)
        if self._unsettled is not None:
            shortlist_totals = extract_shortlist_totals(self._unsettled)
            totals = (
                shortlist_totals if totals is None else shortlist_totals.union(totals)
            ).dropDuplicates(SET_PAIR)
        return totals if audience.popular is None else materialize(totals)

    def niche_target_raters(self) -> DataFrame:
        """Return the remaining raters of pending niche targets; some may share no movie with the user."""
        audience = self._audience
        targets = self._audience.unplaced_targets
        rater_dfs = (
            []
            if self._unsettled is None
            else [self._unsettled.filter("movie_id IS NOT NULL")]
        )
        if audience.is_dense:
            rater_dfs.append(
                tiled_join(targets, _rename_as_neighbors(audience.niche), ["movie_id"])
            )
        elif targets is not None:
            rater_dfs.append(
                repartition_by_keys(targets, *RATING_KEY).join(
                    _rename_as_neighbors(audience.niche), "movie_id"
                )
            )
        return functools.reduce(
            DataFrame.union, [df.select(*_CANDIDATE) for df in rater_dfs]
        )

    def raters_via_niche(self) -> DataFrame:
        """Return the raters of popular targets who share a niche movie with the user."""
        symmetric_pairs = stack(lit(2), "a", "b", "b", "a").alias(
            "user_id", "neighbor_id"
        )
        return (
            self.niche_totals.select(symmetric_pairs)
            .join(self._audience.popular_targets, "user_id")
            .join(
                _rename_as_neighbors(self._audience.popular),
                ["neighbor_id", "movie_id"],
            )
            .select(*_CANDIDATE)
        )

    @functools.cached_property
    def _popular_target_raters(self) -> DataFrame:
        """The raters of popular targets who share a niche movie or two popular ones."""
        via_two_popular = self._audience.raters_via_two()
        return materialize(self.raters_via_niche().union(via_two_popular).distinct())

    def listed_raters(self) -> DataFrame:
        """Return raters of pending targets. Any omitted candidate in the top k has weight 0."""
        if self._audience.popular is None:
            return self.niche_target_raters()
        return self.niche_target_raters().union(self._popular_target_raters)

    def weighed(self, raters: DataFrame) -> DataFrame:
        """Keep the `raters` who share a movie with the user, and add `n_common` and `weight`."""
        raters = _with_pair_key(raters)
        totals = self._audience.completed(self.niche_totals, raters)
        weight = pearson().alias("weight")
        return raters.join(totals, SET_PAIR).select(*_CANDIDATE, "n_common", weight)

    def weightless_candidates(self, top_neighbors: DataFrame, k: int) -> DataFrame:
        """Return unlisted candidates that could displace one of a popular target's `top_neighbors`.

        They all have weight 0, so only the `k` smallest ids matter, and only for targets with fewer
        than `k` positive weights. With j raters already listed, those ids are among a route's first
        k + j.
        """
        filled_targets = (
            top_neighbors.filter(col("weight") > 0)
            .groupBy(*RATING_KEY)
            .count()
            .filter(col("count") == k)
        )
        listed_raters = self._popular_target_raters
        unfilled_targets, metrics = materialize_with_metrics(
            self._audience.popular_targets.join(filled_targets, RATING_KEY, "left_anti")
            .join(listed_raters.groupBy(*RATING_KEY).count(), RATING_KEY, "left")
            .select(*RATING_KEY, (coalesce("count", lit(0)) + k).alias("depth")),
            deepest=F.max("depth"),
        )
        return (
            self._audience.first_on_routes(
                unfilled_targets, ["neighbor_id"], metrics["deepest"] or k
            )
            .join(listed_raters, [*RATING_KEY, "neighbor_id"], "left_anti")
            .withColumns({"n_common": lit(1).cast("long"), "weight": lit(0.0)})
        )
