"""Collaborative filtering and baseline predictions for the held-out half-star ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from tastemill.jobs.prediction import write_accuracy
from tastemill.operators.prediction import backtest, baselines, collaborative
from tastemill.operators.prediction.evaluation import (
    Accuracy,
    build_error_band_report,
    aggregate_error_bands,
    compute_prediction_errors,
)
from tastemill.operators.ratings import HALF_STAR_SCALE, RATING_KEY, get_latest_ratings
from tastemill.plans.scratch import materialize, scratch_path
from tastemill.queries.inputs import load_holdout
from tastemill.queries.sql_parts import ERROR_BAND, HOLDOUT, LATEST_HALF_STARS, PEARSON
from tastemill.sources.tables import load_table


def _candidates_sql(quantifier: str) -> str:
    """Build the `candidates` CTE, with weights over ALL or DISTINCT pairs of rating values."""
    return f"""{HOLDOUT},
weights AS (
    SELECT user_id, neighbor_id, count(*) AS n_common, {PEARSON} AS weight
    FROM (
        SELECT {quantifier} user_id, neighbor_id, x, y
        FROM train a (user_id, movie_id, x)
        JOIN train b (neighbor_id, movie_id, y) USING (movie_id))
    GROUP BY ALL),
votes AS (
    SELECT user_id AS neighbor_id, movie_id, rating - user_mean AS deviation
    FROM train JOIN user_means USING (user_id)),
candidates AS (
    SELECT * FROM pairs JOIN votes USING (movie_id) JOIN weights USING (user_id, neighbor_id))"""


_RANKED = f"""{_candidates_sql("ALL")},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY user_id, movie_id ORDER BY weight DESC, neighbor_id)::INT
            AS neighbor_rank
    FROM candidates)"""
_SHIFT = "coalesce(sum(weight * deviation) / nullif(sum(abs(weight)), 0), 0)"
_RAW = f"""{_RANKED},
raws AS (
    SELECT user_id, movie_id, round(user_mean + {_SHIFT}, 9) AS raw
    FROM ranked JOIN user_means USING (user_id) WHERE neighbor_rank <= 5
    GROUP BY user_id, movie_id, user_mean)"""
_PREDICTIONS = """augmented AS (
    SELECT * FROM train UNION ALL SELECT * FROM raws WHERE raw > 0 AND raw < 5),
predictions AS (
    SELECT user_id, movie_id,
        coalesce(if(raw BETWEEN 0 AND 5, raw, NULL), by_user, by_movie, 2.3) AS prediction,
        CASE WHEN raw BETWEEN 0 AND 5 THEN 'neighbors' WHEN raw IS NOT NULL THEN 'repaired'
            WHEN by_user IS NOT NULL THEN 'user_mean' WHEN by_movie IS NOT NULL THEN 'movie_mean'
            ELSE 'default' END AS source
    FROM pairs
    LEFT JOIN raws USING (user_id, movie_id)
    LEFT JOIN (SELECT user_id, avg(rating) AS by_user FROM augmented GROUP BY ALL) USING (user_id)
    LEFT JOIN (SELECT movie_id, avg(rating) AS by_movie FROM augmented GROUP BY ALL)
        USING (movie_id))"""


def _band_report_sql(key: str) -> str:
    """Build the error band query over an `errors` relation with the `key` and error columns."""
    return f"""
SELECT {key}, {ERROR_BAND} AS band, count(*) AS n_pairs, rmse
FROM errors JOIN (SELECT {key}, sqrt(avg(error * error)) AS rmse FROM errors GROUP BY ALL)
    USING ({key})
GROUP BY ALL"""


def neighbor_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out pair from its five most similar users.

    Out-of-range and missing predictions fall back to the user mean, movie mean or a default.
    """
    holdout = load_holdout(spark, folder)
    return collaborative.predict_user_based(holdout.train, holdout.pairs)


NEIGHBOR_PREDICTIONS_SQL = f"WITH {_RAW}, {_PREDICTIONS} SELECT * FROM predictions"


def legacy_neighbor_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out pair with the legacy algorithm, for comparison with legacy results."""
    holdout = load_holdout(spark, folder)
    return collaborative.predict_user_based(holdout.train, holdout.pairs, legacy=True)


LEGACY_NEIGHBOR_PREDICTIONS_SQL = f"""
WITH {_candidates_sql("DISTINCT")},
chosen AS (
    SELECT DISTINCT user_id, movie_id, [weight, round(deviation, 9) + 0] AS vote
    FROM candidates WHERE neighbor_id > user_id
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY neighbor_id DESC) <= 5),
folds AS (
    SELECT user_id, movie_id,
        list_reduce(
            list(vote ORDER BY vote),
            lambda s, v: [abs(s[1]) + abs(v[1]), s[2] * s[1] + v[2] * v[1]]) AS folded
    FROM chosen GROUP BY user_id, movie_id),
raws AS (
    SELECT user_id, movie_id,
        round(user_mean + coalesce(folded[2] / nullif(folded[1], 0), 0), 9) AS raw
    FROM folds JOIN user_means USING (user_id)),
{_PREDICTIONS}
SELECT * FROM predictions"""


def yearly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each year's new ratings from prior years and report errors by prediction source."""
    ratings = load_table(spark, folder, "half_star_ratings")
    return backtest.compute_yearly_errors(backtest.backtest_by_year(ratings))


_ONE_YEAR = """train AS (
    SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
    FROM dated WHERE year < test_year GROUP BY user_id, movie_id),
test AS (
    SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating
    FROM dated ANTI JOIN train USING (user_id, movie_id)
    WHERE year = test_year GROUP BY user_id, movie_id),
pairs AS (SELECT user_id, movie_id FROM test),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL)"""
YEARLY_BACKTEST_SQL = f"""
WITH dated AS (
    SELECT *, year(make_timestamp(rated_at * 1000000))::INT AS year FROM half_star_ratings
    WHERE rating BETWEEN 0.5 AND 5 AND rated_at BETWEEN 0 AND 4102444799)
SELECT * FROM (SELECT DISTINCT year AS test_year FROM dated), LATERAL (
    WITH {_RAW.replace(HOLDOUT, _ONE_YEAR)}, {_PREDICTIONS}
    SELECT source, (SELECT count(*) FROM train) AS n_train, count(*) AS n_pairs,
        sqrt(avg(pow(prediction - rating, 2))) AS rmse,
        sqrt(avg(pow(coalesce(movie_mean, 2.5) - rating, 2))) AS baseline_rmse
    FROM predictions JOIN test USING (user_id, movie_id) LEFT JOIN movie_means USING (movie_id)
    GROUP BY source)"""


def top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbors per prediction, with their weights and rating deviations."""
    holdout = load_holdout(spark, folder)
    return collaborative.top_neighbors(holdout.train, holdout.pairs).select(
        *RATING_KEY, "neighbor_rank", "neighbor_id", "n_common", "weight", "deviation"
    )


TOP_NEIGHBORS_SQL = f"""
WITH {_RANKED}
SELECT user_id, movie_id, neighbor_rank, neighbor_id, n_common, weight, deviation
FROM ranked WHERE neighbor_rank <= 5"""


def neighbor_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report error bands and RMSE of the neighbor predictions, per source and overall ('all')."""
    holdout = load_holdout(spark, folder)
    predictions = collaborative.predict_user_based(holdout.train, holdout.pairs)
    errors = materialize(
        compute_prediction_errors(predictions, holdout.test).select("source", "error")
    )
    write_accuracy(spark, Accuracy.of(errors), scratch_path(spark, "accuracy"))
    exploded_errors = errors.withColumn("source", explode(array("source", lit("all"))))
    return build_error_band_report(
        aggregate_error_bands(exploded_errors, "source"), "source"
    )


NEIGHBOR_ERROR_REPORT_SQL = f"""
WITH {_RAW}, {_PREDICTIONS},
errors AS (
    SELECT unnest([source, 'all']) AS source, prediction - rating AS error
    FROM predictions JOIN test USING (user_id, movie_id))
{_band_report_sql("source")}"""


def neighborhood_size_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute test set errors for neighborhoods of 1, 2, 5, 10 and 20 users."""
    holdout = load_holdout(spark, folder)
    return collaborative.sweep_neighborhood_sizes(
        holdout.train, holdout.test, (1, 2, 5, 10, 20)
    )


NEIGHBORHOOD_SIZE_SWEEP_SQL = f"""
WITH {_RANKED},
sizes AS (SELECT unnest([1, 2, 5, 10, 20]) AS k),
errors AS (
    SELECT k, user_mean + {_SHIFT} - rating AS error
    FROM ranked JOIN test USING (user_id, movie_id) JOIN user_means USING (user_id)
    JOIN sizes ON neighbor_rank <= k
    GROUP BY k, user_id, movie_id, user_mean, rating)
SELECT k, count(error) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM sizes LEFT JOIN errors USING (k) GROUP BY k"""


def neighbor_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend up to ten unrated movies per user, based on their five most similar users."""
    latest = get_latest_ratings(
        load_table(spark, folder, "half_star_ratings"), HALF_STAR_SCALE
    )
    return collaborative.recommend_movies(materialize(latest.drop("rated_at")))


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {LATEST_HALF_STARS},
means AS (SELECT user_id, avg(rating) AS user_mean FROM latest GROUP BY ALL),
neighbors AS (
    SELECT user_id, neighbor_id, {PEARSON} AS weight
    FROM latest a (user_id, movie_id, x) JOIN latest b (neighbor_id, movie_id, y) USING (movie_id)
    WHERE user_id <> neighbor_id
    GROUP BY user_id, neighbor_id HAVING count(*) >= 3 AND weight > 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, neighbor_id) <= 5),
votes AS (
    SELECT user_id AS neighbor_id, movie_id, rating - user_mean AS deviation
    FROM latest JOIN means USING (user_id)),
scores AS (
    SELECT user_id, movie_id, round(user_mean + {_SHIFT}, 9) AS score
    FROM neighbors JOIN votes USING (neighbor_id) JOIN means USING (user_id)
    GROUP BY user_id, movie_id, user_mean)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS movie_rank,
    movie_id, score
FROM scores ANTI JOIN latest USING (user_id, movie_id) QUALIFY movie_rank <= 10"""


def movie_based_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out pair from the user's own ratings of the five most similar movies."""
    holdout = load_holdout(spark, folder)
    return collaborative.movie_based_predictions(holdout.train, holdout.pairs)


MOVIE_BASED_PREDICTIONS_SQL = f"""
WITH {HOLDOUT},
weights AS (
    SELECT movie_id, neighbor_id, {PEARSON} AS weight
    FROM train a (user_id, movie_id, x) JOIN train b (user_id, neighbor_id, y) USING (user_id)
    GROUP BY ALL HAVING weight > 0),
votes AS (
    SELECT user_id, movie_id AS neighbor_id, rating - movie_mean AS deviation
    FROM train JOIN movie_means USING (movie_id)),
neighbors AS (
    SELECT * FROM pairs JOIN votes USING (user_id) JOIN weights USING (movie_id, neighbor_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY weight DESC, neighbor_id) <= 5)
SELECT user_id, movie_id, count(weight)::INT AS n_neighbors,
    coalesce(round(movie_mean + sum(weight * deviation) / sum(weight), 9), movie_mean, 2.5)
        AS prediction
FROM pairs LEFT JOIN neighbors USING (user_id, movie_id) LEFT JOIN movie_means USING (movie_id)
GROUP BY user_id, movie_id, movie_mean"""


def baseline_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report error bands and RMSE for the movie-mean and user-mean baselines."""
    holdout = load_holdout(spark, folder)
    predictions = baselines.predict_from_means(holdout.train, holdout.test)
    errors = predictions.withColumn("error", col("prediction") - col("rating"))
    return build_error_band_report(
        aggregate_error_bands(errors, "predictor"), "predictor"
    )


BASELINE_ERROR_REPORT_SQL = f"""
WITH {HOLDOUT},
errors AS (
    SELECT unnest(['movie_mean', 'user_mean']) AS predictor,
        unnest([coalesce(movie_mean, 2.5), coalesce(user_mean, movie_mean, 2.3)]) - rating AS error
    FROM test LEFT JOIN user_means USING (user_id) LEFT JOIN movie_means USING (movie_id))
{_band_report_sql("predictor")}"""


def bias_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each held-out pair as the global mean plus user and movie biases."""
    holdout = load_holdout(spark, folder)
    return baselines.predict_from_biases(holdout.train, holdout.pairs)
