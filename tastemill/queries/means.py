"""Mean whole-star ratings by movie, user, genre and demographic. Ratings are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators import means
from tastemill.operators.ratings import WHOLE_STAR_SCALE, filter_valid_ratings
from tastemill.queries.sql_parts import MOVIE_GENRES, VALID_STARS
from tastemill.sources.tables import load_table


def _load_inputs(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Load the valid ratings, followed by the named tables."""
    ratings = filter_valid_ratings(
        load_table(spark, folder, "star_ratings"), WHOLE_STAR_SCALE
    )
    return [ratings, *[load_table(spark, folder, name) for name in tables]]


def movie_gender_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per movie and gender."""
    return means.movie_gender_means(*_load_inputs(spark, folder, "viewers"))


MOVIE_GENDER_MEANS_SQL = f"""
WITH {VALID_STARS}
SELECT movie_id, gender, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN viewers USING (user_id) GROUP BY ALL"""


def genre_gender_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean rating per genre combination and gender."""
    return means.genre_gender_means(*_load_inputs(spark, folder, "viewers", "movies"))


GENRE_GENDER_MEANS_SQL = f"""
WITH {VALID_STARS}
SELECT genres, gender, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN viewers USING (user_id) JOIN movies USING (movie_id) GROUP BY ALL"""


def catalog_movie_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each catalog movie's mean rating and rater count. The mean is 2.5 if unrated."""
    return means.catalog_mean_ratings(*_load_inputs(spark, folder, "movies"))


CATALOG_MOVIE_MEANS_SQL = f"""
WITH {VALID_STARS}
SELECT movie_id, title, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_raters,
    coalesce(avg(rating), 2.5) AS avg_rating
FROM movies LEFT JOIN valid USING (movie_id) GROUP BY ALL"""


def user_rating_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-user counts, mean and variance to identify high, low and constant raters."""
    return means.build_user_profiles(*_load_inputs(spark, folder))


USER_RATING_PROFILES_SQL = f"""
WITH {VALID_STARS}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
    avg(rating) AS avg_rating, var_pop(rating) AS rating_variance
FROM valid GROUP BY ALL"""


def user_rating_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each user's ratings into a single string, oldest first."""
    return means.build_user_histories(*_load_inputs(spark, folder))


USER_RATING_HISTORIES_SQL = f"""
WITH {VALID_STARS}
SELECT user_id, count(*) AS n_ratings,
    string_agg(movie_id || ':' || rating, ',' ORDER BY rated_at NULLS FIRST, movie_id, rating)
        AS history
FROM valid GROUP BY ALL"""


def centered_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rating's deviation from the user mean and from the movie mean."""
    return means.center_ratings(*_load_inputs(spark, folder)).select(
        "user_id", "movie_id", "rating", "user_deviation", "movie_deviation"
    )


CENTERED_RATINGS_SQL = f"""
WITH {VALID_STARS}
SELECT user_id, movie_id, rating,
    rating - avg(rating) OVER (PARTITION BY user_id) AS user_deviation,
    rating - avg(rating) OVER (PARTITION BY movie_id) AS movie_deviation
FROM valid"""


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten top-rated movies per genre and gender, requiring at least ten ratings."""
    return means.top_movies_per_genre(*_load_inputs(spark, folder, "viewers", "movies"))


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {VALID_STARS}, {MOVIE_GENRES},
means AS (
    SELECT movie_id, gender, count(*) AS n_ratings, sum(rating)::DOUBLE / count(*) AS avg_rating
    FROM valid JOIN viewers USING (user_id) WHERE gender IN ('F', 'M')
    GROUP BY ALL HAVING n_ratings >= 10)
SELECT genre, gender,
    row_number() OVER (
        PARTITION BY genre, gender ORDER BY avg_rating DESC, n_ratings DESC, movie_id
    )::INT AS movie_rank,
    movie_id, n_ratings, avg_rating
FROM means JOIN movie_genres USING (movie_id) QUALIFY movie_rank <= 10"""


def movie_gender_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare female and male mean ratings to find the movies on which the two groups differ."""
    return means.compute_gender_gap(*_load_inputs(spark, folder, "viewers"))


MOVIE_GENDER_GAP_SQL = f"""
WITH {VALID_STARS}
SELECT movie_id,
    count(*) FILTER (gender = 'F') AS n_female, count(*) FILTER (gender = 'M') AS n_male,
    avg(rating) FILTER (gender = 'F') AS avg_female, avg(rating) FILTER (gender = 'M') AS avg_male,
    avg_female - avg_male AS gap
FROM valid JOIN viewers USING (user_id) WHERE gender IN ('F', 'M') GROUP BY movie_id"""


def genre_demographic_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each individual genre's mean rating by gender, by age band and by occupation."""
    return means.genre_demographic_means(
        *_load_inputs(spark, folder, "viewers", "movies")
    )


GENRE_DEMOGRAPHIC_MEANS_SQL = f"""
WITH {VALID_STARS}, {MOVIE_GENRES},
segments AS (
    SELECT user_id, unnest(['gender', 'age', 'occupation']) AS attribute,
        unnest([gender, age::VARCHAR, occupation::VARCHAR]) AS segment
    FROM viewers)
SELECT genre, attribute, segment, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM valid JOIN segments USING (user_id) JOIN movie_genres USING (movie_id)
WHERE segment IS NOT NULL GROUP BY ALL"""
