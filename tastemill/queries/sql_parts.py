"""SQL fragments shared across query definitions."""

VALID_STARS = "valid AS (SELECT * FROM star_ratings WHERE rating BETWEEN 1 AND 5)"

_QUALIFY_LATEST = """
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

LATEST_STARS = f"""latest AS (
    SELECT * FROM star_ratings WHERE rating BETWEEN 1 AND 5 {_QUALIFY_LATEST})"""

LATEST_HALF_STARS = f"""latest AS (
    SELECT * FROM half_star_ratings WHERE rating BETWEEN 0.5 AND 5 {_QUALIFY_LATEST})"""

HOLDOUT = f"""{LATEST_HALF_STARS},
pairs AS (SELECT DISTINCT user_id, movie_id FROM holdout_pairs),
train AS (SELECT user_id, movie_id, rating FROM latest ANTI JOIN pairs USING (user_id, movie_id)),
test AS (SELECT user_id, movie_id, rating FROM latest SEMI JOIN pairs USING (user_id, movie_id)),
user_means AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY ALL),
movie_means AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY ALL)"""

MOVIE_GENRES = """movie_genres AS (
    SELECT DISTINCT * FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '')"""

RATE_EVENTS = """rate_events AS (
    SELECT DISTINCT *, DATE '1970-01-01' + floor(epoch(received_at) / 86400)::INT AS received_day
    FROM rating_feed WHERE kind = 'rate' AND rating BETWEEN 1 AND 5)"""

RATING_CHANGES = """changes AS (
    SELECT user_id, movie_id, if(kind = 'rate', rating, NULL) AS rating, rated_at, event_id
    FROM rating_feed
    WHERE user_id IS NOT NULL AND (kind = 'retract' OR kind = 'rate' AND rating BETWEEN 1 AND 5))"""

USABLE_SPECIMENS = """usable AS (
    SELECT *, [sepal_length, sepal_width, petal_length, petal_width] AS point FROM specimens
    WHERE isfinite(sepal_length) AND isfinite(sepal_width)
      AND isfinite(petal_length) AND isfinite(petal_width))"""

# Pearson correlation of the `x` and `y` columns, or 0 if either is constant.
PEARSON = "if(min(x) = max(x) OR min(y) = max(y), 0, round(corr(x, y), 9) + 0)"

# Maps the absolute value of the `error` column to an error band.
ERROR_BAND = """CASE
    WHEN round(abs(error), 6) < 1 THEN '>=0 and <1' WHEN round(abs(error), 6) < 2 THEN '>=1 and <2'
    WHEN round(abs(error), 6) < 3 THEN '>=2 and <3' WHEN round(abs(error), 6) < 4 THEN '>=3 and <4'
    ELSE '>=4' END"""

ID_PATTERN = "'[0-9]{1,18}'"


def split_lines_sql(table: str, file_kind: str, separator: str) -> str:
    """Build a subquery of `file_kind` lines with their `text` and 1-indexed field array `f`."""
    return f"""(
    SELECT *, string_split(text, '{separator}') AS f
    FROM (SELECT *, regexp_replace(coalesce(line, ''), '\\r$', '') AS text FROM {table})
    WHERE file_kind = '{file_kind}')"""


def id_field_sql(position: int) -> str:
    """Build SQL that parses field `position` of `split_lines_sql` as an id, or null if invalid."""
    return f"if(f[{position}] SIMILAR TO {ID_PATTERN}, TRY_CAST(f[{position}] AS BIGINT), NULL)"
