"""Queries that parse the raw lines in `dat_lines` and `csv_lines` into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tastemill.jobs.loading import LOADERS, LoadResult
from tastemill.plans.scratch import scratch_path
from tastemill.queries.sql_parts import id_field_sql, split_lines_sql
from tastemill.sources.tables import load_table


def _load(spark: SparkSession, folder: str, family: str, kind: str) -> LoadResult:
    lines = load_table(spark, folder, f"{family}_lines").filter(
        col("file_kind") == kind
    )
    return LOADERS[f"{family}-{kind}"].load(lines, scratch_path(spark, kind))


def _rating_status_sql(lines_sql: str, rating: str) -> str:
    return f"""
SELECT line_id,
    CASE WHEN text = '' THEN 'blank' WHEN len(f) <> 4 THEN 'field_count'
        WHEN {id_field_sql(1)} IS NULL OR {id_field_sql(2)} IS NULL THEN 'bad_id'
        WHEN {rating} IS NULL THEN 'bad_rating' ELSE 'ok' END AS status,
    if(status = 'ok', {id_field_sql(1)}, NULL) AS user_id,
    if(status = 'ok', {id_field_sql(2)}, NULL) AS movie_id,
    if(status = 'ok', {rating}, NULL) AS rating,
    if(status = 'ok', {id_field_sql(4)}, NULL) AS rated_at
FROM {lines_sql}"""


def load_dat_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse `::`-delimited ratings, returning each line's status and, if valid, typed fields."""
    return _load(spark, folder, "dat", "ratings").verdicts()


LOAD_DAT_RATINGS_SQL = _rating_status_sql(
    split_lines_sql("dat_lines", "ratings", "::"),
    "if(f[3] SIMILAR TO '[1-5]', TRY_CAST(f[3] AS INT), NULL)",
)


def load_csv_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse CSV ratings, returning each data line's status and, if valid, typed fields."""
    return _load(spark, folder, "csv", "ratings").verdicts()


LOAD_CSV_RATINGS_SQL = _rating_status_sql(
    f"{split_lines_sql('csv_lines', 'ratings', ',')} WHERE line_no <> 1",
    """if(f[3] SIMILAR TO '[0-9]+([.][0-9]+)?' AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5,
        TRY_CAST(f[3] AS DOUBLE), NULL)""",
)


def load_dat_users(spark: SparkSession, folder: str) -> DataFrame:
    """Load the `::`-delimited user files, keeping the latest record for each user."""
    return _load(spark, folder, "dat", "users").table


LOAD_DAT_USERS_SQL = f"""
SELECT {id_field_sql(1)} AS user_id, f[2] AS gender,
    if(f[3] SIMILAR TO '[0-9]{{1,9}}', TRY_CAST(f[3] AS INT), NULL) AS age,
    if(f[4] SIMILAR TO '[0-9]{{1,9}}', TRY_CAST(f[4] AS INT), NULL) AS occupation,
    f[5] AS zip_code, count(*) OVER (PARTITION BY user_id) AS n_lines
FROM {split_lines_sql("dat_lines", "users", "::")}
WHERE len(f) = 5 AND user_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)"""


def load_dat_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Load `::`-delimited movies, deduplicating by ID and preserving title and genres verbatim."""
    return _load(spark, folder, "dat", "movies").table


LOAD_DAT_MOVIES_SQL = f"""
SELECT {id_field_sql(1)} AS movie_id, f[2] AS title, f[3] AS genres,
    count(*) OVER (PARTITION BY movie_id) AS n_lines
FROM {split_lines_sql("dat_lines", "movies", "::")}
WHERE len(f) = 3 AND movie_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)"""


def load_csv_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the distinct holdout pairs, with the number of source lines for each."""
    return _load(spark, folder, "csv", "pairs").table


LOAD_CSV_PAIRS_SQL = f"""
SELECT {id_field_sql(1)} AS user_id, {id_field_sql(2)} AS movie_id, count(*) AS n_lines
FROM {split_lines_sql("csv_lines", "pairs", ",")}
WHERE line_no <> 1 AND len(f) = 2 AND user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL"""


def load_csv_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load labeled points from the CSV files, indexed from 0 in ingestion order."""
    return _load(spark, folder, "csv", "points").table


LOAD_CSV_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY line_id) - 1 AS point_index, line_id,
    f[1]::DOUBLE AS sepal_length, f[2]::DOUBLE AS sepal_width,
    f[3]::DOUBLE AS petal_length, f[4]::DOUBLE AS petal_width, nullif(f[5], '') AS species
FROM {split_lines_sql("csv_lines", "points", ",")}
WHERE text SIMILAR TO '(-?[0-9]{{1,18}}([.][0-9]+)?,){{4}}[^,]*'"""
