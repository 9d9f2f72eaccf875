"""Explicit schemas and readers for stored tables, each a single Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = (
    "line_id bigint, file_kind string, file_name string, line_no bigint, line string"
)

SCHEMAS = {
    "viewers": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "movies": "movie_id bigint, title string, genres string",
    "star_ratings": "user_id bigint, movie_id bigint, rating int, rated_at bigint",
    "half_star_ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "holdout_pairs": "user_id bigint, movie_id bigint",
    "rating_feed": (
        "event_id bigint, user_id bigint, movie_id bigint, kind string, rating int,"
        " rated_at bigint, received_at timestamp"
    ),
    "specimens": (
        "specimen_id bigint, plot_id bigint, sepal_length double, sepal_width double,"
        " petal_length double, petal_width double, species string"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "dat_lines": _LINES_SCHEMA,
    "csv_lines": _LINES_SCHEMA,
}

MEASUREMENTS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def table_path(folder: str, table_name: str) -> str:
    """Return the path of a table under `folder`."""
    return f"{folder.rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(folder, table_name)
    )


def stream_table(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at `path` as a stream with the schema of `table_name`."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **stream_options(files_per_batch)
    )
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    parent, _, basename = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent or '.'}/{{{basename}}}")


def stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file source options that never skip old files and limit each micro-batch to
    `files_per_batch` files, or to 256 GB if it is None."""
    if files_per_batch is None:
        return {"maxFileAge": "36500d", "maxBytesPerTrigger": str(256 << 30)}
    return {"maxFileAge": "36500d", "maxFilesPerTrigger": str(files_per_batch)}
