"""Small synthetic test corpora, including edge-case rows."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tastemill.llm.tables import SCHEMAS
from tastemill.sources.tables import table_path
from tests.compare import assert_rows_equal

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "size",
    "rank",
    "row",
    "group",
    "count",
    "removed",
    "place",
    "_work",
    "_found",
)


def random_words(n: int, seed: object) -> list[str]:
    """Generate `n` random words. Different seeds rarely produce the same word."""
    rng = random.Random(str(seed))
    letters = "abcdefghijklmnopqrstuvwxyzéñß"
    return ["".join(rng.choices(letters, k=rng.randint(4, 19))) for _ in range(n)]


def random_text(n: int, seed: object) -> str:
    """Generate a single line of `n` random words."""
    return " ".join(random_words(n, seed))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of `CONFLICTING_COLUMNS`, with its own name as a literal value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def write_corpus(
    spark: SparkSession, folder: Path, rows_by_table: dict[str, list[tuple]]
) -> str:
    """Write all corpus tables as Parquet; tables missing from `rows_by_table` are empty."""
    for name, schema in SCHEMAS.items():
        df = spark.createDataFrame(rows_by_table.get(name, []), schema)
        df.coalesce(2).write.parquet(table_path(str(folder), name))
    return str(folder)


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Build table rows with unique ids, nulls, blanks, ties, duplicates and a very long text."""
    shared = random_text(120, "shared")
    page = "<article><p>Twice &amp; again</p></article>"
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "a b",
        "a b c",
        shared,
        shared,
        f"{shared} more",
    ]
    texts += [random_text(30_000, "long"), "😀 Ünï code\x00 ▁", None, "x" * 3_000]
    texts += [random_text(20 * n, n) for n in range(1, 9)]
    sources = ["web", None, "Web", "books", "é"]
    vectors = [
        [0.5, 0.25],
        [0.5, 0.25],
        None,
        [None, 1.0],
        [float("nan"), 0.0],
        [0.0, 0.0],
    ]
    vectors += [[float("inf"), 1.0], [-0.3, 0.9], [0.5, 0.25], [900.0, -700.0]]
    return {
        "documents": [
            (7 * n - 20, text, None, sources[n % 5], None)
            for n, text in enumerate(texts)
        ],
        "labels": [(-20, 0, 0), (29, 1, None), (50, None, 1), (78, 1, 0), (999, 0, 0)],
        "pages": [
            (1, "http://a.example/x", page),
            (2**40, "http://a.example/x", page),
            (-3, None, None),
            (4, "", ""),
            (5, "not a url\r\nWARC-Type: forged", "<p>é😀\r\n\r\nWARC/1.1\r\n"),
            (6, "https://b.example/", f"<article><p>{random_text(30_000, 'page')}"),
        ],
        "conversations": [
            (1, 0, "user", "Hello?"),
            (1, 0, "user", "Hello?"),
            (1, 0, "user", "Again, hello?"),
            (1, 5, "assistant", f"{random_text(30_000, 'answer')}."),
            (-2, None, None, None),
            (2**40, None, "tool", "é😀"),
            (2**40, -3, "", " \n"),
        ],
        "embeddings": [(10 * n - 20, vector, None) for n, vector in enumerate(vectors)],
    }


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame matches the column names and rows of a SQL query over a corpus."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(folder, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        relation = connection.sql(sql)
        assert result_df.columns == relation.columns
        assert_rows_equal(result_df, relation.fetchall())
