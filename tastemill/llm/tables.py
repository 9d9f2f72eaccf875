"""Corpus tables, each stored as a Parquet file or directory and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from tastemill.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table `name` from `folder` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
