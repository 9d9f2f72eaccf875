"""Build a tokenized training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. Results are materialized between stages, so losing an executor never recomputes an earlier
stage.

Every stage handles texts of any length without truncation, passes extra columns through regardless
of their names, and returns an empty DataFrame for empty input. Each stage's docstring describes
how it handles nulls, ties and duplicates.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tastemill.llm import queries
from tastemill.llm.frames import unique_column_name
from tastemill.llm.jaccard.join import drop_near_duplicates
from tastemill.llm.jaccard.shingles import SimilarityConfig
from tastemill.llm.mixing import cycling_weights, mix_documents
from tastemill.llm.passages import remove_duplicate_passages
from tastemill.llm.tables import load_corpus_table
from tastemill.plans.scratch import materialize, scratch_scope
from tastemill.session import build_session

_TOKEN_COLUMNS = ("token_ids", "n_tokens", "round_trip")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labeled documents in `sf_dir`.

    The score depends only on the text, so duplicate rows are kept or dropped together. Null text is
    treated as empty, and documents scoring exactly 0.5 are kept.
    """
    return queries.train_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each connected component.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Rows are deduplicated by id. Rows with a null id or no words are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(n_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence, by id, of each line and long passage, and update `n_chars`.

    Documents that become empty are dropped. Rows are deduplicated by id. Rows with a null id, and
    texts that were already null or empty, are left unchanged.
    """
    spans_col = unique_column_name(docs)
    cleaned_df = remove_duplicate_passages(docs, removed_col=spans_col)
    was_modified = size(spans_col) > 0
    n_chars = when(was_modified, length("text")).otherwise(col("n_chars"))
    remaining_df = cleaned_df.filter(~was_modified | (col("text") != ""))
    return remaining_df.withColumn("n_chars", n_chars).drop(spans_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards, totaling 150% of the word count.

    Each document appears 0 to 2 times. A null source is treated as a separate source. Rows are
    deduplicated by id, and rows with a null id or no words are never sampled.
    """
    position_col = unique_column_name(docs)
    weights = cycling_weights(*queries.MIX_WEIGHTS)
    return mix_documents(
        docs, weights, queries.MIX_RECIPE, place_col=position_col
    ).drop(position_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and the `round_trip` check.

    Duplicate rows are kept. Null and empty texts have no tokens. If an input column collides with
    one of the three names, it keeps its name and the new column gets a trailing underscore.
    """
    conflicting_cols = [name for name in docs.columns if name.lower() in _TOKEN_COLUMNS]
    temp_names = {
        name: unique_column_name(docs, name.lower()) for name in conflicting_cols
    }
    tokenized_df = queries.load_tokenizer().tokenize(
        docs.withColumnsRenamed(temp_names)
    )
    new_cols = [
        unique_column_name(docs, name)
        for name in tokenized_df.columns[len(docs.columns) :]
    ]
    return tokenized_df.toDF(*docs.columns, *new_cols).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in the `sf_dir` directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the tokenized mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
