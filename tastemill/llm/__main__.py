"""Run a corpus query on a folder of tables: python -m tastemill.llm QUERY TABLES OUT."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tastemill.llm import queries
from tastemill.plans.scratch import scratch_scope
from tastemill.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.archived_pages,
    queries.quality_scores,
    queries.similar_documents,
    queries.deduplicated_texts,
    queries.document_fingerprints,
    queries.source_mix,
    queries.document_tokens,
    queries.document_shards,
    queries.best_inner_products,
    queries.personal_data,
    queries.masked_texts,
    queries.repaired_conversations,
    queries.token_alignments,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write one query's result as Parquet, and remove its intermediate tables."""
    parser = argparse.ArgumentParser(
        prog="tastemill.llm", description="Corpus preparation."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables", help="the folder of tables")
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.query(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
