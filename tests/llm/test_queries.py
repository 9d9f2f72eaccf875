"""Tests for the built-in queries on the provided, edge-case and empty tables."""

import html
import re

import pytest

from tastemill.llm import queries
from tastemill.llm.__main__ import main
from tastemill.llm.tables import load_corpus_table
from tests.compare import assert_rows_equal
from tests.llm.corpus import assert_matches_sql, make_edge_case_rows

SQL = {
    "best_inner_products": queries.BEST_INNER_PRODUCTS_SQL,
    "similar_documents": queries.SIMILAR_DOCUMENTS_SQL,
    "archived_pages": queries.ARCHIVED_PAGES_SQL,
}
ROW_PRESERVING_QUERIES = {
    "deduplicated_texts": "documents",
    "source_mix": "documents",
    "page_texts": "pages",
    "document_tokens": "documents",
    "quality_scores": "documents",
    "document_shards": "documents",
    "personal_data": "documents",
    "token_alignments": "documents",
}


@pytest.mark.parametrize("name", SQL)
def test_matches_sql(spark, medium_tables, odd_corpus, side_by_side, name):
    def check(query: str) -> None:
        for folder in (medium_tables, odd_corpus):
            assert_matches_sql(
                getattr(queries, query)(spark, folder), folder, SQL[query]
            )

    side_by_side(check, name)


@pytest.mark.parametrize("name", ROW_PRESERVING_QUERIES)
def test_preserves_edge_case_rows(spark, odd_corpus, side_by_side, name):
    def check(query: str) -> None:
        ids = [row[:1] for row in getattr(queries, query)(spark, odd_corpus).collect()]
        assert_rows_equal(
            ids,
            [row[:1] for row in make_edge_case_rows()[ROW_PRESERVING_QUERIES[query]]],
        )

    side_by_side(check, name)


@pytest.mark.parametrize("name", [*SQL, *ROW_PRESERVING_QUERIES])
def test_empty_tables(spark, empty_corpus, side_by_side, name):
    side_by_side(
        lambda query: assert_rows_equal(
            getattr(queries, query)(spark, empty_corpus), []
        ),
        name,
    )


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["document_fingerprints", odd_corpus, str(tmp_path / "out")], spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        make_edge_case_rows()["documents"]
    )


def test_page_texts_extracts_article_content(spark, medium_tables):
    expected = []
    for page_id, url, page in load_corpus_table(
        spark, medium_tables, "pages"
    ).collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        lines = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, medium_tables), expected)


def test_shards_are_balanced_and_colocate_duplicates(spark, medium_tables):
    docs = load_corpus_table(spark, medium_tables, "documents")
    rows = queries.document_shards(spark, medium_tables).join(docs, "doc_id").toPandas()
    shard_sizes, group_sizes = (
        rows.groupby(key)["size"].sum() for key in ("shard", "text")
    )
    assert list(shard_sizes.index) == list(range(40))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= group_sizes.max()
    assert rows.groupby("text")["shard"].nunique().max() == 1
