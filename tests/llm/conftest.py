"""Fixtures for the edge-case and empty corpus directories."""

import pytest

from tests.llm.corpus import make_edge_case_rows, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), {})
