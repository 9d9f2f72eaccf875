"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from tastemill.llm.tables import SCHEMAS, load_corpus_table
from tastemill.plans.scratch import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_produces_expected_documents(spark, medium_tables):
    positive_labels = load_corpus_table(spark, medium_tables, "labels").filter(
        "quality = 1"
    )
    quality_docs = load_corpus_table(spark, medium_tables, "documents").join(
        positive_labels, "doc_id"
    )
    # Build test documents from the corpus vocabulary. All are synthetic, including the spam.
    words = " ".join(
        row.text for row in quality_docs.orderBy("doc_id").take(40)
    ).split()[::-3]
    a, b, c, d, passage = (" ".join(words[n : n + 200]) for n in range(0, 1_000, 200))
    texts = [
        a,
        a,
        f"{a} more",
        f"{b}\n{passage}",
        f"{passage} {c}",
        d,
        b,
        "BUY!! NOW!! " * 90,
    ]
    rows = [(n, text, "en", f"s{n % 2}", len(text)) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    results = []
    for stage in STAGES.values():
        docs = materialize(stage(spark, docs, medium_tables))
        results.append(docs.collect())

    filtered, doc_deduped, passage_deduped, mixed, tokenized = (
        [row.doc_id for row in rows] for rows in results
    )
    assert sorted(filtered) == [0, 1, 2, 3, 4, 5, 6]
    assert sorted(doc_deduped) == [0, 3, 4, 5, 6]
    assert sorted(passage_deduped) == [0, 3, 4, 5]
    deduped_texts = {row.doc_id: row.text for row in results[2]}
    assert [deduped_texts[0], deduped_texts[3], deduped_texts[5]] == [a, texts[3], d]
    assert deduped_texts[4].endswith(c) and len(deduped_texts[4].split()) < 232
    assert all(row.n_chars == len(row.text) for row in results[2])
    assert max(Counter(mixed).values()) == 2
    assert sorted(tokenized) == sorted(mixed) and all(
        row.round_trip for row in results[4]
    )


@pytest.mark.parametrize("name", STAGES)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_corpus, side_by_side, name
):
    rows = make_edge_case_rows()["documents"]
    rows = [
        *rows,
        *rows[5:9],
        (None, None, None, None, None),
        (None, "no id", "en", "web", 5),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMAS["documents"]))

    def check_stage(stage: str) -> None:
        result = STAGES[stage](spark, docs, odd_corpus)
        assert stage == "sentencepiece" or result.dtypes == docs.dtypes
        assert {
            tuple(row[column] for column in CONFLICTING_COLUMNS)
            for row in result.collect()
        } == {CONFLICTING_COLUMNS}

    side_by_side(check_stage, name)


@pytest.mark.parametrize("name", STAGES)
def test_handles_null_texts_duplicates_and_null_ids_as_documented(
    spark, empty_corpus, side_by_side, name
):
    inputs = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "a b"),
        (None, "a b"),
        (None, "a b"),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in inputs]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).selectExpr(
        "*", "-1 AS n_tokens"
    )
    expected_by_stage = {
        # Without labels, every text scores exactly 0.5.
        "quality_classifier": inputs,
        "ngram_jaccard_join": inputs[:3] + inputs[5:],
        "substring_dedup": inputs[:3] + inputs[5:],
        "sentencepiece": [
            (doc_id, len((text or "").split())) for doc_id, text in inputs
        ],
    }

    def check_stage(stage: str) -> None:
        result = materialize(STAGES[stage](spark, docs, empty_corpus))
        assert {row.n_tokens for row in result.collect()} == {-1}
        if stage == "source_mixing":
            assert sorted(row.doc_id for row in result.collect()) in (
                [3, 3, 4],
                [3, 4, 4],
            )
        else:
            output_col = "n_tokens_" if stage == "sentencepiece" else "text"
            assert_rows_equal(
                result.select("doc_id", output_col), expected_by_stage[stage]
            )

    side_by_side(check_stage, name)


def test_passage_dedup_plan_has_single_python_eval_node(spark, odd_corpus):
    docs = load_corpus_table(spark, odd_corpus, "documents")
    plan = corpus_pipeline.cut_repeated_passages(
        spark, docs, odd_corpus
    )._jdf.queryExecution()
    assert plan.executedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
