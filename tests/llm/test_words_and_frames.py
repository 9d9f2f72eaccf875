"""Tests for the word tokenization and DataFrame helpers shared by several operators."""

import itertools
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from tastemill.llm import frames
from tastemill.llm.words import WORD_PATTERN, Words
from tests.compare import assert_rows_equal


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \t\n ", max_size=60) | st.text("ab", max_size=30)))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [re.findall(WORD_PATTERN, text) for text in texts]
    decoded = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert [decoded[a:b] for a, b in itertools.pairwise(words.first)] == expected
    assert (
        len(set(zip(decoded, words.hashes)))
        == len(set(decoded))
        == len(set(words.hashes))
    )


def test_phrase_hashes_depend_on_word_order_not_position():
    starts = np.array([0, 1, 2])
    ab, ba, ab_again = Words.of(pa.array(["a b a b"])).phrase_hashes(starts, starts + 2)
    assert ab == ab_again != ba


def test_deduplicates_by_id(spark):
    rows = [
        (1, "a", 9),
        (1, "b", 1),
        (1, "b", 2),
        (1, None, 3),
        (None, "x", 0),
        (None, "x", 0),
    ]
    df = spark.createDataFrame(rows, "id long, text string, _work int")
    assert_rows_equal(
        frames.deduplicate_by_id(df, "id", "text"), [(1, "b", 2), *rows[-2:]]
    )


def test_group_aggregates_spread_skewed_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    df = spark.range(0, 900, 1, 2).withColumn("key", when(col("id") >= 800, col("id")))
    result = frames.with_group_aggregates(df, "key", "id", n=count("*"))
    rows = result.select("n", spark_partition_id()).collect()
    assert sorted(n for n, _ in rows) == [1] * 100 + [800] * 800
    assert len({partition_id for n, partition_id in rows if n == 800}) >= 4


def test_prefix_sums_accumulate_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = frames.with_prefix_sums(
        spark.range(100), [desc("id")], at=lit(1), sum=col("id")
    )
    assert_rows_equal(result, [(n, 99 - n, sum(range(n + 1, 100))) for n in range(100)])
