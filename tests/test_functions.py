"""Edge case tests for column expressions."""

import datetime
import itertools
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tastemill.functions import arrays, dates, stats, text, vectors


def apply(spark, function, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


@pytest.mark.parametrize(
    ("function", "kind", "cases"),
    [
        (
            text.format_mean,
            "double",
            {4.0: "4.0", 3.75: "3.75", 11 / 3: "3.66666666667", 10.0: "10.0"},
        ),
        (
            text.format_measurement,
            "double",
            {0.25: "0.3", -0.25: "-0.3", 0.35: "0.4", 1e7: "10000000.0"},
        ),
        (
            text.without_carriage_return,
            "string",
            {"a\r": "a", "a\r\r": "a\r", "a\rb": "a\rb", "": ""},
        ),
        (
            text.genre_list,
            "string",
            {"a|b|a": ["a", "b"], "|A| a|": ["A", " a"], "": [], None: None},
        ),
        (
            stats.error_band,
            "double",
            {
                0.0: ">=0 and <1",
                -0.9999999: ">=1 and <2",
                3.9999: ">=3 and <4",
                1e30: ">=4",
            },
        ),
        (
            dates.utc_day,
            "long",
            {
                -1: datetime.date(1969, 12, 31),
                86_399: datetime.date(1970, 1, 1),
                None: None,
            },
        ),
    ],
)
def test_column_functions_return_expected_values(spark, function, kind, cases):
    assert apply(spark, function, kind, cases) == list(cases.values())


@pytest.mark.parametrize("k", [-1, 0, 1, 3, 38, 40])
def test_combinations_match_itertools_without_exponential_blowup(spark, k):
    values = [[], [7], [3, 1, 3, 2], list(range(40))]
    actual = apply(
        spark, lambda x: arrays.combinations(x, k), "array<int>", [*values, None]
    )
    expected = [
        list(map(list, itertools.combinations(x, k))) if k >= 0 else [] for x in values
    ]
    assert actual == [*expected, None]


def test_is_valid_vector_requires_full_length_and_finite_values(spark):
    values = [
        [1.0, -1e308],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        None,
    ]
    actual = apply(
        spark, lambda x: vectors.is_valid_vector(x, 2), "array<double>", values
    )
    assert actual == [True, False, False, False, False, False]


@pytest.mark.parametrize(
    ("xs", "ys", "weight"),
    [
        ([1, 1, 2, 3], [1, 1, 3, 2], round(7 / 11, 9)),
        ([1, 2], [5, 0.5], -1.0),
        ([4], [2], 0.0),
        ([3.3] * 7, [1, 2, 3, 4, 5, 1, 2], 0.0),
    ],
)
def test_pearson(spark, xs, ys, weight):
    df = spark.createDataFrame(
        zip(map(float, xs), map(float, ys)), "x double, y double"
    )
    terms = stats.correlation_terms(col("x"), col("y"))
    sums = df.agg(
        count("*").alias("n_common"), *[F.sum(t).alias(n) for n, t in terms.items()]
    )
    assert sums.select(stats.pearson()).first()[0] == weight
