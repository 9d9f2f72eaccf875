"""Tests for top-k scoring of users against a block of movies. Spark is not required."""

import numpy as np
import pyarrow as pa

from tastemill.kernels.linear import highest_products
from tests.compare import assert_rows_equal


def test_returns_only_scores_at_or_above_threshold():
    movies = pa.table(
        {"id": [1, 2, 3, 4, 5], "vector": [[1.0], [2.0], [3.0], [4.0], [5.0]]}
    )
    users = pa.table(
        {
            "id": [7, 8, 9],
            "vector": [[1.0]] * 3,
            "seen": [[5], None, [4]],
            "bar": [3, 6, -np.inf],
        }
    )
    actual = [row.values() for row in highest_products(3, users, movies).to_pylist()]
    assert_rows_equal(
        actual, [(7, 4, 4.0), (7, 3, 3.0), (9, 5, 5.0), (9, 3, 3.0), (9, 2, 2.0)]
    )
