"""Vector arithmetic on fixed-length array columns.

Expressions are unrolled per coordinate so that they benefit from codegen; higher-order array
functions are interpreted.
"""

import functools
import operator
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    forall,
    lit,
    size,
    sqrt,
    var_pop,
)


def _pairwise_sum(terms: list[Column]) -> Column:
    """Sum terms pairwise to keep the expression tree shallow for long vectors."""
    if len(terms) <= 4:
        return functools.reduce(operator.add, terms)
    middle = len(terms) // 2
    return _pairwise_sum(terms[:middle]) + _pairwise_sum(terms[middle:])


def dot(a: Column, b: Column, dimensions: int) -> Column:
    """Compute the dot product."""
    return _pairwise_sum([a[i] * b[i] for i in range(dimensions)])


def squared_distance(a: Column, b: Column, dimensions: int) -> Column:
    """Compute the squared Euclidean distance."""
    diffs = [a[i] - b[i] for i in range(dimensions)]
    return _pairwise_sum([diff * diff for diff in diffs])


def euclidean_distance(a: Column, b: Column, dimensions: int) -> Column:
    """Compute the Euclidean distance on unscaled coordinates."""
    return sqrt(squared_distance(a, b, dimensions))


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly `dimensions` coordinates, none null, NaN or infinite."""
    all_finite = forall(vector, lambda value: F.abs(value) <= sys.float_info.max)
    return coalesce((size(vector) == dimensions) & all_finite, lit(False))


def mean_vector(vector: Column, dimensions: int) -> Column:
    """Aggregate function: return the element-wise mean."""
    return array(*[avg(vector[i]) for i in range(dimensions)])


def within_sum_of_squares(vector: Column, dimensions: int) -> Column:
    """Aggregate function: return the sum of squared distances from the vectors to their mean."""
    return count("*") * _pairwise_sum([var_pop(vector[i]) for i in range(dimensions)])
