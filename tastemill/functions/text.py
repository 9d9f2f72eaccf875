"""Strict parsing of text fields, and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    format_string,
    left,
    length,
    regexp_replace,
    split,
    when,
)


def without_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return, if present."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def parse_as(field: Column, pattern: str, data_type: str) -> Column:
    """Cast the field to `data_type` if it fully matches `pattern`; otherwise return null.

    A plain cast would also accept padding, signs, exponents and literals such as NaN.
    """
    return when(field.rlike(rf"\A(?:{pattern})\z"), field.try_cast(data_type))


def format_mean(mean: Column) -> Column:
    """Format a mean with 1 to 11 decimals, trimming trailing zeros, e.g. 3.75 or 4.0."""
    return regexp_replace(
        mean.cast("decimal(38,11)").cast("string"), r"(?<=\d)0+\z", ""
    )


def format_short_mean(mean: Column) -> Column:
    """Format a mean in single precision, e.g. 3.6666667."""
    return mean.cast("float").cast("string")


def format_measurement(value: Column) -> Column:
    """Format a measurement with one decimal, rounding half away from zero."""
    return coalesce(
        value.try_cast("decimal(38,1)").cast("string"), format_string("%.1f", value)
    )


def format_ids(ids: str | Column, separator: str = ",") -> Column:
    """Join an array of ids into a delimited string, preserving order."""
    ids = col(ids) if isinstance(ids, str) else ids
    return array_join(ids.cast("array<string>"), separator)


def genre_list(genres: Column) -> Column:
    """Split a `|`-delimited genre string into distinct non-empty names, without normalizing."""
    return array_distinct(array_remove(split(genres, r"\|"), ""))
