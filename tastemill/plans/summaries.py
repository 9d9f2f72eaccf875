"""Summary reports with a fixed set of rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def aggregate_summary_rows(
    df: DataFrame, rows: Iterable[dict[str, Column]]
) -> DataFrame:
    """Return one row for each dict of global aggregates, all computed in a single pass.

    Unlike a grouped aggregation, this returns every row even if no input matches it.
    """
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))
