"""Text formatting and reports for itemsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, size

from tastemill.functions.text import format_ids
from tastemill.plans.ordering import collect_ordered_lists
from tastemill.sources.sinks import write_lists

_SEPARATOR = ", "


def listed(itemsets: DataFrame, output_col: str) -> DataFrame:
    """Replace `items` with a comma-separated string in `output_col`, and add `set_size`."""
    summary_columns = [
        format_ids("items").alias(output_col),
        size("items").alias("set_size"),
    ]
    return itemsets.select(*summary_columns, "*").drop("items")


def build_itemset_lines(itemsets: DataFrame) -> DataFrame:
    """Return one row per `set_size`, with `n_sets` and a report `line` such as `(2, 9), (2, 10)`."""
    itemsets_with_size = itemsets.withColumn("set_size", size("items"))
    lines = collect_ordered_lists(
        itemsets_with_size, ["set_size"], ["items"], _SEPARATOR, line=_format_itemset()
    )
    return lines.withColumnRenamed("n_entries", "n_sets")


def write_report(itemsets: DataFrame, output: str, single_file: bool = False) -> None:
    """Write the report lines for materialized `itemsets` by size, writing long lines in fragments."""
    itemsets_with_size = itemsets.withColumn("set_size", size("items"))
    write_lists(
        itemsets_with_size,
        output,
        "set_size",
        ["items"],
        _format_itemset(),
        _SEPARATOR,
        single_file,
    )


def _format_itemset() -> Column:
    return concat(lit("("), format_ids("items", _SEPARATOR), lit(")"))
