"""Writers for tables and sorted text. Each overwrites any existing output at its path."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tastemill.errors import JobError
from tastemill.plans.limits import KEY_ROWS
from tastemill.plans.ordering import (
    collect_list_fragments,
    collect_ordered_lists,
    with_running_total,
)
from tastemill.plans.scratch import materialize_with_metrics
from tastemill.sources import filesystem

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def validate_output_paths(
    spark: SparkSession, outputs: Sequence[str], inputs: Sequence[str]
) -> None:
    """Raise `JobError` if writing an output would overwrite an input or another output."""
    output_paths, input_paths = (
        [filesystem.qualify_path(spark, p) for p in paths]
        for paths in (outputs, inputs)
    )
    for output, other in [
        *itertools.product(output_paths, input_paths),
        *itertools.permutations(output_paths, 2),
    ]:
        if f"{other}/".startswith(f"{output.rstrip('/')}/"):
            raise JobError(f"writing to {output} would replace {other}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column],
    single_file: bool = False,
) -> None:
    """Write the `line` column as text, sorted by `order_by` across files in file name order."""
    _sort_for_write(df, order_by, single_file).select("line").write.mode(
        "overwrite"
    ).text(path)


def write_lists(
    df: DataFrame,
    path: str,
    key: str,
    order_by: Sequence[str],
    entry: Column,
    separator: str,
    single_file: bool = False,
) -> None:
    """Write one line per `key`, ascending, concatenating its `entry` values in `order_by` order.

    Lines with more than `KEY_ROWS` entries are split across tasks and files, so no task holds the
    entire line. Concatenate the files in name order to get the full text.
    `df` is read more than once, so it should be cheap to scan.
    """
    if single_file:
        write_text(
            collect_ordered_lists(df, [key], order_by, separator, line=entry),
            path,
            [key],
            True,
        )
        return
    lines, fragments = collect_list_fragments(
        df, [key], order_by, separator, line=entry
    )
    if fragments is None:
        write_text(lines, path, [key])
        return
    complete_lines = lines.withColumns({"fragment": lit(1), "is_last": lit(True)})
    all_fragments, metrics = materialize_with_metrics(
        fragments.unionByName(complete_lines), n=F.sum("n_entries")
    )
    with_offsets = with_running_total(
        all_fragments, [key, "fragment"], "n_entries", "end"
    )
    # Fragments starting in the same chunk of KEY_ROWS entries share a file. A non-final fragment is
    # a full chunk long, so it comes last. It goes in the next file so it can end with the separator.
    chunk_size = KEY_ROWS.of(df)
    partition_id = expr(
        f"int(2 * ((end - n_entries) div {chunk_size}) + if(is_last, 0, 1))"
    )
    for is_last, line_sep, mode in (
        (False, separator, "overwrite"),
        (True, "\n", "append"),
    ):
        (
            with_offsets.filter(col("is_last") == is_last)
            .repartitionById(2 * (metrics["n"] // chunk_size + 1), partition_id)
            .sortWithinPartitions("end")
            .select("line")
            .write.mode(mode)
            .option(_SUCCESS_MARKER_OPTION, is_last)
            .text(path, lineSep=line_sep)
        )


def write_csv(
    df: DataFrame,
    path: str,
    header: Mapping[str, str],
    order_by: Sequence[str | Column],
    single_file: bool = False,
) -> int:
    """Write the `header` columns as sorted CSV files with header rows and return the row count."""
    observation = Observation()
    (
        _sort_for_write(df, order_by, single_file)
        .select(*[col(name).alias(alias) for name, alias in header.items()])
        .observe(observation, count("*").alias("n_rows"))
        .write.csv(path, mode="overwrite", header=True)
    )
    return observation.get["n_rows"]


def _sort_for_write(
    df: DataFrame, order_by: Sequence[str | Column], single_file: bool
) -> DataFrame:
    """Sort rows for writing. Single-file output is opt-in because it runs in a single task."""
    if single_file:
        return df.repartition(1).sortWithinPartitions(*order_by)
    return df.orderBy(*order_by)
