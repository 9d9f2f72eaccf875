"""Input validation for jobs: every line is either used, or counted and quarantined."""

import functools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tastemill.errors import DataQualityError
from tastemill.jobs.loading import quarantine
from tastemill.sources.delimited import ScreenedLines
from tastemill.sources.lines import OK


@dataclass(frozen=True)
class Screening:
    """Validation results for all of a job's `inputs`, keyed by file kind."""

    inputs: Mapping[str, ScreenedLines]

    @classmethod
    def enforce(
        cls, output: str | None, strict: bool, **inputs: ScreenedLines
    ) -> "Screening":
        """Write invalid lines to `<output>.quarantine`; with `strict`, raise if there are any."""
        screening = cls(inputs)
        rejected = screening._lines().filter(col("status") != OK)
        all_valid = all(lines.counts.keys() <= {OK} for lines in inputs.values())
        if output is not None:
            quarantine(rejected.limit(0) if all_valid else rejected, output, strict)
        elif strict and not all_valid:
            raise DataQualityError(
                f"there are rejected lines: {'; '.join(screening.lines())}"
            )
        return screening

    def lines(self) -> list[str]:
        """Return a text summary of line counts by file kind and status."""
        return [
            f"{kind} lines {status}: {n}"
            for kind, screened in self.inputs.items()
            for status, n in screened.counts.items()
        ]

    def counts_by_file(self) -> DataFrame:
        """Return `n_lines` grouped by `file_kind`, `file_name` and `status`."""
        grouped = self._lines().groupBy("file_kind", "file_name", "status")
        return grouped.agg(count("*").alias("n_lines"))

    def _lines(self) -> DataFrame:
        input_dfs = [
            screened.rows.select(
                lit(kind).alias("file_kind"), "file_name", "line", "status"
            )
            for kind, screened in self.inputs.items()
        ]
        return functools.reduce(DataFrame.union, input_dfs)
