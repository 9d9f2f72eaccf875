"""Helpers for writing job input files and reading job output."""

from collections.abc import Iterable
from pathlib import Path

from tests.compare import fetch_sql_rows


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file without a trailing newline and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def export_table_as_text(
    folder: str, table: str, output_dir: Path, separator: str, header: str | None = None
) -> str:
    """Export a table as two delimited text files in `output_dir`, with nulls as empty fields."""
    lines = [
        separator.join("" if value is None else str(value) for value in row)
        for row in fetch_sql_rows(folder, f"SELECT * FROM {table}")
    ]
    for part in (0, 1):
        write_lines(
            output_dir / f"{part}.txt", ([header] if header else []) + lines[part::2]
        )
    return str(output_dir)


def parts(folder: Path) -> list[list[str]]:
    """Return the lines of each Spark part file in `folder`, ordered by file name."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(folder.glob("part-*"))
    ]


def read_lines(folder: Path) -> list[str]:
    """Return all lines from the Spark part files in `folder`."""
    return [line for part in parts(folder) for line in part]
