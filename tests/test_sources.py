"""Tests for text readers, file loaders and incremental tables."""

import pytest

from tastemill.errors import DataQualityError
from tastemill.jobs.loading import LOADERS
from tastemill.sources.delimited import (
    CSV_LENIENT_RATINGS,
    USER_LISTINGS,
    ScreenedLines,
)
from tastemill.sources.incremental import IncrementalTable
from tastemill.sources.lines import points_format, read_numbered_lines
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.files import write_lines


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    files = {
        "b.txt": [f"b{i}\r" for i in range(150)],
        "a/z.txt": ["", "x\ry"],
        "c.txt": ["c"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    expected = [
        (file_no, line_no, line)
        for file_no, name in enumerate(sorted(files), 1)
        for line_no, line in enumerate(files[name], 1)
    ]
    actual = read_numbered_lines(spark, str(tmp_path)).drop("file_name")
    assert_rows_equal(
        actual, [(line_id, *row) for line_id, row in enumerate(expected, 1)]
    )


def test_typed_scan_preserves_strings_and_nulls_unparseable_unused_fields(
    spark, tmp_path
):
    users_path = write_lines(
        tmp_path / "users.dat", ['1::"F::::4::00501', "5000000001::M::x::7::"]
    )
    assert_rows_equal(
        ScreenedLines.read(
            spark, users_path, USER_LISTINGS, USER_LISTINGS.names
        ).usable(),
        [(1, '"F', None, 4, "00501"), (5_000_000_001, "M", None, 7, "")],
    )


def test_counts_all_non_header_lines_in_split_files(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 16, "spark.sql.files.openCostInBytes": 1}
    )
    write_lines(
        tmp_path / "a",
        ["userId,movieId,rating,timestamp", "1,2,3.5,9", "x,2,1,1", ""] * 2,
    )
    write_lines(tmp_path / "b", ["7,7,1,1", "-3,4,,\r", f"{2**63},1,1,1", "1,2,3"])
    lines = ScreenedLines.read(
        spark, str(tmp_path), CSV_LENIENT_RATINGS, CSV_LENIENT_RATINGS.names
    )
    assert_rows_equal(
        lines.usable(), [(1, 2, 3.5, 9), (1, 2, 3.5, 9), (-3, 4, None, None)]
    )
    assert lines.counts == {"ok": 3, "blank": 1, "field_count": 1, "bad_id": 4}


def test_points_format_supports_arbitrary_dimensions(spark):
    lines = spark.createDataFrame([("1,-2.5,a",), ("1,x,a",), ("1,a",)], "line string")
    assert_rows_equal(
        points_format(["x", "y"]).parse(lines).drop("line"),
        [
            ("ok", 1.0, -2.5, "a"),
            ("bad_number", None, None, None),
            ("field_count", None, None, None),
        ],
    )


@pytest.mark.parametrize("kind", LOADERS)
def test_loading_from_files_matches_loading_from_lines(
    spark, odd_tables, tmp_path, kind
):
    file_format, file_kind = kind.split("-")
    rows = fetch_sql_rows(
        odd_tables,
        f"""SELECT row_number() OVER (ORDER BY line_id), file_name, line_no, coalesce(line, '')
        FROM {file_format}_lines WHERE file_kind = '{file_kind}' ORDER BY 1""",
    )
    for name in {row[1] for row in rows}:
        write_lines(
            tmp_path / "in" / name, [*[row[3] for row in rows if row[1] == name], ""]
        )
    lines = spark.createDataFrame(
        rows, "line_id long, file_name string, line_no long, line string"
    )

    from_files = LOADERS[kind].run(spark, str(tmp_path / "in"), str(tmp_path / "a"))
    from_lines = LOADERS[kind].load(lines, str(tmp_path / "b"))
    assert_rows_equal(from_files.table, from_lines.table)
    assert_rows_equal(
        from_files.rejected.drop("file_name"), from_lines.rejected.drop("file_name")
    )


def test_failed_strict_load_preserves_existing_table(spark, tmp_path):
    loader = LOADERS["dat-ratings"]
    output = str(tmp_path / "table")
    loader.run(
        spark, write_lines(tmp_path / "good", ["1::2::3::4"]), output, strict=True
    )
    with pytest.raises(DataQualityError, match="1::2::9::4.*bad_rating"):
        loader.run(
            spark,
            write_lines(tmp_path / "bad", ["5::5::5::5", "1::2::9::4"]),
            output,
            True,
        )
    assert_rows_equal(spark.read.parquet(output), [(1, 1, 2, 3, 4)])
    rejected = spark.read.parquet(f"{output}.quarantine").select(
        "line_no", "line", "status"
    )
    assert_rows_equal(rejected, [(2, "1::2::9::4", "bad_rating")])


class TestIncrementalTable:
    SCHEMA = "key long, n long"

    def rows(self, spark, *rows):
        return spark.createDataFrame(rows, self.SCHEMA)

    def test_totals_are_correct_after_compaction_and_batch_replay(
        self, spark, tmp_path
    ):
        table = IncrementalTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], compact_every=2
        )
        assert table.read().isEmpty()
        for batch_id in (0, 1, 1, 2, 3, 0, 4):
            table.combine(batch_id, self.rows(spark, (0, 1), (batch_id + 1, 10)))
        assert list(tmp_path.glob("snapshot-*"))
        assert_rows_equal(table.read(), [(0, 5), *[(key, 10) for key in range(1, 6)]])
        assert_rows_equal(table.read(before=2), [(0, 2), (1, 10), (2, 10)])

    def test_write_raises_when_success_marker_is_missing(
        self, spark, tmp_path, settings
    ):
        settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": False})
        with pytest.raises(RuntimeError, match="_SUCCESS"):
            IncrementalTable(spark, str(tmp_path), self.SCHEMA).write(
                0, self.rows(spark, (1, 1))
            )

    def test_partial_write_is_ignored_and_can_be_retried(self, spark, tmp_path):
        table = IncrementalTable(spark, str(tmp_path), self.SCHEMA)
        table.write(0, self.rows(spark, (1, 1)))
        write_lines(tmp_path / "batch-000000001" / "part-0.parquet", ["half a file"])
        assert_rows_equal(table.read(), [(1, 1)])
        assert table.write(1, self.rows(spark, (1, 2)))
        assert_rows_equal(table.read(), [(1, 1), (1, 2)])
