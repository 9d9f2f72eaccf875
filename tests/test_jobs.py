"""End-to-end tests that run jobs through the CLI with real input and output files."""

import pyarrow.parquet as pq
import pytest

from tastemill.cli import main
from tastemill.jobs.clustering import cluster_specimens
from tastemill.jobs.itemsets import frequent_sets
from tastemill.queries import graph, itemsets, means, neighbors, streams, upkeep
from tests import brute
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.files import parts, read_lines, export_table_as_text, write_lines

RATINGS_HEADER = "userId,movieId,rating,timestamp"


@pytest.fixture
def run(spark, settings, capsys):
    """Provide a CLI runner that returns stdout lines. Sorted output spans multiple files."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})

    def run_command(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def out(tmp_path):
    """Return an output directory containing a stale part file from a previous run."""
    write_lines(tmp_path / "out" / "part-99999", ["stale", ""])
    return tmp_path / "out"


@pytest.fixture
def dat_files(tmp_path):
    users = ["1::M::1::1::1", "2::F::1::1::1", "3::M::1::1::1", "1::F::1::1::1"]
    ratings = ["1::10::5::0", "2::10::2::0", "2::10::4::0", "3::10::4::0", "1::9::1::0"]
    ratings += ["4::9::1::0", "4::9::1::0", "1::11::3::0", "1::9::7::0"]
    movies = ["10::A, B::Drama|Comedy", "9::C::Drama", "oops"]
    return [
        write_lines(tmp_path / str(n), lines)
        for n, lines in enumerate([users, ratings, movies])
    ]


@pytest.fixture
def csv_files(odd_tables, tmp_path):
    return (
        export_table_as_text(
            odd_tables, "half_star_ratings", tmp_path / "ratings", ",", RATINGS_HEADER
        ),
        export_table_as_text(
            odd_tables, "holdout_pairs", tmp_path / "pairs", ",", "userId,movieId"
        ),
    )


@pytest.mark.parametrize(
    ("options", "mean"), [([], "3.66666666667"), (["--short"], "3.6666667")]
)
def test_movie_means(run, dat_files, out, options, mean):
    run("movie-means", *dat_files[:2], out, *options)
    assert read_lines(out) == ["9,F,1.0", f"10,F,{mean}", "10,M,4.0", "11,F,3.0"]


@pytest.mark.parametrize("limits", [{}, {"BROADCAST_BYTES": 0, "KEY_ROWS": 1}])
def test_genre_means_writes_single_file_and_quarantine(
    spark, run, dat_files, out, lower_limits, limits
):
    lower_limits(**limits)
    run("genre-means", *dat_files, out, "--single-file")
    assert parts(out) == [
        ["Drama,F,1.0", "Drama|Comedy,F,3.66666666667", "Drama|Comedy,M,4.0"]
    ]
    assert_rows_equal(
        spark.read.parquet(f"{out}.quarantine").drop("file_name"),
        [
            ("4::9::1::0", "unknown_user", 2),
            ("1::11::3::0", "unknown_movie", 1),
            ("1::9::7::0", "bad_rating", 1),
            ("oops", "field_count", 1),
        ],
    )


def test_strict_movie_means_fails_before_writing(run, dat_files, out):
    with pytest.raises(SystemExit, match="rejected lines"):
        run("movie-means", *dat_files[:2], out, "--strict")
    assert read_lines(out) == ["stale"]


@pytest.mark.parametrize("case", [1, 2])
def test_frequent_sets(run, odd_tables, tmp_path, out, case):
    files = [
        export_table_as_text(odd_tables, t, tmp_path / t, "::")
        for t in ("viewers", "star_ratings")
    ]
    run("frequent-sets", case, *files, 20, out)
    sql = f"""SELECT line FROM ({itemsets.ITEMSET_REPORT_SQL})
        WHERE case_no = {case} ORDER BY set_size"""
    assert read_lines(out) == [line for (line,) in fetch_sql_rows(odd_tables, sql)]


def test_frequent_sets_uses_last_record_per_user(run, dat_files, out):
    run("frequent-sets", 1, *dat_files[:2], "50%", out)
    assert read_lines(out) == ["(10)"]


def test_output_cannot_overwrite_input_or_other_output(run, dat_files, tmp_path):
    commands = [
        ("movie-means", *dat_files[:2], tmp_path),
        ("load", "dat-users", dat_files[0], f"file://{dat_files[0]}"),
        ("communities", dat_files[1], tmp_path / "a" / "b", tmp_path / "a"),
        ("export", tmp_path, tmp_path / "star_ratings.parquet"),
    ]
    for command in commands:
        with pytest.raises(SystemExit, match="would replace"):
            run(*command)
    assert sorted(map(str, tmp_path.iterdir())) == dat_files


def test_missing_input_error_includes_path(run, tmp_path):
    with pytest.raises(SystemExit, match="does not exist.*nowhere"):
        run("graph-size", tmp_path / "nowhere")


def test_invalid_arguments_fail_fast(spark):
    with pytest.raises(ValueError, match="case"):
        frequent_sets(spark, 3, "users", "ratings", 20, "output")
    with pytest.raises(ValueError, match="k must"):
        cluster_specimens(spark, "points", 0, "output")


def test_neighbor_predictions(run, odd_tables, csv_files, out):
    *band_lines, rmse_line, invalid_count_line = run(
        "predict-neighbors", *csv_files, out
    )
    files = parts(out)
    assert len(files) > 1 and {lines[0] for lines in files} == {
        "UserId,MovieId,Pred_rating"
    }
    fields = [line.split(",") for lines in files for line in lines[1:]]
    rows = [(int(user), int(movie), float(value)) for user, movie, value in fields]
    assert rows == sorted(rows)
    assert_rows_equal(
        rows,
        [
            row[:3]
            for row in fetch_sql_rows(odd_tables, neighbors.NEIGHBOR_PREDICTIONS_SQL)
        ],
    )

    overall_sql = (
        f"SELECT * FROM ({neighbors.NEIGHBOR_ERROR_REPORT_SQL}) WHERE source = 'all'"
    )
    report = sorted(fetch_sql_rows(odd_tables, overall_sql))
    assert band_lines == [f"{band}:{n}" for _, band, n, _ in report]
    assert float(rmse_line.removeprefix("RMSE = ")) == pytest.approx(report[0][-1])
    invalid_sql = "SELECT * FROM half_star_ratings WHERE rating IS NULL OR rating NOT BETWEEN 0.5 AND 5"
    assert (
        invalid_count_line
        == f"Ratings left out as invalid: {len(fetch_sql_rows(odd_tables, invalid_sql))}"
    )


def test_factor_predictions(run, odd_tables, csv_files, out, tmp_path):
    stdout_lines = run(
        "predict-factors",
        *csv_files,
        out,
        "--single-file",
        "--model",
        tmp_path / "model",
    )
    ((header, *lines),) = parts(out)
    pairs = fetch_sql_rows(
        odd_tables, "SELECT DISTINCT * FROM holdout_pairs ORDER BY ALL"
    )
    assert header == "UserId,MovieId,Pred_rating" and stdout_lines[-2].startswith(
        "RMSE = "
    )
    assert [tuple(map(int, line.split(",")[:2])) for line in lines] == pairs
    assert (tmp_path / "model" / "vectors" / "_SUCCESS").exists()


def test_cluster_report(run, tmp_path, out):
    points = ["10,10,0,0,y", "0,0,0,0,x", "2,0,0,0,x", "1,,0,0,x", "1,1.8,0,0,y"]
    stdout_lines = run("cluster", write_lines(tmp_path / "points.csv", points), 2, out)
    assert stdout_lines == ["Unusable points: 1"]
    assert read_lines(out) == [
        "cluster y",
        "(10.0,10.0,0.0,0.0,y)",
        "Number of points in this cluster: 1",
        "",
        "cluster x",
        "(0.0,0.0,0.0,0.0,x)",
        "(2.0,0.0,0.0,0.0,x)",
        "(1.0,1.8,0.0,0.0,y)",
        "Number of points in this cluster: 3",
        "",
        "Number of points assigned to wrong cluster: 1",
    ]


def test_graph_size(run, odd_tables, csv_files):
    (expected,) = fetch_sql_rows(odd_tables, graph.GRAPH_SIZE_SQL)
    assert run("graph-size", csv_files[0]) == [str(count) for count in expected]


def test_communities(spark, run, tmp_path, out):
    edges = [(1, 2), (1, 30), (2, 30), (4, 5), (4, 30), (4, 100), (5, 100)]
    lines = [
        f"{user},{movie},,0"
        for movie, edge in enumerate([*edges, (7,)])
        for user in edge
    ]
    ratings = write_lines(tmp_path / "ratings.csv", [RATINGS_HEADER, *lines])
    run("communities", ratings, tmp_path / "scores", out, "--min-shared", 1)
    scores = brute.betweenness(edges)
    assert read_lines(tmp_path / "scores") == [
        f"{a},{b},{scores[a, b]}" for a, b in edges
    ]
    assert read_lines(out) == ["1,2,30", "4,5,100", "7"]

    graph_dir = tmp_path / "graph"
    rerun_dir = tmp_path / "again"
    profiles_dir = tmp_path / "profiles"
    assert run("graph-size", ratings, "--min-shared", 1, "--output", graph_dir) == [
        "7",
        "7",
    ]
    run(
        "analyze-graph",
        graph_dir,
        rerun_dir / "scores",
        rerun_dir / "out",
        "--output",
        profiles_dir,
    )
    for output in ("scores", "out"):
        assert read_lines(rerun_dir / output) == read_lines(tmp_path / output)
    assert_rows_equal(
        spark.read.parquet(str(profiles_dir)),
        [(1, 6, 7, 3, 27 / 15, 9.0, 2, 5 / 14), (7, 1, 0, None, None, None, 1, 0.0)],
    )


def test_lines_with_wrong_delimiter_are_counted_and_quarantined(
    spark, dat_files, out, capsys
):
    main(["graph-size", dat_files[1], "--output", str(out)], spark)
    captured = capsys.readouterr()
    assert (
        captured.out.split() == ["0", "0"]
        and "ratings lines field_count: 8" in captured.err
    )
    quarantined = spark.read.parquet(f"{out}.quarantine").collect()
    assert len(quarantined) == 8 and "3::10::4::0" in {row.line for row in quarantined}


def test_itemset_job_rejects_unknown_users_but_not_invalid_ratings(
    spark, dat_files, out
):
    result = frequent_sets(spark, 2, *dat_files[:2], 3, str(out))
    assert_rows_equal(result.itemsets, [([1], 3)])
    report = [
        "users lines ok: 4",
        "ratings lines ok: 7",
        "ratings lines unknown_user: 2",
    ]
    assert result.screening.lines() == report


def test_strict_jobs_fail_before_writing(run, dat_files, tmp_path, out):
    users, ratings, _ = dat_files
    commands = [
        ("frequent-sets", 1, users, ratings, 1, out),
        ("predict-factors", ratings, ratings, out),
        ("predict-neighbors", ratings, ratings, out),
        ("graph-size", ratings),
        ("communities", ratings, tmp_path / "scores", out),
    ]
    for command in commands:
        with pytest.raises(SystemExit, match="rejected lines"):
            run(*command, "--strict")
    assert read_lines(out) == ["stale"] and not (tmp_path / "scores").exists()


def test_export_is_globally_sorted_with_header_per_file(run, odd_tables, out):
    run("export", odd_tables, out)
    files = parts(out)
    assert len(files) > 1 and {lines[0] for lines in files} == {RATINGS_HEADER}
    expected = sorted(fetch_sql_rows(odd_tables, upkeep.EXPORT_SORTED_RATINGS_SQL))
    assert list(enumerate(line for lines in files for line in lines[1:])) == expected


def test_query_and_stream_commands_write_results(spark, run, odd_tables, tmp_path, out):
    run("query", "movie_gender_gap", odd_tables, "--output", out)
    assert_matches_sql(
        spark.read.parquet(str(out)), odd_tables, means.MOVIE_GENDER_GAP_SQL
    )
    paths = [f"{odd_tables}/rating_feed.parquet", tmp_path / "store"]
    run("stream", "gender-means", *paths, "--tables", odd_tables, "--output", out)
    assert_matches_sql(
        spark.read.parquet(str(out)), odd_tables, streams.STREAM_MOVIE_GENDER_MEANS_SQL
    )


@pytest.mark.parametrize(
    ("command", "n_outputs"),
    [("draw-pairs", 1), ("split", 2), ("merge-feed", 1), ("refresh-means", 1)],
)
def test_table_commands_write_success_markers(
    run, odd_tables, tmp_path, command, n_outputs
):
    outputs = [tmp_path / f"output{n}" for n in range(n_outputs)]
    run(command, odd_tables, *outputs)
    assert all(list(output.rglob("_SUCCESS")) for output in outputs)


def test_backtest_writes_yearly_predictions_and_errors(run, tmp_path, out):
    year_seconds = 366 * 86_400
    lines = [
        RATINGS_HEADER,
        "1,7,2.0,5",
        "1,7,4.0,9",
        f"1,7,1.0,{year_seconds}",
        f"2,7,3.5,{year_seconds}",
    ]
    ratings = write_lines(
        tmp_path / "ratings", [*lines, "3,7,3.0,", "3,7,3.0,-1", "3,7,9.0,5"]
    )
    run("backtest", ratings, out, tmp_path / "report", "--single-file")
    assert read_lines(out)[1:] == ["1970,1,7,2.3,4.0", "1971,2,7,4.0,3.5"]
    assert read_lines(tmp_path / "report")[2] == "1971,>=0 and <1,1,0.5"
    rejection_reasons = pq.read_table(f"{out}.quarantine")["status"].to_pylist()
    assert sorted(rejection_reasons) == ["bad_rating", "bad_time", "bad_time"]
