"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import inspect
import sys
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tastemill.errors import JobError
from tastemill.functions.text import format_mean, format_short_mean
from tastemill.jobs import clustering, exports, graph, itemsets, means, prediction
from tastemill.jobs.loading import LOADERS
from tastemill.jobs.screening import Screening
from tastemill.jobs.upkeep import MovieMeanStore, RatingStore
from tastemill.operators.graph.structure import MIN_SHARED_MOVIES
from tastemill.operators.itemsets.baskets import RelativeSupport
from tastemill.operators.prediction.collaborative import NEIGHBORHOOD_SIZE
from tastemill.operators.prediction.factors import FactorSettings
from tastemill.plans.scratch import scratch_scope
from tastemill.queries.catalog import all_queries
from tastemill.queries.inputs import load_holdout
from tastemill.queries.profiling import rating_integrity_audit
from tastemill.session import build_session
from tastemill.sources.lines import stream_lines
from tastemill.sources.sinks import validate_output_paths, write_table
from tastemill.sources.tables import SCHEMAS, load_table, stream_table, table_path
from tastemill.streaming.centroids import SpeciesCentroids
from tastemill.streaming.factors import FactorRefresh
from tastemill.streaming.ingest import RatingsIngest
from tastemill.streaming.means import (
    DailyMovieRatings,
    MovieGenderMeans,
    PredictionMonitor,
    CurrentMovieMeans,
)
from tastemill.streaming.pairs import CoRatingEdges, FrequentPairs

# Maps each stream name to its job class, the schema name of its source files (None for text), and
# the static tables it requires.
_STREAMS = {
    "gender-means": (MovieGenderMeans, "rating_feed", ["viewers"]),
    "standing-means": (CurrentMovieMeans, "rating_feed", []),
    "daily-ratings": (DailyMovieRatings, "rating_feed", []),
    "prediction-errors": (PredictionMonitor, "rating_feed", ["star_ratings"]),
    "frequent-pairs": (FrequentPairs, "rating_feed", []),
    "factor-refresh": (FactorRefresh, "rating_feed", ["star_ratings"]),
    "co-rating-edges": (CoRatingEdges, "half_star_ratings", []),
    "species-centroids": (SpeciesCentroids, "specimens", []),
    "ingest": (RatingsIngest, None, []),
}

ArgumentSpec = tuple[str, dict[str, object]]
Handler = Callable[[SparkSession, Namespace], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[str | ArgumentSpec]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand and clean up its intermediate tables."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session()
    try:
        _check_output_paths(spark, args)
        with scratch_scope(spark):
            args.handler(spark, args)
    except JobError as error:
        raise SystemExit(f"tastemill: {error}") from error
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise SystemExit(f"tastemill: {error.getMessage()}") from error


def _check_output_paths(spark: SparkSession, args: Namespace) -> None:
    """Reject output paths that overlap the source, stored tables or stores.

    Jobs that receive their inputs as DataFrames cannot check these paths themselves.
    """
    provided_args = {name: value for name, value in vars(args).items() if value}
    protected_paths = [
        provided_args[name] for name in ("source", "store") if name in provided_args
    ]
    if "tables" in provided_args:
        protected_paths += [table_path(args.tables, name) for name in SCHEMAS]
    validate_output_paths(
        spark,
        [path for name, path in provided_args.items() if name.endswith("output")],
        protected_paths,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tastemill", description="Ratings analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            epilog=_format_query_list() if name == "query" else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            flag, options = (argument, {}) if isinstance(argument, str) else argument
            subparser.add_argument(flag, **options)
    return parser


def _format_query_list() -> str:
    lines = ["queries:"]
    for name, query in all_queries().items():
        summary = inspect.getdoc(query).split("\n\n")[0]
        lines += [f"  {name}", textwrap.indent(textwrap.fill(summary), " " * 6)]
    return "\n".join(lines)


def _register_command(
    name: str, *arguments: str | ArgumentSpec
) -> Callable[[Handler], Handler]:
    """Register a subcommand. Plain strings in `arguments` declare positional path arguments."""

    def decorator(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return decorator


def _flag_option(name: str, text: str) -> ArgumentSpec:
    return name, {"action": "store_true", "help": text}


def _value_option(
    name: str, parse: Callable, text: str, **options: object
) -> ArgumentSpec:
    if "default" in options:
        text += " (default: %(default)s)"
    return name, {"type": parse, "help": text, **options}


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def _parse_support(text: str) -> int | RelativeSupport:
    return (
        RelativeSupport(_parse_positive_int(text[:-1]))
        if text.endswith("%")
        else _parse_positive_int(text)
    )


def _load_tables(spark: SparkSession, args: Namespace, *names: str) -> list[DataFrame]:
    return [load_table(spark, args.tables, name) for name in names]


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        write_table(df, output)
    else:
        df.show(truncate=80)


def _print_validation_report(report: Screening) -> None:
    for line in report.lines():
        print(line, file=sys.stderr)


_STRICT_OPTION = _flag_option("--strict", "stop on rejected rows")
_SINGLE_FILE_OPTION = _flag_option(
    "--single-file", "write one file, in one task, instead of a sorted series"
)
_SHORT_OPTION = (
    "--short",
    {
        "action": "store_const",
        "const": format_short_mean,
        "default": format_mean,
        "dest": "mean_format",
        "help": "print means in single precision instead of with 11 decimals",
    },
)
_SEED_OPTION = _value_option("--seed", int, "seed of the random choices", default=0)
_NEIGHBORS_OPTION = _value_option(
    "-k", _parse_positive_int, "neighbors per prediction", default=NEIGHBORHOOD_SIZE
)
_MIN_SHARED_OPTION = _value_option(
    "--min-shared", _parse_positive_int, "movies per edge", default=MIN_SHARED_MOVIES
)
_OUTPUT_OPTION = _value_option(
    "--output", str, "write the result as Parquet instead of showing its first rows"
)


@_register_command(
    "load",
    _value_option("kind", str, "file format", choices=LOADERS),
    "source",
    "output",
    _STRICT_OPTION,
)
def _run_load(spark: SparkSession, args: Namespace) -> None:
    """Load raw text files into a typed table and quarantine invalid lines."""
    result = LOADERS[args.kind].run(spark, args.source, args.output, args.strict)
    print(
        f"{result.table.count()} rows loaded, {result.rejected.count()} lines quarantined"
    )


@_register_command("audit", "tables", _STRICT_OPTION)
def _run_audit(spark: SparkSession, args: Namespace) -> None:
    """Count invalid values, unknown ids and duplicates in the stored ratings."""
    rating_integrity_audit(spark, args.tables, args.strict).show()


@_register_command("export", "tables", "output", _SINGLE_FILE_OPTION)
def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Write the stored whole-star ratings as sorted CSV files."""
    ratings = load_table(spark, args.tables, "star_ratings")
    exports.export_ratings(ratings, args.output, args.single_file)


@_register_command(
    "draw-pairs",
    "tables",
    "output",
    _value_option(
        "--one-in", _parse_positive_int, "draw one of so many movies", default=5
    ),
    _SEED_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_sample_pairs(spark: SparkSession, args: Namespace) -> None:
    """Sample holdout pairs from each user's stored half-star ratings and write them as CSV."""
    ratings = load_table(spark, args.tables, "half_star_ratings")
    exports.export_holdout_pairs(
        ratings, args.output, args.one_in, args.seed, args.single_file
    )


@_register_command("split", "tables", "train_output", "test_output")
def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Split the stored half-star ratings into a training and a test table."""
    exports.export_split(
        load_holdout(spark, args.tables), args.train_output, args.test_output
    )


@_register_command(
    "merge-feed",
    "tables",
    "store",
    _value_option("--batches", _parse_positive_int, "steps", default=1),
    _OUTPUT_OPTION,
)
def _run_merge_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge the rating feed into a store of current ratings."""
    ratings, feed = _load_tables(spark, args, "star_ratings", "rating_feed")
    store = RatingStore(spark, args.store)
    store.initialize(ratings)
    store.merge_in_batches(feed, args.batches)
    _write_or_show(store.ratings(), args.output)


@_register_command(
    "refresh-means",
    "tables",
    "store",
    _value_option(
        "--through",
        datetime.date.fromisoformat,
        "last complete UTC day, else yesterday",
    ),
    _OUTPUT_OPTION,
)
def _run_refresh_means(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a store of movie means with new days from the rating feed."""
    yesterday = datetime.datetime.now(datetime.UTC).date() - datetime.timedelta(days=1)
    ratings, feed = _load_tables(spark, args, "star_ratings", "rating_feed")
    store = MovieMeanStore(spark, args.store)
    store.initialize(ratings)
    store.refresh(feed, args.through or yesterday)
    _write_or_show(store.means(), args.output)


@_register_command(
    "movie-means",
    "users",
    "ratings",
    "output",
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
    _SHORT_OPTION,
)
def _run_movie_means(spark: SparkSession, args: Namespace) -> None:
    """Write the mean rating per movie and gender, from ::-delimited files."""
    paths = (args.users, args.ratings, args.output)
    means.write_movie_gender_means(
        spark, *paths, args.strict, args.single_file, args.mean_format
    )


@_register_command(
    "genre-means",
    "users",
    "ratings",
    "movies",
    "output",
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
    _SHORT_OPTION,
)
def _run_genre_means(spark: SparkSession, args: Namespace) -> None:
    """Write the mean rating per genre combination and gender, from ::-delimited files."""
    paths = (args.users, args.ratings, args.movies, args.output)
    means.write_genre_gender_means(
        spark, *paths, args.strict, args.single_file, args.mean_format
    )


@_register_command(
    "frequent-sets",
    _value_option(
        "case",
        int,
        "1: movies of male users; 2: female users of movies",
        choices=(1, 2),
    ),
    "users",
    "ratings",
    _value_option(
        "support", _parse_support, "a number of baskets, or a share of them such as 2%%"
    ),
    "output",
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_frequent_itemsets(spark: SparkSession, args: Namespace) -> None:
    """Mine frequent itemsets of movies (case 1) or users (case 2) from ::-delimited files."""
    job_args = (args.case, args.users, args.ratings, args.support, args.output)
    _print_validation_report(
        itemsets.frequent_sets(
            spark, *job_args, args.single_file, args.strict
        ).screening
    )


@_register_command(
    "long-patterns",
    "ratings",
    _value_option("min_movies", _parse_positive_int, "the least length of a pattern"),
    _value_option("min_users", _parse_positive_int, "the least number of its holders"),
    "output",
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_long_patterns(spark: SparkSession, args: Namespace) -> None:
    """Mine long closed movie itemsets shared by small groups of users from ::-delimited files."""
    job_args = (args.ratings, args.min_movies, args.min_users, args.output)
    itemsets.mine_long_movie_patterns(spark, *job_args, args.single_file, args.strict)


@_register_command(
    "predict-factors",
    "ratings",
    "pairs",
    "output",
    _value_option(
        "--rank", _parse_positive_int, "factors per vector", default=FactorSettings.rank
    ),
    _value_option(
        "--iterations",
        _parse_positive_int,
        "training sweeps",
        default=FactorSettings.iterations,
    ),
    _value_option(
        "--regularization",
        float,
        "penalty per rating",
        default=FactorSettings.regularization,
    ),
    _value_option("--model", str, "also store the model here"),
    _SEED_OPTION,
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_predict_factors(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings for holdout pairs with matrix factorization, from CSV files."""
    settings = FactorSettings(
        args.rank, args.iterations, args.regularization, args.seed
    )
    paths = (args.ratings, args.pairs, args.output)
    options = (settings, args.model, args.single_file, args.strict)
    result = prediction.predict_by_factors(spark, *paths, *options)
    _print_validation_report(result.screening)
    print(*result.lines(), sep="\n")


@_register_command(
    "predict-neighbors",
    "ratings",
    "pairs",
    "output",
    _NEIGHBORS_OPTION,
    _flag_option("--legacy", "choose and weigh neighbors by the legacy rules"),
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_predict_neighbors(spark: SparkSession, args: Namespace) -> None:
    """Predict ratings for holdout pairs with user-based collaborative filtering, from CSV files."""
    paths = (args.ratings, args.pairs, args.output)
    options = (args.k, args.legacy, args.single_file, args.strict)
    result = prediction.predict_by_neighbors(spark, *paths, *options)
    _print_validation_report(result.screening)
    print(*result.lines(), sep="\n")


@_register_command(
    "backtest",
    "ratings",
    "output",
    "report_output",
    _NEIGHBORS_OPTION,
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_backtest(spark: SparkSession, args: Namespace) -> None:
    """Backtest on CSV files by predicting each year's new ratings from prior years."""
    paths = (args.ratings, args.output, args.report_output)
    result = prediction.backtest_neighbors(
        spark, *paths, args.k, args.single_file, args.strict
    )
    _print_validation_report(result.screening)


@_register_command(
    "cluster",
    _value_option(
        "points", str, "header-less CSV, or a specimens table ending in .parquet"
    ),
    _value_option("k", _parse_positive_int, "number of clusters"),
    "output",
    _value_option(
        "--priority", str, "labels that win a tie for a name, best first", nargs="+"
    ),
    _SINGLE_FILE_OPTION,
)
def _run_cluster(spark: SparkSession, args: Namespace) -> None:
    """Merge labeled points into k clusters and write the report."""
    result = clustering.cluster_specimens(
        spark, args.points, args.k, args.output, args.priority or (), args.single_file
    )
    print(f"Unusable points: {result.n_unusable}")


@_register_command(
    "graph-size",
    "ratings",
    _MIN_SHARED_OPTION,
    _value_option(
        "--output", str, "store the graph here, with the rejected lines beside it"
    ),
    _STRICT_OPTION,
)
def _run_graph_size(spark: SparkSession, args: Namespace) -> None:
    """Build the co-rating graph from CSV files, and print its vertex count and edge count."""
    result = graph.build_graph(
        spark, args.ratings, args.min_shared, args.output, args.strict
    )
    _print_validation_report(result.screening)
    print(*result.graph.size().first(), sep="\n")


@_register_command(
    "communities",
    "ratings",
    "scores_output",
    "members_output",
    _MIN_SHARED_OPTION,
    _STRICT_OPTION,
    _SINGLE_FILE_OPTION,
)
def _run_communities(spark: SparkSession, args: Namespace) -> None:
    """Write the co-rating graph's edge betweenness and communities, from CSV files."""
    paths = (args.ratings, args.scores_output, args.members_output)
    result = graph.detect_communities(
        spark, *paths, args.min_shared, args.single_file, args.strict
    )
    _print_validation_report(result.screening)


@_register_command(
    "analyze-graph",
    "source",
    "scores_output",
    "members_output",
    _SINGLE_FILE_OPTION,
    _OUTPUT_OPTION,
)
def _run_analyze_graph(spark: SparkSession, args: Namespace) -> None:
    """Write the edge betweenness and communities of a stored graph, and profile its components."""
    paths = (args.source, args.scores_output, args.members_output)
    result = graph.analyze_stored_graph(spark, *paths, args.single_file)
    _write_or_show(result.component_profiles(), args.output)


@_register_command("hierarchy", "source", "output")
def _run_hierarchy(spark: SparkSession, args: Namespace) -> None:
    """Write the edge-betweenness community hierarchy of a stored graph and show the best level."""
    graph.build_hierarchy(spark, args.source, args.output).levels.filter(
        "is_best"
    ).show()


@_register_command(
    "level",
    "source",
    "output",
    _value_option(
        "--communities",
        _parse_positive_int,
        "the least number of communities, else the best level",
    ),
    _SINGLE_FILE_OPTION,
)
def _run_level(spark: SparkSession, args: Namespace) -> None:
    """Write the community members for one level of a stored hierarchy."""
    graph.write_level(
        spark, args.source, args.output, args.communities, args.single_file
    )


@_register_command(
    "stream",
    _value_option("job", str, "what to keep current", choices=_STREAMS),
    _value_option("source", str, "the folder in which files arrive"),
    _value_option("store", str, "the folder of the job's checkpoint and tables"),
    _value_option(
        "--tables", str, "the folder of stored tables, for the jobs that need one"
    ),
    _value_option(
        "--every", str, "keep running, with a batch so often, such as '1 minute'"
    ),
    _value_option("--files-per-batch", _parse_positive_int, "most files in one batch"),
    _OUTPUT_OPTION,
)
def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that processes new files in a directory."""
    job_class, schema_name, required_tables = _STREAMS[args.job]
    if required_tables and not args.tables:
        raise SystemExit(
            f"tastemill: {args.job} needs --tables, a folder with {required_tables[0]}"
        )
    if schema_name is None:
        stream = stream_lines(spark, args.source, args.files_per_batch)
    else:
        stream = stream_table(spark, args.source, schema_name, args.files_per_batch)
    job = job_class(spark, args.store, *_load_tables(spark, args, *required_tables))
    job.start(stream, args.every).awaitTermination()
    _write_or_show(job.result(), args.output)


@_register_command(
    "query",
    _value_option(
        "name", str, "one of the queries below", choices=all_queries(), metavar="name"
    ),
    "tables",
    _OUTPUT_OPTION,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(all_queries()[args.name](spark, args.tables), args.output)
