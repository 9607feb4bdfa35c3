"""Word counts, taxi trip rankings, TF-IDF search and fare regression on Apache Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.fitting import Line
from tallyline.jobs import article_index, trip_tables
from tallyline.jobs.article_search import DEFAULT_SEARCHES, save_search_results
from tallyline.jobs.fare_regression import resume_descent, save_fare_line
from tallyline.jobs.topic_classifier import classify_articles, save_classifier
from tallyline.jobs.trip_rankings import save_trip_rankings
from tallyline.jobs.word_count import report_word_counts, save_word_counts
from tallyline.operators import descent, shifts
from tallyline.operators.articles import Corpus
from tallyline.operators.clusters import NUM_CLUSTERS, cluster_vectors
from tallyline.operators.fleet import DEFAULT_TOP_K
from tallyline.operators.quantile_lines import PERCENTILES, fit_quantile_lines
from tallyline.operators.relational import repartition_if_small
from tallyline.operators.sampling import DEFAULT_SEED
from tallyline.operators.search import nearest, nearest_approximately, nearest_by_cosine
from tallyline.operators.tfidf import compute_article_weights
from tallyline.operators.trips import points_from_lines
from tallyline.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from tallyline.plans.catalog import all_queries
from tallyline.session import get_session, tune_shuffle_partitions
from tallyline.sources.tables import read_table, searches_from_texts, stream_table
from tallyline.sources.text import read_lines_with_metadata, read_lines, write_lines
from tallyline.sources.workspace import scratch_scope
from tallyline.streaming import articles, fares, trips, words

Command = Callable[[SparkSession, argparse.Namespace], None]

SEARCH_METHODS = {
    "dot": nearest,
    "cosine": nearest_by_cosine,
    "approximate": nearest_approximately,
}

# Each streaming job, and the table whose rows land for it.
STREAMING_JOBS = {
    "word-counts": (words.start_word_counts, "text_lines"),
    "trip-ingest": (trips.start_trip_ingest, "trip_lines"),
    "trip-rankings": (trips.start_trip_rankings, "trip_records"),
    "hourly-surcharge": (trips.start_hourly_surcharge, "trip_records"),
    "fare-fit": (fares.start_fare_fit, "trip_records"),
    "online-descent": (fares.start_online_descent, "trip_lines"),
    "term-statistics": (articles.start_term_statistics, "article_lines"),
    "article-vectors": (articles.start_article_vectors, "article_revisions"),
}

# The arguments that can name a job's bulk input, in order of preference.
_BATCH_INPUT_ARGS = ("input", "records", "corpus", "index", "data_dir")

PARSER = argparse.ArgumentParser(prog="tallyline", description=__doc__)
_SUBPARSERS = PARSER.add_subparsers(required=True, metavar="job")


def register_command(
    *paths: str, options: dict[str, dict] | None = None
) -> Callable[[Command], Command]:
    """Make a function a subcommand, named and described by itself, with these arguments."""

    def register(run: Command) -> Command:
        name = run.__name__.replace("_", "-")
        parser = _SUBPARSERS.add_parser(name, help=run.__doc__, description=run.__doc__)
        parser.set_defaults(run=run)
        for argument, details in {
            **dict.fromkeys(paths, {}),
            **(options or {}),
        }.items():
            parser.add_argument(argument, **details)
        return run

    return register


def _text_and_k(argument: str) -> tuple[str, int]:
    text, _, k = argument.rpartition(":")
    if not text or not k.isdecimal():
        raise argparse.ArgumentTypeError(f"expected TEXT:K, not {argument!r}")
    return text, int(k)


def _print_rows(rows: DataFrame) -> None:
    """Print tab-separated rows, fetching one partition at a time."""
    for row in rows.toLocalIterator():
        print(*row, sep="\t")


_SEARCH_ARG_SPEC = {"type": _text_and_k, "metavar": "TEXT:K"}
_VOCABULARY_OPTIONS = {"--vocabulary-size": {"type": int, "default": VOCABULARY_SIZE}}
_TRIGGER_OPTIONS = {
    "--every": {"help": "keep running, with a batch per interval such as '1 minute'"},
    "--files-per-batch": {"type": int, "help": "work off a backlog in several batches"},
}
_DESCENT_OPTIONS = {
    "--start": {
        "type": float,
        "nargs": 2,
        "default": descent.DEFAULT_SETTINGS.start,
        "metavar": ("SLOPE", "INTERCEPT"),
    },
    "--rate": {"type": float, "default": descent.DEFAULT_SETTINGS.rate},
    "--precision": {"type": float, "default": descent.DEFAULT_SETTINGS.precision},
    "--max-iterations": {
        "type": int,
        "default": descent.DEFAULT_SETTINGS.max_iterations,
    },
}


def _build_descent_settings(args: argparse.Namespace) -> descent.Settings:
    return descent.Settings(
        Line(*args.start), args.rate, args.precision, args.max_iterations
    )


@register_command(
    "input",
    options={"--output": {"help": "write the lines to a new folder, in parallel"}},
)
def word_count(spark, args):
    """Print or save one 'word: count' line for each word of text files."""
    report = report_word_counts(spark, args.input).select("report_line")
    if args.output:
        write_lines(report, report.report_line, args.output)
    else:
        _print_rows(report)


@register_command("input", "output")
def save_word_count(spark, args):
    """Save one '(word,count)' line for each word of text files, ignoring trailing spaces."""
    save_word_counts(spark, args.input, args.output)


@register_command(
    "input",
    "vehicles_output",
    "drivers_output",
    "hours_output",
    options={"--top": {"type": int, "default": DEFAULT_TOP_K}},
)
def trip_rankings(spark, args):
    """Save the top vehicles, drivers and hours of raw trip files."""
    outputs = [args.vehicles_output, args.drivers_output, args.hours_output]
    save_trip_rankings(spark, args.input, outputs, args.top)


@register_command("input", "output")
def load_trips(spark, args):
    """Save raw trip files as a typed Parquet table."""
    trip_tables.load_trips(read_lines_with_metadata(spark, args.input), args.output)


@register_command(
    "input", options={"low": {"type": float}, "high": {"type": float}, "output": {}}
)
def fare_band(spark, args):
    """Save distance and fare of the raw trips whose fare lies strictly between two limits."""
    trip_tables.save_trips_in_fare_range(
        spark, args.input, args.low, args.high, args.output
    )


@register_command(
    "input", "quarantine", options={"--report": {"help": "save the counts as a table"}}
)
def quarantine_trips(spark, args):
    """Save the rejected lines of raw trip files, and print the count of each file's verdicts."""
    lines = read_lines_with_metadata(spark, args.input)
    report = trip_tables.quarantine_rejects(lines, args.quarantine)
    if args.report:
        report.write.parquet(args.report)
    else:
        _print_rows(report.orderBy(report.columns))


@register_command(
    "records",
    "output",
    options={"--break-seconds": {"type": int, "default": shifts.MAX_BREAK_SECONDS}},
)
def driver_shifts(spark, args):
    """Save the work shifts of every driver in a typed trip table."""
    records = read_table(spark, args.records, "trip_records")
    shifts.sessionize_driver_shifts(records, args.break_seconds).write.parquet(
        args.output
    )


@register_command("records", "output")
def shared_licences(spark, args):
    """Save the trips of a typed table during which their licence was in another vehicle too."""
    records = read_table(spark, args.records, "trip_records")
    shifts.find_licence_conflicts(records).write.parquet(args.output)


@register_command(
    "records",
    "store",
    options={"--date": {"type": date.fromisoformat, "action": "append"}},
)
def daily_top_vehicles(spark, args):
    """Store the top vehicles of each day in a typed trip table, or of the given dates only."""
    records = read_table(spark, args.records, "trip_records")
    trip_tables.refresh_daily_top_vehicles(records, args.store, args.date)


@register_command("records", "store")
def start_driver_totals(spark, args):
    """Store the per-driver totals of a typed trip table."""
    trip_tables.init_driver_totals(
        read_table(spark, args.records, "trip_records"), args.store
    )


@register_command("input", "store")
def merge_trip_files(spark, args):
    """Add raw trip files to stored per-driver totals, skipping the paths merged before."""
    trip_tables.merge_trip_files(
        read_lines_with_metadata(spark, args.input), args.store
    )


@register_command(
    "corpus",
    "output_prefix",
    options={
        "--search": {**_SEARCH_ARG_SPEC, "action": "append"},
        **_VOCABULARY_OPTIONS,
    },
)
def article_search(spark, args):
    """Find, save and print the winning article of each search in a raw dump."""
    searches = searches_from_texts(spark, args.search or DEFAULT_SEARCHES)
    answers = save_search_results(
        spark, args.corpus, args.output_prefix, searches, args.vocabulary_size
    )
    _print_rows(answers.orderBy("query_id"))


@register_command(
    "corpus",
    "index",
    options={
        **_VOCABULARY_OPTIONS,
        "--champions": {
            "type": int,
            "nargs": "?",
            "default": 0,
            "const": article_index.CHAMPION_DEPTH,
            "help": "also keep so many of each term's heaviest articles, for approximate search",
        },
    },
)
def build_index(spark, args):
    """Store the TF-IDF index of a raw dump."""
    lines = repartition_if_small(read_lines(spark, args.corpus))
    article_index.build_index(lines, args.index, args.vocabulary_size, args.champions)


@register_command("revisions", "index")
def revise_index(spark, args):
    """Apply a Parquet table of revised and new articles to a stored index."""
    article_index.upsert_index(
        read_table(spark, args.revisions, "article_revisions"), args.index
    )


@register_command(
    "index",
    options={
        "searches": {**_SEARCH_ARG_SPEC, "nargs": "+"},
        "--method": {"choices": SEARCH_METHODS, "default": "dot"},
    },
)
def search(spark, args):
    """Print the K best articles of a stored index for each search."""
    index = article_index.open_index(spark, args.index)
    answers = SEARCH_METHODS[args.method](
        index, searches_from_texts(spark, args.searches)
    )
    _print_rows(answers.orderBy("query_id", "place"))


@register_command("index", "output")
def export_vectors(spark, args):
    """Save every article of a stored index as one dense, comma-separated line."""
    index = article_index.open_index(spark, args.index)
    article_index.export_vectors(index.weights, index.vocabulary, args.output)


@register_command("corpus", "store", options=_VOCABULARY_OPTIONS)
def store_article_vectors(spark, args):
    """Store the vectors of a raw dump, for 'stream article-vectors' to keep current."""
    lines = repartition_if_small(read_lines(spark, args.corpus))
    articles.store_article_vectors(lines, args.store, args.vocabulary_size)


@register_command("corpus", "topics", "model", options=_VOCABULARY_OPTIONS)
def train_topics(spark, args):
    """Train and save a topic classifier from a raw dump and a Parquet table of labels."""
    labels = read_table(spark, args.topics, "article_topics")
    lines = repartition_if_small(read_lines(spark, args.corpus))
    save_classifier(lines, labels, args.model, args.vocabulary_size)


@register_command("corpus", "model", "output")
def classify(spark, args):
    """Save the topic probabilities that a saved classifier gives the articles of a raw dump."""
    classify_articles(
        repartition_if_small(read_lines(spark, args.corpus)), args.model
    ).write.parquet(args.output)


@register_command(
    "corpus",
    "output",
    options={**_VOCABULARY_OPTIONS, "-k": {"type": int, "default": NUM_CLUSTERS}},
)
def cluster(spark, args):
    """Group the articles of a raw dump into K clusters, and save each article's."""
    corpus = Corpus.of(repartition_if_small(read_lines(spark, args.corpus)))
    weights = compute_article_weights(
        corpus, Vocabulary.of(corpus, args.vocabulary_size)
    )
    cluster_vectors(weights, args.vocabulary_size, args.k).write.parquet(args.output)


@register_command(
    "input",
    options={"--percentiles": {"type": int, "nargs": "+", "default": PERCENTILES}},
)
def fare_range(spark, args):
    """Print the lines below which the given percentages of the fares of raw trip files lie."""
    _print_rows(
        fit_quantile_lines(
            points_from_lines(read_lines(spark, args.input)), args.percentiles
        )
    )


@register_command(
    "input",
    "output",
    options={**_DESCENT_OPTIONS, "--seed": {"type": int, "default": DEFAULT_SEED}},
)
def fare_regression(spark, args):
    """Estimate fare from distance in three ways, and save the line found by gradient descent."""
    estimates = save_fare_line(
        spark, args.input, args.output, _build_descent_settings(args), args.seed
    )
    estimates.drop("xs", "ys").orderBy("method", "run").show(truncate=False)


@register_command("input", "saved", "output", options=_DESCENT_OPTIONS)
def resume_fare_regression(spark, args):
    """Continue the descent from a saved line over raw trip files, and save the new line."""
    points = points_from_lines(read_lines(spark, args.input))
    resume_descent(points, args.saved, args.output, _build_descent_settings(args)).show(
        truncate=False
    )


@register_command(
    "name",
    "landing",
    "store",
    options={"name": {"choices": STREAMING_JOBS}, **_TRIGGER_OPTIONS},
)
def stream(spark, args):
    """Bring a stored result up to date with the Parquet files that have landed in a folder."""
    start, table = STREAMING_JOBS[args.name]
    rows = stream_table(spark, args.landing, table, args.files_per_batch)
    start(rows, args.store, args.every).awaitTermination()


@register_command("index", "landing", "store", options=_TRIGGER_OPTIONS)
def stream_search(spark, args):
    """Answer the searches that have landed in a folder from a stored index, each once."""
    searches = stream_table(spark, args.landing, "search_queries", args.files_per_batch)
    index = article_index.open_index(spark, args.index)
    articles.start_search(searches, index, args.store, args.every).awaitTermination()


@register_command(
    "name",
    "data_dir",
    options={
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--output": {"help": "save all rows as a new Parquet table"},
    },
)
def query(spark, args):
    """Run a ready-made query on a data folder, and show its first rows or save all of them."""
    rows = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Check the arguments, then start Spark and run the job."""
    args = PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    spark = get_session()
    for name in _BATCH_INPUT_ARGS:
        if name in args:
            tune_shuffle_partitions(spark, getattr(args, name))
            break
    with scratch_scope(spark):
        args.run(spark, args)
