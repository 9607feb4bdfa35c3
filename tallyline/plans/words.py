"""Queries that tokenize ``text_lines`` and count its words."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import split_words
from tallyline.jobs.word_count import report_word_counts, save_word_counts
from tallyline.operators import sketches, words
from tallyline.operators.relational import count_by
from tallyline.plans.inputs import export_as_text_files, load_repartitioned_table
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table
from tallyline.sources.text import read_lines
from tallyline.sources.workspace import scratch_path
from tallyline.streaming.runner import replay
from tallyline.streaming.words import start_word_counts


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_lines")


def scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the text files, including blank lines."""
    return read_lines(spark, export_as_text_files(spark, data_dir, "text_lines"))


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total line count."""
    return count_by(_load_lines(spark, data_dir), [], "n_lines")


def lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each file."""
    return count_by(_load_lines(spark, data_dir), ["file_name"], "n_lines")


def line_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on single spaces."""
    return _load_lines(spark, data_dir).select(
        "line_id", split_words(F.col("line")).alias("words")
    )


def line_words_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line on single spaces, dropping trailing empty tokens."""
    tokens = split_words(F.col("line"), keep_trailing=False)
    return _load_lines(spark, data_dir).select("line_id", tokens.alias("words"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, including the empty token."""
    return words.count_words(_load_lines(spark, data_dir))


def word_count_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word, ignoring trailing spaces on each line."""
    return words.count_words(_load_lines(spark, data_dir), keep_trailing=False)


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one ``word: count`` line per word."""
    return words.with_report_line(word_count(spark, data_dir)).select("report_line")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in text files and add a report line for each word."""
    return report_word_counts(
        spark, export_as_text_files(spark, data_dir, "text_lines")
    )


def word_count_saved_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in text files, save them as ``(word,count)`` lines and read them back."""
    input_path = export_as_text_files(spark, data_dir, "text_lines")
    return save_word_counts(spark, input_path, scratch_path(spark, "word-counts"))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return words.top_words(
        load_repartitioned_table(spark, data_dir, "text_lines"), "file_name"
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words reach a frequency of 0.1%, without counting rare words."""
    return sketches.estimate_frequent_words(_load_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct word count per file and across all files."""
    return sketches.estimate_distinct_words(
        load_repartitioned_table(spark, data_dir, "text_lines")
    )


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lines as a stream and return the stored word counts."""
    path = scratch_path(spark, "word-stream")
    lines = _load_lines(spark, data_dir)
    replay(lines, F.col("line_id"), lambda stream: start_word_counts(stream, path))
    return TableStore(spark, path).read("word_counts")
