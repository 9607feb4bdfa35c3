"""Word counts of text files: the commands ``word-count`` and ``save-word-count``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import format_tuple
from tallyline.operators.words import count_words, with_report_line
from tallyline.sources.files import require_absent
from tallyline.sources.text import read_lines, write_lines


def report_word_counts(spark: SparkSession, input_path: str) -> DataFrame:
    """Return each ``word`` in the input files with its ``occurrences`` and ``report_line``."""
    return with_report_line(count_words(read_lines(spark, input_path)))


def save_word_counts(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Save a ``(word,count)`` line per word, ignoring trailing spaces, and read them back."""
    require_absent(spark, output_path)
    counts = count_words(read_lines(spark, input_path), keep_trailing=False)
    write_lines(counts, format_tuple("word", "occurrences"), output_path)
    return load_word_counts(spark, output_path)


def load_word_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read saved counts. Words may contain commas, so each line is split on its last comma."""
    line = F.col("line")
    count_suffix = F.substring_index(line, ",", -1)
    return read_lines(spark, path).select(
        line.substr(F.lit(2), F.length(line) - F.length(count_suffix) - 2).alias(
            "word"
        ),
        F.substring_index(count_suffix, ")", 1).cast("long").alias("occurrences"),
        line.alias("saved_line"),
    )
