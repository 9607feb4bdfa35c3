"""Exact counts of the space-separated words in a table with a ``line`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.text import split_words
from tallyline.operators.ranking import top_k_per_group
from tallyline.operators.relational import count_by


def explode_words(
    lines: DataFrame, keep_cols: Sequence[str] = (), keep_trailing: bool = True
) -> DataFrame:
    """Explode lines into one row per ``word``, including empty words, retaining ``keep_cols``."""
    return lines.select(
        *keep_cols, F.explode(split_words(F.col("line"), keep_trailing)).alias("word")
    )


def count_words(lines: DataFrame, keep_trailing: bool = True) -> DataFrame:
    """Count the ``occurrences`` of each ``word``. Also supports streaming DataFrames."""
    return count_by(
        explode_words(lines, keep_trailing=keep_trailing), ["word"], "occurrences"
    )


def with_report_line(counts: DataFrame) -> DataFrame:
    """Add a ``report_line`` column formatted as ``word: count``."""
    return counts.withColumn("report_line", F.concat_ws(": ", "word", "occurrences"))


def top_words(lines: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent non-empty words in each group of lines."""
    words = explode_words(lines, [group_col]).filter(F.col("word") != "")
    counts = count_by(words, [group_col, "word"], "occurrences")
    top_counts = top_k_per_group(
        counts, [group_col], [F.desc("occurrences"), "word"], k
    )
    return top_counts.select(group_col, "place", "word", "occurrences")
