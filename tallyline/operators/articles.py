"""Parse dump lines into articles and count their terms.

Lines that share a ``doc_id`` form one article. An article's lines are shuffled to one partition
only if they fit in a single task, so the dump may be arbitrarily skewed towards one id.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.markup import article_body, article_id, is_valid_article
from tallyline.functions.numbers import isin_integers
from tallyline.functions.text import extract_words
from tallyline.operators.relational import Lookup, count_by, estimate_task_count
from tallyline.sources.workspace import materialize

REVISION_ORDER = ("revised_at", "revision_id")
# Sentinel term emitted once per line, with a null id if the line is invalid. Counting terms
# therefore also counts lines, and replacing an article's counts keeps the corpus size correct.
LINE_MARKER = ""
# Approximate bytes of typical text per (article, term) pair.
BYTES_PER_COUNT = 8
# Articles larger than this have their lines split across multiple tasks.
MAX_GATHERED_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Corpus:
    """The term counts TF-IDF needs from a dump, so the text is tokenized only once.

    ``counts`` holds the ``occurrences`` per ``doc_id`` and ``term``, including line markers.
    """

    counts: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> "Corpus":
        """Compute a dump's term counts and materialize them to scratch storage."""
        return cls(materialize(count_lines_and_terms(lines), "term-counts"))

    @property
    def terms(self) -> DataFrame:
        """The ``occurrences`` of each ``term`` per article, excluding line markers."""
        return drop_line_markers(self.counts)

    @property
    def ids(self) -> DataFrame:
        """The ``doc_id`` of each article, including articles with no terms."""
        markers = self.counts.filter(F.col("term") == LINE_MARKER)
        return markers.select("doc_id").filter(F.col("doc_id").isNotNull())

    def statistics(self) -> DataFrame:
        """Compute the dump's ``term_statistics`` from the stored counts."""
        return self.counts.groupBy("term").agg(
            F.sum("occurrences").alias("occurrences"), F.count("*").alias("articles")
        )


def parse_articles(lines: DataFrame) -> DataFrame:
    """Replace each valid ``line`` with its ``doc_id`` and ``body``, and drop invalid lines."""
    line = F.col("line")
    parsed_cols = {"doc_id": article_id(line), "body": article_body(line)}
    return lines.filter(is_valid_article(line)).withColumns(parsed_cols).drop("line")


def explode_terms(df: DataFrame, text: str) -> DataFrame:
    """Replace the column named by ``text`` with one row per lowercase ``term`` occurrence."""
    other_cols = [name for name in df.columns if name != text]
    tokens = df.select(*other_cols, F.explode(extract_words(F.col(text))).alias("term"))
    return tokens.withColumn("term", F.lower("term"))


def explode_lines_and_terms(lines: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``term``) row per term occurrence, plus one line marker per line."""
    return _explode_doc_terms(_with_doc_id(lines))


def _with_doc_id(lines: DataFrame) -> DataFrame:
    return lines.select(article_id(F.col("line")).alias("doc_id"), "line")


def _explode_doc_terms(lines: DataFrame) -> DataFrame:
    line = F.col("line")
    tokens = F.array_append(
        extract_words(F.coalesce(article_body(line), F.lit(""))), LINE_MARKER
    )
    return lines.select("doc_id", F.explode(tokens).alias("term")).withColumn(
        "term", F.lower("term")
    )


def drop_line_markers(rows: DataFrame) -> DataFrame:
    """Filter out rows whose ``term`` is the line marker."""
    return rows.filter(F.col("term") != LINE_MARKER)


def count_lines_and_terms(lines: DataFrame) -> DataFrame:
    """Compute the ``counts`` of a ``Corpus``. Scans the lines twice, first to measure their size.

    Lines are repartitioned by id, with the partition count based on text size. Each task then holds
    a bounded number of counts that need no further merging, so only the text, which is smaller, is
    shuffled. Oversized articles are spread across partitions instead, to avoid skew.
    """

    def count_terms(partitioned: DataFrame) -> DataFrame:
        return count_by(
            _explode_doc_terms(partitioned), ["doc_id", "term"], "occurrences"
        )

    spark = lines.sparkSession
    lines_with_id = _with_doc_id(lines)
    keyed = lines_with_id.withColumn("key", F.xxhash64("doc_id"))
    size = F.col("size")
    sizes = keyed.groupBy("key").agg(
        F.sum(F.octet_length("line") + BYTES_PER_COUNT).alias("size")
    )
    skewed_keys, total_bytes = sizes.agg(
        F.collect_list(F.when(size > MAX_GATHERED_BYTES, F.col("key"))),
        F.zeroifnull(F.sum(size)),
    ).first()
    num_partitions = estimate_task_count(spark, total_bytes // BYTES_PER_COUNT)
    is_skewed = isin_integers("key", skewed_keys)
    counts = count_terms(keyed.filter(~is_skewed).repartition(num_partitions, "doc_id"))
    return (
        counts.union(count_terms(keyed.filter(is_skewed).repartition(num_partitions)))
        if skewed_keys
        else counts
    )


def term_statistics(
    lines: DataFrame, doc_freq_terms: DataFrame | None = None
) -> DataFrame:
    """Return each term's total ``occurrences`` and ``articles`` count, including the line marker.

    The distinct article count (document frequency) dominates the shuffle. Pass distinct terms as
    ``doc_freq_terms`` to compute it only for those, leaving the rest null. If ``articles`` is never
    read, Catalyst reduces the plan to a word count.
    """
    tokens = explode_lines_and_terms(lines)
    if doc_freq_terms is not None:
        requested_terms = doc_freq_terms.select("term", F.lit(True).alias("wanted"))
        flagged_tokens = Lookup.measure(requested_terms).join(tokens, "term", "left")
        tokens = flagged_tokens.withColumn(
            "doc_id", F.when(F.col("wanted"), F.col("doc_id"))
        )
    doc_freq = F.nullif(F.count_distinct("doc_id"), F.lit(0))
    return tokens.groupBy("term").agg(
        F.count("*").alias("occurrences"), doc_freq.alias("articles")
    )


def get_latest_revisions(
    revisions: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return each article's latest valid revision, unless ``applied`` has one at least as recent.

    Revisions are ordered by ``revised_at``, with nulls treated as oldest, then by ``revision_id``.
    """
    line = F.col("line")
    latest = (
        revisions.filter(is_valid_article(line))
        .groupBy(article_id(line).alias("doc_id"))
        .agg(F.max(F.struct(*REVISION_ORDER, "line")).alias("winner"))
        .select("doc_id", "winner.*")
    )
    if applied is None:
        return latest
    current = applied.select("doc_id", F.struct(*REVISION_ORDER).alias("current"))
    is_newer = F.col("current").isNull() | (
        F.struct(*REVISION_ORDER) > F.col("current")
    )
    return latest.join(current, "doc_id", "left").filter(is_newer).drop("current")
