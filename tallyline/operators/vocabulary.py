"""A size-limited corpus vocabulary, with coverage and out-of-vocabulary reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.markup import (
    article_body,
    article_id,
    is_valid_article,
    has_article_attributes,
)
from tallyline.functions.text import WORD_PATTERN
from tallyline.operators.articles import (
    LINE_MARKER,
    Corpus,
    explode_terms,
    drop_line_markers,
)
from tallyline.operators.ranking import top_k
from tallyline.operators.relational import (
    Lookup,
    count_by,
    count_distinct_by,
    lookup_join,
)
from tallyline.sources.workspace import materialize

VOCABULARY_SIZE = 20_000
COVERAGE_SIZES = (100, 1_000, 5_000, 20_000, 100_000)


@dataclass(frozen=True)
class Vocabulary:
    """A table of at most ``size`` rows: ``term``, ``pos``, ``occurrences``, ``df`` and ``idf``."""

    terms: DataFrame
    size: int
    # Total size of all terms in bytes, if known.
    term_bytes: int | None = None

    @classmethod
    def of(cls, corpus: Corpus, size: int = VOCABULARY_SIZE) -> "Vocabulary":
        """Materialize the ``size`` most frequent terms of a corpus in scratch storage."""
        return cls.from_statistics(corpus.statistics(), size).computed_once()

    @classmethod
    def from_statistics(
        cls, statistics: DataFrame, size: int = VOCABULARY_SIZE
    ) -> "Vocabulary":
        """Index the terms of ``term_statistics`` from 0 by descending count, then alphabetically.

        ``idf`` is ``ln(lines / df)``, where ``lines`` includes blank, invalid and duplicate lines.
        MLlib's IDF is not used because it applies smoothing.
        """
        marker_first_order = [
            F.col("term") != LINE_MARKER,
            F.desc("occurrences"),
            "term",
        ]
        n_lines = F.first("occurrences").over(Window.orderBy("place"))
        terms = top_k(statistics, marker_first_order, size + 1).select(
            "term",
            (F.col("place") - 2).alias("pos"),
            "occurrences",
            F.col("articles").alias("df"),
            F.log(F.try_divide(n_lines, "articles")).alias("idf"),
        )
        return cls(drop_line_markers(terms), size)

    def computed_once(self) -> "Vocabulary":
        """Return a copy materialized in scratch storage for reuse, with ``term_bytes`` set."""
        lookup = Lookup.of(self.terms, "vocabulary")
        return Vocabulary(lookup.table, self.size, lookup.payload)

    def encode(self, rows: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Look up ``pos`` by ``term``. Unknown terms are dropped, or null if ``keep_unknown``."""
        entries = self.terms.select("term", "pos")
        how = "left" if keep_unknown else "inner"
        return lookup_join(rows, entries, "term", self.size, how, self.term_bytes)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Look up ``term`` and ``idf`` by ``pos``."""
        entries = self.terms.select("pos", "term", "idf")
        return lookup_join(rows, entries, "pos", self.size, payload=self.term_bytes)


def compute_coverage(
    corpus: Corpus, sizes: Sequence[int] = COVERAGE_SIZES
) -> DataFrame:
    """Count the terms, tokens, articles and index entries covered by each vocabulary size.

    An article is covered once the vocabulary includes its top-ranked term, so one term ranking
    and one pass over the counts are enough for all sizes.
    """
    vocabulary = Vocabulary.of(corpus, max(sizes))
    min_positions = (
        vocabulary.encode(corpus.terms).groupBy("doc_id").agg(F.min("pos").alias("pos"))
    )
    increments = vocabulary.terms.select("pos", "occurrences", "df").unionByName(
        min_positions.select("pos", F.lit(1).alias("article")), allowMissingColumns=True
    )

    def aggregate_coverage(size: int) -> Column:
        def sum_covered(metric: Column) -> Column:
            return F.coalesce(F.sum(F.when(F.col("pos") < size, metric)), F.lit(0))

        return F.struct(
            F.lit(size).alias("vocabulary_size"),
            sum_covered(F.col("df").isNotNull().cast("int")).alias("terms"),
            sum_covered(F.col("occurrences")).alias("tokens"),
            sum_covered(F.col("article")).alias("articles"),
            sum_covered(F.col("df")).alias("entries"),
        )

    total_tokens = corpus.terms.agg(F.sum("occurrences")).scalar()
    token_share = F.try_divide("tokens", total_tokens).alias("token_share")
    return (
        increments.agg(F.array(*map(aggregate_coverage, sizes)).alias("sizes"))
        .select(F.inline("sizes"))
        .select(
            "vocabulary_size", "terms", "tokens", token_share, "articles", "entries"
        )
    )


def find_out_of_vocabulary_terms(
    searches: DataFrame, statistics: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return out-of-vocabulary search terms with their number of ``queries`` and corpus counts."""
    query_terms = explode_terms(searches.select("query_id", "query_text"), "query_text")
    query_counts = count_distinct_by(query_terms, ["term"], "query_id", "queries")
    return (
        vocabulary.encode(query_counts, keep_unknown=True)
        .filter(F.col("pos").isNull())
        .join(statistics, "term", "left")
        .select("term", "queries", "occurrences", "articles")
        .fillna(0)
    )


def line_report(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count all lines and those with a duplicate article id, per ``file_name`` and ``verdict``."""
    line = F.col("line")
    terms = explode_terms(
        lines.select("line_id", article_body(line).alias("body")), "body"
    )
    indexed = (
        vocabulary.encode(terms)
        .select("line_id", F.lit(True).alias("indexed"))
        .distinct()
    )
    rejection_reason = (
        F.when(~has_article_attributes(line), "not_article")
        .when(~is_valid_article(line), "malformed")
        .when(article_body(line).rlike(WORD_PATTERN), "no_vocabulary")
        .otherwise("no_terms")
    )
    classified = (
        lines.withColumns({"doc_id": article_id(line), "verdict": rejection_reason})
        .drop("line")
        .join(indexed, "line_id", "left")
        .withColumn(
            "verdict", F.when(F.col("indexed"), "indexed").otherwise(F.col("verdict"))
        )
    )
    # Pre-aggregate to limit skew in the doc_id join: a hot key has one row per file and verdict.
    counts_by_id = count_by(classified, ["file_name", "verdict", "doc_id"], "n_lines")
    line_counts = materialize(counts_by_id, "tallies")
    n_lines = F.col("n_lines")
    duplicate_ids = (
        line_counts.groupBy("doc_id")
        .agg((F.sum(n_lines) > 1).alias("shared"))
        .filter("shared")
    )
    return (
        line_counts.join(duplicate_ids, "doc_id", "left")
        .groupBy("file_name", "verdict")
        .agg(
            F.sum(n_lines).alias("n_lines"),
            F.sum(F.when(F.col("shared"), n_lines).otherwise(0)).alias("n_shared_id"),
        )
    )
