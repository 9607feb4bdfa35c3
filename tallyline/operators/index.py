"""The search index of a corpus, and a lightweight variant for a single batch of queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.articles import (
    Corpus,
    explode_lines_and_terms,
    explode_terms,
    term_statistics,
)
from tallyline.operators.ranking import top_k, top_k_per_group
from tallyline.operators.relational import Lookup, count_by, lookup_join
from tallyline.operators.tfidf import compute_article_weights, with_norms
from tallyline.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from tallyline.sources.workspace import materialize

KNOWN_LOWEST_IDS = 1_000


@dataclass(frozen=True)
class Champions:
    """Champion lists: all ``weights`` of articles in the top ``depth`` by weight for any term.

    ``place`` is set only for those top postings. The size does not grow with the corpus.
    """

    weights: DataFrame
    depth: int

    @classmethod
    def of(cls, weights: DataFrame, depth: int) -> "Champions":
        postings = weights.select("doc_id", "pos", "weight")
        top_postings = top_k_per_group(
            postings, ["pos"], [F.desc("weight"), "doc_id"], depth
        )
        top_postings = materialize(top_postings.drop("weight"), "heads")
        champion_weights = Lookup.of(top_postings.select("doc_id").distinct()).join(
            postings, "doc_id", "left_semi"
        )
        return cls(
            champion_weights.join(top_postings, ["doc_id", "pos"], "left"), depth
        )


@dataclass(frozen=True)
class SearchIndex:
    """A vocabulary, ``weights`` (doc_id, term, pos, weight) and ``articles`` (doc_id)."""

    vocabulary: Vocabulary
    weights: DataFrame
    articles: DataFrame
    # A persisted index also has L2-normalized weights and a sorted list of its lowest IDs.
    unit_weights: DataFrame | None = None
    known_lowest_ids: Sequence[str] | None = None
    champions: Champions | None = None

    def among(self, candidates: DataFrame) -> "SearchIndex":
        """Return the index restricted to articles whose ``doc_id`` is in ``candidates``."""
        ids = candidates.select("doc_id").distinct()
        tables = (self.weights, self.articles, self.unit_weights)
        filtered = (
            None if df is None else df.join(ids, "doc_id", "left_semi") for df in tables
        )
        return SearchIndex(self.vocabulary, *filtered)

    def lowest_ids(self, count: int) -> Sequence[str]:
        """Return the ``count`` lowest document IDs, which rank first when breaking ties."""
        if self.known_lowest_ids is not None and count <= KNOWN_LOWEST_IDS:
            return self.known_lowest_ids[:count]
        ranked_ids = top_k(self.articles.select("doc_id"), ["doc_id"], count)
        return [
            doc_id
            for _, doc_id in sorted(ranked_ids.select("place", "doc_id").collect())
        ]


def partition_weights_by_term(
    corpus: Corpus, vocabulary: Vocabulary, num_files: int
) -> DataFrame:
    """Range-partition the index weights by term into ``num_files`` evenly sized partitions.

    This lets a query skip the files and pages of other terms. Row counts per term come from the
    vocabulary, so no sampling is needed, and a frequent term can span several files.
    Each row includes its article's ``norm``, and ``is_first`` flags one row per article.
    """
    is_first = F.col("pos") == F.min("pos").over(Window.partitionBy("doc_id"))
    weights = with_norms(compute_article_weights(corpus, vocabulary), "doc_id")
    weights = weights.select(
        "doc_id", "pos", "weight", "norm", is_first.alias("is_first")
    )

    end = F.sum("df").over(Window.orderBy("pos"))
    total = F.sum("df").over(Window.partitionBy())
    term_ranges = vocabulary.terms.select(
        "pos", "df", end.alias("end"), total.alias("total")
    )
    row_offset = F.col("end") - 1 - F.pmod(F.xxhash64("doc_id"), F.col("df"))
    file_id = (row_offset * num_files / F.col("total")).cast("int")
    assigned = lookup_join(weights, term_ranges, "pos", vocabulary.size).withColumn(
        "file", file_id
    )
    partitioned = assigned.select(*weights.columns, "file").repartitionById(
        num_files, "file"
    )
    decoded = vocabulary.decode(partitioned).sortWithinPartitions("pos")
    return decoded.select("doc_id", "term", "pos", "weight", "norm", "is_first")


def extract_query_terms(queries: DataFrame) -> DataFrame:
    """Return each distinct ``term`` found in the ``query_text`` column."""
    return explode_terms(queries.select("query_text"), "query_text").distinct()


def build_index_for_searches(
    lines: DataFrame, queries: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> SearchIndex:
    """Build a temporary index of a full dump that gives exact dot products for ``queries``.

    Vocabulary terms absent from the queries only affect an article's length, so they are counted
    as a single term. This reduces the shuffle from one row per article and term to a few rows per
    article. The index has no norms, and has IDF values only for the query terms.
    """
    statistics = term_statistics(lines, extract_query_terms(queries))
    vocabulary = Vocabulary.from_statistics(statistics, vocabulary_size).computed_once()
    query_term_pos = F.when(F.col("df").isNotNull(), F.col("pos")).alias("pos")
    position_lookup = Lookup(
        vocabulary.terms.select("term", query_term_pos),
        vocabulary_size,
        vocabulary.term_bytes,
    )
    tokens = position_lookup.join(explode_lines_and_terms(lines), "term")
    counts = materialize(
        count_by(tokens, ["doc_id", "pos"], "occurrences"), "term-counts"
    )
    tf = F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("doc_id"))
    weights = vocabulary.decode(counts.withColumn("tf", tf))
    return SearchIndex(
        vocabulary,
        weights.selectExpr("doc_id", "term", "pos", "tf * idf AS weight"),
        counts.select("doc_id").distinct(),
    )
