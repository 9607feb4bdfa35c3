"""Streaming jobs for search, term statistics and article vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.numbers import isin_integers
from tallyline.jobs.article_index import save_vocabulary, load_vocabulary
from tallyline.operators.articles import (
    Corpus,
    count_lines_and_terms,
    parse_articles,
    get_latest_revisions,
)
from tallyline.operators.index import SearchIndex
from tallyline.operators.relational import Lookup, add_to_totals
from tallyline.operators.search import nearest
from tallyline.operators.tfidf import compute_article_weights, compute_text_weights
from tallyline.operators.vocabulary import VOCABULARY_SIZE
from tallyline.sources.store import TableStore
from tallyline.sources.workspace import materialize
from tallyline.streaming.runner import start_store_updates

VECTOR_COLUMNS = ("doc_id", "term", "weight", "revision_id")
ID_BUCKETS = 2**16


def start_search(
    searches: DataFrame, index: SearchIndex, path: str, every: str | None = None
) -> StreamingQuery:
    """Run each incoming search once against a stored index and append results to ``answers``."""

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        results = nearest(index, batch_df).join(
            batch_df.select("query_id", "asked_at"), "query_id"
        )
        store.append(
            "answers",
            results.select("query_id", "place", "asked_at", "doc_id", "score"),
        )

    return start_store_updates(searches, path, process_batch, every)


def start_term_statistics(
    lines: DataFrame,
    path: str,
    every: str | None = None,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> StreamingQuery:
    """Update the ``vocabulary`` table and its IDF values from a stream of dump lines.

    An article may span batches but must count only once toward each term's document frequency.
    The (article, term) pairs seen so far grow as large as an index, so they are stored in Parquet
    rather than streaming state. Both that table and the ID table are sorted by a hash bucket of
    ``doc_id``. A batch reads IDs only from its own buckets, and pairs only from buckets where it
    has a previously seen ID.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        def append_bucketed(name: str, df: DataFrame) -> DataFrame:
            bucketed_df = df.withColumn(
                "bucket", F.pmod(F.hash("doc_id"), F.lit(ID_BUCKETS))
            )
            return store.append(name, bucketed_df, order=["bucket", *df.columns])

        previous_counts = store.get("counts")
        previous_ids = store.get("ids")
        corpus = Corpus(append_bucketed("counts", count_lines_and_terms(batch_df)))
        ids = append_bucketed("ids", corpus.ids)
        if previous_counts is None:
            statistics = corpus.statistics()
        else:
            seen_ids = _in_buckets_of(ids, previous_ids).join(
                ids, "doc_id", "left_semi"
            )
            increments = _incremental_term_statistics(
                corpus, previous_counts, Lookup.of(seen_ids.distinct())
            )
            statistics = add_to_totals(store.read("terms"), increments, "term")
        store.upsert("terms", statistics, "term")
        save_vocabulary(store, store.read("terms"), vocabulary_size)

    return start_store_updates(lines.select("line"), path, process_batch, every)


def _in_buckets_of(ids: DataFrame, stored_df: DataFrame) -> DataFrame:
    return stored_df.filter(
        isin_integers("bucket", ids.agg(F.collect_set("bucket")).first()[0])
    )


def _incremental_term_statistics(
    corpus: Corpus, previous_counts: DataFrame, seen_ids: Lookup
) -> DataFrame:
    """Return a batch's term statistics, with corrections so no article counts twice for a term."""
    if not seen_ids.rows:
        return corpus.statistics()

    def get_doc_terms(source: Corpus) -> DataFrame:
        return seen_ids.join(
            source.terms.select("doc_id", "term"), "doc_id", "left_semi"
        )

    previous_corpus = Corpus(_in_buckets_of(seen_ids.table, previous_counts))
    duplicates = get_doc_terms(corpus).join(
        get_doc_terms(previous_corpus).distinct(), ["doc_id", "term"]
    )
    corrections = duplicates.withColumns(
        {"occurrences": F.lit(0), "articles": F.lit(-1)}
    )
    return corpus.statistics().unionByName(corrections.drop("doc_id"))


def store_article_vectors(
    lines: DataFrame, path: str, vocabulary_size: int = VOCABULARY_SIZE
) -> None:
    """Index a dump at a new path as the initial load for ``start_article_vectors``."""
    store = TableStore.create(lines.sparkSession, path)
    corpus = Corpus.of(lines)
    weights = compute_article_weights(
        corpus, save_vocabulary(store, corpus.statistics(), vocabulary_size)
    )
    initial_vectors = weights.withColumn("revision_id", F.lit(None).cast("long"))
    store.replace("vectors", initial_vectors.select(*VECTOR_COLUMNS))
    store.commit()


def start_article_vectors(
    revisions: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the ``vectors`` table from a stream of revisions, with vocabulary and IDF fixed.

    The latest revision of each article is recorded even if it produces no vector, so that a
    late-arriving older revision cannot restore the article.
    """

    def process_batch(batch_df: DataFrame, store: TableStore) -> None:
        latest_revisions = materialize(
            get_latest_revisions(batch_df, store.get("revisions")), "revisions"
        )
        articles = parse_articles(latest_revisions.select("revision_id", "line"))
        weights = compute_text_weights(
            articles, "doc_id", "body", load_vocabulary(store)
        )
        store.upsert(
            "vectors",
            weights.select(*VECTOR_COLUMNS),
            "doc_id",
            cleared=latest_revisions,
        )
        store.upsert("revisions", latest_revisions.drop("line"), "doc_id")

    return start_store_updates(revisions, path, process_batch, every)
