"""Build, update, load and export the TF-IDF index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.vectors import (
    compute_cell_checksums,
    parse_cell_runs,
    count_cells,
    to_dense_csv,
)
from tallyline.operators.articles import (
    Corpus,
    count_lines_and_terms,
    get_latest_revisions,
)
from tallyline.operators.index import (
    KNOWN_LOWEST_IDS,
    Champions,
    SearchIndex,
    partition_weights_by_term,
)
from tallyline.operators.relational import Lookup, compute_once, estimate_task_count
from tallyline.operators.tfidf import divide_by_norm, to_sparse_vectors
from tallyline.operators.vocabulary import VOCABULARY_SIZE, Vocabulary
from tallyline.sources.store import TableStore
from tallyline.sources.text import read_lines, write_lines
from tallyline.sources.workspace import materialize

CHAMPION_DEPTH = 256


def build_index(
    lines: DataFrame,
    path: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    champion_depth: int = 0,
) -> SearchIndex:
    """Index dump lines and store counts, vocabulary and weights at a new path.

    If ``champion_depth`` is nonzero, also store the ``Champions`` lists for approximate search.
    """
    store = TableStore.create(lines.sparkSession, path)
    store.replace("counts", count_lines_and_terms(lines))
    store.properties["champion_depth"] = champion_depth
    return _compute_weights_and_commit(store, vocabulary_size)


def upsert_index(revisions: DataFrame, path: str) -> SearchIndex:
    """Upsert revised and new articles so that the stored index matches a full rebuild.

    Only the latest revisions are tokenized. They can change the vocabulary and every IDF, so all
    weights are recomputed from the stored counts. Out-of-order and duplicate revisions are safe,
    and readers see the old index until the new one is committed.
    """
    store = TableStore(revisions.sparkSession, path)
    current_index = _load_index(store)
    latest_revisions = materialize(
        get_latest_revisions(revisions, store.get("revisions")), "revisions"
    )
    if latest_revisions.isEmpty():
        return current_index
    store.upsert("revisions", latest_revisions.drop("line"), "doc_id")
    store.upsert("counts", count_lines_and_terms(latest_revisions), "doc_id")
    return _compute_weights_and_commit(store, current_index.vocabulary.size)


def open_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load the latest committed index from a path."""
    return _load_index(TableStore(spark, path))


def save_vocabulary(store: TableStore, term_stats: DataFrame, size: int) -> Vocabulary:
    """Build the vocabulary from term statistics and save it to a store."""
    terms = store.replace(
        "vocabulary", Vocabulary.from_statistics(term_stats, size).terms
    )
    store.properties |= {
        "vocabulary_size": size,
        "term_bytes": Lookup.measure(terms).payload,
    }
    return load_vocabulary(store)


def load_vocabulary(store: TableStore) -> Vocabulary:
    """Load the vocabulary from a store."""
    size = store.properties["vocabulary_size"]
    term_bytes = store.properties.get("term_bytes")
    return Vocabulary(store.read("vocabulary"), size, term_bytes)


def _load_index(store: TableStore) -> SearchIndex:
    weights = store.read("weights")
    champions = store.get("champions")
    return SearchIndex(
        load_vocabulary(store),
        weights.drop("norm", "is_first"),
        weights.filter("is_first").select("doc_id"),
        divide_by_norm(weights.drop("is_first")),
        store.properties["lowest_ids"],
        (
            None
            if champions is None
            else Champions(champions, store.properties["champion_depth"])
        ),
    )


def _compute_weights_and_commit(store: TableStore, vocabulary_size: int) -> SearchIndex:
    corpus = Corpus(store.read("counts"))
    spark = store.spark
    vocabulary = save_vocabulary(store, corpus.statistics(), vocabulary_size)
    n_files = estimate_task_count(spark, corpus.counts.count())
    weights = store.replace(
        "weights", partition_weights_by_term(corpus, vocabulary, n_files)
    )
    new_index = SearchIndex(vocabulary, weights, weights.filter("is_first"))
    store.properties["lowest_ids"] = new_index.lowest_ids(KNOWN_LOWEST_IDS)
    if depth := store.properties["champion_depth"]:
        store.replace(
            "champions", Champions.of(weights, depth).weights.orderBy("pos", "place")
        )
    store.commit()
    return _load_index(store)


def export_vectors(
    weights: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    compression: str | None = "gzip",
) -> DataFrame:
    """Write one dense ``doc_id,v0,v1,...`` line per article to a new directory.

    Returns the checksums of each line as read back from the files.
    """
    vector_size = vocabulary.terms.count()
    dense_csv = to_dense_csv(F.col("positions"), F.col("weights"), vector_size)
    write_lines(
        to_sparse_vectors(weights), F.concat("doc_id", dense_csv), path, compression
    )
    return read_export_checksums(weights.sparkSession, path, vector_size)


def read_export_checksums(
    spark: SparkSession, path: str, vector_size: int
) -> DataFrame:
    """Return the ``doc_id`` and checksums for each exported line of ``vector_size`` values."""
    line = F.col("line")
    lines = compute_once(read_lines(spark, path), runs=parse_cell_runs(line))
    # An id may contain commas, so all cells before the last ``vector_size`` belong to it.
    n_id_cells = count_cells(F.col("runs")) - vector_size
    return compute_once(
        lines, checksums=compute_cell_checksums(F.col("runs"), n_id_cells)
    ).select(
        F.call_function("substring_index", line, F.lit(","), n_id_cells + 1).alias(
            "doc_id"
        ),
        "checksums.*",
    )
