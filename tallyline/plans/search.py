"""Article retrieval for ``search_queries``, plus nearest-neighbour and classification queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.times import epoch_seconds
from tallyline.jobs.article_index import CHAMPION_DEPTH, build_index
from tallyline.jobs.article_search import save_search_results
from tallyline.jobs.topic_classifier import save_classifier
from tallyline.operators import search, topics
from tallyline.operators.articles import explode_terms, term_statistics
from tallyline.operators.clusters import cluster_vectors
from tallyline.operators.index import (
    SearchIndex,
    build_index_for_searches,
    extract_query_terms,
)
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.operators.tfidf import compute_article_weights, to_sparse_vectors
from tallyline.operators.vocabulary import Vocabulary, find_out_of_vocabulary_terms
from tallyline.plans.inputs import (
    export_as_text_files,
    build_corpus_and_vocabulary,
    load_dump_lines,
    build_dump_vocabulary,
)
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table
from tallyline.sources.workspace import materialize, scratch_path, write_table
from tallyline.streaming.articles import start_search
from tallyline.streaming.runner import replay

RELATED_ARTICLES = 10


def _load_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "search_queries")


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.clean_labels(load_table(spark, data_dir, "article_topics"))


def _materialize_term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    query_terms = extract_query_terms(_load_searches(spark, data_dir))
    return materialize(
        term_statistics(load_dump_lines(spark, data_dir), query_terms), "terms"
    )


def _build_stored_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    return build_index(load_dump_lines(spark, data_dir), scratch_path(spark, "index"))


def _load_index_and_searches(
    spark: SparkSession, data_dir: str
) -> tuple[SearchIndex, DataFrame]:
    queries = _load_searches(spark, data_dir)
    return build_index_for_searches(load_dump_lines(spark, data_dir), queries), queries


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_sparse_vectors(
        compute_article_weights(*build_corpus_and_vocabulary(spark, data_dir))
    )


def encoded_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode in-vocabulary query terms as vocabulary indices, one row per occurrence."""
    terms = explode_terms(_load_searches(spark, data_dir), "query_text")
    return (
        build_dump_vocabulary(spark, data_dir).encode(terms).select("query_id", "pos")
    )


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a TF-IDF vector over the corpus vocabulary for each query."""
    queries = _load_searches(spark, data_dir).select("query_id", "query_text")
    vectors = search.build_query_vectors(
        queries,
        Vocabulary.from_statistics(_materialize_term_statistics(spark, data_dir)),
    )
    return vectors.select("query_id", "term", "pos", "tf", "weight")


def missed_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query terms outside the capped vocabulary, with their corpus frequencies."""
    statistics = _materialize_term_statistics(spark, data_dir)
    vocabulary = Vocabulary.from_statistics(statistics)
    return find_out_of_vocabulary_terms(
        _load_searches(spark, data_dir), statistics, vocabulary
    )


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every query-article pair that shares a term."""
    return search.score_matches(*_load_index_and_searches(spark, data_dir))


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the index, then retrieve the top k articles for each query."""
    return search.nearest(
        _build_stored_index(spark, data_dir), _load_searches(spark, data_dir)
    )


def cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top k articles for each query by cosine similarity."""
    return search.nearest_by_cosine(
        _build_stored_index(spark, data_dir), _load_searches(spark, data_dir)
    )


def approx_knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index with champion lists and use them to approximate each query's top k."""
    path = scratch_path(spark, "index")
    index = build_index(
        load_dump_lines(spark, data_dir), path, champion_depth=CHAMPION_DEPTH
    )
    return search.nearest_approximately(index, _load_searches(spark, data_dir))


def explain_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-term score contributions for each query's top k articles."""
    return search.explain_nearest(*_load_index_and_searches(spark, data_dir))


def winning_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict one article per query by k-NN vote."""
    return topics.predict_articles(*_load_index_and_searches(spark, data_dir))


def article_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the search job on raw dump files and save one result per query."""
    corpus_path = export_as_text_files(spark, data_dir, "article_lines")
    output_prefix = scratch_path(spark, "answers")
    return save_search_results(
        spark, corpus_path, output_prefix, _load_searches(spark, data_dir)
    )


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the search queries as a stream and return all stored results."""
    index = _build_stored_index(spark, data_dir)
    path = scratch_path(spark, "search-stream")
    arrival = epoch_seconds(F.col("asked_at"))
    replay(
        _load_searches(spark, data_dir),
        arrival,
        lambda stream: start_search(stream, index, path),
    )
    return TableStore(spark, path).read("answers")


def topic_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per topic among each query's k nearest labelled articles."""
    index, queries = _load_index_and_searches(spark, data_dir)
    votes = topics.get_search_votes(index, queries, _load_labels(spark, data_dir))
    return topics.count_votes(votes, ["query_id"], "topic").drop("last_place")


def knn_query_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each query's topic by a vote of its k nearest labelled articles."""
    index, queries = _load_index_and_searches(spark, data_dir)
    return topics.predict_search_topics(index, queries, _load_labels(spark, data_dir))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ten approximate nearest neighbours for each article, excluding self-matches."""
    vectors = materialize(_vectors(spark, data_dir), "vectors")
    neighbours = nearest_neighbours(vectors, vectors, RELATED_ARTICLES)
    return neighbours.withColumnRenamed("neighbour_id", "related_doc_id")


def knn_label_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled article's topic by a vote of its ten nearest labelled articles."""
    return topics.label_by_neighbours(
        lambda: _vectors(spark, data_dir), _load_labels(spark, data_dir)
    )


def knn_accuracy_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out topic classification accuracy for k = 1, 10 and 30."""
    labels = _load_labels(spark, data_dir)
    return topics.leave_one_out_accuracy(lambda: _vectors(spark, data_dir), labels)


def knn_topic_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leave-one-out topic confusion matrix for approximate k-NN with k = 10."""
    labels = _load_labels(spark, data_dir)
    return topics.leave_one_out_confusion(lambda: _vectors(spark, data_dir), labels)


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find editor labels that strongly disagree with an article's ten approximate neighbours."""
    return topics.find_suspect_labels(
        lambda: _vectors(spark, data_dir), _load_labels(spark, data_dir)
    )


def topic_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top ten terms by mean TF-IDF weight."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    centroids = topics.build_topic_profiles(
        compute_article_weights(corpus, vocabulary), _load_labels(spark, data_dir)
    )
    return topics.topic_keywords(centroids, vocabulary)


def centroid_label_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one centroid per topic and classify each unlabelled article by nearest centroid."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    weights = compute_article_weights(corpus, vocabulary)
    labels = _load_labels(spark, data_dir)
    centroids = write_table(
        topics.build_topic_profiles(weights, labels), scratch_path(spark, "profiles")
    )
    unlabelled = weights.join(labels, "doc_id", "left_anti")
    return topics.label_by_profile(unlabelled, centroids, vocabulary)


def topic_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier on the editors' labels, and apply it to every article."""
    labels = load_table(spark, data_dir, "article_topics")
    return save_classifier(
        load_dump_lines(spark, data_dir), labels, scratch_path(spark, "classifier")
    )


def cluster_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into twelve clusters by cosine similarity, without using labels."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    return cluster_vectors(compute_article_weights(corpus, vocabulary), vocabulary.size)


def cluster_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's top ten terms by mean TF-IDF weight."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    weights = compute_article_weights(corpus, vocabulary)
    clusters = cluster_vectors(weights, vocabulary.size).selectExpr(
        "doc_id", "cluster AS topic"
    )
    keywords = topics.topic_keywords(
        topics.build_topic_profiles(weights, clusters), vocabulary
    )
    return keywords.withColumnRenamed("topic", "cluster")
