"""Parsing, term count and TF-IDF queries on the dump in ``article_lines``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.markup import has_article_attributes
from tallyline.functions.text import letter_terms
from tallyline.jobs import article_index
from tallyline.operators import articles, tfidf
from tallyline.operators.articles import Corpus
from tallyline.operators.vocabulary import compute_coverage, line_report
from tallyline.plans.inputs import (
    build_corpus_and_vocabulary,
    load_dump_lines,
    build_dump_vocabulary,
)
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table
from tallyline.sources.workspace import scratch_path, write_table
from tallyline.streaming.articles import (
    start_article_vectors,
    start_term_statistics,
    store_article_vectors,
)
from tallyline.streaming.runner import replay


def _load_parsed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles.parse_articles(
        load_dump_lines(spark, data_dir).select("line_id", "line")
    )


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.compute_article_weights(*build_corpus_and_vocabulary(spark, data_dir))


def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that contain the id and url markers, even if the tag is incomplete."""
    lines = load_table(spark, data_dir, "article_lines")
    return lines.filter(has_article_attributes(F.col("line"))).select("line_id", "line")


def parse_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the id and body of every valid line to a table and return it."""
    lines = load_table(spark, data_dir, "article_lines").select("line_id", "line")
    return write_table(articles.parse_articles(lines), scratch_path(spark, "articles"))


def line_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the body of each valid line, preserving term order."""
    terms = letter_terms(F.col("body"))
    return _load_parsed_articles(spark, data_dir).select(
        "line_id", "doc_id", terms.alias("terms")
    )


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a term in an article."""
    return articles.explode_terms(
        _load_parsed_articles(spark, data_dir).drop("line_id"), "body"
    )


def encoded_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a vocabulary term in an article, encoded as its position."""
    vocabulary = build_dump_vocabulary(spark, data_dir)
    return vocabulary.encode(term_occurrences(spark, data_dir)).select("doc_id", "pos")


def article_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by indexing outcome, from 'not_article' to 'indexed'."""
    return line_report(
        load_dump_lines(spark, data_dir), build_dump_vocabulary(spark, data_dir)
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and articles per term, with no vocabulary size limit."""
    return articles.drop_line_markers(
        articles.term_statistics(load_dump_lines(spark, data_dir))
    )


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 20,000 most frequent terms and their positions to a table and return it."""
    vocabulary = build_dump_vocabulary(spark, data_dir)
    terms = vocabulary.terms.select("term", "pos", "occurrences")
    return write_table(terms, scratch_path(spark, "vocabulary"))


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token coverage, article coverage and index size for each vocabulary size."""
    return compute_coverage(Corpus.of(load_dump_lines(spark, data_dir)))


def encode_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each article as the vocabulary positions of its tokens."""
    return tfidf.encode_articles(*build_corpus_and_vocabulary(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each vocabulary term in each article."""
    return _weights(spark, data_dir).select("doc_id", "term", "occurrences", "tf")


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles that contain each vocabulary term."""
    return inverse_doc_frequency(spark, data_dir).drop("idf")


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's document frequency and unsmoothed IDF."""
    vocabulary = build_dump_vocabulary(spark, data_dir)
    return vocabulary.terms.select("term", "df", "idf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF weight per article and vocabulary term, without writing an index."""
    return _weights(spark, data_dir).select("doc_id", "term", "pos", "weight")


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index, and return its weights."""
    path = scratch_path(spark, "index")
    return article_index.build_index(load_dump_lines(spark, data_dir), path).weights


def tfidf_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, upsert ``article_revisions`` into it, and return the updated weights."""
    path = scratch_path(spark, "index")
    article_index.build_index(load_dump_lines(spark, data_dir), path)
    revisions = load_table(spark, data_dir, "article_revisions")
    return article_index.upsert_index(revisions, path).weights


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each article by TF-IDF weight."""
    return tfidf.top_keywords(_weights(spark, data_dir))


def full_width_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's term frequencies and presence as dense vectors over the vocabulary."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    frequencies = tfidf.compute_article_weights(corpus, vocabulary).withColumn(
        "weight", F.col("tf")
    )
    dense = tfidf.to_dense_vectors(
        frequencies, vocabulary.terms.count(), with_presence=True
    )
    return dense.withColumnRenamed("vector", "tf")


def dense_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's term frequencies as a dense vector over the vocabulary."""
    return full_width_vectors(spark, data_dir).select(
        "doc_id", F.col("tf").alias("vector")
    )


def term_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's term presence as a binary vector over the vocabulary."""
    return full_width_vectors(spark, data_dir).select(
        "doc_id", F.col("presence").alias("present")
    )


def export_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every article's dense vector as a text line, and return the lines' checksums."""
    corpus, vocabulary = build_corpus_and_vocabulary(spark, data_dir)
    weights = tfidf.compute_article_weights(corpus, vocabulary)
    return article_index.export_vectors(
        weights, vocabulary, scratch_path(spark, "vectors")
    )


def stream_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all dump lines as a stream and return the stored vocabulary with its IDF values."""
    path = scratch_path(spark, "term-stream")
    lines = load_dump_lines(spark, data_dir)
    replay(lines, F.col("line_id"), lambda stream: start_term_statistics(stream, path))
    return TableStore(spark, path).read("vocabulary")


def stream_article_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all of ``article_revisions`` as a stream and return the stored vectors."""
    path = scratch_path(spark, "vector-stream")
    store_article_vectors(load_dump_lines(spark, data_dir), path)
    revisions = load_table(spark, data_dir, "article_revisions")
    replay(
        revisions,
        F.col("revision_id"),
        lambda stream: start_article_vectors(stream, path),
    )
    return TableStore(spark, path).read("vectors")
