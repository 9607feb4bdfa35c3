"""Tests for vocabulary construction, TF-IDF weights, and the persisted article index."""

import gzip
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.jobs import article_index
from tallyline.operators import articles, relational, tfidf
from tallyline.operators.articles import Corpus, term_statistics
from tallyline.operators.vocabulary import (
    Vocabulary,
    line_report,
    find_out_of_vocabulary_terms,
)
from tallyline.plans import articles as article_plans
from tallyline.plans.articles_sql import REVISED_WEIGHTS_SQL, TFIDF_WEIGHTS_SQL
from tallyline.plans.inputs import build_dump_vocabulary
from tallyline.sources.store import TableStore
from tallyline.sources.tables import load_table, searches_from_texts
from tallyline.sources.workspace import materialize
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.faults import stopping
from tests.made_up import SAMPLE_ARTICLE_DUMP, article

COMMON, RARE = math.log(5 / 2), math.log(5)


@pytest.fixture(scope="module")
def corpus(lines_of):
    return Corpus.of(lines_of(SAMPLE_ARTICLE_DUMP))


def test_vocabulary_ranks_by_occurrences_and_counts_invalid_lines(corpus, lines_of):
    expected = [
        ("apple", 0, 3, 2, COMMON),
        ("cherry", 1, 3, 2, COMMON),
        ("banana", 2, 2, 2, COMMON),
        ("date", 3, 1, 1, RARE),
    ]
    assert_rows(Vocabulary.of(corpus).terms, expected)
    assert_rows(
        Vocabulary.from_statistics(
            term_statistics(lines_of(SAMPLE_ARTICLE_DUMP))
        ).terms,
        expected,
    )
    assert_rows(Vocabulary.of(corpus, size=1).terms, expected[:1])


def test_term_frequencies_count_only_vocabulary_terms(corpus):
    weights = tfidf.compute_article_weights(corpus, Vocabulary.of(corpus, size=2))
    assert_rows(
        weights.select("doc_id", "term", "tf", "weight"),
        [
            ("1", "apple", 1.0, COMMON),
            ("2", "cherry", 1.0, COMMON),
            ("3", "apple", 1 / 3, COMMON / 3),
            ("3", "cherry", 2 / 3, COMMON * 2 / 3),
        ],
    )


bodies = st.lists(st.sampled_from(["a", "B", "b", "c", "d", "e", "f", "7"])).map(
    " ".join
)
dumps = st.lists(
    st.builds(article, st.integers(0, 5), bodies) | st.just("junk"), min_size=12
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(dumps, st.integers(1, 8))
def test_weights_match_brute_force_for_any_dump_and_partitioning(lines_of, dump, size):
    dump = [*dump, article(0, "a")]
    expected = brute_force.Index(dump, size)
    corpus = Corpus.of(lines_of(dump).repartition(size))
    weights = tfidf.compute_article_weights(corpus, Vocabulary.of(corpus, size))
    vectors = tfidf.to_dense_vectors(weights, len(expected.positions))
    assert_rows(vectors, zip(expected.ids, expected.matrix.tolist()))
    assert_rows(
        weights.groupBy("doc_id").sum("tf"), [(doc_id, 1.0) for doc_id in expected.ids]
    )


def test_vocabulary_too_large_to_broadcast_gives_the_same_weights(corpus):
    shuffle_join_weights = tfidf.compute_article_weights(
        corpus, Vocabulary.of(corpus, size=2_000_000)
    )
    assert_rows(
        shuffle_join_weights,
        tfidf.compute_article_weights(corpus, Vocabulary.of(corpus)),
    )


def test_reports_show_unindexed_lines_and_out_of_vocabulary_terms(
    spark, corpus, lines_of
):
    vocabulary = Vocabulary.of(corpus, size=1)
    lines = lines_of([*SAMPLE_ARTICLE_DUMP, article(1, "fig"), "video url=x"])
    assert_rows(
        line_report(lines.withColumn("file_name", F.lit("dump")), vocabulary).drop(
            "file_name"
        ),
        [
            ("indexed", 2, 1),
            ("no_vocabulary", 2, 1),
            ("no_terms", 1, 0),
            ("malformed", 1, 0),
            ("not_article", 1, 0),
        ],
    )
    searches = searches_from_texts(
        spark, [("apple cherry CHERRY", 1), ("cherry zebra", 1)]
    )
    oov_terms = find_out_of_vocabulary_terms(searches, corpus.statistics(), vocabulary)
    assert_rows(oov_terms, [("cherry", 2, 3, 2), ("zebra", 1, 0, 0)])


def test_exported_vectors_match_full_tfidf_matrix(spark, awkward_dir, tmp_path):
    expected = brute_force.Index.of(awkward_dir)
    corpus = Corpus.of(load_table(spark, awkward_dir, "article_lines"))
    vocabulary = Vocabulary.of(corpus)
    weights = tfidf.compute_article_weights(corpus, vocabulary)
    article_index.export_vectors(weights, vocabulary, f"{tmp_path}/out")
    text = b"".join(
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("out/part-*")
    )
    rows = sorted(
        line.rsplit(",", len(expected.positions)) for line in text.decode().splitlines()
    )
    assert [row[0] for row in rows] == expected.ids
    assert np.array([row[1:] for row in rows], float) == pytest.approx(
        expected.matrix, rel=1e-12
    )


def test_out_of_order_upserts_after_failure_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    revisions = load_table(spark, awkward_dir, "article_revisions")
    article_index.build_index(load_table(spark, awkward_dir, "article_lines"), path)
    with stopping("before commit"):
        article_index.upsert_index(revisions, path)
    unchanged_index = article_index.open_index(spark, path)
    assert_matches_sql(unchanged_index.weights, TFIDF_WEIGHTS_SQL, awkward_dir)

    article_index.upsert_index(revisions.filter("revision_id IN (1, 3, 4)"), path)
    revised_index = article_index.upsert_index(
        revisions.filter("revision_id NOT IN (1, 3, 4)"), path
    )
    assert_matches_sql(revised_index.weights, REVISED_WEIGHTS_SQL, awkward_dir)

    version = TableStore(spark, path).version
    assert_rows(
        article_index.upsert_index(revisions, path).weights, revised_index.weights
    )
    assert TableStore(spark, path).version == version


def test_dense_arrays_cover_full_vocabulary(spark, sample_dir):
    terms = materialize(build_dump_vocabulary(spark, sample_dir).terms, "terms")
    dense_tf = article_plans.dense_frequencies(spark, sample_dir)
    presence_flags = article_plans.term_presence(spark, sample_dir)
    nonzero_tf = dense_tf.select(
        "doc_id", F.size("vector"), F.posexplode("vector")
    ).filter("NOT col <=> 0")
    sparse_tf = article_plans.term_frequency(spark, sample_dir).join(terms, "term")
    assert_rows(nonzero_tf, sparse_tf.select("doc_id", F.lit(20_000), "pos", "tf"))
    doc_frequencies = (
        presence_flags.select(F.posexplode("present")).groupBy("pos").sum("col")
    )
    assert_rows(doc_frequencies, terms.select("pos", "df"))


def test_count_and_weight_shuffle_partitions_scale_with_input(
    lines_of, monkeypatch, written_plans
):
    def get_partition_counts(n_articles: int) -> list[int]:
        written_plans.clear()
        corpus = Corpus.of(
            lines_of([article(str(n), "a b c d e f") for n in range(n_articles)])
        )
        materialize(
            tfidf.top_keywords(
                tfidf.compute_article_weights(corpus, Vocabulary.of(corpus))
            ),
            "best",
        )
        exchange_pattern = r"Exchange hashpartitioning\(doc_id.*, (\d+)\)"
        return [
            int(count) for count in re.findall(exchange_pattern, "".join(written_plans))
        ]

    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    (count_tasks, weight_tasks), (scaled_count_tasks, scaled_weight_tasks) = (
        get_partition_counts(30),
        get_partition_counts(90),
    )
    assert scaled_count_tasks > 2 * count_tasks
    assert scaled_weight_tasks > 2 * weight_tasks


def test_encoding_partitions_scale_with_input(lines_of, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 20)
    corpus = Corpus.of(lines_of([article(str(n), "b a c a") for n in range(100)]))
    encoded = tfidf.encode_articles(corpus, Vocabulary.of(corpus, 2))
    assert encoded.rdd.getNumPartitions() == 20
    assert_rows(encoded, [(str(n), [0, 0, 1], 3, 1) for n in range(100)])


def test_oversized_article_is_counted_with_round_robin_partitioning(
    lines_of, monkeypatch, written_plans
):
    monkeypatch.setattr(articles, "MAX_GATHERED_BYTES", 500)
    dump = [article("long", "a b A")] * 40 + [article("short", "a c")] * 2 + [""] * 100
    expected = [("long", "a", 80), ("long", "b", 40), ("long", "", 40), (None, "", 100)]
    expected += [("short", term, 2) for term in ("a", "c", "")]
    assert_rows(Corpus.of(lines_of(dump)).counts, expected)
    assert "RoundRobinPartitioning" in written_plans[0]
