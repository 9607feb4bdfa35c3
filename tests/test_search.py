"""Tests for exact and approximate kNN search and topic voting."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.jobs.article_index import CHAMPION_DEPTH, build_index
from tallyline.operators import relational, search, topics
from tallyline.operators.index import build_index_for_searches
from tallyline.plans import search as search_plans
from tallyline.plans.search_sql import NEAREST_ARTICLES_SQL
from tallyline.sources.tables import load_table, searches_from_texts
from tallyline.sources.workspace import materialize
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, rows_scanned
from tests.made_up import SAMPLE_ARTICLE_DUMP, article


@pytest.fixture(scope="module")
def fruit_index(lines_of, tmp_path_factory):
    return build_index(
        lines_of(SAMPLE_ARTICLE_DUMP), str(tmp_path_factory.mktemp("index"))
    )


@pytest.fixture(scope="module")
def sample_index(spark, sample_dir, tmp_path_factory):
    lines = load_table(spark, sample_dir, "article_lines")
    return build_index(
        lines, str(tmp_path_factory.mktemp("index")), champion_depth=CHAMPION_DEPTH
    )


@pytest.mark.parametrize("k", [3, 2**31 - 1])
def test_top_k_is_padded_with_unmatched_articles(spark, fruit_index, k):
    searches = searches_from_texts(spark, [("Apple date zebra", k), ("zebra", 3)])
    assert_rows(
        search.nearest(fruit_index, searches).withColumn("score", F.round("score", 6)),
        [(1, 1, "3", 0.428735), (1, 2, "1", 0.279863), (1, 3, "2", 0.0)],
    )


def test_large_k_returns_ranked_articles_without_duplicates(spark, lines_of):
    lines = lines_of(
        [article(f"{n:04}", "odd" if n % 2 else "even") for n in range(2500)]
    )
    searches = searches_from_texts(spark, [("odd", 2400), ("even", 2)])
    results = search.nearest(build_index_for_searches(lines, searches), searches)
    doc_ids = [int(row.doc_id) for row in sorted(results.collect())]
    assert doc_ids == [*range(1, 2500, 2), *range(0, 2300, 2), 0, 2]


@pytest.mark.parametrize("answer", [search.nearest, search.nearest_by_cosine])
def test_shuffle_partitions_scale_with_match_count(
    spark, fruit_index, monkeypatch, written_plans, answer
):
    texts = [("Apple date zebra", 3), ("apple", 1), ("date", 2), ("apple date", 2)]
    small_batch, large_batch = (
        searches_from_texts(spark, texts * copies) for copies in (4, 12)
    )
    expected = [tuple(row) for row in answer(fruit_index, large_batch).collect()]
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 4)
    materialize(answer(fruit_index, small_batch), "answers")
    assert_rows(materialize(answer(fruit_index, large_batch), "answers"), expected)
    exchange_re = r"Exchange hashpartitioning\(doc_id#\d+, (\d+)\)"
    small_partitions, large_partitions = map(
        int, re.findall(exchange_re, "".join(written_plans))
    )
    assert large_partitions == 3 * small_partitions


def test_mixed_k_results_are_unchanged_above_task_row_limit(
    spark, fruit_index, monkeypatch
):
    searches = searches_from_texts(
        spark, [("date", 2), ("apple date", 1), ("date", 2**31 - 1)]
    )
    expected = [tuple(row) for row in search.nearest(fruit_index, searches).collect()]
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 1)
    assert_rows(search.nearest(fruit_index, searches), expected)


def test_temporary_index_respects_vocabulary_size(spark, lines_of):
    searches = searches_from_texts(spark, [("Apple date zebra", 9)])
    index = build_index_for_searches(
        lines_of(SAMPLE_ARTICLE_DUMP), searches, vocabulary_size=2
    )
    assert_rows(
        search.nearest(index, searches).withColumn("score", F.round("score", 6)),
        [(1, 1, "1", 0.839589), (1, 2, "3", 0.279863), (1, 3, "2", 0.0)],
    )


def test_vote_ties_are_broken_by_highest_ranked_neighbour(spark, fruit_index, table):
    labels = table([("1", "X"), ("2", "X"), ("3", "Y")], "doc_id string, topic string")
    searches = searches_from_texts(spark, [("apple date", 3), ("apple date", 2)])
    predictions = topics.predict_search_topics(fruit_index, searches, labels)
    assert_rows(predictions, [(1, "X", 2, 3), (2, "Y", 1, 2)])


def test_zero_norm_vectors_have_zero_cosine_similarity(spark, lines_of, tmp_path):
    index = build_index(
        lines_of([article(1, "all"), article(2, "all rare")]), str(tmp_path)
    )
    searches = searches_from_texts(spark, [("all", 2), ("all rare", 2)])
    assert_rows(
        search.nearest_by_cosine(index, searches),
        [(1, 1, "1", 0.0), (1, 2, "2", 0.0), (2, 1, "2", 1.0), (2, 2, "1", 0.0)],
    )


def test_search_matches_sql_above_broadcast_limit(
    spark, sample_dir, sample_index, monkeypatch
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 10)
    results = search.nearest(
        sample_index, load_table(spark, sample_dir, "search_queries")
    )
    assert_matches_sql(results, NEAREST_ARTICLES_SQL, sample_dir)


@pytest.mark.parametrize("tolerance", [0.0, 0.5, 4.0])
def test_approximate_search_error_is_within_tolerance(
    spark, sample_dir, sample_index, tolerance
):
    reference_index = brute_force.Index.of(sample_dir)
    searches = load_table(spark, sample_dir, "search_queries")
    searches_by_id = {row.query_id: row for row in searches.collect()}
    results = search.nearest_approximately(sample_index, searches, tolerance).toPandas()
    assert len(results) == search.nearest(sample_index, searches).count()
    for query_id, hits in results.groupby("query_id"):
        scores = reference_index.scores(searches_by_id[query_id].query_text)
        row_indices = [reference_index.rows[doc_id] for doc_id in hits.doc_id]
        assert len(set(row_indices)) == searches_by_id[query_id].k
        assert hits.score.to_numpy() == pytest.approx(scores[row_indices])
        assert (
            np.delete(scores, row_indices).max()
            <= (1 + tolerance) * hits.score.min() + 1e-9
        )


def test_approximate_search_has_high_recall(spark, large_sample_dir):
    exact = (
        search_plans.knn_search(spark, large_sample_dir).where("score > 0").toPandas()
    )
    approx = search_plans.approx_knn_search(spark, large_sample_dir).toPandas()
    score_thresholds = exact.groupby("query_id").score.min()
    assert (
        approx.score >= approx.query_id.map(score_thresholds) - 1e-9
    ).sum() >= 0.95 * len(exact)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_approximate_search_is_exact_on_small_corpus(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = search_plans.approx_knn_search(spark, data_dir)
    assert_matches_sql(results, NEAREST_ARTICLES_SQL, data_dir)


@pytest.fixture(scope="module")
def skewed_index(lines_of, tmp_path_factory):
    """Index 2,999 articles with two hot terms at varying frequencies and one with a rare term."""
    texts = ["hot " * (1 + n % 50) + "warm " * (1 + n % 61) for n in range(2999)] + [
        "rare"
    ]
    lines = lines_of(
        [article(f"{n:04}", text) for n, text in enumerate(texts)] + [""] * 3000
    )
    return build_index(lines, str(tmp_path_factory.mktemp("index")), champion_depth=40)


def test_rare_term_skips_most_files_and_hot_term_spans_multiple_files(skewed_index):
    weights = skewed_index.weights
    avg_rows_per_file = weights.count() / len(weights.inputFiles())
    assert rows_scanned(weights.where("pos = 2")) <= 1.2 * avg_rows_per_file
    assert weights.where("pos = 0").select(F.input_file_name()).distinct().count() > 1


def test_search_scans_index_once_with_term_filter_pushdown(spark, skewed_index, capsys):
    searches = searches_from_texts(spark, [("rare", 5)])
    search.nearest_by_cosine(skewed_index, searches).explain("formatted")
    scans = [
        node for node in capsys.readouterr().out.split("\n\n") if "/weights/" in node
    ]
    assert len(scans) == 1 and "EqualTo(pos,2)" in scans[0]


def test_large_k_preserves_pre_shuffle_limit_for_other_queries(
    spark, skewed_index, capsys
):
    results = search.nearest(
        skewed_index, searches_from_texts(spark, [("hot", 1001), ("warm", 3)])
    )
    results.explain()
    limits = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)
    assert_rows(results.groupBy("query_id").count(), [(1, 1001), (2, 3)])


def test_approximate_search_reads_only_champion_lists_unless_k_is_too_large(
    spark, skewed_index
):
    assert skewed_index.champions.weights.count() < skewed_index.weights.count() / 20
    for k_values, reads_full_index in (((3, 15), False), ((3, 16), True)):
        searches = searches_from_texts(spark, list(zip(("hot rare", "warm"), k_values)))
        results = search.nearest_approximately(skewed_index, searches)
        assert (
            any("/weights/" in file for file in results.inputFiles())
            == reads_full_index
        )
        assert_rows(results, search.nearest(skewed_index, searches))
