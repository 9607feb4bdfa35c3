"""Tests for exact deduplication, including hash collisions."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyline.llm import queries
from tallyline.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    sha256,
)
from tallyline.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, run_sql


def weak_digest(text):
    return F.length(text) % 3


def expected_groups(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (doc_id, canonical_ids[text], len(ids), doc_id == canonical_ids[text])
        for text, ids in groups.items()
        for doc_id in set(ids)
    ]


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(EXACT_DUPLICATES_SQL, sample_dir)
    assert_rows(queries.exact_duplicates(spark, sample_dir), expected)


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_edge_case_rows(odd_docs, digest):
    assert_rows(
        find_duplicate_groups(odd_docs, digest).drop("digest"),
        expected_groups(EDGE_CASE_ROWS),
    )
    deduplicated = drop_exact_duplicates(odd_docs, digest)
    assert deduplicated.columns == odd_docs.columns
    assert_rows(deduplicated, odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 5)"))


@pytest.mark.parametrize("digest", [sha256, weak_digest])
def test_groups_hot_key_across_partitions_and_salts(docs_of, many_tasks, digest):
    texts = [["hot", f"text {n % 50}", f"Text {n} "][n % 3] for n in range(900)]
    groups = find_duplicate_groups(docs_of(texts).repartition(7), digest, salts=3)
    assert_rows(groups.drop("digest"), expected_groups(enumerate(texts)))


def test_preserves_null_text_and_handles_empty_input(docs_of, no_docs):
    assert_rows(drop_exact_duplicates(docs_of(["", None])), [(1, None, "aa", "web")])
    assert (
        find_duplicate_groups(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_plan_uses_partial_aggregation_and_two_shuffles(odd_docs, capsys):
    drop_exact_duplicates(odd_docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Python" not in plan
    assert "partial_max_by" in plan.rpartition("Exchange")[2]
