"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import near_dedup, queries
from tallyline.llm.components import find_connected_components
from tallyline.llm.near_dedup import (
    Similarity,
    drop_near_copies,
    find_near_duplicate_groups,
)
from tallyline.llm.queries_sql import NEAR_DUPLICATES_SQL
from tallyline.llm.shingles import ShingleSets
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, generate_text, run_sql


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def expected_groups(texts: list[str], width: int) -> list[tuple]:
    shingle_sets, groups = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return [
        (n, len(shingle_sets[n]), group, n == group) for n, group in enumerate(groups)
    ]


def apply_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_number_sequence(start: int, end: int) -> str:
    return " ".join(map(str, range(start, end)))


def test_sample_matches_sql(spark, sample_dir):
    expected = run_sql(NEAR_DUPLICATES_SQL, sample_dir)
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_large_buckets_near_threshold_match_brute_force(docs_of, many_tasks):
    base = generate_text(1, 120)
    passage = generate_text(2, 80)
    edited_copies = [apply_edits(base, seed, 1 + seed % 4) for seed in range(90)]
    boilerplate = [
        f"{passage} {generate_text(seed, 4 + seed % 40)}" for seed in range(100, 190)
    ]
    chain = [make_number_sequence(5 * step, 5 * step + 60) for step in range(40)]
    texts = [*edited_copies, *boilerplate, *chain, *[base.upper()] * 30]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(docs_of(texts), Similarity(block_documents=12))
    assert_rows(groups, expected_groups(texts, 5))


@pytest.mark.parametrize("block_documents", [2, 400])
def test_finds_pair_when_bucket_leader_matches_neither(docs_of, block_documents):
    # With a single band, the first text in the pair's bucket becomes the bucket leader.
    pair = [make_number_sequence(0, 100), make_number_sequence(0, 101)]
    non_matches = [make_number_sequence(0, 130 + n) for n in range(3)]
    sketches = ShingleSets(pa.array(pair + non_matches), 1).sketches(1)
    assert len(set(sketches.ravel())) == 1
    config = Similarity(
        shingle_words=1, bands=1, band_rows=1, block_documents=block_documents
    )
    texts = non_matches + pair
    assert_rows(
        find_near_duplicate_groups(docs_of(texts), config), expected_groups(texts, 1)
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record row counts per tile: first for the leader pass, then for the follower pass."""
    original_verify, sizes = near_dedup._verify, []

    def verify_spy(tiles, *args):
        sizes.append(
            [
                row["count"]
                for row in tiles.groupBy(near_dedup._TILE_KEYS).count().collect()
            ]
        )
        return original_verify(tiles, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return sizes


def test_shared_boilerplate_needs_few_follower_comparisons(docs_of, tile_sizes):
    texts = [
        f"{generate_text(0, 100)} {generate_text(seed, 40)}" for seed in range(1, 601)
    ]
    groups = find_near_duplicate_groups(docs_of(texts), Similarity(block_documents=5))
    assert groups.where("NOT kept").isEmpty()
    assert sum(tile_sizes[1]) < 50


def test_templated_texts_just_below_threshold_skip_follower_comparisons(
    docs_of, tile_sizes
):
    # Each text shares 86% of its shingles with all others, giving a Jaccard similarity of 0.75.
    texts = [
        f"{make_number_sequence(0, 100)} {make_number_sequence(100 * n, 100 * n + 16)}"
        for n in range(1, 601)
    ]
    assert find_near_duplicate_groups(docs_of(texts)).where("NOT kept").isEmpty()
    assert tile_sizes[1] == []


@pytest.mark.parametrize(("load", "blocks"), [("0.005", 5), ("0.05", 10)])
def test_large_bucket_is_split_further_only_to_use_idle_tasks(spark, load, blocks):
    followers = spark.range(200).selectExpr(
        "-1L AS leader", "id AS doc_id", "id AS component", f"{load} AS load"
    )
    tiles = (
        near_dedup._build_follower_tiles(followers)
        .toPandas()
        .groupby(near_dedup._TILE_KEYS)
        .doc_id
    )
    # Blocks are paired with each other and with the main component's single block.
    assert tiles.ngroups == blocks * (blocks + 1) // 2 + blocks
    covered_pairs = {pair for _, ids in tiles for pair in combinations(sorted(ids), 2)}
    assert covered_pairs == set(combinations(range(200), 2))


def test_follower_matches_its_subset_at_exact_threshold(docs_of):
    # All three texts contain the minimum-hash word, so a one-bin sketch puts them in one bucket.
    words = make_number_sequence(0, 200).split()
    ranked = np.array(words)[
        ShingleSets(pa.array(words), 1).sketches(1).ravel().argsort()
    ]
    texts = [
        " ".join(part)
        for part in ([ranked[0], *ranked[100:]], ranked[:100], ranked[:80])
    ]
    groups = find_near_duplicate_groups(
        docs_of(texts), Similarity(shingle_words=1, bands=1, band_rows=1)
    )
    assert_rows(groups, [(0, 101, 0, True), (1, 100, 1, True), (2, 80, 1, False)])


def test_handles_threshold_casing_and_text_length_edge_cases(docs_of):
    texts = [
        make_number_sequence(0, 8),
        make_number_sequence(0, 7),
        make_number_sequence(20, 102),
        make_number_sequence(20, 123),
    ]
    texts += [
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "a\u00a0b",
        "",
        "",
        LONG_TEXT,
        f"new {LONG_TEXT}",
    ]
    expected = expected_groups(texts, 4)
    assert [row[0] for row in expected if not row[3]] == [1, 5, 13]
    assert_rows(
        find_near_duplicate_groups(docs_of(texts), Similarity(shingle_words=4)),
        expected,
    )


def test_handles_edge_case_rows_and_empty_table(odd_docs, no_docs):
    expected = [
        (doc_id, len(shingles(text, 5)), 5 if doc_id == 6 else doc_id, doc_id != 6)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows(find_near_duplicate_groups(odd_docs), expected)
    assert_rows(drop_near_copies(odd_docs), odd_docs.where("NOT doc_id <=> 6"))
    assert drop_near_copies(no_docs).isEmpty()


def test_finds_connected_components_of_chain_and_star_graphs(table):
    ids = random.Random(1).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(ids, ids[1:])]
    edges += [(999, n) for n in range(500, 800)]
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 500) for n in (*range(501, 800), 999)
    ]
    assert_rows(
        find_connected_components(table(edges, "doc_id bigint, parent bigint")),
        expected,
    )


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    starts = range(0, 100 * size, size)
    texts = [
        make_number_sequence(start, start + length)
        for start in starts
        for length in (size, size * 4 // 5)
    ]
    sketches = ShingleSets(pa.array(texts), 1).sketches(128)
    assert (sketches < np.iinfo(np.uint64).max).all()
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015)
    assert agreement.std() < 1.2 * (0.8 * 0.2 / 128) ** 0.5


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n", max_size=30), min_size=2, max_size=5),
    st.integers(1, 40),
)
def test_sizes_and_overlaps_are_exact(texts, width):
    actual = ShingleSets(pa.array(texts), width)
    expected = [shingles(text, width) for text in texts]
    assert actual.sizes.tolist() == list(map(len, expected))
    overlaps = actual.overlaps(np.arange(1), np.arange(1, len(texts)))
    assert overlaps.tolist() == [[len(expected[0] & other) for other in expected[1:]]]
    assert (
        ShingleSets(pa.array(texts[1:]), width).sketches(4) == actual.sketches(4)[1:]
    ).all()
