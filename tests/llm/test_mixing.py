"""Tests for source mixing: exact targets and consistency of blocks, documents and the report."""

import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tallyline.llm import mixing, queries
from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_ROWS


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\v\f\r]+", text or "")


def expected_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped = {}
    while True:
        remaining = sizes.total() - sum(capped.values())
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in weights if shares[name] > 3 * sizes[name]]
        if not over_cap:
            return shares | capped
        for name in over_cap:
            capped[name] = 3 * sizes[name]
            del weights[name]


def assert_mixing_report(report: list, rows: list[tuple]) -> None:
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes)
    assert_rows(
        [row[:4] for row in report],
        [
            (row[0], len(split_words(row[1])), sizes[row[3]], float(targets[row[3]]))
            for row in rows
        ],
    )
    for row in report:
        assert 0 <= row.taken <= 3 * row.size
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=0.501)


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample_dir, many_tasks):
    report = queries.source_mix(spark, sample_dir).collect()
    assert_mixing_report(
        report, [tuple(row.values()) for row in read_rows(sample_dir, "documents")]
    )
    repartitioned = queries.load(spark, sample_dir, "documents").repartition(5)
    assert_rows(
        mixing.plan_mix(repartitioned, queries.repeating_weights).account(), report
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs):
    mix = mixing.plan_mix(odd_docs, queries.repeating_weights)
    report = mix.account().collect()
    documents = mix.documents()
    assert_mixing_report(report, EDGE_CASE_ROWS)
    assert documents.columns == odd_docs.columns
    total_words = sum(len(split_words(row.text)) for row in documents.collect())
    assert total_words == sum(row.taken for row in report)
    empty_mix = mixing.plan_mix(no_docs, queries.repeating_weights)
    assert (
        empty_mix.account().isEmpty()
        and empty_mix.blocks().isEmpty()
        and empty_mix.documents().isEmpty()
    )


def test_counts_all_duplicates_of_skewed_rows_including_null_text(crowded_docs):
    mix = mixing.plan_mix(
        crowded_docs, queries.repeating_weights, block_words=8, shards=4
    )
    report = mix.account().collect()
    assert mix.crowded
    assert_mixing_report(report, crowded_docs.collect())
    word_counts = Counter(
        word for block in mix.blocks().collect() for word in block.words
    )
    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in row.text.split()
    )
    assert word_counts.total() == sum(row.taken for row in report)


def test_block_and_document_word_counts_match_report(table):
    rows = [
        (
            n,
            "\n".join(f"{n}:{pos}" for pos in range(n % 23)),
            None,
            ["a", "b", "c"][n % 3],
        )
        for n in range(150)
    ]
    mix = mixing.plan_mix(
        table(rows, DOCUMENT_SCHEMA), {"a": 5, "b": 1}, block_words=8, shards=4
    )
    blocks = mix.blocks().collect()
    documents = mix.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.words)
    assert word_counts == Counter(
        word for row in documents for word in row.text.split()
    )
    counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc == {
        row.doc_id: row.taken for row in mix.account().collect() if row.taken
    }
    assert max(word_counts.values()) == 3 and {block.source for block in blocks} == {
        "a",
        "b",
    }
    assert sum(len(block.words) != 8 for block in blocks) <= 4
    for shard in range(4):
        slots = sorted(block.slot for block in blocks if block.shard == shard)
        assert (
            slots == list(range(len(slots))) and abs(len(slots) - len(blocks) / 4) < 1
        )
    assert {row for row in rows if row[3] == "a" and row[1]} <= set(
        map(tuple, documents)
    )


def test_shard_counts_have_multinomial_variance_and_epochs_are_permutations():
    schedule = mixing.BlockSchedule([30_000, 70_000], [60_000, 20_000], 1, 200, seed=0)
    assert schedule.counts.sum(axis=0).tolist() == [60_000, 20_000]
    assert schedule.counts[:, 0].var() == pytest.approx(400 * 0.75 * 0.25, rel=0.3)
    slots = schedule.describe(np.arange(80_000)).to_pandas()
    assert not slots.duplicated(["source_id", "epoch", "block"]).any()
    sampled = slots[slots.source_id == 1].block
    assert np.histogram(sampled, 7, (0, 70_000))[0] == pytest.approx(
        20_000 / 7, rel=0.1
    )


def test_allocation_redistributes_excess_within_caps():
    assert mixing.allocate_by_weight(Fraction(100), [5, 2, 1, 0], [10, 40, 300, 9]) == [
        10,
        40,
        50,
        0,
    ]
    assert mixing.allocate_by_weight(Fraction(100), [1, 1], [3, 0]) == [3, 0]


def test_rejects_too_many_sources(odd_docs, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_COUNTS", 2 * mixing.NUM_SHARDS)
    with pytest.raises(ValueError, match="sources"):
        mixing.plan_mix(odd_docs, {})
