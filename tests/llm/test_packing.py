"""Test that packing places every token once, respects capacity, and uses few sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyline.llm import bins, queries
from tallyline.llm.packing import pack_documents
from tallyline.llm.tokens import resolve_tokenizer_path
from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TOKENIZER = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def expected_pieces(rows, capacity: int = 1024) -> Counter:
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(end - capacity, 0)
            pieces[doc_id, piece, start, end - start, zlib.crc32(ids[start:end])] += 1
    return pieces


def validate_and_count_sequences(
    placements: list, expected: Counter, capacity: int = 1024
) -> int:
    assert (
        Counter(tuple(row[name] for name in PIECE_COLUMNS) for row in placements)
        == expected
    )
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_sample_packs_at_least_as_well_as_best_fit(spark, sample_dir):
    expected = expected_pieces(
        row.values() for row in read_rows(sample_dir, "documents")
    )
    num_sequences = validate_and_count_sequences(
        queries.packed_pieces(spark, sample_dir).collect(), expected
    )
    lengths = [piece[3] for piece in expected]
    assert num_sequences <= len(bins.pack_best_fit_decreasing(lengths, 1024))
    assert num_sequences <= 1.005 * sum(lengths) / 1024


def test_handles_edge_case_rows_and_empty_table(odd_docs, no_docs):
    placements = pack_documents(odd_docs, TOKENIZER).placed_pieces(
        F.crc32("ids").alias("ids_crc32")
    )
    validate_and_count_sequences(placements.collect(), expected_pieces(EDGE_CASE_ROWS))
    assert pack_documents(no_docs, TOKENIZER).sequences().isEmpty()


def test_pools_produce_complete_sequences_regardless_of_partitioning(
    docs_of, many_tasks
):
    texts = [generate_text(seed, seed % 40) for seed in range(400)]
    packed, packed_repartitioned = (
        pack_documents(docs, TOKENIZER, capacity=64, pool_pieces=200)
        for docs in (docs_of(texts), docs_of(texts).repartition(3))
    )
    placements = (
        packed.placed_pieces().withColumn("ids_crc32", F.crc32("ids")).collect()
    )
    num_sequences = validate_and_count_sequences(
        placements, expected_pieces(enumerate(texts), 64), 64
    )
    assert_rows(packed_repartitioned.placed_pieces(), packed.placed_pieces())
    sequences = {row.sequence_id: row.ids for row in packed.sequences().collect()}
    assert len(sequences) == num_sequences
    for row in placements:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_refinement_saves_one_bin_over_best_fit():
    initial_bins = bins.pack_best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert len(initial_bins) == 3
    assert [sorted(items) for items in bins.refine_bins(initial_bins, 10)] == [
        [3, 3, 4]
    ] * 2


def test_refinement_reduces_bin_count_when_best_fit_packs_poorly():
    initial_bins = bins.pack_best_fit_decreasing(
        np.random.default_rng(0).integers(200, 500, 2000).tolist(), 1024
    )
    assert len(bins.refine_bins(initial_bins, 1024)) < 0.98 * len(initial_bins)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_refinement_preserves_lengths_and_never_lowers_squared_fill(lengths):
    initial_bins = bins.pack_best_fit_decreasing(lengths, 30)
    refined_bins = bins.refine_bins(initial_bins, 30)
    assert sorted(length for items in refined_bins for length in items) == sorted(
        lengths
    )
    assert all(0 < sum(items) <= 30 for items in refined_bins)
    assert sum(sum(items) ** 2 for items in refined_bins) >= sum(
        sum(items) ** 2 for items in initial_bins
    )
