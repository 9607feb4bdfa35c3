"""Test that the shuffle is an invertible permutation determined only by the rows and the seed."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyline.llm import queries
from tallyline.llm.hashing import permute
from tallyline.llm.sharding import assign_shards, get_row_number_for_slot, write_shards
from tests.brute_force import read_rows
from tests.compare import assert_rows


@given(st.integers(1, 1100), st.integers(0, 2**62))
def test_permutation_is_bijective_and_round_trips(size, key):
    shuffled = permute(np.arange(size), size, key)
    assert sorted(shuffled) == list(range(size))
    assert permute(shuffled, size, key, inverse=True).tolist() == list(range(size))


def test_permutation_of_large_range_is_uniform_and_uncorrelated():
    size = 10**15 + 7
    shuffled = permute(np.arange(20_000), size, 3)
    assert np.histogram(shuffled, 10, (0, size))[0] == pytest.approx(2000, rel=0.1)
    assert abs(np.corrcoef(shuffled[1:], shuffled[:-1])[0, 1]) < 0.03
    with pytest.raises(ValueError):
        permute(np.array([size]), size, 3)


def test_sample_shard_assignments_are_computable_without_data(
    spark, sample_dir, many_tasks
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_rows(sample_dir, "documents")
    }
    ids = sorted(texts)
    rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == ids
    for row in rows:
        assert (
            row.doc_id
            == ids[get_row_number_for_slot(row.shard, row.slot, len(ids), 16)]
        )
        text = texts[row.doc_id]
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 1,
            zlib.crc32(text),
            "rows",
        )


def test_edge_case_rows_are_preserved_in_contiguous_slots(
    odd_docs, no_docs, many_tasks
):
    sharded = assign_shards(odd_docs.selectExpr("*", "'old' AS shard"), 5).collect()
    assert_rows([row[:-2] for row in sharded], odd_docs)
    assert sorted(5 * row.slot + row.shard for row in sharded) == list(
        range(len(sharded))
    )
    assert_rows(assign_shards(odd_docs.repartition(2), 5), sharded)
    assert assign_shards(no_docs, 5).isEmpty()


def test_duplicate_rows_get_distinct_slots(crowded_docs):
    sharded = assign_shards(crowded_docs, 7).collect()
    assert_rows([row[:-2] for row in sharded], crowded_docs)
    assert sorted(7 * row.slot + row.shard for row in sharded) == list(range(100))


def test_files_contain_consecutive_slots_in_order(docs_of, tmp_path):
    docs = docs_of(map(str, range(100)))
    write_shards(assign_shards(docs, 3, seed=1), f"{tmp_path}/out", rows_per_file=20)
    files = sorted((tmp_path / "out" / "shard=0").glob("part=*/*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) == 2
    ids = [row["doc_id"] for row in stored_rows]
    assert ids == [
        get_row_number_for_slot(0, slot, 100, 3, seed=1) for slot in range(34)
    ]
    assert ids != [
        get_row_number_for_slot(0, slot, 100, 3, seed=0) for slot in range(34)
    ]


def test_text_is_shuffled_only_once(odd_docs, many_tasks, capsys):
    assign_shards(odd_docs, 5).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    # Full rows are shuffled as the `row` column or as the partial `first` aggregate for deduplication.
    assert sum("row#" in node or "first#" in node for node in shuffles) == 1
