"""Test token IDs and their ORC files against tokenizing each text individually."""

import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, models

from tallyline.llm import queries, tokens
from tallyline.llm.token_files import read_tokens, write_tokens
from tallyline.llm.tokens import Encoder, resolve_tokenizer_path
from tests.brute_force import read_rows
from tests.compare import assert_rows, rows_scanned
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

TOKENIZER = resolve_tokenizer_path(queries.FILE_TOKENIZER)
TEXT_FRAGMENTS = [
    *" \n\t.,~'aZ7éΣİ\u0301\u00a0\u0085\u2003\u3000\x1c\x00中😀",
    " ",
    "'ll",
    "<|endoftext|>",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER, queries.FILE_TOKENIZER]
)
def both_ways(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(path), Tokenizer.from_file(path)


edge_case_texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(max_examples=600, deadline=None)
@given(st.lists(edge_case_texts | st.text(), max_size=6))
def test_chunked_encoding_matches_reference_tokenizer(both_ways, texts):
    encoder, tokenizer = both_ways
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_whitespace_before_added_token_is_not_split(both_ways):
    encoder, tokenizer = both_ways
    texts = ["\n\n<|endoftext|>", "a  \n<|endoftext|> b\n\n<c"]
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 800)
    encoder = Encoder(TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for text in (generate_text(seed, 80) for seed in range(4)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(tokenizer, text)]


def test_skips_chunking_when_tokenizer_merges_across_words(tmp_path):
    # Synthetic three-token vocabulary.
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 3}, [("a", " ")])).save(
        f"{tmp_path}/tiny.json"
    )
    assert encode_texts(Encoder(f"{tmp_path}/tiny.json"), ["a a", ""]) == [
        [3, 0, 2],
        [2],
    ]


def test_sample_reads_back_in_id_order(spark, sample_dir, many_tasks):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    start = 0
    expected = []
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows(queries.stored_token_checksums(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(spark, odd_docs, tmp_path, many_tasks):
    write_tokens(odd_docs, f"{tmp_path}/out", TOKENIZER)
    rows = read_tokens(spark, f"{tmp_path}/out").orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = [
        (doc_id, reference_token_ids(tokenizer, text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    files = sorted((tmp_path / "out" / "tokens").glob("part-*"))
    stored_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_ids == [row.doc_id for row in rows] == [None, *sorted(stored_ids[1:])]
    with pytest.raises(FileExistsError):
        write_tokens(odd_docs, f"{tmp_path}/out", TOKENIZER)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path, many_tasks):
    duplicates = spark.range(0, 400, 1, 8).selectExpr("7 AS doc_id", "'again' AS text")
    write_tokens(duplicates, f"{tmp_path}/out", TOKENIZER)
    files = (tmp_path / "out" / "tokens").glob("part-*")
    assert max(orc.ORCFile(file).nrows for file in files) <= 100
    starts = read_tokens(spark, f"{tmp_path}/out").select("start")
    assert_rows(starts, [(start,) for start in range(0, 800, 2)])


def test_empty_table(spark, no_docs, tmp_path):
    write_tokens(no_docs, f"{tmp_path}/out", TOKENIZER)
    assert read_tokens(spark, f"{tmp_path}/out").isEmpty()


def test_indexes_and_bloom_filters_prune_stripes(spark, tmp_path):
    even_id_docs = spark.range(0, 60_000, 2).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    write_tokens(even_id_docs, f"{tmp_path}/out", TOKENIZER, stripe_bytes=1024)
    tokens_dir = tmp_path / "out" / "tokens"
    files = [orc.ORCFile(file) for file in tokens_dir.glob("part-*")]
    assert sum(file.nstripes for file in files) > 2 * len(files)

    stored_tokens = spark.read.orc(str(tokens_dir))
    assert 0 < rows_scanned(stored_tokens.filter("doc_id = 30500")) <= 1000
    # Odd IDs fall within a row group's min/max range, so only Bloom filters can exclude them.
    missing_id_lookups = (
        stored_tokens.filter(f"doc_id = {doc_id}")
        for doc_id in range(501, 60_000, 12_000)
    )
    assert sum(map(rows_scanned, missing_id_lookups)) <= 1000
