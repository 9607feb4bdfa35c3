"""Test the corpus pipeline end to end, feeding each stage's output into the next."""

import pytest

import corpus_pipeline
from tallyline.sources.workspace import materialize
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.llm.test_packing import validate_and_count_sequences, expected_pieces


def run_stages(spark, docs) -> list[list]:
    columns, results = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"), name)
        results.append(docs.collect())
    return results


def words(rows: list, *sources: str) -> int:
    return sum(len(row.text.split()) for row in rows if row.source in sources)


def test_stages_drop_invalid_and_duplicate_rows_and_keep_clean_rows(
    spark, table, tmp_path
):
    languages = ["aa", "bb", "cc"]
    sources = ["books", "web"]
    clean_rows = [
        (n, generate_text(n, 300, languages[n % 3]), languages[n % 3], sources[n % 2])
        for n in range(40)
    ]
    injected_texts = {
        100: "1 2 3",
        101: None,
        102: clean_rows[0][1],
        103: f"{clean_rows[3][1]} ka",
    }
    rows = clean_rows + [
        (doc_id, text, "aa", "web") for doc_id, text in injected_texts.items()
    ]
    docs = table(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    filtered, exact_deduped, near_deduped, mixed, packed = run_stages(spark, docs)

    assert sorted(row.doc_id for row in filtered) == [*range(40), 102, 103]
    assert sorted(row.doc_id for row in exact_deduped) == [*range(1, 40), 102, 103]
    assert sorted(row.doc_id for row in near_deduped) == [*range(1, 40), 102]
    assert words(mixed, "books") == pytest.approx(
        words(near_deduped, *sources) * 5 / 7, abs=0.5
    )
    assert words(mixed, "web") == pytest.approx(
        words(near_deduped, *sources) * 2 / 7, abs=0.5
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    validate_and_count_sequences(packed, expected_pieces(mixed))

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), packed)


def test_handles_edge_case_rows(spark, odd_docs):
    *_, near_deduped, mixed, packed = run_stages(spark, odd_docs)
    assert_rows(
        [row[:1] for row in near_deduped],
        [(n,) for n in (None, -(2**63), 6, 7, 7, 2**63 - 1)],
    )
    validate_and_count_sequences(packed, expected_pieces(mixed))


def test_empty_table(spark, no_docs):
    assert run_stages(spark, no_docs) == [[]] * len(corpus_pipeline.STAGES)
