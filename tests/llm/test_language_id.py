"""Tests for language identification: held-out accuracy and parity with a reference backoff model."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyline.llm import language_id, queries
from tallyline.llm.words import tokenize_letters
from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, generate_text

TRAINING_ROWS = [
    (n, generate_text(n, 150, lang), lang, None)
    for n, lang in enumerate([*SYLLABLES] * 2)
]


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} "
    return (
        [padded[n : n + order] for n in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_predict(text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for _, training_text, lang, _ in TRAINING_ROWS:
        for word in training_text.split():
            for order in range(6):
                counts[lang, order].update(extract_ngrams(word, order))

    def log_frequencies(feature: str, order: int) -> list[float]:
        counters = (counts[lang, order] for lang in SYLLABLES)
        return [
            math.log(counter[feature] / counter.total() or 1e-7) for counter in counters
        ]

    log_scores = np.zeros(len(SYLLABLES))
    for word in text.split():
        for order in (0, 5, 4, 3, 2, 1):
            rows = [
                log_frequencies(feature, order)
                for feature in extract_ngrams(word, order)
            ]
            if in_vocab_rows := [row for row in rows if max(row) > math.log(1e-7)]:
                log_scores += np.mean(in_vocab_rows, axis=0)
                break
    odds = np.exp((log_scores - log_scores.max()) / math.sqrt(len(text.split())))
    return list(SYLLABLES)[log_scores.argmax()], float(1 / odds.sum())


@pytest.fixture(scope="module")
def model(table):
    return language_id.fit_language_model(table(TRAINING_ROWS, DOCUMENT_SCHEMA))


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_scores_match_reference_backoff(model, docs_of):
    texts = [
        "ka",
        "ka sch",
        "karomitunesalovi",
        "xichx",
        "qeq",
        "ж",
        "中文",
        "ber ли qaq tzka",
    ]
    scored = language_id.identify_languages(docs_of(texts), model)
    expected = [(text, *reference_predict(text)) for text in texts]
    assert_rows(scored.select("text", "lang_pred", "score"), expected)


def test_small_model_predicts_from_full_text(table, docs_of):
    small_model = language_id.fit_language_model(
        table(TRAINING_ROWS, DOCUMENT_SCHEMA), max_features=360
    )
    text = f"{generate_text(1, 5_000)} {generate_text(2, 9_000, 'bb')}"
    assert (
        language_id.identify_languages(docs_of([text]), small_model).first().lang_pred
        == "bb"
    )


def test_edge_case_rows(odd_docs):
    model = language_id.fit_language_model(odd_docs)
    rows = language_id.identify_languages(
        odd_docs.selectExpr("*", "7 AS score"), model
    ).collect()
    assert_rows([row[:-2] for row in rows], odd_docs)
    for row in rows:
        has_no_words = row.doc_id in (1, 2, 3, 4)
        assert row.lang_pred == ("und" if has_no_words else row.lang or "aa")
        assert (row.score == 0) == has_no_words
    docs_with_words = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 4)")
    assert_rows(language_id.filter_by_language_score(odd_docs, model), docs_with_words)


def test_filters_out_unknown_languages(model, docs_of):
    filtered = language_id.filter_by_language_score(
        docs_of(["中文 漢字", "karo mitu"]), model
    )
    assert [row.text for row in filtered.collect()] == ["karo mitu"]


def test_empty_training_set(no_docs, docs_of):
    model = language_id.fit_language_model(no_docs)
    docs = docs_of(["ka", "1"])
    assert language_id.identify_languages(no_docs, model).isEmpty()
    scored = language_id.identify_languages(docs, model).select("lang_pred", "score")
    assert scored.collect() == [("und", 0)] * 2
    assert [
        row.text for row in language_id.filter_by_language_score(docs, model).collect()
    ] == ["ka"]


@settings(deadline=None)
@given(
    st.lists(
        st.text("aZÉß中ж\u0301\u00a0—²1_ .\n😀", max_size=12), min_size=1, max_size=4
    )
)
def test_tokenize_letters_matches_reference_regex(texts):
    words = tokenize_letters(pa.array(texts))
    tokens = words.distinct.take(words.ids).to_pylist()
    for text, start, end in zip(texts, words.offsets, words.offsets[1:]):
        assert tokens[start:end] == regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower())
