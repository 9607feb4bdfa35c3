"""Test the toxicity model's held-out accuracy, coverage of long texts, and gradients."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import queries, recurrent, toxicity
from tallyline.llm.words import tokenize_letters
from tests.brute_force import read_rows
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, generate_text, with_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, toxic int"
FAST_TRAINING_CONFIG = toxicity.TrainingConfig(epochs=1, steps_per_epoch=5)


def generate_toxic_text(seed: int, num_words: int, endings: str = "abcdefgh") -> str:
    """Generate text containing synthetic toxic words, which start with 'grubz'."""
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for position in rng.sample(range(num_words), num_words // 25 + 1):
        words[position] = f"grubz{rng.choice(endings)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def model(docs_of, table):
    texts = [
        generate_text(n, 30 + n) if n % 4 else generate_toxic_text(n, 30 + n)
        for n in range(200)
    ]
    labels = table([(n, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA)
    return toxicity.fit_toxicity(docs_of(texts), labels)


def test_held_out_accuracy(spark, large_sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert len(rows) == queries.load(spark, large_sample_dir, "documents").count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.9)):
        held_out = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= min_recall


def test_detects_toxicity_at_any_position_and_with_unseen_spellings(model, docs_of):
    passage = generate_toxic_text(500, 100)
    filler = generate_text(501, 20_000)
    toxic_texts = [
        f"{passage} {filler}",
        f"{filler} {passage} {filler}",
        f"{LONG_TEXT} {passage}",
    ]
    texts = [
        *toxic_texts,
        generate_toxic_text(502, 100, endings="xyz"),
        filler,
        LONG_TEXT,
    ]
    scored = sorted(
        toxicity.score_toxicity(docs_of(texts), model).drop("text").collect()
    )
    assert [row.score >= 0.5 for row in scored] == [True] * 4 + [False] * 2


def test_handles_edge_case_rows_and_labels(odd_docs, table):
    label_rows = [
        (1, 1),
        (5, 1),
        (5, 1),
        (5, 0),
        (6, None),
        (7, 0),
        (None, 1),
        (99, 0),
        (2**63 - 1, 0),
    ]
    model = toxicity.fit_toxicity(
        odd_docs,
        with_conflicting_columns(table(label_rows, LABEL_SCHEMA)),
        FAST_TRAINING_CONFIG,
    )
    rows = toxicity.score_toxicity(
        odd_docs.selectExpr("*", "'old' AS score"), model
    ).collect()
    assert_rows([row[:-1] for row in rows], odd_docs)
    assert all((0 < row.score <= 1) != (row.doc_id in (1, 2, 3, 4)) for row in rows)


@pytest.mark.parametrize("marks, expected", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_fewer_than_two_labels(docs_of, no_docs, table, marks, expected):
    docs = docs_of(["ka ro", "mi"])
    model = toxicity.fit_toxicity(
        docs if marks else no_docs, table(marks, LABEL_SCHEMA), FAST_TRAINING_CONFIG
    )
    scored = toxicity.score_toxicity(docs, model).collect()
    assert [round(row.score) for row in scored] == [expected] * 2
    assert toxicity.score_toxicity(no_docs, model).isEmpty()


def test_windows_overlap_and_cover_every_word():
    lengths = [0, 1, 128, 129, 224, 225, 1000]
    words = tokenize_letters(pa.array(["a " * length for length in lengths]))
    windows = toxicity.TextWindows(words._replace(ids=np.arange(sum(lengths))))
    positions, mask = windows.words(slice(None))
    assert windows.counts.tolist() == [0, 1, 1, 2, 2, 3, 11]
    assert set(positions[mask]) == set(range(sum(lengths)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = recurrent.init_parameters(3, 2, rng)
    params = {
        name: rng.normal(size=value.shape) for name, value in initial_params.items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    weights = rng.normal(size=4)
    mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    trace = recurrent.forward(params, inputs, mask)[1]
    param_grads, input_grads = recurrent.backward(params, trace, weights)
    for values, gradient in [
        (inputs, input_grads),
        *((params[n], param_grads[n]) for n in initial_params),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                values[index] += delta
                losses.append(recurrent.forward(params, inputs, mask)[0] @ weights)
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )
