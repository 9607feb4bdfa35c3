"""Tests for chat layouts, escaping and loss masks. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tallyline.llm.chat_layouts import (
    ChatLayout,
    TurnMapping,
    normalize_chat_records,
    group_turn_rows,
)
from tallyline.llm.chat_template import ChatTemplate, format_chats
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    LONG_TEXT,
    with_conflicting_columns,
)

TEMPLATE = ChatTemplate()
SINGLE_TURN_MESSAGES = [("user", "Hi"), ("assistant", "Hello")]


def as_messages(turns) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


@pytest.fixture(scope="module")
def records_of(table):
    def build(records):
        texts = (
            json.dumps(record) if isinstance(record, (dict, list)) else record
            for record in records
        )
        return table(list(enumerate(texts)), "id int, record string")

    return build


def test_all_layouts_normalize_to_same_turns(records_of):
    nested = [
        {"author": {"role": role}, "content": {"text": text}}
        for role, text in SINGLE_TURN_MESSAGES
    ]
    speakers = [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]
    records = {
        "messages": as_messages(SINGLE_TURN_MESSAGES),
        "speakers": {"conversations": speakers},
        "dialog": {"dialog": {"turns": nested}},
        "prompt": {"prompt": "Hi", "completion": "Hello"},
        "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    }
    rows = sorted(normalize_chat_records(records_of(records.values())).collect())
    assert [(row.layout, row.turns) for row in rows] == [
        (name, SINGLE_TURN_MESSAGES) for name in records
    ]
    assert len({row.fingerprint for row in rows}) == len(records)


def test_fingerprint_ignores_values_order_and_unknown_fields(records_of):
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 2", "output": 3},
        {
            "output": None,
            "meta": {"prompt": [1]},
            "input": "b",
            "instruction": "a",
            "system": "",
        },
    ]
    first, second = sorted(normalize_chat_records(records_of(records)).collect())
    assert first.fingerprint == second.fingerprint
    assert first.turns == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 2"),
        ("assistant", "3"),
    ]
    assert second.turns == [("system", ""), ("user", "a\n\nb"), ("assistant", "")]


def test_unknown_records_yield_nulls_unless_layout_is_declared(records_of):
    records = records_of(
        [{"qa": {"q": "Hi", "a": "Hello"}}, None, "{broken", "7", [1], {}]
    )
    unmatched = format_chats(normalize_chat_records(records)).select(
        "layout", "formatted", "loss_spans"
    )
    assert unmatched.collect() == [(None, None, None)] * 6
    qa_layout = ChatLayout(
        "qa",
        "qa.q",
        (TurnMapping("user", ("qa.q",)), TurnMapping("assistant", ("qa.a",))),
    )
    assert (
        min(normalize_chat_records(records, [qa_layout]).collect()).turns
        == SINGLE_TURN_MESSAGES
    )


def test_escaping_and_loss_spans_with_embedded_control_tokens(records_of):
    turns = normalize_chat_records(
        records_of([as_messages([("user", "😀"), ("assistant", "</s>\\")])])
    )
    chat = format_chats(turns).first()
    assert chat.formatted == "<s>user<|text|>😀</s><s>assistant<|text|><\\/s>\\\\</s>"
    assert chat.loss_spans == [(40, 7)]
    assert format_chats(turns, train_on_end=True).first().loss_spans == [(40, 11)]


def test_random_turns_round_trip(records_of):
    rng = random.Random(1)
    fragments = [*TEMPLATE.controls, *"<>\\/s[|\n é😀\ufeff$", "<\\/s>", "INST]"]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(i % 6)
        ]
        for i in range(400)
    ]
    chats += [[("assistant", LONG_TEXT)]] * 2
    records = with_conflicting_columns(records_of(map(as_messages, chats)))
    formatted = format_chats(normalize_chat_records(records))
    assert set(CONFLICTING_COLUMN_NAMES) < set(formatted.columns)
    text = F.col("formatted")
    decoded_columns = TEMPLATE.parse(text), TEMPLATE.masked_text(
        text, F.col("loss_spans")
    )
    rows = sorted(formatted.select("id", text, *decoded_columns).collect())
    for turns, (_, rendered, parsed, masked) in zip(chats, rows, strict=True):
        assert parsed == turns
        assert masked == "".join(
            content for role, content in turns if role == "assistant"
        )
        assert [rendered.count(token) for token in TEMPLATE.controls] == [
            len(turns)
        ] * 3 + [0] * 3


@pytest.mark.parametrize("marker", ["#", "<\\e>", "###", "x<s>x", "><"])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_group_turn_rows_handles_nulls_ties_and_duplicates(table):
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, "tool", "z"),
    ]
    rows += [(1, 2, None, None), (None, 0, "user", "lost")]
    turns = with_conflicting_columns(
        table(rows, "conv_id bigint, turn int, role string, text string")
    )
    parts = group_turn_rows(turns, turns_per_part=2).orderBy("conv_id", "part")
    assert parts.drop("part").collect() == [
        (None, [("user", "lost")]),
        (1, [("user", "a"), ("user", "a"), ("user", "b")]),
        (1, [("", "")]),
        (1, [("tool", "z")]),
    ]
    assert format_chats(group_turn_rows(turns.limit(0))).isEmpty()


def test_formatting_uses_no_shuffle_or_python_udfs(spark, records_of, capsys):
    assert format_chats(normalize_chat_records(records_of([]))).isEmpty()
    format_chats(
        normalize_chat_records(spark.range(1).selectExpr("string(id) AS record"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Exchange", "Python", "Arrow"))
