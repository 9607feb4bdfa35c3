"""Format canonical turns as training text with a loss mask using only built-in functions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn format: ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by inserting a backslash after the first character of every marker
    and ``reserved`` string, and by doubling existing backslashes. This prevents content from
    injecting a turn and lets ``parse`` recover the original turns exactly.
    """

    turn_start: str = "<s>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        for token in self.controls:
            suffixes = [token[start:] for start in range(1, len(token))]
            has_overlap = any(
                other.startswith(suffix) or suffix.startswith(other)
                for suffix in suffixes
                for other in self.controls
            )
            if not suffixes or "\\" in token or has_overlap:
                raise ValueError(
                    f"{token!r} is too short, has a backslash or overlaps another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        token_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        )
        return F.regexp_replace(text, "|".join([r"\\", *token_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            header = F.substring_index(formatted_turn, self.role_end, 1)
            role = F.substring_index(header, self.turn_start, -1)
            text = F.substring_index(formatted_turn, self.role_end, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        span_texts = F.transform(
            spans, lambda span: formatted.substr(span.start + 1, span.length)
        )
        return self.unescape(F.array_join(span_texts, ""))


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_on_end: bool = False,
) -> DataFrame:
    """Replace ``turns`` with the ``formatted`` text and its ``loss_spans``.

    Each span has a zero-based ``start`` and a ``length``, both in code points. Every turn of
    ``trained_role`` gets a span over its text, even if empty; ``train_on_end`` extends it to
    include the end marker. An empty ``turns`` array yields an empty string, and a null one yields
    nulls. Rows are formatted independently, without deduplication. Other columns pass through
    unless their names collide with the two output columns.
    """

    def render_turn(turn: Column) -> Column:
        role = template.escape(F.coalesce(turn.role, F.lit("")))
        return F.struct(
            F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)).alias(
                "header"
            ),
            template.escape(F.coalesce(turn.text, F.lit(""))).alias("body"),
            (turn.role == trained_role).alias("trained"),
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.end + F.length(turn.header)
        length = F.length(turn.body)
        end_marker_length = len(template.turn_end)
        span = F.struct(
            start.alias("start"),
            (length + end_marker_length * train_on_end).alias("length"),
        )
        spans = F.when(turn.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (start + length + end_marker_length).alias("end"), spans.alias("spans")
        )

    end_marker = F.lit(template.turn_end)
    initial_acc = F.struct(
        F.lit(0).alias("end"), F.array().cast(_SPANS_SCHEMA).alias("spans")
    )
    formatted_turns = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, end_marker)
    )
    output_columns = {
        "formatted": F.array_join(formatted_turns, ""),
        "loss_spans": F.aggregate("turns", initial_acc, accumulate_spans).spans,
    }
    return (
        chats.withColumn("turns", F.transform("turns", render_turn))
        .withColumns(output_columns)
        .drop("turns")
    )
