"""Normalize chat records of different layouts into canonical turns using only built-in functions.

Each record is a JSON object, fingerprinted by hashing its nested field paths. The fingerprint
selects the ``ChatLayout`` that maps the record's fields to turns.
"""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TurnMapping:
    """Maps fields to one turn with a fixed role, joining non-empty values with a blank line.

    No turn is produced if the record has none of the fields.
    """

    role: str
    paths: tuple[str, ...]

    def extract(self, record: Column) -> Column:
        has_any_field = F.coalesce(
            *(_get_variant_field(record, path, "variant") for path in self.paths)
        ).isNotNull()
        texts = (
            F.nullif(_get_variant_field(record, path), F.lit("")) for path in self.paths
        )
        turn = _build_turn_struct(F.lit(self.role), F.concat_ws("\n\n", *texts))
        return F.when(has_any_field, F.array(turn)).otherwise(
            F.array().cast(TURNS_SCHEMA)
        )


@dataclass(frozen=True)
class MessageListMapping:
    """Maps each message in a list to a turn. ``roles`` maps speaker names to canonical roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return self.path, f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def extract(self, record: Column) -> Column:
        def message_to_turn(message: Column) -> Column:
            speaker = _get_variant_field(message, self.role)
            role_cases = (
                F.when(speaker == old, new) for old, new in self.roles.items()
            )
            return _build_turn_struct(
                F.coalesce(*role_cases, speaker), _get_variant_field(message, self.text)
            )

        return F.transform(
            _get_variant_field(record, self.path, "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class ChatLayout:
    """Matches records that have the ``required`` path and no path exclusive to other layouts."""

    name: str
    required: str
    parts: tuple[TurnMapping | MessageListMapping, ...]
    ignored: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {
            self.required,
            *self.ignored,
            *(path for part in self.parts for path in part.paths),
        }

    def fingerprints(self) -> list[str]:
        """Return one fingerprint for each subset of the optional paths."""
        optional_paths = sorted(self.paths - {self.required})
        subsets = (
            c
            for size in range(len(optional_paths) + 1)
            for c in combinations(optional_paths, size)
        )
        signatures = ("\n".join(sorted([self.required, *subset])) for subset in subsets)
        return [
            hashlib.sha256(signature.encode()).hexdigest() for signature in signatures
        ]


_SYSTEM_TURN = TurnMapping("system", ("system",))
_SPEAKER_TO_ROLE = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    ChatLayout(
        "messages",
        "messages",
        (_SYSTEM_TURN, MessageListMapping("messages", "role", "content")),
        ("prompt",),
    ),
    ChatLayout(
        "speakers",
        "conversations",
        (
            _SYSTEM_TURN,
            MessageListMapping("conversations", "from", "value", _SPEAKER_TO_ROLE),
        ),
    ),
    ChatLayout(
        "dialog",
        "dialog.turns",
        (MessageListMapping("dialog.turns", "author.role", "content.text"),),
    ),
    ChatLayout(
        "prompt",
        "prompt",
        (
            _SYSTEM_TURN,
            TurnMapping("user", ("prompt",)),
            TurnMapping("assistant", ("completion", "response")),
        ),
    ),
    ChatLayout(
        "instruction",
        "instruction",
        (
            _SYSTEM_TURN,
            TurnMapping("user", ("instruction", "input", "context")),
            TurnMapping("assistant", ("output", "response")),
        ),
    ),
)


def normalize_chat_records(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Replace the JSON column ``record`` with its ``fingerprint``, ``layout`` and ``turns``.

    Fields not declared by any layout are ignored, and the first matching layout is used. Null,
    malformed and unmatched records are retained with null ``turns``. Null roles and texts become
    empty strings. Rows are converted independently, without deduplication. Other columns pass
    through unless their names collide with the three output columns.
    """
    known_paths = sorted(set().union(*(layout.paths for layout in layouts)))
    depth = max(path.count(".") for path in known_paths) + 1
    record = F.col("record")
    paths = F.array_sort(
        F.array_intersect(F.lit(known_paths), extract_field_paths(record, depth))
    )
    layout_cases = (
        F.when(F.col("fingerprint").isin(layout.fingerprints()), layout.name)
        for layout in layouts
    )
    turn_cases = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(part.extract(record) for part in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.withColumn("record", F.try_parse_json(record.cast("string")))
        .withColumn("fingerprint", F.sha2(F.array_join(paths, "\n"), 256))
        .withColumn("layout", F.coalesce(*layout_cases))
        .withColumn("turns", F.coalesce(*turn_cases))
        .drop("record")
    )


def extract_field_paths(
    value: Column, depth: int, prefix: Column | None = None
) -> Column:
    """Return a variant's distinct field paths, such as ``messages[].role``, down to ``depth``."""
    items = _get_variant_field(value, "", "array<variant>")
    base_path = F.concat(
        F.lit("") if prefix is None else prefix, F.nvl2(items, F.lit("[]"), F.lit(""))
    )

    def get_child_paths(parent_path: Column) -> Column:
        def get_entry_paths(entry: Column) -> Column:
            path = F.concat_ws(".", F.when(parent_path != "", parent_path), entry.key)
            nested_paths = (
                [extract_field_paths(entry.value, depth - 1, path)] if depth > 1 else []
            )
            return F.concat(F.array(path), *nested_paths)

        def get_object_paths(item: Column) -> Column:
            fields = F.map_entries(_get_variant_field(item, "", "map<string, variant>"))
            return F.coalesce(
                F.flatten(F.transform(fields, get_entry_paths)), F.array()
            )

        return F.flatten(
            F.transform(F.coalesce(items, F.array(value)), get_object_paths)
        )

    # Bind the base path as a lambda argument so it is evaluated once rather than per item.
    return F.array_distinct(F.flatten(F.transform(F.array(base_path), get_child_paths)))


def _get_variant_field(value: Column, path: str, data_type: str = "string") -> Column:
    json_path = "".join(f'["{name}"]' for name in path.split(".") if name)
    return F.try_variant_get(value, f"${json_path}", data_type)


def _build_turn_struct(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )


def group_turn_rows(df: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate per-turn rows (``conv_id``, ``turn``, ``role``, ``text``) into ``turns`` arrays.

    Conversations are split into numbered parts spanning ``turns_per_part`` turn numbers, so very
    long ones are distributed across tasks. Concatenating the formatted parts in order gives the
    full conversation.

    Null roles and texts become empty strings, null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows produce duplicate turns. Rows with a null id form one
    conversation. Other columns are ignored.
    """
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1)).alias(
        "number"
    )
    numbered_df = df.select(
        "conv_id",
        turn_number,
        _build_turn_struct(F.col("role"), F.col("text")).alias("turn"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("number", "turn")))
    grouped_by_part = numbered_df.groupBy(
        "conv_id", F.expr(f"number DIV {turns_per_part}").alias("part")
    )
    return grouped_by_part.agg(sorted_turns["turn"].alias("turns"))
