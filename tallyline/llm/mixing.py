"""Mix sources to target weights in blocks with a fixed word count.

Each source's documents are logically concatenated and split into blocks. For every output shard,
the number of slots per source is sampled from a multinomial distribution. A keyed permutation,
different for each epoch, maps a source's slots to its blocks, and the two are joined by index.
No step collects a source, and no text is shuffled until blocks or documents are requested.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.batches import WorkerCachedModel, lengths_to_offsets
from tallyline.llm.hashing import mix64, permute
from tallyline.llm.tables import (
    deduplicate_rows,
    join_salted,
    quoted,
    build_row_key,
    aggregate_salt_bitmask,
)
from tallyline.operators.ranking import with_running_totals
from tallyline.operators.relational import has_skewed_counts, explode_counts
from tallyline.sources.workspace import materialize

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_WITH_WHITESPACE_PATTERN = WORD_PATTERN + r"[\x20\x09-\x0D]*"
BLOCK_WORDS = 1024
NUM_SHARDS = 64
# Caps the shard-by-source count matrix, which is sampled on the driver and sent to every worker.
MAX_COUNTS = 4_000_000

_SLOTS_SCHEMA = (
    "shard int, slot bigint, source_id int, epoch int, block bigint, length bigint"
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that can produce blocks, documents or per-row sampling statistics."""

    docs: DataFrame
    # source_id, source, source_size, target
    sources: DataFrame
    # key, source_id, size, start: each row's word range within its source
    layout: DataFrame
    # shard, slot, source_id, epoch, block, length: the word range assigned to each slot
    slots: DataFrame
    block_words: int
    # Skew flag: whether any row has too many duplicates for a single task.
    crowded: bool

    def account(self) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``target`` is the source's target word count, and ``taken`` is the number of words sampled
        from the row across all slots.
        """
        grouped = self._fragments("left").groupBy("key", "source_id", "start", "size")
        empty_docs = self.layout.filter("size = 0").withColumn("taken", F.col("size"))
        sampled_counts = grouped.agg(F.sum("words").alias("taken")).unionByName(
            empty_docs
        )
        return sampled_counts.join(F.broadcast(self.sources), "source_id").select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return each block's ``source``, ``words`` and ``doc_ids`` by ``shard`` and ``slot``."""
        spans = F.collect_list(F.struct("shard", "slot", "start", "skipped", "words"))
        doc_spans = (
            self._fragments()
            .groupBy("key", "source_id", "start")
            .agg(spans.alias("spans"))
        )
        parts = _map_word_spans(
            WORD_PATTERN, lambda span, words: span.withField("words", words)
        )
        fragments = self._with_rows(doc_spans).select(
            "key.doc_id", "source_id", F.inline(parts)
        )
        sorted_parts = F.array_sort(
            F.collect_list(F.struct("start", "doc_id", "words"))
        )
        blocks = fragments.groupBy("shard", "slot", "source_id").agg(
            sorted_parts.alias("parts")
        )
        return blocks.join(F.broadcast(self.sources), "source_id").select(
            "shard",
            "slot",
            "source",
            F.flatten("parts.words").alias("words"),
            F.col("parts.doc_id").alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples words from it.

        The text is unchanged if the epoch samples all of it; otherwise only sampled words remain.
        """
        spans = F.array_sort(F.collect_list(F.struct("skipped", "words")))
        samples = self._fragments().groupBy("key", "start", "size", "epoch")
        samples = samples.agg(
            spans.alias("spans"), (F.sum("words") == F.col("size")).alias("whole")
        )
        excerpt = F.array_join(
            F.flatten(
                _map_word_spans(WORD_WITH_WHITESPACE_PATTERN, lambda _, words: words)
            ),
            "",
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(excerpt)
        rows = self._with_rows(samples).select(
            F.col("row").withField("text", text).alias("row")
        )
        return rows.select("row.*").select(*map(quoted, self.docs.columns))

    def _with_rows(self, doc_spans: DataFrame) -> DataFrame:
        """Join the input ``row`` on ``key``. Salt only under skew, as it shuffles texts twice."""
        rows = deduplicate_rows(self.docs)
        if not self.crowded:
            return rows.join(doc_spans, "key")
        salts = self.layout.groupBy("key").agg(
            aggregate_salt_bitmask("start").alias("salts")
        )
        return join_salted(doc_spans, rows.join(salts, "key"), ["key"], "start")

    def _fragments(self, how: str = "inner") -> DataFrame:
        """Join rows to their blocks' slots, as spans with offset ``skipped`` and length ``words``.

        Rows without words are excluded because one block could hold an unbounded number of them.
        """
        start = F.col("start")
        end = F.col("start") + F.col("size")
        block_words = self.block_words
        last_block = F.expr(f"(start + size - 1) DIV {block_words}")
        block_index = F.explode(
            F.sequence(F.expr(f"start DIV {block_words}"), last_block)
        )
        doc_blocks = self.layout.filter("size > 0").withColumn("block", block_index)
        joined = doc_blocks.join(self.slots, ["source_id", "block"], how)
        block_start = F.col("block") * block_words
        overlap_start = F.greatest(start, block_start)
        overlap_end = F.least(end, block_start + F.coalesce("length", F.lit(0)))
        word_count = F.greatest(overlap_end - overlap_start, F.lit(0))
        fragments = joined.withColumns(
            {"skipped": overlap_start - start, "words": word_count}
        )
        return fragments.filter("words > 0") if how == "inner" else fragments


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = BLOCK_WORDS,
    shards: int = NUM_SHARDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, weighted by the ``source`` column.

    ``weights`` is either a mapping from source to weight (0 if missing) or a callable that returns
    the weights for the list of all sources, sorted in code point order with null last. Each source
    contributes its target, rounded to whole words, and no word is sampled more than ``max_epochs``
    times.

    Words are delimited by ASCII whitespace. Null texts and texts without words have size 0 and are
    never sampled. Null is treated as a regular source. Duplicate rows and rows with a null or
    duplicate id are each counted. Other columns are preserved regardless of name. Empty input
    produces an empty mix.
    """
    spark = docs.sparkSession
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        build_row_key(docs), F.col("source").cast("string"), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies")), "sizes"
    )
    total_words = F.col("size") * F.col("copies")

    max_sources = MAX_COUNTS // shards
    source_totals = dict(
        doc_sizes.groupBy("source").agg(F.sum(total_words)).take(max_sources + 1)
    )
    if len(source_totals) > max_sources:
        raise ValueError(
            f"{shards} shards allow {max_sources} sources; group the sources first"
        )
    names = sorted(source_totals, key=lambda name: (name is None, name))
    sizes = [source_totals[name] for name in names]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_by_weight(
        Fraction(share) * sum(sizes), source_weights, [max_epochs * n for n in sizes]
    )
    sources = _build_source_table(spark, names, sizes, targets)

    source_lookup = sources.select(
        F.col("source").alias("name"), "source_id", "source_start"
    )
    doc_offsets = doc_sizes.join(
        F.broadcast(source_lookup), F.col("source").eqNullSafe(F.col("name"))
    )
    doc_offsets, _ = with_running_totals(
        doc_offsets.drop("source", "name"), ["source_id", "key"], start=total_words
    )
    is_skewed = has_skewed_counts(doc_sizes, "copies")
    exploded = explode_counts(doc_offsets, "copies", is_skewed)
    start = F.col("start") - F.col("source_start") + F.col("copy") * F.col("size")
    layout = exploded.select("key", "source_id", "size", start.alias("start"))

    schedule = BlockSchedule(
        sizes, [round(target) for target in targets], block_words, shards, seed
    )
    slots = _build_slot_table(spark, schedule)
    return MixPlan(
        docs, sources.drop("source_start"), layout, slots, block_words, is_skewed
    )


def allocate_by_weight(
    total: Fraction, weights: Sequence[float], limits: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a limit proportionally."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights cannot be negative")
    weights = [Fraction(weight) for weight in weights]
    allocations = [Fraction(0)] * len(limits)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index in range(len(limits)) if weights[index])
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        allocations[index] = min(
            total * weights[index] / remaining_weight, Fraction(limits[index])
        )
        total = total - allocations[index]
        remaining_weight = remaining_weight - weights[index]
    return allocations


class BlockSchedule:
    """A mapping from slots to source blocks. Any task can compute any slot independently."""

    def __init__(
        self,
        sizes: Sequence[int],
        quotas: Sequence[int],
        block_words: int,
        shards: int,
        seed: int,
    ):
        self._sizes = np.array(sizes, np.int64)
        self._quotas = np.array(quotas, np.int64)
        self._width, self._seed = block_words, seed
        self._blocks = -(-self._sizes // block_words)
        epochs, remainder = np.divmod(self._quotas, np.maximum(self._sizes, 1))
        self.counts = _sample_block_counts(
            epochs * self._blocks - (-remainder // block_words), shards, seed
        )
        self._drawn_before = (np.cumsum(self.counts, axis=0) - self.counts).ravel()
        self._cell_starts = lengths_to_offsets(self.counts.ravel())
        self._shard_starts = lengths_to_offsets(self.counts.sum(axis=1))

    def describe(self, slot_indices: np.ndarray) -> pa.RecordBatch:
        """Return the block assignments for ``slot_indices``, which are global across shards."""
        shard = np.searchsorted(self._shard_starts, slot_indices, "right") - 1
        start = self._shard_starts[shard]
        end = self._shard_starts[shard + 1]
        # Randomly interleave the sources' slots within each shard.
        shuffled = start + permute(
            slot_indices - start, end - start, mix64(~shard, self._seed)
        )
        cell = np.searchsorted(self._cell_starts, shuffled, "right") - 1
        source = cell % len(self._sizes)
        sample_index = self._drawn_before[cell] + shuffled - self._cell_starts[cell]

        size = self._sizes[source]
        epoch, block = np.divmod(sample_index, self._blocks[source])
        remaining_words = (
            np.minimum(size, self._quotas[source] - epoch * size) - block * self._width
        )
        # A source's partial block stays last, so only the final sampled block is ever truncated.
        full_indices = np.flatnonzero(block < size // self._width)
        key = mix64(source[full_indices], self._seed) + epoch[full_indices].astype(
            np.uint64
        )
        block[full_indices] = permute(
            block[full_indices], size[full_indices] // self._width, key
        )
        return pa.record_batch(
            {
                "shard": shard.astype(np.int32),
                "slot": slot_indices - start,
                "source_id": source.astype(np.int32),
                "epoch": epoch.astype(np.int32),
                "block": block,
                "length": np.minimum(remaining_words, self._width),
            }
        )


def _sample_block_counts(remaining: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Sample multinomial counts per shard, in proportion to each source's remaining blocks.

    Counts over a source's quota are resampled, so the shards sum to exactly ``remaining``.
    """
    rng = np.random.default_rng(seed)
    remaining = remaining.copy()
    counts = np.zeros((shards, len(remaining)), np.int64)
    for shard, shard_counts in enumerate(counts):
        num_slots = -(-remaining.sum() // (shards - shard))
        while unfilled := num_slots - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(unfilled, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    return counts


def _build_source_table(
    spark: SparkSession, names: list[Source], sizes: list[int], targets: list[Fraction]
) -> DataFrame:
    columns = {
        "source_id": pa.array(range(len(names)), pa.int32()),
        "source": pa.array(names, pa.string()),
        "source_size": pa.array(sizes, pa.int64()),
        "source_start": lengths_to_offsets(np.array(sizes, np.int64))[:-1],
        "target": pa.array(map(float, targets), pa.float64()),
    }
    return spark.createDataFrame(pa.table(columns))


def _build_slot_table(spark: SparkSession, schedule: BlockSchedule) -> DataFrame:
    cached_schedule = WorkerCachedModel(spark, schedule)

    def resolve_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            cached_schedule.get().describe(batch["id"].to_numpy()) for batch in batches
        )

    return spark.range(int(schedule.counts.sum())).mapInArrow(
        resolve_slots, _SLOTS_SCHEMA
    )


def _map_word_spans(pattern: str, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(span, span_words)`` to each of a row's ``spans``, tokenizing the text once."""

    def transform_spans(words: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: func(
                span,
                F.slice(words, (span.skipped + 1).cast("int"), span.words.cast("int")),
            ),
        )

    return F.transform(
        F.array(F.regexp_extract_all("row.text", F.lit(pattern), 0)), transform_spans
    )[0]
