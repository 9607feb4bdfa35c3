"""Bin-pack documents into training sequences, splitting only those longer than a sequence.

Texts are tokenized once into a table of pieces. Only the piece lengths are then shuffled into
random, equally sized pools, and each pool is packed by one task (see ``bins``). A random pool has
the same length distribution as the corpus, so partitioning adds about one sequence per pool.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    WorkerCachedModel,
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    sanitize_text,
    find_run_boundaries,
    slice_text_batches,
)
from tallyline.llm.bins import pack_lengths
from tallyline.llm.tokens import BYTES_PER_CALL, END_ID, Encoder
from tallyline.operators.ranking import with_running_totals
from tallyline.operators.relational import repartition_if_small
from tallyline.sources.workspace import materialize

MAX_SEQUENCE_TOKENS = 1024
PIECES_PER_POOL = 32_768

_PIECES_SCHEMA = "doc_id bigint, text_hash bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENTS_SCHEMA = "piece_id bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingResult:
    """Tokenized document pieces and their placements in packed sequences.

    Token ``ids`` are stored as binary values of little-endian unsigned 32-bit integers.
    """

    pieces: DataFrame
    places: DataFrame

    def placed_pieces(self, content: Column | str = "ids") -> DataFrame:
        """Join each piece to its placement.

        Returns ``doc_id``, ``piece``, ``start``, ``length``, ``sequence_id`` and ``offset``, plus
        ``content``: the token ids, or a smaller value derived from them before the join.
        """
        pieces = self.pieces.select(
            "piece_id", "doc_id", "piece", "start", "length", content
        )
        return pieces.join(self.places, "piece_id").drop("piece_id")

    def sequences(self) -> DataFrame:
        """Return the token ``ids`` and piece ``doc_ids`` and ``offsets`` per ``sequence_id``."""
        sorted_pieces = F.array_sort(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        )
        grouped = (
            self.placed_pieces()
            .groupBy("sequence_id")
            .agg(sorted_pieces.alias("pieces"))
        )
        token_ids = F.aggregate(
            "pieces.ids",
            F.lit(b""),
            lambda acc, piece_tokens: F.concat(acc, piece_tokens),
        )
        return grouped.select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pool_pieces: int = PIECES_PER_POOL,
) -> PackingResult:
    """Encode each text with a tokenizer file, append ``end_id`` and pack the documents.

    A document longer than ``capacity`` tokens is split into full-length pieces, with any remainder
    in the first piece. A null or empty text encodes to just ``end_id``. Every row is packed,
    including duplicate rows and rows with a null or duplicate id. Other columns are ignored, and
    empty input produces no pieces. The result is independent of row order and partitioning.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = WorkerCachedModel(docs.sparkSession, Encoder(tokenizer, end_id))

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, BYTES_PER_CALL):
            yield _split_into_pieces(
                batch, *encoder.get().encode(batch["text"]), capacity
            )

    def sort_and_pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool.sort_by("number"), capacity)

    texts = repartition_if_small(
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
    )
    pieces = texts.withColumn("text_hash", F.xxhash64("text")).mapInArrow(
        encode_and_split, _PIECES_SCHEMA
    )
    pieces = materialize(
        pieces.withColumn("piece_id", F.monotonically_increasing_id()), "pieces"
    )

    sort_key = F.xxhash64("doc_id", "text_hash", "piece").alias("draw")
    lengths = pieces.select(sort_key, "piece_id", "length")
    numbered, totals = with_running_totals(
        lengths, ["draw", "piece_id"], number=F.lit(1)
    )
    num_pools = max(1, -(-totals["number"] // pool_pieces))
    pooled = numbered.drop("draw").withColumn("pool", F.col("number") % num_pools)
    # Set the partition count explicitly: the data is small, but packing it is CPU-intensive.
    placements = (
        pooled.repartition(2 * num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(sort_and_pack, _PLACEMENTS_SCHEMA)
    )
    return PackingResult(pieces, materialize(placements, "places"))


def _split_into_pieces(
    batch: pa.RecordBatch, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    row_indices = offsets_to_row_indices(piece_offsets)
    piece_indices = np.arange(len(row_indices)) - piece_offsets[row_indices]
    ends = (
        doc_lengths[row_indices]
        - (piece_counts[row_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_hash": batch["text_hash"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": to_binary_array(
                token_ids.astype("<u4"), lengths_to_offsets(ends - starts)
            ).cast(pa.binary()),
        }
    )


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool. Each sequence's id is the globally unique ``number`` of its first piece."""
    lengths = pool["length"].to_numpy()
    bins = pack_lengths(lengths, capacity)
    order = np.argsort(bins, kind="stable")
    boundaries = find_run_boundaries(bins[order])
    bin_starts = boundaries[offsets_to_row_indices(boundaries)]
    token_offsets = lengths_to_offsets(lengths[order])[:-1]
    return pa.table(
        {
            "piece_id": pool["piece_id"].take(order),
            "sequence_id": pool["number"].take(order[bin_starts]),
            "offset": token_offsets - token_offsets[bin_starts],
        }
    )
