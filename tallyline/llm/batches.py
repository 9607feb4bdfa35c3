"""Shared helpers for Arrow tasks: size-bounded batches, ragged arrays and per-worker models."""

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 2**20
MIN_ROW_BYTES = 512


class WorkerCachedModel(Generic[T]):
    """A size-bounded broadcast model, unpickled once per Python worker and cached across tasks."""

    def __init__(self, spark: SparkSession, model: T):
        self._slot = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(model)})

    def get(self) -> T:
        cache = self._slot.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["packed"])
        return cache["model"]


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``slice_bytes`` of ``text`` each."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), MIN_ROW_BYTES
        )
        boundaries = find_run_boundaries(
            lengths_to_offsets(row_sizes)[:-1] // slice_bytes
        )
        for start, end in zip(boundaries[:-1], boundaries[1:]):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise keep a long-lived worker at its peak memory usage.
            pa.default_memory_pool().release_unused()


def map_text_batches(
    docs: DataFrame, batch_fn: Callable[[pa.Array], dict[str, pa.Array]], schema: str
) -> DataFrame:
    """Add the columns ``batch_fn`` computes from ``text``, overwriting any with the same names."""

    def compute_columns(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        result_batches = (pa.record_batch(batch_fn(batch["text"])) for batch in slices)
        return pa.concat_arrays([batch.to_struct_array() for batch in result_batches])

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its output.
    compute_udf = F.arrow_udf(compute_columns, schema).asNondeterministic()
    passthrough_df = docs.drop(*compute_udf.returnType.names)
    combined_df = passthrough_df.select(
        F.struct("*").alias("row"), compute_udf(sanitize_text()).alias("results")
    )
    return combined_df.select("row.*", "results.*")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row of a ragged array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    size = len(keys[0])
    if size == 0:
        return np.zeros(1, np.int64)
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [size]])


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of an Arrow string array with no nulls."""
    binary_array = strings.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``data`` as an Arrow binary array. ``offsets`` are in elements, not bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array with no nulls."""
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return values, lengths_to_offsets(pc.list_value_length(lists).to_numpy())
