"""Read and write token ids as ORC files in ascending ``doc_id`` order.

A token directory contains two ORC tables. ``tokens`` has one row per document, with its ids as a
list of run-length encoded integers. Its small stripes are read in parallel, and row indexes and
Bloom filters on ``doc_id`` let a lookup skip nearly all of them. ``parts`` is written last and
stores each file's start offset in the global token stream.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    WorkerCachedModel,
    to_list_array,
    sanitize_text,
    slice_text_batches,
)
from tallyline.llm.tokens import BYTES_PER_CALL, END_ID, Encoder
from tallyline.sources.files import require_absent

STRIPE_BYTES = 16 * 2**20
ORC_OPTIONS = {
    "compression": "zstd",
    # This format version supports integer run-length encoding with bit packing.
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    # Rows are large, so the writer must check the stripe size frequently.
    "orc.rows.between.memory.checks": "1000",
}

_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, part int"
_PARTS_SCHEMA = "part int, part_start bigint"


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text without truncation, append ``end_id`` and write to a new directory.

    Null or empty text encodes to just ``end_id``. Null ids sort first, rows sharing an id are
    ordered by text hash, and duplicate rows are preserved. Other columns are ignored. Empty input
    produces a directory with no documents.
    """
    spark = docs.sparkSession
    require_absent(spark, path)
    encoder = WorkerCachedModel(spark, Encoder(tokenizer_path, end_id))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in slice_text_batches(batches, BYTES_PER_CALL):
            ids, offsets = encoder.get().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    # Duplicates can go in any order, so the input partition id lets range partitioning split a hot key.
    sort_keys = ["doc_id", F.xxhash64("text")]
    input_partition = F.spark_partition_id().alias("reader")
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text(), input_partition)
    ordered = texts.repartitionByRange(*sort_keys, "reader").sortWithinPartitions(
        *sort_keys
    )
    encoded = ordered.mapInArrow(encode_partition, _ENCODED_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    writer = encoded.write.options(**ORC_OPTIONS).option(
        "orc.stripe.size", stripe_bytes
    )
    writer.orc(f"{path}/tokens")

    sizes = (
        _read_token_files(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    sizes.select("part", start.alias("part_start")).write.orc(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    part_offsets = spark.read.schema(_PARTS_SCHEMA).orc(f"{path}/parts")
    start = F.col("part_start") + F.col("offset")
    joined = _read_token_files(spark, path).join(F.broadcast(part_offsets), "part")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_token_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
