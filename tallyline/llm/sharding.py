"""Deterministic shuffling of a corpus into shards whose row counts differ by at most one.

Rows are numbered in ``doc_id`` order, and a Feistel permutation maps each row number to a global
position, ``place``: shard ``place % num_shards``, slot ``place // num_shards``. The result depends
on the rows and the seed, but not on file layout, partitioning or task retries.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.hashing import permute
from tallyline.llm.tables import deduplicate_rows, build_row_key
from tallyline.operators.ranking import with_running_totals
from tallyline.operators.relational import has_skewed_counts, explode_counts


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, with slots numbered consecutively from 0 in each shard.

    Null ids are numbered first, rows sharing an id are ordered by content hash, and each duplicate
    row gets its own position. Text is passed through unchanged, whether null, empty or long.
    Existing ``shard`` and ``slot`` columns are replaced. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = docs.drop("shard", "slot")
    key_counts = docs.groupBy(build_row_key(docs)).agg(F.count("*").alias("copies"))
    key_offsets, totals = with_running_totals(
        key_counts, ["key"], start=F.col("copies")
    )

    @F.pandas_udf("long")
    def permute_rows(row_numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(row_numbers.to_numpy(), totals["start"], seed))

    distinct_rows = deduplicate_rows(docs).join(key_offsets, "key")
    exploded = explode_counts(
        distinct_rows, "copies", has_skewed_counts(key_offsets, "copies")
    )
    permuted = exploded.select(
        "row", permute_rows(F.col("start") + F.col("copy")).alias("place")
    )
    shard = (F.col("place") % num_shards).cast("int")
    return permuted.select(
        "row.*", shard.alias("shard"), F.expr(f"place DIV {num_shards}").alias("slot")
    )


def get_row_number_for_slot(
    shard: int, slot: int, num_rows: int, num_shards: int, seed: int = 0
) -> int:
    """Return the zero-based row number (in ``doc_id`` order) for a slot, without reading data."""
    return int(
        permute(np.array([slot * num_shards + shard]), num_rows, seed, inverse=True)[0]
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write ``assign_shards`` output as a new Parquet table partitioned as ``shard=<n>/part=<n>``.

    Each part holds ``rows_per_file`` consecutive slots in order, so multiple tasks can write one
    shard in parallel. An existing ``part`` column is replaced.
    """
    parts = sharded.withColumn("part", F.expr(f"slot DIV {rows_per_file}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
