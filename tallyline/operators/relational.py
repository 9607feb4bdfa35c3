"""Aggregation, join and query plan helpers shared by all workloads."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tallyline.functions.numbers import safe_divide, snap_to_zero
from tallyline.session import estimate_input_bytes, get_shuffle_partitions
from tallyline.sources.workspace import materialize

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 * 2**20
MIN_JOIN_SALTS = 8
COPIES_PER_CHUNK = 2**16
# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
# Minimum input size that justifies a separate task.
MIN_TASK_BYTES = 256 * 2**10
# This many narrow rows can be sorted or grouped in a few hundred MB.
ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the tasks needed to use the cores and fit each narrow-row partition in memory."""
    cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    return max(cores, math.ceil(rows / ROWS_PER_TASK))


def fits_one_task(rows: int) -> bool:
    """Return whether one task can sort or group this many narrow rows in memory."""
    return rows <= ROWS_PER_TASK


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    When Catalyst pushes a filter through a projection, it inlines the column's expression at every
    reference, which would split a raw line a dozen times. A generator blocks this pushdown.
    """
    packed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(packed)))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input that has too few splits to parallelise expensive per-row work.

    Larger inputs are returned unchanged to avoid a shuffle.
    """
    input_bytes = estimate_input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, input_bytes // MIN_TASK_BYTES)
    return (
        rows.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < cores * MIN_SPLIT_BYTES
        else rows
    )


def _payload_bytes(value: Column, kind: DataType) -> Column | None:
    """Estimate the bytes of variable-length data in a value; ``None`` for fixed-width types."""
    if isinstance(kind, StructType):
        field_sizes = (
            _payload_bytes(value[field.name], field.dataType) for field in kind
        )
        variable_sizes = [
            F.zeroifnull(size) for size in field_sizes if size is not None
        ]
        return sum(variable_sizes) if variable_sizes else None
    if isinstance(kind, (StringType, BinaryType)):
        return F.octet_length(value).cast("long")
    if isinstance(kind, ArrayType) and _payload_bytes(value, kind.elementType) is None:
        return F.size(value).cast("long") * 8
    if isinstance(kind, (ArrayType, MapType)):
        return F.octet_length(F.to_json(value)).cast("long")
    return None


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its row count (``rows``) and variable-length bytes (``payload``)."""

    table: DataFrame
    rows: int
    payload: int

    @classmethod
    def of(cls, table: DataFrame, label: str = "lookup") -> "Lookup":
        """Materialize a table to scratch space and compute its size statistics."""
        return cls.measure(materialize(table, label))

    @classmethod
    def measure(cls, table: DataFrame) -> "Lookup":
        """Compute size statistics for a table that is cheap to rescan."""
        payload = _payload_bytes(F.struct(*table.columns), table.schema)
        if payload is None:
            return cls(table, table.count(), 0)
        return cls(
            table, *table.agg(F.count("*"), F.zeroifnull(F.sum(payload))).first()
        )

    @property
    def is_small(self) -> bool:
        """Whether ``join`` broadcasts the table, which avoids shuffling the other side."""
        return self.rows <= MAX_BROADCAST_ROWS and self.payload <= MAX_BROADCAST_BYTES

    def join(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a large fact table with skewed keys to this lookup table.

        Uses a broadcast join if the lookup is within the row and byte limits, and a salted shuffle
        join otherwise. The salt includes the source partition ID, so even duplicate rows are spread
        across partitions.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return facts.join(F.broadcast(self.table), join_keys, how)
        num_salts = max(
            MIN_JOIN_SALTS, math.isqrt(get_shuffle_partitions(facts.sparkSession))
        )
        salt = F.pmod(F.hash(F.spark_partition_id(), *facts.columns), F.lit(num_salts))
        salted_lookup = self.table.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return (
            facts.withColumn("_salt", salt)
            .join(salted_lookup, [*join_keys, "_salt"], how)
            .drop("_salt")
        )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    max_lookup_rows: int,
    how: str = "inner",
    payload: int | None = None,
) -> DataFrame:
    """Apply ``Lookup.join`` to a lookup table known to have at most ``max_lookup_rows`` rows.

    If it has variable-length columns and no ``payload`` bound is given, it is materialized and
    measured first.
    """
    if (
        payload is None
        and _payload_bytes(F.struct(*lookup.columns), lookup.schema) is not None
    ):
        measured = Lookup.of(lookup)
        lookup, payload = measured.table, measured.payload
    return Lookup(lookup, max_lookup_rows, payload or 0).join(facts, on, how)


def number_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copy`` column that numbers duplicate rows from 0, making every row unique.

    Duplicates are aggregated to a count before the shuffle, and large counts are exploded across
    multiple tasks. The result does not depend on the order, files or splits of the input.
    """
    return explode_counts(count_by(rows, rows.columns, "_copies"), "_copies")


def explode_counts(counts: DataFrame, count_col: str, skewed: bool = True) -> DataFrame:
    """Explode a positive ``count_col`` into that many rows, numbered from 0 in ``copy``.

    Large counts are split across tasks. If ``skewed`` is false, this step is skipped and the input
    is scanned only once.
    """
    copies = F.col(count_col)
    chunks = counts.withColumn("_start", F.lit(0))
    if skewed:
        offsets = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_CHUNK)))
        skewed_chunks = counts.filter(copies > COPIES_PER_CHUNK).withColumn(
            "_start", offsets
        )
        repartitioned = skewed_chunks.repartition(
            get_shuffle_partitions(counts.sparkSession), "_start"
        )
        chunks = chunks.filter(copies <= COPIES_PER_CHUNK).union(repartitioned)
    copy_indices = F.sequence(
        "_start", F.least(F.col("_start") + COPIES_PER_CHUNK, copies) - 1
    )
    return chunks.withColumn("copy", F.explode(copy_indices)).drop(count_col, "_start")


def has_skewed_counts(counts: DataFrame, count_col: str) -> bool:
    """Return whether any count is too large to explode in a single task."""
    return not counts.filter(F.col(count_col) > COPIES_PER_CHUNK).isEmpty()


def count_by(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Count rows per key. With no keys, return one row with the total count."""
    return rows.groupBy(*keys).agg(F.count("*").alias(name))


def count_distinct_by(
    rows: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the exact number of distinct non-null values per key.

    Spark first shuffles on key and value together, so a hot key is spread over all tasks.
    """
    return rows.groupBy(*keys).agg(F.count_distinct(value).alias(name))


def ratio_of_sums(
    rows: DataFrame, keys: Sequence[str], numerator: str, denominator: str
) -> DataFrame:
    """Return ``n_rows``, both column sums and their ratio (``rate``) per key.

    The sums keep their input column names. Unlike a mean of per-row ratios, the rate weights each
    row by its denominator.
    """
    numerator_sum = F.sum(numerator)
    denominator_sum = F.sum(denominator)
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        snap_to_zero(numerator_sum).alias(numerator),
        snap_to_zero(denominator_sum).alias(denominator),
        safe_divide(numerator_sum, denominator_sum).alias("rate"),
    )


def add_to_totals(totals: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Return updated totals for the keys in ``increments``, summing every non-key column."""
    measures = [name for name in increments.columns if name != key]
    # Materialize so Spark knows the size and can broadcast a small key set instead of shuffling
    # the stored totals.
    increments = materialize(increments, "increments")
    affected_totals = totals.join(increments.select(key), key, "left_semi")
    return (
        affected_totals.unionByName(increments)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
