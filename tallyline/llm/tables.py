"""Skew-resistant DataFrame operations for tables where one key has a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each salt takes one bit of a long. Adaptive query execution splits any remaining skewed partitions.
NUM_SALT_BUCKETS = 64


def quoted(name: str) -> Column:
    """Return the column with exactly this name, escaping any special characters."""
    return F.col("`" + name.replace("`", "``") + "`")


def build_metadata_struct(docs: DataFrame) -> Column:
    """Build a struct of all columns except ``text``."""
    return F.struct(*(quoted(name) for name in docs.columns if name != "text"))


def build_row_key(docs: DataFrame) -> Column:
    """Build a sortable, non-null key (``doc_id``, content hash) identifying each distinct row."""
    content_hash = F.xxhash64("text", F.to_json(build_metadata_struct(docs)))
    # Match the type as read from a table. Otherwise a join would add a cast and a second shuffle.
    return (
        F.struct("doc_id", content_hash)
        .cast("struct<doc_id: bigint, content: bigint>")
        .alias("key")
    )


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Return each distinct row as a ``row`` struct with its ``key``, partitioned by that key."""
    return docs.select(build_row_key(docs), F.struct("*").alias("row")).dropDuplicates(
        ["key"]
    )


def aggregate_salt_bitmask(salt_by: str) -> Column:
    """Aggregate the salts of a group's rows into a bitmask for ``join_salted``."""
    return F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _compute_salt(salt_by))
    )


def join_salted(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Join ``df`` to ``groups`` on salted join keys.

    ``groups`` must have one row per group and a ``salts`` column from ``aggregate_salt_bitmask``.
    A hot key's rows are spread across all salts, while a single-row group is not replicated.
    """
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.getbit("salts", salt) == 1)
    replicated = groups.withColumn("_salt", F.explode_outer(used_salts)).drop("salts")
    return (
        df.withColumn("_salt", _compute_salt(salt_by))
        .join(replicated, [*keys, "_salt"])
        .drop("_salt")
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without shuffling a whole group to one task.

    If ``having`` is given, keep only rows from groups whose aggregates satisfy it.
    """
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    groups = df.groupBy(key).agg(
        aggregate_salt_bitmask(salt_by).alias("salts"), *agg_exprs
    )
    return join_salted(
        df, groups if having is None else groups.filter(having), [key], salt_by
    )


def _compute_salt(salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALT_BUCKETS)).cast("int")
