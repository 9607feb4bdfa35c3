"""Skew-resistant exact deduplication using only built-in functions.

Duplicates are aggregated in three stages. Each stage groups by both the full text and its digest,
so a hash collision never merges different texts:

1. each task aggregates its own partition (Spark's partial aggregation);
2. partial results are merged by salt (the partition id modulo ``salts``);
3. the per-salt results, at most ``salts`` per text, are merged.

Texts are compared without normalization, except that null equals the empty string. The largest
``doc_id`` in each group is kept, with null ids ranking lowest. Empty input yields an empty result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import (
    build_metadata_struct,
    join_salted,
    quoted,
    aggregate_salt_bitmask,
)
from tallyline.sources.workspace import materialize

Digest = Callable[[Column], Column]

DEDUP_SALT_BUCKETS = 128


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def find_duplicate_groups(
    docs: DataFrame, digest: Digest = sha256, salts: int = DEDUP_SALT_BUCKETS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text ``digest`` per document.

    Rows with the same id and text are reported once, but each counts towards ``group_size``.
    Other columns are ignored.
    """
    hashed_df = _hash_texts(docs, digest, F.col("doc_id"))
    groups = _aggregate_by_text(
        hashed_df,
        salts,
        keep_id=(F.max("doc_id"), F.max("keep_id")),
        group_size=(F.count("*"), F.sum("group_size")),
        salts=(aggregate_salt_bitmask("doc_id"), F.bit_or("salts")),
    )
    # The text is only needed as a join key when a digest maps to more than one text.
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(
        groups.withColumn("text", F.when(has_collision, F.col("text"))), "copies"
    )
    noncolliding_groups = groups.filter("text IS NULL").drop("text")
    colliding_groups = groups.filter("text IS NOT NULL")
    members = join_salted(
        hashed_df.drop("text").distinct(), noncolliding_groups, ["digest"], "doc_id"
    )
    if not colliding_groups.isEmpty():
        colliding_members = join_salted(
            hashed_df.distinct(), colliding_groups, ["digest", "text"], "doc_id"
        )
        members = members.unionByName(colliding_members.drop("text"))
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, digest: Digest = sha256, salts: int = DEDUP_SALT_BUCKETS
) -> DataFrame:
    """Return one row per distinct text, preserving all columns regardless of their names.

    The row with the largest id is kept, with ties broken by the other columns. Identical rows are
    collapsed into one.
    """
    metadata = build_metadata_struct(docs)
    is_text_null = F.col("text").isNull()
    hashed_df = _hash_texts(
        docs,
        digest,
        F.struct(metadata.alias("others"), is_text_null.alias("no_text")).alias("row"),
        F.struct("doc_id", F.to_json(metadata), is_text_null).alias("rank"),
    )
    top_row = F.max_by("row", "rank")
    max_rank = F.max("rank")
    deduplicated_df = _aggregate_by_text(
        hashed_df, salts, row=(top_row, top_row), rank=(max_rank, max_rank)
    )
    text = F.when(~F.col("row.no_text"), F.col("text")).alias("text")
    return deduplicated_df.select("row.others.*", text).select(
        *map(quoted, docs.columns)
    )


def _hash_texts(docs: DataFrame, digest: Digest, *extra_columns: Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(digest(text).alias("digest"), text.alias("text"), *extra_columns)


def _aggregate_by_text(
    df: DataFrame, salts: int, /, **aggregations: tuple[Column, Column]
) -> DataFrame:
    """Aggregate to one row per text. Each aggregation is a (partial, merge) pair of expressions."""
    salted_df = df.withColumn("salt", F.spark_partition_id() % salts)
    partial_df = salted_df.groupBy("digest", "salt", "text").agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregations.items())
    )
    return (
        partial_df.repartition("digest")
        .groupBy("digest", "text")
        .agg(*(merge_agg.alias(name) for name, (_, merge_agg) in aggregations.items()))
    )
