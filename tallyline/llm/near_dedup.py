"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Two documents match if their shingle sets meet the Jaccard threshold. Every matching pair that
shares a band ends up in the same connected component, without enumerating each bucket's pairs:

1. Deduplicate identical texts, keeping the smallest id.
2. Compare each document with the leader (smallest id) of each of its buckets; a bucket's other
   members are its followers. This takes linear time and connects large groups in one pass.
3. Where a leader's followers still span several components, prune those that share too few
   shingles with other components to match even the smallest possible candidate. This eliminates
   the oversized buckets caused by boilerplate or templated text.
4. Compare the remaining followers pairwise, skipping pairs within the largest component, in tiles
   of bounded size that return only a spanning forest. Neither pruning step can lose a connection.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    to_list_array,
    sanitize_text,
    find_run_boundaries,
    slice_text_batches,
)
from tallyline.llm.components import find_connected_components, find_component_roots
from tallyline.llm.shingles import ShingleSets, compute_band_keys
from tallyline.llm.tables import (
    join_salted,
    aggregate_salt_bitmask,
    with_group_aggregates,
)
from tallyline.operators.relational import MAX_BROADCAST_ROWS, repartition_if_small
from tallyline.session import get_shuffle_partitions
from tallyline.sources.workspace import materialize

_TILE_KEYS = ["leader", "left_block", "right_block"]
# Sentinel id for the block that contains only the leader.
_LEADER_BLOCK = -1
# Smaller tiles balance better across tasks, and each leader tile replicates only the leader's text.
_TILES_PER_BLOCK = 10


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-8.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 4
    # Approximate size limits for one side of a tile; whichever is reached first applies.
    block_shingles: int = 400_000
    block_documents: int = 400


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's component. The full text is split on ASCII
    whitespace, with A-Z lowercased. Null texts and texts without words have no shingles and never
    match. Rows that share an id are treated as one document with the matches of all those rows.
    Rows with a null id are never matched and always kept. Other columns are ignored, and empty
    input produces an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    sketches = materialize(
        _compute_sketches(repartition_if_small(texts), similarity), "sketches"
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_duplicates = with_group_aggregates(
        valid_sketches.select("digest", "doc_id"),
        "digest",
        "doc_id",
        F.col("size") > 1,
        parent=F.min("doc_id"),
        size=F.count("*"),
    ).filter("doc_id > parent")

    followers = materialize(
        _assign_bucket_leaders(valid_sketches, similarity), "followers"
    )
    candidate_ids = followers.select(
        F.explode(F.array("doc_id", "leader")).alias("doc_id")
    )
    texts = materialize(
        _filter_by_doc_ids(texts, candidate_ids, "left_semi").distinct(), "candidates"
    )
    leader_edges = _verify(_build_leader_tiles(followers), texts, similarity)
    parents = find_connected_components(
        exact_duplicates.select("doc_id", "parent").union(leader_edges)
    )

    unresolved = materialize(
        _find_unresolved_followers(followers, parents), "unsettled"
    )
    if not unresolved.isEmpty():
        tiles = _build_follower_tiles(
            materialize(
                _filter_by_shingle_overlap(unresolved, texts, similarity), "open"
            )
        )
        parents = find_connected_components(
            parents.union(_verify(tiles, texts, similarity))
        )

    component_id = F.coalesce("parent", "doc_id").alias("component_id")
    return sketches.join(parents, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id, F.col("parent").isNull().alias("kept")
    )


def drop_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the unmodified rows that ``find_near_duplicate_groups`` marks as ``kept``."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return _filter_by_doc_ids(rows, duplicates, "left_anti").select("row.*")


def _filter_by_doc_ids(rows: DataFrame, doc_ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, broadcasting small id sets to avoid shuffling text."""
    distinct_ids = materialize(doc_ids.select("doc_id").distinct(), "ids")
    num_ids = distinct_ids.count()
    return rows.join(
        F.broadcast(distinct_ids) if num_ids <= MAX_BROADCAST_ROWS else distinct_ids,
        "doc_id",
        how,
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = similarity.bands
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
            band_keys = compute_band_keys(
                shingle_sets.sketches(bands * similarity.band_rows), bands
            )
            buckets = to_list_array(
                band_keys.ravel(), np.arange(len(batch) + 1) * bands
            )
            doc_sizes = batch.select(["doc_id", "digest"]).append_column(
                "n_shingles", shingle_sets.sizes
            )
            yield doc_sizes.append_column("buckets", buckets)

    schema = "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>"
    return texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(
        sketch_batches, schema
    )


def _assign_bucket_leaders(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each distinct text with each ``leader`` of its buckets. ``load`` is its size in blocks."""
    deduplicated = sketches.groupBy("digest", "n_shingles", "buckets").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = deduplicated.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    candidates = with_group_aggregates(
        members,
        "bucket",
        "doc_id",
        F.col("size") > 1,
        leader=F.min("doc_id"),
        size=F.count("*"),
    )
    load = F.greatest(
        F.col("n_shingles") / similarity.block_shingles,
        F.lit(1 / similarity.block_documents),
    )
    # Decimal sums are order-independent, so block assignment is deterministic across task retries.
    load = load.cast("decimal(18, 9)").alias("load")
    return (
        candidates.filter("doc_id > leader").select("leader", "doc_id", load).distinct()
    )


def _assign_block(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader"), blocks)


def _build_leader_tiles(followers: DataFrame) -> DataFrame:
    """Build tiles that each pair a leader with one block of its followers."""
    num_blocks = F.ceil(_TILES_PER_BLOCK * F.sum("load")).cast("long")
    members = with_group_aggregates(followers, "leader", "doc_id", blocks=num_blocks)
    leader_block = F.lit(_LEADER_BLOCK).cast("long")
    block = _assign_block(F.col("blocks"))
    right = members.select("leader", leader_block, block, block, "doc_id").toDF(
        *_TILE_KEYS, "block", "doc_id"
    )
    return right.union(
        right.select(*_TILE_KEYS).distinct().select(*_TILE_KEYS, leader_block, "leader")
    )


def _find_unresolved_followers(followers: DataFrame, parents: DataFrame) -> DataFrame:
    """Return all followers of leaders whose followers span more than one ``component``."""
    members = followers.join(parents, "doc_id", "left")
    members = members.withColumn("component", F.coalesce("parent", "doc_id")).drop(
        "parent"
    )
    spans_components = F.min("component") < F.max("component")
    return with_group_aggregates(
        members, "leader", "doc_id", F.col("mixed"), mixed=spans_components
    )


def _filter_by_shingle_overlap(
    followers: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep followers that share enough shingles with other components for a match to be possible.

    The required overlap grows with the size of both sets. The smaller set of a matching pair must
    therefore meet the bound for a set of its own size, and the larger one must meet the bound for
    the smallest such set with the same leader.
    """

    def meets_overlap_bound(other_size: Column) -> Column:
        combined_size = F.col("n_shingles") + other_size
        return (100 + similarity.percent) * F.col(
            "shared"
        ) >= similarity.percent * combined_size

    counts = _count_shared_shingles(
        followers.select("doc_id", "component").distinct(), texts, similarity
    )
    candidates = counts.filter(meets_overlap_bound(F.col("shared")))
    candidates = materialize(followers.join(candidates, "doc_id"), "hopeful")
    size = F.col("n_shingles")
    min_size = F.col("smallest")
    min_size_agg = F.min(F.when(meets_overlap_bound(size), size))
    with_min_size = with_group_aggregates(
        candidates, "leader", "doc_id", min_size.isNotNull(), smallest=min_size_agg
    )
    return (
        with_min_size.filter(meets_overlap_bound(min_size))
        .select(*followers.columns)
        .distinct()
    )


def _count_shared_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Count how many of each member's ``n_shingles`` are ``shared`` with other components."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
            rows = batch.select(["doc_id", "component"]).append_column(
                "n_shingles", shingle_sets.sizes
            )
            rows = rows.take(np.repeat(np.arange(len(batch)), shingle_sets.sizes))
            yield rows.append_column("shingle", shingle_sets.hashes().view(np.int64))

    schema = "doc_id bigint, component bigint, n_shingles bigint, shingle bigint"
    shingles = members.join(texts, "doc_id").mapInArrow(explode_shingles, schema)
    spans_components = F.min("component") < F.max("component")
    shared_shingles = with_group_aggregates(
        shingles, "shingle", "doc_id", F.col("mixed"), mixed=spans_components
    )
    return shared_shingles.groupBy("doc_id", "n_shingles").agg(
        F.count("*").alias("shared")
    )


def _build_follower_tiles(followers: DataFrame) -> DataFrame:
    """Pair each leader's blocks, skipping pairs within its largest (``main``) component."""
    components = followers.groupBy("leader", "component").agg(
        F.sum("load").alias("load"), aggregate_salt_bitmask("doc_id").alias("salts")
    )
    leader_stats = components.groupBy("leader").agg(
        F.max(F.struct("load", "component"))["component"].alias("main"),
        F.max("load").alias("main_load"),
        (F.sum("load") - F.max("load")).alias("other_load"),
        F.bit_or("salts").alias("salts"),
    )
    leader_stats = materialize(leader_stats.filter("other_load > 0"), "crowds")
    members = join_salted(followers, leader_stats, ["leader"], "doc_id")
    splits = _choose_splits_per_block(leader_stats)
    # Blocks outside the main component are numbered first.
    in_main = F.col("component") == F.col("main")
    main_blocks, other_blocks = (
        F.ceil(splits * F.col(name)).cast("long")
        for name in ("main_load", "other_load")
    )
    block = F.when(in_main, other_blocks + _assign_block(main_blocks)).otherwise(
        _assign_block(other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    paired = members.select(
        "*", block.alias("block"), F.explode(partner_blocks).alias("partner")
    )
    block_pair = F.least("block", "partner"), F.greatest("block", "partner")
    return paired.select("leader", *block_pair, "block", "doc_id").toDF(
        *_TILE_KEYS, "block", "doc_id"
    )


def _choose_splits_per_block(leader_stats: DataFrame) -> int:
    """Choose just enough splits to avoid idle tasks, since smaller tiles replicate more text."""
    main_load, other_load = (
        F.col(name).cast("double") for name in ("main_load", "other_load")
    )
    full_tiles = (
        leader_stats.agg(F.sum(other_load * (main_load + other_load / 2))).first()[0]
        or math.inf
    )
    target_splits = math.sqrt(
        get_shuffle_partitions(leader_stats.sparkSession) / full_tiles
    )
    return min(max(math.ceil(target_splits), 1), _TILES_PER_BLOCK)


def _verify(tiles: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compare each tile's two sides by exact Jaccard similarity and return a spanning forest."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            yield _link_tiles(batch, similarity)

    tile_texts = (
        tiles.join(texts, "doc_id")
        .repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "doc_id")
    )
    return tile_texts.mapInArrow(verify_batches, "doc_id bigint, parent bigint")


def _find_tile_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    return find_run_boundaries(*(batch[name].to_numpy() for name in _TILE_KEYS))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans multiple batches. The input must be sorted by tile."""
    pending: list[pa.RecordBatch] = []
    for batch in slice_text_batches(batches):
        rows = pa.concat_batches([*pending, batch])
        if last_tile_start := _find_tile_boundaries(rows)[-2]:
            yield rows.slice(0, last_tile_start)
        pending = [rows.slice(last_tile_start)]
    yield from pending


def _link_tiles(batch: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shingle_sets = ShingleSets(batch["text"], similarity.shingle_words)
    on_left, on_right = (
        batch[side].to_numpy() == batch["block"].to_numpy() for side in _TILE_KEYS[1:]
    )
    ids = batch["doc_id"].to_numpy()
    roots = np.arange(len(batch))
    boundaries = _find_tile_boundaries(batch)
    for start, end in zip(boundaries[:-1], boundaries[1:]):
        left = np.flatnonzero(on_left[start:end])
        right = np.flatnonzero(on_right[start:end])
        if len(left) and len(right):
            intersection = shingle_sets.overlaps(start + left, start + right)
            union = (
                shingle_sets.sizes[start + left, None]
                + shingle_sets.sizes[start + right]
                - intersection
            )
            left_matches, right_matches = np.nonzero(
                100 * intersection >= similarity.percent * union
            )
            roots[start:end] = start + find_component_roots(
                end - start, left[left_matches], right[right_matches]
            )
    has_parent = ids != ids[roots]
    return pa.record_batch(
        {"doc_id": ids[has_parent], "parent": ids[roots[has_parent]]}
    )
