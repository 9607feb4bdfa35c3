"""Approximate maximum inner product search with one small-world graph per shard.

Vectors are hash-partitioned by id and value into shards of bounded size, so duplicates and
clusters are spread evenly. The index is a Parquet table with one row per node, storing the node's
neighbours across all layers as one flat array. Queries run against every shard in blocks, and the
per-shard results are merged.

Rows with a null id are dropped, as are vectors that are null, empty, all zero or have a null or
non-finite component. Only vectors of the same dimension are compared. Other columns are ignored,
and empty inputs give empty results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    find_run_boundaries,
    unpack_lists,
)
from tallyline.llm.small_world import NO_NODE, WAVE, SmallWorld
from tallyline.operators.ranking import top_k_per_group
from tallyline.sources.workspace import write_table

ROWS_PER_SHARD = 16_384
QUERIES_PER_BLOCK = 16_384
GRAPH_DEGREE = 16
BUILD_BEAM_WIDTH = 96
SEARCH_BEAM_WIDTH = 256

_INDEX_SCHEMA = (
    "size int, shard int, degree int, node int, "
    "vec_ids array<bigint>, vector array<double>, neighbours array<int>"
)
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


def build_index(
    embeddings: DataFrame,
    path: str,
    shard_rows: int = ROWS_PER_SHARD,
    degree: int = GRAPH_DEGREE,
    beam_width: int = BUILD_BEAM_WIDTH,
) -> DataFrame:
    """Index each ``embedding`` by ``vec_id``, write the index to a new directory and return it.

    Identical vectors within a shard share one node, so a search cannot get stuck among duplicates.
    Duplicate rows are indexed once.
    """

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard.sort_by("vec_id"), degree, beam_width)

    num_shards = max(1, -(-embeddings.count() // shard_rows))
    sharded = (
        _select_valid_vectors(embeddings)
        .distinct()
        .withColumn("shard", _assign_hash_bucket(num_shards))
    )
    return write_table(
        _partition_by_group(sharded, "shard", num_shards).applyInArrow(
            build, _INDEX_SCHEMA
        ),
        path,
    )


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """Load an index written by ``build_index``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def find_nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam_width: int = SEARCH_BEAM_WIDTH,
    exclude_self: bool = True,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the approximate top ``k`` matches for each query, breaking ties by smaller id.

    Queries have the same schema as the indexed embeddings. The result has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, the exact inner product in double precision. With
    ``exclude_self``, a query never matches its own id. If a query id or indexed id has several
    vectors, the highest score is used.
    """

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            shard.sort_by("node"),
            query_block,
            k,
            max(beam_width, 2 * k + 2),
            exclude_self,
        )

    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, -(-queries.count() // block_queries))
    # The "visit" column is the partition id of one (shard, query block) pair.
    num_partitions = num_shards * num_blocks
    first_partition = F.col("shard") * num_blocks
    shard_partitions = F.sequence(first_partition, first_partition + num_blocks - 1)
    block_partitions = F.sequence(
        _assign_hash_bucket(num_blocks), F.lit(num_partitions - 1), F.lit(num_blocks)
    )
    grouped_nodes, grouped_queries = (
        _partition_by_group(
            df.withColumn("visit", F.explode(partition_ids)), "visit", num_partitions
        )
        for df, partition_ids in (
            (index, shard_partitions),
            (_select_valid_vectors(queries).distinct(), block_partitions),
        )
    )
    hits = grouped_nodes.cogroup(grouped_queries).applyInArrow(search, _HITS_SCHEMA)
    hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_hits = top_k_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _assign_hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets)).cast("int")


def _partition_by_group(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Repartition by an explicit partition id, then group by vector dimension and that id.

    Graphs are small but CPU-intensive, so size- or hash-based partitioning would skew the tasks.
    """
    return df.repartitionById(num_partitions, partition_col).groupBy(
        "size", partition_col
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("size"),
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return unpack_lists(table["vector"])[0].reshape(len(table), -1)


def _build_shard(shard: pa.Table, degree: int, beam_width: int) -> pa.Table:
    unique_vectors, inverse = np.unique(_to_matrix(shard), axis=0, return_inverse=True)
    num_nodes, dim = unique_vectors.shape
    permutation = np.random.default_rng(num_nodes).permutation(num_nodes)
    nodes = np.argsort(permutation)[inverse.ravel()]
    vectors = unique_vectors[permutation]
    graph = SmallWorld.build(vectors, degree, beam_width)
    ids = shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
    return pa.table(
        {
            "size": shard["size"][:num_nodes],
            "shard": shard["shard"][:num_nodes],
            "degree": np.full(num_nodes, degree, np.int32),
            "node": np.arange(num_nodes, dtype=np.int32),
            "vec_ids": to_list_array(ids, lengths_to_offsets(np.bincount(nodes))),
            "vector": to_list_array(vectors.ravel(), np.arange(num_nodes + 1) * dim),
            "neighbours": to_list_array(*graph.flatten()),
        }
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(query_block):
        vectors = _to_matrix(shard)
        degree = shard["degree"][0].as_py()
        graph = SmallWorld.unflatten(
            vectors, *unpack_lists(shard["neighbours"]), degree
        )
        ids, id_offsets = unpack_lists(shard["vec_ids"])
        for batch in (
            query_block.slice(start, WAVE) for start in range(0, len(query_block), WAVE)
        ):
            queries = _to_matrix(batch)
            query_ids = batch["vec_id"].to_numpy()
            beam = graph.search(queries, beam_width)
            # Only the top k + 1 nodes, and those within rounding error of them, are candidates.
            threshold = beam.scores[:, k] - 1e-4 * np.abs(beam.scores[:, [0, k]]).max(
                axis=1
            )
            is_candidate = (beam.nodes != NO_NODE) & (beam.scores >= threshold[:, None])
            rows = np.nonzero(is_candidate)[0]
            nodes = beam.nodes[is_candidate]
            # Sum left to right so identical vectors get exactly the same score in every shard.
            scores = np.cumsum(queries[rows] * vectors[nodes], axis=1)[:, -1]

            counts = np.minimum(np.diff(id_offsets)[nodes], k + 1)
            hits = ids[concat_ranges(id_offsets[nodes], counts)]
            rows = np.repeat(rows, counts)
            scores = np.repeat(scores, counts)
            order = np.lexsort((hits, -scores, rows))
            if exclude_self:
                order = order[hits[order] != query_ids[rows[order]]]
            boundaries = find_run_boundaries(rows[order])
            order = order[
                np.arange(len(order)) - boundaries[offsets_to_row_indices(boundaries)]
                < k
            ]
            results.append((query_ids[rows[order]], hits[order], scores[order]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
