"""A hierarchical navigable small world (HNSW) graph for inner product search within one shard.

Based on Malkov and Yashunin, "Efficient and Robust Approximate Nearest Neighbor Search Using
Hierarchical Navigable Small World Graphs", 2018. Searches and insertions are batched so that all
work is vectorized. Graph traversal uses single precision, so callers that need exact scores must
rescore the returned nodes.
"""

from typing import NamedTuple

import numpy as np

from tallyline.llm.batches import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_boundaries,
)

NO_NODE = -1
WAVE = 256
# Number of top-scoring unexpanded nodes that a search expands per iteration.
STRIDE = 4
# Number of vectors fetched at a time, sized to fit in the CPU cache.
FETCH = 2048


class Beam(NamedTuple):
    """Candidate nodes and scores for each query, sorted best first and padded with ``NO_NODE``."""

    nodes: np.ndarray
    scores: np.ndarray


class SmallWorld:
    """An HNSW graph with nodes numbered in descending level order.

    Every layer therefore holds a prefix of the nodes, and node 0 is the entry point. A layer is a
    fixed-width adjacency array: ``2 * degree`` neighbours per node in the bottom layer and
    ``degree`` in the upper layers.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, degree: int):
        self._levels, self._degree = levels, degree
        scale = np.median(np.abs(vectors).max(axis=1))
        self._vectors = (vectors / scale).clip(-1e15, 1e15).astype(np.float32)
        self._layers = [
            np.full(
                ((levels >= level).sum(), degree if level else 2 * degree),
                NO_NODE,
                np.int32,
            )
            for level in range(levels[0] + 1)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "SmallWorld":
        """Build a graph from one or more vectors, which should be distinct and in random order."""
        size = len(vectors)
        levels = (np.log(size / np.arange(1, size + 1)) / np.log(degree)).astype(
            np.int64
        )
        graph = cls(vectors, levels, degree)
        num_inserted = 1
        while num_inserted < size:
            end = min(
                num_inserted + WAVE,
                2 * num_inserted,
                len(graph._layers[levels[num_inserted]]),
            )
            graph._insert(np.arange(num_inserted, end), beam_width)
            num_inserted = end
        return graph

    @classmethod
    def unflatten(
        cls,
        vectors: np.ndarray,
        neighbours: np.ndarray,
        offsets: np.ndarray,
        degree: int,
    ) -> "SmallWorld":
        """Reconstruct a graph from the output of ``flatten``."""
        graph = cls(vectors, np.diff(offsets) // degree - 2, degree)
        for layer, indices in zip(graph._layers, graph._cells(offsets)):
            layer[:] = neighbours[indices]
        return graph

    def flatten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's neighbours across layers, bottom layer first, and per-node offsets."""
        offsets = lengths_to_offsets((self._levels + 2) * self._degree)
        neighbours = np.empty(offsets[-1], np.int32)
        for layer, indices in zip(self._layers, self._cells(offsets)):
            neighbours[indices] = layer
        return neighbours, offsets

    def search(self, queries: np.ndarray, beam_width: int) -> Beam:
        """Return the top ``beam_width`` nodes found for each of up to ``WAVE`` queries.

        Each query's scores are proportional to its true inner products.
        """
        queries = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
            np.float32
        )
        return self._explore(queries, self._descend(queries, 0), 0, beam_width)

    def _cells(self, offsets: np.ndarray) -> list[np.ndarray]:
        layer_offsets = lengths_to_offsets([layer.shape[1] for layer in self._layers])
        return [
            offsets[: len(layer), None] + layer_offset + np.arange(layer.shape[1])
            for layer, layer_offset in zip(self._layers, layer_offsets)
        ]

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        """Greedily search the layers above ``level`` to find an entry point for each query."""
        entry_points = np.zeros(len(queries), np.int32)
        for upper_level in range(len(self._layers) - 1, level, -1):
            entry_points = self._explore(queries, entry_points, upper_level, 1).nodes[
                :, 0
            ]
        return entry_points

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, level: int, beam_width: int
    ) -> Beam:
        """Run a beam search on one layer until every node in each beam has been expanded."""
        layer = self._layers[level]
        # One row of visited flags per query, with a leading sentinel slot for NO_NODE.
        visited = np.zeros(len(queries) * (len(layer) + 1), bool)
        row_offsets = np.arange(len(queries))[:, None] * (len(layer) + 1) + 1
        visited[row_offsets + NO_NODE] = visited[
            row_offsets + entry_points[:, None]
        ] = True
        beams = np.full(
            (len(queries), beam_width),
            _pack_sort_keys(np.float32([-np.inf]), np.int32([NO_NODE])),
        )
        beams[:, :1] = _pack_sort_keys(
            self._score(queries, entry_points[:, None]), entry_points[:, None]
        )
        while len(rows := np.flatnonzero(np.bitwise_or.reduce(beams, axis=1) & 1)):
            active, discovered = beams[rows], []
            unexpanded = (active & 1).astype(bool)
            for _ in range(min(STRIDE, beam_width)):
                best = np.arange(len(rows)), unexpanded.argmax(axis=1)
                unexpanded[best] = False
                active[best] &= ~1
                neighbours = layer.take(_unpack_sort_keys(active[best]).nodes, axis=0)
                flag_indices = row_offsets[rows] + neighbours
                discovered.append(
                    np.where(visited.take(flag_indices), NO_NODE, neighbours)
                )
                visited[flag_indices] = True
            candidates = np.sort(np.hstack(discovered), axis=1)
            candidates = candidates[:, (candidates != NO_NODE).any(axis=0).argmax() :]
            merged = np.hstack(
                [
                    active,
                    _pack_sort_keys(self._score(queries[rows], candidates), candidates),
                ]
            )
            beams[rows] = np.sort(merged, axis=1)[:, :beam_width]
        return _unpack_sort_keys(beams)

    def _score(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every node in its row of ``nodes``."""
        scores = np.empty(nodes.shape, np.float32)
        chunk_size = FETCH // nodes.shape[1] + 1
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(nodes), chunk_size)
        ):
            vectors = self._vectors.take(nodes[chunk], axis=0, mode="clip")
            scores[chunk] = (vectors @ queries[chunk, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, scores)

    def _insert(self, new_nodes: np.ndarray, beam_width: int) -> None:
        """Link a batch of new nodes with the same level to the graph and to each other."""
        queries = self._vectors[new_nodes]
        level = self._levels[new_nodes[0]]
        peers = np.where(np.eye(len(new_nodes), dtype=bool), NO_NODE, new_nodes)
        peer_scores = np.where(peers == NO_NODE, -np.inf, queries @ queries.T)
        entry_points = self._descend(queries, level)
        for current_level in range(level, -1, -1):
            beam = self._explore(queries, entry_points, current_level, beam_width)
            candidates = _select_top_k(
                np.hstack([beam.nodes, peers]),
                np.hstack([beam.scores, peer_scores]),
                beam_width,
            )
            layer = self._layers[current_level]
            neighbours = self._diverse(candidates, self._degree)
            layer[new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(
                layer, np.repeat(new_nodes, neighbours.shape[1]), neighbours.ravel()
            )
            entry_points = beam.nodes[:, 0]

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges and prune neighbour lists that exceed the layer's maximum degree."""
        missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(missing)[np.argsort(targets[missing], kind="stable")]
        boundaries = find_run_boundaries(targets[order])
        max_degree = layer.shape[1]
        unique_targets = targets[order[boundaries[:-1]]]
        rows = offsets_to_row_indices(boundaries)
        new_neighbours = np.full(
            (len(unique_targets), np.diff(boundaries).max(initial=1)), NO_NODE
        )
        new_neighbours[rows, np.arange(len(order)) - boundaries[rows]] = sources[order]
        candidates = np.sort(
            np.hstack([layer[unique_targets], new_neighbours]), axis=1
        )[:, ::-1]
        layer[unique_targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for chunk in (
            overflow_rows[i : i + WAVE] for i in range(0, len(overflow_rows), WAVE)
        ):
            scores = self._score(
                self._vectors[unique_targets[chunk]], candidates[chunk]
            )
            layer[unique_targets[chunk]] = self._diverse(
                _select_top_k(candidates[chunk], scores, 2 * max_degree), max_degree
            )

    def _diverse(self, candidates: Beam, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours using the HNSW diversity heuristic.

        Prefer candidates that are closer to the node than to any higher-ranked preferred candidate.
        """
        vectors = self._vectors[candidates.nodes]
        dominates = (
            vectors @ vectors.transpose(0, 2, 1).copy() > candidates.scores[:, None, :]
        )
        pruned = candidates.nodes == NO_NODE
        for rank in range(candidates.nodes.shape[1]):
            lower_ranked = slice(rank + 1, None)
            pruned[:, lower_ranked] |= (
                dominates[:, rank, lower_ranked] & ~pruned[:, rank, None]
            )
        order = np.argsort(pruned, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates.nodes, order, axis=1)


def _pack_sort_keys(scores: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Pack the score, node id and an unexpanded flag into integers that sort best first."""
    ordinal = _flip_negatives((-scores).view(np.int32)).astype(np.int64)
    return ordinal << 32 | ((nodes - NO_NODE) << 1 | (nodes != NO_NODE))


def _unpack_sort_keys(packed: np.ndarray) -> Beam:
    scores = -_flip_negatives((packed >> 32).astype(np.int32)).view(np.float32)
    return Beam((packed.astype(np.int32) >> 1) + NO_NODE, scores)


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    """Convert float bit patterns to integers with the same sort order, or back again."""
    return bits ^ (bits >> 31 & 0x7FFFFFFF)


def _select_top_k(nodes: np.ndarray, scores: np.ndarray, k: int) -> Beam:
    order = np.arange(len(nodes))[:, None], np.argsort(-scores, axis=1)[:, :k]
    return Beam(nodes[order], scores[order])
