"""Brute-force Python reference implementations of the library's Spark computations."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def terms(text: str) -> list[str]:
    return [token.lower() for token in re.findall("[A-Za-z]+", text)]


def parse_article(line: str) -> tuple[str, str] | None:
    matches = [re.search(marker, line) for marker in ('id="', '" url=', '">')]
    if None in matches:
        return None
    id_start, id_end, body_start = matches
    return (
        line[id_start.end() : id_end.start()],
        line[body_start.end() : max(len(line) - 6, 0)],
    )


class Index:
    """A TF-IDF matrix with one row per indexed article, ordered by document ID."""

    def __init__(self, lines: list[str], size: int = 20_000):
        counts_by_doc = defaultdict(Counter)
        for doc_id, body in filter(None, map(parse_article, lines)):
            counts_by_doc[doc_id].update(terms(body))
        corpus_counts = Counter()
        for term_counts in counts_by_doc.values():
            corpus_counts.update(term_counts)
        vocabulary = sorted(
            corpus_counts, key=lambda term: (-corpus_counts[term], term)
        )[:size]
        self.positions = {term: pos for pos, term in enumerate(vocabulary)}
        self.ids = sorted(
            doc_id
            for doc_id in counts_by_doc
            if not self.positions.keys().isdisjoint(counts_by_doc[doc_id])
        )
        self.rows = {doc_id: row for row, doc_id in enumerate(self.ids)}
        self.matrix = np.array(
            [self._frequencies(counts_by_doc[doc_id]) for doc_id in self.ids]
        )
        self.idf = np.log(len(lines) / np.count_nonzero(self.matrix, axis=0))
        self.matrix *= self.idf

    @classmethod
    def of(cls, data_dir: str) -> "Index":
        return cls([row["line"] for row in read_rows(data_dir, "article_lines")])

    def _frequencies(self, term_counts: Counter) -> np.ndarray:
        sparse_counts = {
            self.positions[term]: n
            for term, n in term_counts.items()
            if term in self.positions
        }
        counts = np.bincount(
            list(sparse_counts), list(sparse_counts.values()), len(self.positions)
        )
        return counts / max(counts.sum(), 1)

    def scores(self, text: str) -> np.ndarray:
        return self.matrix @ (self._frequencies(Counter(terms(text))) * self.idf)


def top_k_indices(scores: np.ndarray, k: int, candidate_mask: np.ndarray) -> np.ndarray:
    order = np.argsort(-scores.round(9), kind="stable")
    return order[candidate_mask[order]][:k]


def read_labels(data_dir: str) -> dict[str, set[str]]:
    labels = defaultdict(set)
    for row in read_rows(data_dir, "article_topics"):
        if None not in row.values():
            labels[row["doc_id"]].add(row["topic"])
    return dict(labels)


def winning_topic(topics_by_rank: list[set[str]]) -> str:
    votes = Counter(topic for topics in topics_by_rank for topic in sorted(topics))
    return max(votes, key=votes.get)


def read_points(data_dir: str) -> list[tuple[int, float, float]]:
    return [
        (row["trip_id"], row["trip_distance"], row["fare_amount"])
        for row in read_rows(data_dir, "trip_records")
        if 0 < (row["trip_distance"] or 0) < 100 and 5 < (row["fare_amount"] or 0) < 100
    ]


def step(
    points: np.ndarray, line: np.ndarray, learning_rate: float = 0.001
) -> np.ndarray:
    """Run one gradient descent step over (x, y) rows, starting from (slope, intercept)."""
    design = np.column_stack([points[:, 0], np.ones(len(points))])
    return line + 2 * learning_rate * design.T @ (points[:, 1] - design @ line) / len(
        points
    )


def run_gradient_descent(
    points: np.ndarray, num_steps: int, learning_rate: float = 0.001
) -> np.ndarray:
    line = np.array([2.0, 2.0])
    for _ in range(num_steps):
        line = step(points, line, learning_rate)
    return line


def mean_squared_error(points: np.ndarray, line) -> float:
    return float(np.mean((points[:, 1] - np.polyval(line, points[:, 0])) ** 2))
