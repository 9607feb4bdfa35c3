"""Test queries on sample and edge-case data against Python references independent of their SQL."""

import math
import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import numpy as np
import pytest

from tallyline.plans import articles, fares, fleet, search, trips, words
from tests import brute_force
from tests.compare import assert_rows

REFERENCE_IMPLEMENTATIONS = {}


def register_reference(query):
    return lambda reference_fn: REFERENCE_IMPLEMENTATIONS.setdefault(
        query, reference_fn
    )


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if None not in key(row):
            groups[key(row)].append(row)
    return groups


def rank_top_k(scores: dict, k: int, decimals: int = 9) -> list[tuple]:
    """Return the top k (rank, key, score) tuples by descending score (nulls last), then by key."""
    ranked_keys = sorted(
        scores,
        key=lambda key: (scores[key] is None, -round(scores[key] or 0, decimals), key),
    )
    return [
        (rank, key, scores[key]) for rank, key in enumerate(ranked_keys[:k], start=1)
    ]


def rate(
    rows: list[dict], numerator_col: str, denominator_col: str, factor: float = 1.0
) -> float | None:
    sums = (
        math.fsum(row[name] for row in rows)
        for name in (numerator_col, denominator_col)
    )
    numerator, denominator = (total * (abs(total) > 1e-9) for total in sums)
    return factor * numerator / denominator if denominator else None


def parse_number(text: str) -> float | None:
    try:
        value = float(text)
    except ValueError:
        return None
    return (
        value if text.isascii() and "_" not in text and math.isfinite(value) else None
    )


def hour(row: dict) -> str | None:
    return row["pickup_datetime"] and f"{row['pickup_datetime'].hour:02}"


def extract_points(rows: list[dict]) -> np.ndarray:
    return np.array([(row["trip_distance"], row["fare_amount"]) for row in rows])


def run_gradient_descent(points: np.ndarray, learning_rate: float) -> tuple:
    coefs = np.array([2.0, 2.0])
    for iterations in range(1, 10_001):
        prev_coefs = coefs
        coefs = brute_force.step(points, coefs, learning_rate)
        if np.abs(coefs).max() > 1e12:
            return None, None, iterations, "diverged"
        if abs(coefs[0] - prev_coefs[0]) <= 1e-6:
            return *coefs, iterations, "converged"
    return *coefs, iterations, "max_iterations"


class Tables:
    """Input rows and derived datasets for a data directory, shared by the reference implementations."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.index = brute_force.Index.of(data_dir)
        self.terms = list(self.index.positions)
        self.labels = brute_force.read_labels(data_dir)

    def rows(self, name: str) -> list[dict]:
        return brute_force.read_rows(self.data_dir, name)

    @cached_property
    def clean_trips(self) -> list[dict]:
        measures = ("trip_time_in_secs", "trip_distance", "surcharge", "total_amount")
        with_dropoff = (
            row for row in self.rows("trip_records") if row["dropoff_datetime"]
        )
        return [
            row
            for row in with_dropoff
            if all(row[col] and math.isfinite(row[col]) for col in measures)
        ]

    @cached_property
    def points(self) -> list[dict]:
        return self.plausible(self.rows("trip_records"))

    @cached_property
    def raw_points(self) -> list[dict]:
        split_rows = ((row, row["line"].split(",")) for row in self.rows("trip_lines"))
        return self.plausible(
            {
                **row,
                "trip_distance": parse_number(fields[5]),
                "fare_amount": parse_number(fields[11]),
            }
            for row, fields in split_rows
            if len(fields) == 17
        )

    @staticmethod
    def plausible(rows) -> list[dict]:
        valid_distance_rows = (
            row for row in rows if 0 < (row["trip_distance"] or 0) < 100
        )
        return [
            row for row in valid_distance_rows if 5 < (row["fare_amount"] or 0) < 100
        ]

    @cached_property
    def bags(self) -> dict[str, Counter]:
        term_counts_by_doc = defaultdict(Counter)
        parsed = (
            brute_force.parse_article(row["line"]) for row in self.rows("article_lines")
        )
        for doc_id, body in filter(None, parsed):
            term_counts_by_doc[doc_id].update(brute_force.terms(body))
        return term_counts_by_doc

    @cached_property
    def members(self) -> dict[str, np.ndarray]:
        """Article vectors grouped by topic."""
        pairs = [
            (topic, doc_id)
            for doc_id in self.index.ids
            for topic in self.labels.get(doc_id, ())
        ]
        return {
            topic: self.index.matrix[[self.index.rows[doc_id] for _, doc_id in group]]
            for (topic,), group in group_by(pairs, lambda pair: pair[:1]).items()
        }

    def heaviest(self, vector: np.ndarray) -> list[tuple]:
        return rank_top_k(
            {self.terms[pos]: vector[pos] for pos in vector.nonzero()[0]}, 10
        )

    def searched_positions(self, text: str | None) -> Counter:
        vocab_terms = (
            term
            for term in brute_force.terms(text or "")
            if term in self.index.positions
        )
        return Counter(self.index.positions[term] for term in vocab_terms)


@register_reference(words.top_words_per_file)
def top_words(tables):
    for file_key, rows in group_by(
        tables.rows("text_lines"), lambda row: (row["file_name"],)
    ).items():
        counts = Counter(
            word for row in rows for word in row["line"].split(" ") if word
        )
        yield from (file_key + entry for entry in rank_top_k(counts, 10))


@register_reference(trips.trip_field_profile)
def field_profile(tables):
    records = (row["line"].split(",") for row in tables.rows("trip_lines"))
    for index, values in enumerate(
        zip(*(fields for fields in records if len(fields) == 17))
    ):
        numeric = [value for value in values if parse_number(value) is not None]
        numbers = [float(value) for value in numeric]
        integers = [
            v
            for v in numeric
            if not re.search("[.eE]", v) and -(2**63) <= int(v) < 2**63
        ]
        counts = (
            len(values),
            values.count(""),
            len(numbers),
            len(integers),
            numbers.count(0),
        )
        min_max = min(numbers, default=None), max(numbers, default=None)
        yield index, *counts, *min_max, max(map(len, values))


@register_reference(fleet.vehicle_driver_pairs)
def pairs(tables):
    groups = group_by(
        tables.clean_trips, lambda row: (row["medallion"], row["hack_license"])
    )
    for pair, rows in groups.items():
        pickups = [row["pickup_datetime"] for row in rows if row["pickup_datetime"]]
        yield *pair, len(rows), min(pickups, default=None), max(pickups, default=None)


@register_reference(fleet.drivers_per_vehicle)
def drivers_per_vehicle(tables):
    for vehicle, rows in group_by(
        tables.clean_trips, lambda row: (row["medallion"],)
    ).items():
        yield *vehicle, len({row["hack_license"] for row in rows} - {None}), len(rows)


@register_reference(fleet.best_hour_per_driver)
def best_hours(tables):
    for licence, rows in group_by(
        tables.clean_trips, lambda row: (row["hack_license"],)
    ).items():
        by_hour = group_by(rows, lambda row: (hour(row),))
        rates = {
            key: rate(group, "surcharge", "trip_distance")
            for key, group in by_hour.items()
        }
        yield from (
            (*licence, *key, max_rate, len(by_hour[key]))
            for _, key, max_rate in rank_top_k(rates, 1)
        )


@register_reference(fleet.top_drivers_per_hour)
def hourly_top_drivers(tables):
    for hour_key, rows in group_by(
        tables.clean_trips, lambda row: (hour(row),)
    ).items():
        by_driver = group_by(rows, lambda row: (row["hack_license"],)).items()
        rates = {
            key: rate(group, "total_amount", "trip_time_in_secs", 60)
            for (key,), group in by_driver
        }
        yield from (hour_key + entry for entry in rank_top_k(rates, 10))


@register_reference(articles.vocabulary_coverage)
def coverage(tables):
    totals = Counter(
        term for term_counts in tables.bags.values() for term in term_counts.elements()
    )
    for size in (100, 1000, 5000, 20_000, 100_000):
        vocab = {term: count for _, term, count in rank_top_k(totals, size)}
        doc_nnz = [
            sum(term in vocab for term in term_counts)
            for term_counts in tables.bags.values()
        ]
        n_tokens = sum(vocab.values())
        yield size, len(vocab), n_tokens, n_tokens / totals.total(), len(
            doc_nnz
        ) - doc_nnz.count(0), sum(doc_nnz)


@register_reference(articles.encode_articles)
def encoded(tables):
    for doc_id in tables.index.ids:
        term_counts, positions = tables.bags[doc_id], tables.index.positions
        token_ids = sorted(
            positions[term] for term in term_counts.elements() if term in positions
        )
        yield doc_id, token_ids, len(token_ids), term_counts.total() - len(token_ids)


@register_reference(articles.term_presence)
def presence(tables):
    for doc_id in tables.index.ids:
        yield doc_id, [int(term in tables.bags[doc_id]) for term in tables.terms]


@register_reference(articles.article_keywords)
def keywords(tables):
    for doc_id, vector in zip(tables.index.ids, tables.index.matrix):
        yield from ((doc_id, *entry) for entry in tables.heaviest(vector))


@register_reference(search.topic_keywords)
def topic_keywords(tables):
    for topic, vectors in tables.members.items():
        yield from (
            (topic, *entry, len(vectors))
            for entry in tables.heaviest(vectors.mean(axis=0))
        )


@register_reference(search.centroid_label_articles)
def closest_profiles(tables):
    centroids = {
        topic: vectors.mean(axis=0) for topic, vectors in tables.members.items()
    }
    for doc_id in tables.index.rows.keys() - tables.labels.keys():
        vector, norm = tables.index.matrix[tables.index.rows[doc_id]], np.linalg.norm
        cosines = {
            topic: vector @ centroid / norm(vector) / norm(centroid)
            for topic, centroid in centroids.items()
        }
        yield doc_id, *rank_top_k(cosines, 1)[0][1:]


@register_reference(search.score_articles)
def match_scores(tables):
    for query in tables.rows("search_queries"):
        positions = list(tables.searched_positions(query["query_text"]))
        match_counts = np.count_nonzero(tables.index.matrix[:, positions], axis=1)
        scores = tables.index.scores(query["query_text"] or "")
        for doc_idx in match_counts.nonzero()[0]:
            yield query["query_id"], tables.index.ids[doc_idx], int(
                match_counts[doc_idx]
            ), scores[doc_idx]


@register_reference(search.explain_search)
def contributions(tables):
    index = tables.index
    for query in tables.rows("search_queries"):
        counts = tables.searched_positions(query["query_text"])
        scores = dict(zip(index.ids, index.scores(query["query_text"] or "")))
        for rank, doc_id, _ in rank_top_k(scores, max(query["k"] or 0, 0)):
            for pos, count in counts.items():
                if weight := index.matrix[index.rows[doc_id], pos]:
                    contribution = weight * count / counts.total() * index.idf[pos]
                    yield query["query_id"], rank, doc_id, tables.terms[
                        pos
                    ], contribution


@register_reference(fares.fare_residuals)
def residuals(tables):
    coefs = np.polyfit(*extract_points(tables.points).T, 1)
    for row, (x, y) in zip(tables.raw_points, extract_points(tables.raw_points)):
        yield row["line_id"], x, y, np.polyval(coefs, x), y - np.polyval(coefs, x)


@register_reference(fares.top_drivers_by_residual)
def top_excess(tables):
    coefs = np.polyfit(*extract_points(tables.points).T, 1)
    groups = group_by(tables.points, lambda row: (row["hack_license"],))
    points_by_driver = {key: extract_points(rows).T for key, rows in groups.items()}
    residual_sums = {
        key: (y - np.polyval(coefs, x)).sum()
        for key, (x, y) in points_by_driver.items()
    }
    return [
        (rank, *key, len(groups[key]), total)
        for rank, key, total in rank_top_k(residual_sums, 10, 6)
    ]


@register_reference(fares.learning_rate_sweep)
def sweep(tables):
    points = extract_points(tables.points)
    for run, learning_rate in enumerate((0.00001, 0.0001, 0.001, 0.01, 0.1), start=1):
        *coefs, iterations, status = run_gradient_descent(points, learning_rate)
        mse = None if None in coefs else brute_force.mean_squared_error(points, coefs)
        yield run, learning_rate, status, iterations, *coefs, mse


@register_reference(fares.descent_per_hour)
def hourly_descents(tables):
    for hour_key, rows in group_by(tables.points, lambda row: (hour(row),)).items():
        yield *hour_key, len(rows), *run_gradient_descent(extract_points(rows), 0.001)


@register_reference(fares.stream_descent)
def online_steps(tables):
    coefs = np.array([2.0, 2.0])
    batches = group_by(tables.raw_points, lambda row: (row["received_at"],))
    for batch_key in sorted(batches):
        points = extract_points(batches[batch_key])
        mse = brute_force.mean_squared_error(points, coefs)
        coefs = brute_force.step(points, coefs)
        yield *batch_key, len(points), mse, *coefs


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def tables_and_results(spark, request):
    """Yield the input tables and futures for Spark queries running concurrently in the background."""
    data_dir = request.getfixturevalue(request.param)
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).collect(), query)
        for query in REFERENCE_IMPLEMENTATIONS
    }
    yield Tables(data_dir), futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_python_reference(tables_and_results, query):
    tables, futures = tables_and_results
    expected = list(REFERENCE_IMPLEMENTATIONS[query](tables))
    assert_rows(futures[query].result(), expected)
