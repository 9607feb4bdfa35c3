"""Batch search over a TF-IDF index.

Each query has a ``query_id``, a ``query_text`` and its own ``k``. Scores come from joining the
index to the queries on term, so only articles that share a term with a query are scored.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import desc_rounded, isin_integers
from tallyline.operators.index import SearchIndex
from tallyline.operators.ranking import get_group_limit, top_k, top_k_per_group
from tallyline.operators.relational import (
    fits_one_task,
    lookup_join,
    estimate_task_count,
)
from tallyline.operators.tfidf import compute_text_weights, l2_normalize
from tallyline.operators.vocabulary import Vocabulary
from tallyline.sources.workspace import materialize

PADDING_BLOCK_SIZE = 1_000
# Approximate search scores the ``CANDIDATES_PER_RANK * k + EXTRA_CANDIDATES`` highest-weighted
# articles for each query term.
CANDIDATES_PER_RANK = 2
EXTRA_CANDIDATES = 10


def build_query_vectors(searches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute query TF-IDF weights using the corpus IDF, ignoring out-of-vocabulary terms."""
    return compute_text_weights(searches, "query_id", "query_text", vocabulary)


def score_matches(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return ``shared_terms`` and ``score`` for every query-article pair that shares a term."""
    return (
        _Batch.of(searches, index.vocabulary)
        .matches(index.weights)
        .groupBy("query_id", "doc_id")
        .agg(
            F.count("*").cast("int").alias("shared_terms"),
            F.sum("product").alias("score"),
        )
    )


def nearest(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Return the exact top k articles per query by dot product, breaking ties by lower ``doc_id``.

    Results are padded to k with non-matching articles at score 0. A query returns no rows if its k
    is not positive or if it has no in-vocabulary terms.
    """
    batch = _Batch.of(searches.filter("k >= 1"), index.vocabulary)
    return batch.answers(batch.matches(index.weights), index)


def nearest_by_cosine(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Like ``nearest``, but rank by cosine ``similarity`` so a few high weights cannot dominate."""
    batch = _Batch.of(searches.filter("k >= 1"), index.vocabulary)
    normalized_batch = replace(batch, vectors=l2_normalize(batch.vectors, "query_id"))
    products = normalized_batch.matches(index.unit_weights)
    return batch.answers(products, index).withColumnRenamed("score", "similarity")


def nearest_approximately(
    index: SearchIndex, searches: DataFrame, tolerance: float | None = None
) -> DataFrame:
    """Approximate ``nearest`` using each query term's highest-weighted articles. Scores are exact.

    Only the index's champion lists are read, so the cost does not grow with the corpus. A query
    falls back to exact search if the lists are missing or too short for its k. If ``tolerance`` is
    set, it also falls back when a missed article could score more than ``1 + tolerance`` times the
    last result.
    """
    if index.champions is None:
        return nearest(index, searches)
    batch = _Batch.of(searches.filter("k >= 1"), index.vocabulary)
    champions = index.champions
    champion_lists = champions.weights.filter(
        isin_integers("pos", batch.positions) & F.col("place").isNotNull()
    )
    if tolerance is None and _candidate_limit(batch.max_k) <= champions.depth:
        return batch.answers_among(champion_lists, index)

    eligible_vectors = batch.vectors.filter(
        _candidate_limit(F.col("k").cast("long")) <= champions.depth
    )
    if tolerance is not None:
        eligible_vectors = eligible_vectors.join(
            batch.in_doubt(champion_lists, tolerance), "query_id", "left_anti"
        )
    approx_batch = _Batch.measure(eligible_vectors)
    exact_batch = _Batch.measure(
        batch.vectors.join(approx_batch.vectors, "query_id", "left_anti")
    )
    exact_results = exact_batch.answers(exact_batch.matches(index.weights), index)
    return approx_batch.answers_among(champion_lists, index).union(exact_results)


def explain_nearest(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Break down each ``nearest`` score into one ``contribution`` per shared ``term``.

    An article's contributions sum to its score. Articles included only as padding have no rows.
    """
    batch = _Batch.of(searches.filter("k >= 1"), index.vocabulary)
    postings = materialize(batch.postings(index.weights), "postings")
    results = batch.answers(batch.matches(postings), index)
    return index.vocabulary.decode(batch.products_of(results, postings)).select(
        "query_id", "place", "doc_id", "term", F.col("product").alias("contribution")
    )


def _candidate_limit(k: Column | int) -> Column | int:
    return CANDIDATES_PER_RANK * k + EXTRA_CANDIDATES


def _rank_top_articles(products: DataFrame, max_k: int) -> DataFrame:
    """Return the top k articles per query, ranked by the sum of their weight products."""
    scores = products.groupBy("query_id", "k", "doc_id").agg(
        F.sum("product").alias("score")
    )
    ranked = top_k_per_group(
        scores, ["query_id"], [desc_rounded("score"), "doc_id"], max_k
    )
    return ranked.filter("place <= k")


def _top_article_scores(products: DataFrame, max_k: int) -> DataFrame:
    return _rank_top_articles(products, max_k).select(
        "query_id", "place", "doc_id", "score"
    )


def _with_padding(products: DataFrame, padding: DataFrame) -> DataFrame:
    key_cols = ["query_id", "k", "doc_id"]
    return products.select(*key_cols, "product").union(
        padding.select(*key_cols, F.lit(0.0))
    )


@dataclass(frozen=True)
class _Batch:
    """Query vectors (query_id, k, pos, weight, df) with statistics for join planning."""

    vectors: DataFrame
    rows: int
    max_k: int
    positions: list[int]
    n_products: int

    @classmethod
    def of(cls, searches: DataFrame, vocabulary: Vocabulary) -> "_Batch":
        query_vectors = build_query_vectors(
            searches.select("query_id", "k", "query_text"), vocabulary
        )
        with_doc_freq = lookup_join(
            query_vectors, vocabulary.terms.select("pos", "df"), "pos", vocabulary.size
        )
        return cls.measure(with_doc_freq.select("query_id", "k", "pos", "weight", "df"))

    @classmethod
    def measure(cls, vectors: DataFrame) -> "_Batch":
        vectors = materialize(vectors, "search-vectors")
        rows, max_k, positions, n_products = vectors.agg(
            F.count("*"), F.max("k"), F.collect_set("pos"), F.sum("df")
        ).first()
        return cls(vectors, rows, max_k or 1, positions, n_products or 0)

    def postings(self, weights: DataFrame) -> DataFrame:
        """Return the postings for the query terms, using a filter pushed down to the scan."""
        return weights.filter(isin_integers("pos", self.positions)).select(
            "doc_id", "pos", "weight"
        )

    def products(self, weights: DataFrame, on: Sequence[str] = ("pos",)) -> DataFrame:
        """Return one weight ``product`` per query, article and shared term."""
        return self._multiply(self.postings(weights), on)

    def matches(self, weights: DataFrame) -> DataFrame:
        """Compute ``products`` over a full index, partitioned so per-article sums fit in memory.

        Each posting joins to every query containing its term, so even a small split of a common
        term can have a large fan-out. In that case, the postings are repartitioned before the join.
        """
        postings = self.postings(weights)
        if not fits_one_task(self.n_products):
            num_partitions = estimate_task_count(weights.sparkSession, self.n_products)
            postings = postings.repartition(num_partitions, "doc_id")
        return self._multiply(postings)

    def products_of(self, results: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute ``products`` for only the query-article pairs in ``results``."""
        pairs = self.vectors.join(results.drop("score"), "query_id")
        pair_batch = replace(self, vectors=pairs, rows=self.rows * self.max_k)
        return pair_batch.products(weights, on=["doc_id", "pos"])

    def answers(self, products: DataFrame, index: SearchIndex) -> DataFrame:
        """Return the top k articles per query, padding with the k lowest IDs, which win ties at 0.

        Queries whose k is too large for a pre-shuffle group limit are ranked separately.
        """
        limit = min(self.max_k, get_group_limit(products))
        is_small_k = F.col("k") <= limit
        small_k_products = products.filter(is_small_k)
        if not fits_one_task(self.n_products):
            # Take the top k before adding padding; otherwise every score would be shuffled.
            small_k_products = _rank_top_articles(
                small_k_products, limit
            ).withColumnRenamed("score", "product")
        small_k_products = _with_padding(
            small_k_products, self._few_fillers(index, limit)
        )
        if self.max_k == limit:
            return _top_article_scores(small_k_products, limit)
        large_k_products = _with_padding(products, self._many_fillers(index)).filter(
            ~is_small_k
        )
        return _top_article_scores(small_k_products.filter(is_small_k), limit).union(
            _top_article_scores(large_k_products, self.max_k)
        )

    def answers_among(self, champion_lists: DataFrame, index: SearchIndex) -> DataFrame:
        """Like ``answers``, but score only candidates from the query terms' ``champion_lists``."""
        # Hash the ID to get a fixed-width join key. A collision would only add a candidate.
        doc_hash = F.xxhash64("doc_id").alias("article")
        max_candidates = _candidate_limit(self.max_k)
        champion_matches = self._multiply(
            champion_lists.filter(F.col("place") <= max_candidates)
        )
        candidates = champion_matches.filter(
            F.col("place") <= _candidate_limit(F.col("k"))
        ).select("query_id", doc_hash)
        products = self.products(index.champions.weights).select("*", doc_hash)
        join_keys = candidates.columns
        candidate_products = lookup_join(
            products, candidates, join_keys, self.rows * max_candidates, "left_semi"
        )
        # Few rows remain per query, so one shuffle can serve both aggregation and ranking.
        padded_products = _with_padding(
            candidate_products, self._few_fillers(index, self.max_k)
        )
        return _top_article_scores(padded_products.repartition("query_id"), self.max_k)

    def in_doubt(self, champion_lists: DataFrame, tolerance: float) -> DataFrame:
        """Return queries where a missed article could exceed the kth score beyond the tolerance."""

        def product_at_rank(rank: Column) -> Column:
            return F.when(F.col("place") == rank, F.col("product")).otherwise(0.0)

        max_missed_score = F.sum(
            product_at_rank(_candidate_limit(F.col("k").cast("long")))
        )
        exceeds_tolerance = max_missed_score > (1 + tolerance) * F.max(
            product_at_rank(F.col("k"))
        )
        return (
            self._multiply(champion_lists)
            .groupBy("query_id")
            .agg(exceeds_tolerance.alias("doubt"))
            .filter("doubt")
        )

    def _multiply(self, postings: DataFrame, on: Sequence[str] = ("pos",)) -> DataFrame:
        query_weights = self.vectors.withColumnRenamed("weight", "query_weight")
        pairs = lookup_join(postings, query_weights, on, self.rows)
        return pairs.withColumn("product", F.col("weight") * F.col("query_weight"))

    def _few_fillers(self, index: SearchIndex, limit: int) -> DataFrame:
        lowest_ids = F.from_json(
            F.lit(json.dumps(index.lowest_ids(limit))), "array<string>"
        )
        padding_ids = F.slice(lowest_ids, 1, F.least("k", F.lit(limit)))
        return self.vectors.withColumn("doc_id", F.explode(padding_ids))

    def _many_fillers(self, index: SearchIndex) -> DataFrame:
        def get_block_id(rank_col: str) -> Column:
            return F.floor(F.col(rank_col) / PADDING_BLOCK_SIZE)

        lowest_ids = top_k(index.articles.select("doc_id"), ["doc_id"], self.max_k)
        # Explode blocks of ranks instead of single ranks, since k may far exceed the corpus size.
        block_ids = F.explode(F.sequence(F.lit(0), get_block_id("k")))
        query_blocks = (
            self.vectors.select("query_id", "k")
            .distinct()
            .withColumn("block", block_ids)
        )
        padding_blocks = lowest_ids.withColumn("block", get_block_id("place"))
        return lookup_join(query_blocks, padding_blocks, "block", self.max_k).filter(
            "place <= k"
        )
