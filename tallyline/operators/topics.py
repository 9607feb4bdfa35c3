"""Topic classification of articles and search queries by k-NN voting or nearest centroid."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import desc_rounded
from tallyline.operators.index import SearchIndex
from tallyline.operators.neighbours import nearest_neighbours
from tallyline.operators.ranking import first_per_group, top_k_per_group
from tallyline.operators.relational import Lookup, count_by, lookup_join
from tallyline.operators.search import nearest
from tallyline.operators.tfidf import l2_normalize
from tallyline.operators.vocabulary import Vocabulary
from tallyline.sources.workspace import materialize_with_cleanup

NEIGHBOUR_COUNTS = (1, 10, 30)

# Sparse vectors, or a factory whose scratch tables are cleaned up before the neighbour search.
Vectors = DataFrame | Callable[[], DataFrame]


def clean_labels(topics: DataFrame) -> DataFrame:
    """Return distinct, non-null ``(doc_id, topic)`` pairs. An article may have several topics."""
    non_null = topics.filter(F.col("doc_id").isNotNull() & F.col("topic").isNotNull())
    return non_null.select("doc_id", "topic").distinct()


def count_votes(
    votes: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Count ``votes`` per group and label, with the voters' ``best_place`` and ``last_place``."""
    return votes.groupBy(*group_cols, label_col).agg(
        F.count("*").alias("votes"),
        F.min("place").alias("best_place"),
        F.max("place").alias("last_place"),
    )


def select_winning_label(
    votes: DataFrame, group_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each group's top label, with its ``votes`` and the number of voting ``neighbours``.

    Ties are broken by best neighbour rank, then by label in ascending order.
    """
    sort_key = F.struct(
        (-F.col("votes")).alias("deficit"), "best_place", label_col, "votes"
    )
    return (
        count_votes(votes, group_cols, label_col)
        .groupBy(*group_cols)
        .agg(
            F.min(sort_key).alias("winner"),
            F.max("last_place").cast("long").alias("neighbours"),
        )
        .select(*group_cols, f"winner.{label_col}", "winner.votes", "neighbours")
    )


def predict_articles(index: SearchIndex, searches: DataFrame) -> DataFrame:
    """Predict an article for each query by k-NN voting, using ``doc_id`` as the label.

    Every neighbour gets exactly one vote, so the tie-break selects the nearest.
    """
    votes = nearest(index, searches).withColumn("article", F.struct("doc_id", "score"))
    predictions = select_winning_label(votes, ["query_id"], "article")
    return predictions.select("query_id", "article.doc_id", "votes", "article.score")


def get_search_votes(
    index: SearchIndex, searches: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each query's k nearest labelled articles, with one row per article and ``topic``."""
    return nearest(index.among(labels), searches).join(labels, "doc_id")


def predict_search_topics(
    index: SearchIndex, searches: DataFrame, labels: DataFrame
) -> DataFrame:
    """Predict each query's topic by a vote of its k nearest labelled articles."""
    return select_winning_label(
        get_search_votes(index, searches, labels), ["query_id"], "topic"
    )


def _materialize_join(
    vectors: Vectors, labelled_docs: DataFrame, how: str
) -> DataFrame:
    def join_vectors() -> DataFrame:
        return (vectors() if callable(vectors) else vectors).join(
            labelled_docs, "doc_id", how
        )

    return materialize_with_cleanup(labelled_docs.sparkSession, join_vectors, "vectors")


def split_by_label(vectors: Vectors, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the sparse vectors once and split them into labelled and unlabelled sets."""
    labelled_docs = (
        labels.select("doc_id").distinct().withColumn("labelled", F.lit(True))
    )
    flagged = _materialize_join(vectors, labelled_docs, "left")
    return (
        flagged.filter(F.col("labelled").isNotNull()).drop("labelled"),
        flagged.filter(F.col("labelled").isNull()).drop("labelled"),
    )


def _materialize_labelled(vectors: Vectors, labels: DataFrame) -> DataFrame:
    """Materialize the sparse vectors of the labelled articles only."""
    return _materialize_join(vectors, labels, "left_semi")


def _join_neighbour_topics(neighbours: DataFrame, labels: DataFrame) -> DataFrame:
    """Join neighbours to their topics. The join key is skewed towards a few common neighbours."""
    topics = labels.withColumnRenamed("doc_id", "neighbour_id")
    neighbour_ids = neighbours.select("neighbour_id").distinct()
    topic_lookup = Lookup.of(
        topics.join(neighbour_ids, "neighbour_id", "left_semi"), "voters"
    )
    return topic_lookup.join(neighbours, "neighbour_id")


def label_by_neighbours(vectors: Vectors, labels: DataFrame, k: int = 10) -> DataFrame:
    """Predict each unlabelled article's ``topic`` by a vote of its ``k`` nearest labelled ones."""
    labelled, unlabelled = split_by_label(vectors, labels)
    votes = _join_neighbour_topics(nearest_neighbours(unlabelled, labelled, k), labels)
    return select_winning_label(votes, ["doc_id"], "topic").select("doc_id", "topic")


def leave_one_out_accuracy(
    vectors: Vectors, labels: DataFrame, k_values: Sequence[int] = NEIGHBOUR_COUNTS
) -> DataFrame:
    """Compute leave-one-out accuracy per ``k``; any of an article's topics counts as correct.

    The neighbour search runs once, for the largest ``k``.
    """
    labelled = _materialize_labelled(vectors, labels)
    exploded_k = F.explode(F.lit(sorted(set(k_values))))
    votes = _join_neighbour_topics(
        nearest_neighbours(labelled, labelled, max(k_values)), labels
    )
    top_k_votes = votes.withColumn("k", exploded_k).filter(F.col("place") <= F.col("k"))
    correct = select_winning_label(top_k_votes, ["doc_id", "k"], "topic").join(
        labels, ["doc_id", "topic"], "left_semi"
    )
    accuracy = F.try_divide(F.coalesce("right", F.lit(0)), "articles")
    return (
        count_by(labelled, [], "articles")
        .withColumn("k", exploded_k)
        .join(count_by(correct, ["k"], "right"), "k", "left")
        .select("k", "articles", accuracy.alias("accuracy"))
    )


def _leave_one_out_votes(vectors: Vectors, labels: DataFrame, k: int) -> DataFrame:
    labelled = _materialize_labelled(vectors, labels)
    return _join_neighbour_topics(nearest_neighbours(labelled, labelled, k), labels)


def leave_one_out_confusion(
    vectors: Vectors, labels: DataFrame, k: int = 10
) -> DataFrame:
    """Build the leave-one-out confusion matrix: ``articles`` per ``topic`` and ``voted_topic``."""
    votes = _leave_one_out_votes(vectors, labels, k)
    predictions = select_winning_label(votes, ["doc_id"], "topic").withColumnRenamed(
        "topic", "voted_topic"
    )
    return count_by(
        predictions.join(labels, "doc_id"), ["topic", "voted_topic"], "articles"
    )


def find_suspect_labels(vectors: Vectors, labels: DataFrame, k: int = 10) -> DataFrame:
    """Find labels that none of an article's ``k`` neighbours share, where most agree on another.

    Each row includes the majority ``voted_topic`` and its ``votes`` for manual review.
    """
    votes = _leave_one_out_votes(vectors, labels, k)
    majority_labels = select_winning_label(votes, ["doc_id"], "topic").filter(
        "2 * votes > neighbours"
    )
    unmatched_labels = labels.join(votes, ["doc_id", "topic"], "left_anti")
    predictions = majority_labels.selectExpr("doc_id", "topic AS voted_topic", "votes")
    return unmatched_labels.join(predictions, "doc_id")


def build_topic_profiles(weights: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each topic's ``mean_weight`` per ``pos`` over its ``articles``; missing terms are 0."""
    is_first = F.col("pos") == F.min("pos").over(Window.partitionBy("doc_id"))
    totals = (
        weights.withColumn("is_first", is_first)
        .join(labels, "doc_id")
        .groupBy("topic", "pos")
        .agg(F.sum("weight").alias("weight"), F.count_if("is_first").alias("firsts"))
    )
    # Each article has exactly one first term, so the same pass also counts articles per topic.
    article_count = F.sum("firsts").over(Window.partitionBy("topic"))
    mean_weight = (F.col("weight") / F.col("articles")).alias("mean_weight")
    return totals.withColumn("articles", article_count).select(
        "topic", "pos", mean_weight, "articles"
    )


def topic_keywords(
    profiles: DataFrame, vocabulary: Vocabulary, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms of each topic profile by mean weight."""
    decoded = vocabulary.decode(profiles)
    top_terms = top_k_per_group(
        decoded, ["topic"], [desc_rounded("mean_weight"), "term"], k
    )
    return top_terms.select("topic", "place", "term", "mean_weight", "articles")


def label_by_profile(
    weights: DataFrame, profiles: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Assign each article the ``topic`` whose profile has the highest cosine ``similarity``."""
    n_profile_rows, first_topic = profiles.agg(F.count("*"), F.min("topic")).first()
    unit_profiles = l2_normalize(
        profiles.withColumnRenamed("mean_weight", "weight"), "topic"
    ).select("topic", "pos", F.col("weight").alias("direction"))
    if n_profile_rows:
        # The first topic wins if all similarities are zero, so pad it to join with every article.
        padding = vocabulary.terms.select(F.lit(first_topic), "pos", F.lit(0.0))
        unit_profiles = unit_profiles.union(padding)
    article_vectors = l2_normalize(weights, "doc_id")
    similarities = (
        lookup_join(
            article_vectors, unit_profiles, "pos", n_profile_rows + vocabulary.size
        )
        .groupBy("doc_id", "topic")
        .agg(F.sum(F.col("weight") * F.col("direction")).alias("similarity"))
    )
    return first_per_group(
        similarities, ["doc_id"], [desc_rounded("similarity"), "topic"]
    )
