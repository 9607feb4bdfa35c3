"""Training and applying the topic classifier: the commands ``train-topics`` and ``classify``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.jobs.article_index import save_vocabulary, load_vocabulary
from tallyline.operators.articles import Corpus
from tallyline.operators.classifier import (
    TopicModel,
    predict_topic_probabilities,
    train_topic_model,
)
from tallyline.operators.tfidf import compute_article_weights
from tallyline.operators.topics import clean_labels
from tallyline.operators.vocabulary import VOCABULARY_SIZE
from tallyline.sources.store import TableStore


def save_classifier(
    lines: DataFrame,
    topics: DataFrame,
    path: str,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Train on a dump and its editorial labels, and save model, vocabulary and IDF to a new path.

    Returns the saved model's predictions for every indexed article: one row per ``topic``, with
    its ``probability`` and whether the article is ``labelled`` with that topic.
    """
    store = TableStore.create(lines.sparkSession, path)
    corpus = Corpus.of(lines)
    labels = clean_labels(topics)
    vocabulary = save_vocabulary(store, corpus.statistics(), vocabulary_size)
    model = train_topic_model(
        compute_article_weights(corpus, vocabulary), labels, vocabulary_size
    )
    store.replace("coefficients", model.coefficients)
    store.properties["intercepts"] = model.intercepts
    store.commit()

    ground_truth = labels.withColumn("known", F.lit(True))
    predictions = _apply_saved_model(corpus, path).join(
        ground_truth, ["doc_id", "topic"], "left"
    )
    return predictions.selectExpr(
        "doc_id", "topic", "known IS NOT NULL AS labelled", "probability"
    )


def classify_articles(lines: DataFrame, path: str) -> DataFrame:
    """Predict topic probabilities for the articles in a dump, using the saved vocabulary and IDF."""
    return _apply_saved_model(Corpus.of(lines), path)


def _apply_saved_model(corpus: Corpus, path: str) -> DataFrame:
    store = TableStore(corpus.counts.sparkSession, path)
    coefficients = store.read("coefficients")
    model = TopicModel(store.properties["intercepts"], coefficients)
    return predict_topic_probabilities(
        compute_article_weights(corpus, load_vocabulary(store)), model
    )
