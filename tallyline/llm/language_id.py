"""Word-based language identification with character n-gram backoff.

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, using the highest order that has a
match. Each text is assigned the language with the highest total score (Jauhiainen, Lindén and
Jauhiainen, "HeLI, a Word-Based Backoff Method for Language Identification", 2016).
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    WorkerCachedModel,
    lengths_to_offsets,
    offsets_to_row_indices,
    sanitize_text,
    concat_ranges,
    slice_text_batches,
    map_text_batches,
)
from tallyline.llm.words import WordCodePoints, tokenize_letters, hash_words
from tallyline.operators.relational import repartition_if_small
from tallyline.sources.workspace import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 5
MAX_LANGUAGES = 500
MAX_FEATURES = 1_200_000
# Relative frequency assumed for a feature that is missing from a language's model.
UNSEEN_FREQUENCY = 1e-7
MIN_SCORE = 0.5

# Sentinel n-gram order for whole-word features.
_WHOLE_WORD_ORDER = 0


class LanguageModel:
    """Per-language gains of words and n-grams: log-likelihood ratios against an unseen feature."""

    def __init__(self, languages: list[str], features: pa.Table):
        self.languages = languages
        features = features.sort_by(
            [("feature", "ascending"), ("language", "ascending")]
        )
        hashes, counts = np.unique(features["feature"].to_numpy(), return_counts=True)
        self._index = pd.Index(hashes)
        self._offsets = lengths_to_offsets(counts)
        self._language = features["language"].to_numpy()
        self._gain = np.log(
            np.maximum(features["frequency"].to_numpy() / UNSEEN_FREQUENCY, 1)
        )

    def predict(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Return each text's most likely language and its temperature-scaled softmax score."""
        words = tokenize_letters(texts)
        word_counts = np.diff(words.offsets)
        text_indices = offsets_to_row_indices(words.offsets)
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            gains = self._word_gains(words.distinct).T
            logits = np.stack(
                [
                    np.bincount(text_indices, gain[words.ids], len(texts))
                    for gain in gains
                ]
            )
            # Words in a text are not independent, so use sqrt(word count) as the temperature.
            odds = np.exp(
                (logits - logits.max(axis=0)) / np.sqrt(np.maximum(word_counts, 1))
            )
            predictions = np.where(word_counts > 0, logits.argmax(axis=0), predictions)
            scores = np.where(word_counts > 0, 1 / odds.sum(axis=0), scores)
        labels = pa.array([*self.languages, UNDETERMINED])
        return {"lang_pred": labels.take(predictions), "score": pa.array(scores)}

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains, is_known = self._mean_gains(
            hash_words(words), np.ones(len(words), np.int64)
        )
        oov_indices = np.flatnonzero(~is_known)
        code_points = WordCodePoints(words.take(oov_indices))
        pending = np.arange(len(oov_indices))
        for order in range(LONGEST_NGRAM, 0, -1):
            gains[oov_indices[pending]], is_known = self._mean_gains(
                *code_points.ngrams(order, pending)
            )
            pending = pending[~is_known]
        return gains

    def _mean_gains(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's mean known-feature gain per language, and whether it has a match."""
        rows = self._index.get_indexer(hashes.view(np.int64))
        group_indices = offsets_to_row_indices(lengths_to_offsets(counts))[rows >= 0]
        rows = rows[rows >= 0]
        row_lengths = self._offsets[rows + 1] - self._offsets[rows]
        entries = concat_ranges(self._offsets[rows], row_lengths)
        shape = (len(counts), len(self.languages))
        flat_indices = (
            np.repeat(group_indices, row_lengths) * shape[1] + self._language[entries]
        )
        sums = np.bincount(
            flat_indices, self._gain[entries], shape[0] * shape[1]
        ).reshape(shape)
        match_counts = np.bincount(group_indices, minlength=len(counts))
        return sums / np.maximum(match_counts, 1)[:, None], match_counts > 0


def fit_language_model(
    docs: DataFrame, max_features: int = MAX_FEATURES
) -> LanguageModel:
    """Fit word and n-gram frequencies on the full text of every row with a non-null ``lang``.

    Duplicate rows are counted. The model keeps at most ``max_features`` of the most frequent
    features, with an equal quota for each language and n-gram order. Features tied across the
    cutoff are all dropped.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).where(
        "lang IS NOT NULL"
    )
    language_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = sorted(row.lang for row in language_rows)
    language_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )

    counts = (
        repartition_if_small(labelled.select(language_index.alias("language"), "text"))
        .mapInArrow(_count_words, "language bigint, word string, n bigint")
        .groupBy("language", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(
            _count_features, "language bigint, feature bigint, n bigint, order bigint"
        )
        .groupBy("language", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )
    top_k = max_features // (max(len(languages), 1) * (LONGEST_NGRAM + 1))
    return LanguageModel(
        languages, _select_top_features(materialize(counts, "features"), top_k)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Ties go to the first language in code point order. Rows are scored independently,
    including duplicates. Other columns are preserved unless named ``lang_pred`` or ``score``.
    """
    cached_model = WorkerCachedModel(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return map_text_batches(
        repartition_if_small(docs),
        lambda texts: cached_model.get().predict(texts),
        schema,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified rows whose language is identified with at least ``min_score``.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored.where(is_confident).select("row.*")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        words = tokenize_letters(batch["text"])
        language_ids = np.repeat(batch["language"].to_numpy(), np.diff(words.offsets))
        pair_keys, counts = np.unique(
            words.ids * np.int64(MAX_LANGUAGES) + language_ids, return_counts=True
        )
        word_ids, language_ids = np.divmod(pair_keys, MAX_LANGUAGES)
        yield pa.record_batch(
            {
                "language": language_ids,
                "word": words.distinct.take(word_ids),
                "n": counts,
            }
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        code_points = WordCodePoints(batch["word"])
        features = {
            order: code_points.ngrams(order) for order in range(1, LONGEST_NGRAM + 1)
        }
        features[_WHOLE_WORD_ORDER] = hash_words(batch["word"]), 1
        for order, (hashes, counts) in features.items():
            columns = {
                key: np.repeat(batch[key].to_numpy(), counts)
                for key in ("language", "n")
            }
            table = pa.table({**columns, "feature": hashes.view(np.int64)})
            groups = table.group_by(["language", "feature"], use_threads=False)
            sums = groups.aggregate([("n", "sum")]).rename_columns(
                ["language", "feature", "n"]
            )
            yield from sums.append_column(
                "order", [np.full(len(sums), order)]
            ).to_batches()


def _select_top_features(counts: DataFrame, top_k: int) -> pa.Table:
    """Select up to ``top_k`` features per language and order using a histogram-based threshold."""
    group_keys = ["language", "order"]
    histogram = counts.groupBy(*group_keys, "n").agg(F.count("*").alias("features"))
    cumulative_count = F.sum("features").over(
        Window.partitionBy(*group_keys).orderBy(F.desc("n"))
    )
    thresholds = (
        histogram.withColumn("fits", cumulative_count <= top_k)
        .groupBy(*group_keys)
        .agg(
            F.min(F.when(F.col("fits"), F.col("n"))).alias("least"),
            F.sum(F.col("n") * F.col("features")).alias("total"),
        )
    )
    top_features = counts.join(F.broadcast(thresholds), group_keys).where("n >= least")
    frequency = F.col("n") / F.col("total")
    return top_features.select(
        "feature", "language", frequency.alias("frequency")
    ).toArrow()
