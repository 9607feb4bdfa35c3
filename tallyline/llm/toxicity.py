"""Toxicity scoring with a recurrent network over word and character n-gram embeddings.

Each word's input is its word embedding concatenated with the pooled embeddings of its character
n-grams, which also cover out-of-vocabulary words. A text is split into overlapping windows that
span all of its words and takes the maximum window score, so a long text cannot dilute a toxic
passage. The network is trained in numpy on a bounded sample; Spark scores every row.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm import recurrent
from tallyline.llm.batches import (
    WorkerCachedModel,
    lengths_to_offsets,
    offsets_to_row_indices,
    sanitize_text,
    concat_ranges,
    map_text_batches,
)
from tallyline.llm.words import (
    WordCodePoints,
    TokenizedTexts,
    tokenize_letters,
    hash_words,
)
from tallyline.operators.ranking import top_k
from tallyline.operators.relational import repartition_if_small
from tallyline.sources.workspace import materialize

WINDOW_WORDS = 128
WINDOW_STRIDE = 96
NGRAM_ORDERS = (4, 5, 6)
EMBEDDING = 6
HIDDEN = 8
WINDOWS_PER_PASS = 512
# Maximum number of distinct words per text that contribute to an n-gram's count.
MAX_WITNESSES = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters, and size limits for the labelled sample collected to the driver."""

    max_rows_per_label: int = 2_000
    # A single text may use at most a quarter of this budget.
    max_bytes: int = 16 * 2**20
    # Minimum document frequency in the sample for a word or n-gram to get an embedding.
    min_texts: int = 2
    epochs: int = 4
    steps_per_epoch: int = 60
    batch_windows: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.05
    word_dropout: float = 0.05
    # Assumed fraction of incorrect labels, which the model should not memorise.
    label_noise: float = 0.05
    seed: int = 0


class EmbeddingBags:
    """Maps each distinct word in a batch to the embedding table rows pooled into its input."""

    def __init__(self, rows: np.ndarray, word_indices: np.ndarray, words: int):
        in_vocab = np.flatnonzero(rows >= 0)
        self.rows = rows[in_vocab[np.argsort(word_indices[in_vocab], kind="stable")]]
        self.counts = np.bincount(word_indices[in_vocab], minlength=words)
        self._starts = lengths_to_offsets(self.counts)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding rows for ``words``, and each row's index into ``words``."""
        counts = self.counts[words]
        return self.rows[
            concat_ranges(self._starts[words], counts)
        ], offsets_to_row_indices(lengths_to_offsets(counts))


class TextWindows:
    """Sliding windows over a batch of texts. Each text's last window ends at its last word."""

    def __init__(self, words: TokenizedTexts):
        max_shifts = np.maximum(np.diff(words.offsets) - WINDOW_WORDS, 0)
        self.counts = np.where(
            np.diff(words.offsets) > 0, 1 - (-max_shifts // WINDOW_STRIDE), 0
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.texts = offsets_to_row_indices(self.offsets)
        shifts = (np.arange(len(self.texts)) - self.offsets[self.texts]) * WINDOW_STRIDE
        self._starts = words.offsets[self.texts] + np.minimum(
            shifts, max_shifts[self.texts]
        )
        self._ends = words.offsets[self.texts + 1]
        self._ids = words.ids

    def words(self, selection: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word ids per time step, and a mask (False for padding)."""
        positions = self._starts[selection] + np.arange(WINDOW_WORDS)[:, None]
        return self._ids.take(positions, mode="clip"), positions < self._ends[selection]


@dataclass
class ToxicityModel:
    """Word and n-gram vocabularies, their embedding tables, and the network parameters."""

    vocabularies: list[pd.Index]
    embeddings: list[np.ndarray]
    parameters: recurrent.Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if the text has no letters."""
        words = tokenize_letters(texts)
        windows = TextWindows(words)
        scores = np.zeros(len(texts))
        logits = self.window_logits(windows, self.bags(words.distinct))
        np.maximum.at(
            scores, windows.texts, recurrent.sigmoid(logits.astype(np.float64))
        )
        return scores

    def bags(self, words: pa.Array) -> list[EmbeddingBags]:
        return [
            EmbeddingBags(vocabulary.get_indexer(hashes), word_indices, len(words))
            for vocabulary, (hashes, word_indices) in zip(
                self.vocabularies, _extract_features(words)
            )
        ]

    def embed(self, bags: list[EmbeddingBags], words: np.ndarray) -> np.ndarray:
        """Return the input vectors for ``words``, one column per word."""
        features = []
        for table, (rows, word_indices) in zip(
            self.embeddings, (bag.of(words) for bag in bags)
        ):
            features += [
                np.bincount(word_indices, values[rows], len(words)) for values in table
            ]
        return np.array(features, np.float32)

    def window_logits(
        self, windows: TextWindows, bags: list[EmbeddingBags]
    ) -> np.ndarray:
        vectors = np.ascontiguousarray(
            self.embed(bags, np.arange(len(bags[0].counts))).T
        )
        logits = np.empty(len(windows.texts), np.float32)
        for start in range(0, len(logits), WINDOWS_PER_PASS):
            selection = slice(start, start + WINDOWS_PER_PASS)
            words, mask = windows.words(selection)
            inputs = _build_inputs(vectors, words, mask)
            logits[selection] = recurrent.forward(self.parameters, inputs, mask)[0]
        return logits


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the full texts of a seeded sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Label rows with a null or no matching document are dropped, as are texts without letters. A
    document with conflicting labels is treated as toxic, and duplicate rows count once. If fewer
    than two classes remain, the model predicts a constant for every text with letters: the only
    class it saw, or nearly 0 if it saw none.
    """
    sample = _sample_training_data(docs, labels, config)
    return _train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1 that depends only on the row's full text.

    Null texts and texts without letters score 0. Rows are scored independently, including
    duplicates. Other columns pass through, except that an existing ``score`` is replaced.
    """
    cached_model = WorkerCachedModel(docs.sparkSession, model)
    return map_text_batches(
        repartition_if_small(docs),
        lambda texts: {"score": pa.array(cached_model.get().score(texts))},
        "score double",
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample texts in hash order, alternating between classes, up to the row and byte limits."""
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    )
    order = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    max_rows = config.max_rows_per_label
    clean, toxic = (
        top_k(doc_labels.where(F.col("toxic") == label), order, max_rows)
        for label in (0, 1)
    )

    texts = docs.select("doc_id", sanitize_text()).join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.groupBy("place", "toxic").agg(F.min("text").alias("text"))
    texts = materialize(texts.withColumn("bytes", F.octet_length("text")), "sample")
    sizes = texts.where(F.col("bytes") <= config.max_bytes // 4).drop("text")
    sizes = sizes.withColumn(
        "total", F.sum("bytes").over(Window.orderBy("place", "toxic"))
    )
    within_budget = sizes.where(F.col("total") <= config.max_bytes)
    sample = texts.join(
        F.broadcast(within_budget), ["place", "toxic"], "left_semi"
    ).toArrow()
    return sample.sort_by([("place", "ascending"), ("toxic", "ascending")])


def _extract_features(words: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(hashes, word_indices)`` for the words and for their character n-grams."""
    code_points = WordCodePoints(words)
    hashes, counts = zip(*(code_points.ngrams(order) for order in NGRAM_ORDERS))
    word_indices = np.concatenate(
        [offsets_to_row_indices(lengths_to_offsets(count)) for count in counts]
    )
    return [
        (hash_words(words), np.arange(len(words))),
        (np.concatenate(hashes), word_indices),
    ]


def _build_inputs(
    vectors: np.ndarray, words: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = np.ascontiguousarray(vectors.take(words, axis=0).transpose(0, 2, 1))
    return inputs * mask[:, None]


def _train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train on each text's highest-scoring window per epoch, since labels apply to whole texts."""
    rng = np.random.default_rng(config.seed)
    words = tokenize_letters(texts)
    model = _init_model(words, labels, config, rng)
    windows = TextWindows(words)
    bags = model.bags(words.distinct)
    clean, toxic = (
        np.flatnonzero((labels == label) & (windows.counts > 0)) for label in (0, 1)
    )
    if len(clean) == 0 or len(toxic) == 0:
        model.parameters["output"][:] = 0
        model.parameters["intercept"][:] = 20 if len(toxic) else -20
        return model

    optimiser = recurrent.Adam(model.parameters)
    samples_per_class = config.batch_windows // 2
    word_log_ratios = model.embed(bags, np.arange(len(words.distinct)))[
        ::EMBEDDING
    ].sum(axis=0)
    word_ids, mask = windows.words(slice(None))
    logits = (word_log_ratios[word_ids] * mask).sum(axis=0)
    for epoch in range(config.epochs):
        logits = model.window_logits(windows, bags) if epoch else logits
        top_windows = np.lexsort((logits, windows.texts))[
            np.maximum(windows.offsets[1:] - 1, 0)
        ]
        for _ in range(config.steps_per_epoch):
            text_indices = np.concatenate(
                [
                    rng.choice(clean, samples_per_class),
                    rng.choice(toxic, samples_per_class),
                ]
            )
            batch, mask = windows.words(top_windows[text_indices])
            keep_mask = mask & (rng.random(mask.shape) >= config.word_dropout)
            unique_ids, inverse = np.unique(batch, return_inverse=True)
            inputs = _build_inputs(
                model.embed(bags, unique_ids).T, inverse.reshape(batch.shape), keep_mask
            )

            batch_logits, trace = recurrent.forward(model.parameters, inputs, mask)
            logit_grads = _compute_logit_gradients(
                recurrent.sigmoid(batch_logits),
                labels[text_indices],
                config.label_noise,
            )
            param_grads, input_grads = recurrent.backward(
                model.parameters, trace, logit_grads
            )
            optimiser.step(param_grads, config.rate / (1 + epoch))
            embedding_grads = (
                (input_grads * keep_mask[:, None])
                .transpose(1, 0, 2)
                .reshape(2, EMBEDDING, -1)
            )
            for table, bag, bag_grads in zip(model.embeddings, bags, embedding_grads):
                rows, word_indices = bag.of(unique_ids)
                for values, dim_grads in zip(table, bag_grads):
                    update = config.embedding_rate * np.bincount(
                        inverse.ravel(), dim_grads
                    )
                    np.subtract.at(values, rows, update[word_indices])
    return model


def _compute_logit_gradients(
    probs: np.ndarray, labels: np.ndarray, noise: float
) -> np.ndarray:
    """Return the mean log loss gradient per logit, assuming labels flip at rate ``noise``."""
    toxic_likelihood = np.where(labels == 1, 1 - noise, noise)
    toxic_posterior = (
        probs
        * toxic_likelihood
        / (probs * toxic_likelihood + (1 - probs) * (1 - toxic_likelihood))
    )
    return (probs - toxic_posterior).astype(np.float32) / len(probs)


def _init_model(
    words: TokenizedTexts,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Initialise a model whose embeddings are zero except for a toxic log ratio in dimension 0.

    A few dozen toxic texts are too few for gradient descent alone to identify the toxic words.
    """
    vocabularies, embeddings = [], []
    for hashes, word_indices in _extract_features(words.distinct):
        rows, features = pd.factorize(hashes)
        bags = EmbeddingBags(rows, word_indices, len(words.distinct))
        doc_freq = np.zeros(len(features))
        counts = np.zeros((2, len(features)))
        for label, start, end in zip(labels, words.offsets[:-1], words.offsets[1:]):
            feature_ids, word_counts = np.unique_counts(
                bags.of(np.unique(words.ids[start:end]))[0]
            )
            doc_freq[feature_ids] += 1
            counts[label, feature_ids] += np.minimum(word_counts, MAX_WITNESSES)
        is_frequent = doc_freq >= config.min_texts
        vocabularies.append(pd.Index(features[is_frequent]))
        embeddings.append(np.zeros((EMBEDDING, is_frequent.sum())))
        embeddings[-1][0] = _compute_toxic_log_ratios(*counts[:, is_frequent])
    parameters = recurrent.init_parameters(2 * EMBEDDING, HIDDEN, rng)
    return ToxicityModel(vocabularies, embeddings, parameters)


def _compute_toxic_log_ratios(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return a conservative toxic-to-clean log frequency ratio per feature, floored at 0."""
    class_ratio = (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
    toxic_lower_bound = np.maximum(np.sqrt(toxic_counts) - 1, 0) ** 2
    clean_upper_bound = (np.sqrt(clean_counts + 1) + 1) ** 2
    return np.log(np.maximum(toxic_lower_bound / clean_upper_bound / class_ratio, 1))
