"""TF-IDF weights, as one row per text and term or as one sparse vector per article.

Terms are counted and filtered to the vocabulary before rows are shuffled by article. Each group
is therefore bounded by the vocabulary size, regardless of article length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.numbers import desc_rounded
from tallyline.functions.vectors import to_dense_array, presence
from tallyline.operators.articles import Corpus, explode_terms
from tallyline.operators.ranking import top_k_per_group
from tallyline.operators.relational import count_by, estimate_task_count
from tallyline.operators.vocabulary import Vocabulary


def _estimate_corpus_tasks(corpus: Corpus) -> int:
    # Size by row count: these rows compress so well that byte-based partitions are too big to sort.
    return estimate_task_count(corpus.counts.sparkSession, corpus.counts.count())


def _compute_tfidf(
    term_counts: DataFrame, key: str, vocabulary: Vocabulary, num_partitions: int = 0
) -> DataFrame:
    tf = F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy(key))
    # Shuffle positions instead of terms to halve the shuffle size; look up term and idf afterwards.
    encoded = vocabulary.encode(term_counts).drop("term")
    frequencies = (
        encoded.repartition(num_partitions, key) if num_partitions else encoded
    ).withColumn("tf", tf)
    weight = (F.col("tf") * F.col("idf")).alias("weight")
    return vocabulary.decode(frequencies).select(
        *term_counts.columns, "pos", "tf", weight
    )


def compute_article_weights(corpus: Corpus, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``term``, ``occurrences``, ``pos``, ``tf`` and ``weight`` for the corpus.

    ``tf`` is the term's fraction of the article's in-vocabulary tokens and sums to 1 per article.
    ``weight`` is ``tf * idf``, without length normalisation.
    """
    return _compute_tfidf(
        corpus.terms, "doc_id", vocabulary, _estimate_corpus_tasks(corpus)
    )


def compute_text_weights(
    texts: DataFrame, key: str, text_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Compute TF-IDF for texts outside the corpus, one per ``key``, preserving other columns."""
    terms = explode_terms(texts, text_col)
    return _compute_tfidf(
        count_by(terms, terms.columns, "occurrences"), key, vocabulary
    )


def encode_articles(corpus: Corpus, vocabulary: Vocabulary) -> DataFrame:
    """Encode each article's tokens as ascending ``positions``, with ``n_known`` and ``n_unknown``.

    Repeated tokens are shuffled as counts and expanded only in the output row.
    """
    in_vocabulary = F.col("pos").isNotNull()
    occurrences = F.col("occurrences")
    articles = (
        vocabulary.encode(corpus.terms, keep_unknown=True)
        .repartition(_estimate_corpus_tasks(corpus), "doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(F.when(in_vocabulary, F.struct("pos", occurrences)))
            ).alias("runs"),
            F.sum(F.when(in_vocabulary, occurrences)).alias("n_known"),
            F.sum(F.when(in_vocabulary, 0).otherwise(occurrences)).alias("n_unknown"),
        )
    )
    expanded_runs = F.transform(
        "runs", lambda run: F.array_repeat(run.pos, run.occurrences.cast("int"))
    )
    return articles.filter(F.col("n_known") > 0).select(
        "doc_id", F.flatten(expanded_runs).alias("positions"), "n_known", "n_unknown"
    )


def to_sparse_vectors(weights: DataFrame) -> DataFrame:
    """Return one row per article, with ascending ``positions`` and the matching ``weights``."""
    entries = F.sort_array(F.collect_list(F.struct("pos", "weight")))
    return (
        weights.groupBy("doc_id")
        .agg(entries.alias("entries"))
        .select(
            "doc_id",
            F.col("entries.pos").alias("positions"),
            F.col("entries.weight").alias("weights"),
        )
    )


def explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode sparse vectors into ``pos`` and ``weight`` rows, preserving other columns.

    This is the inverse of ``to_sparse_vectors``.
    """
    passthrough_cols = [
        name for name in vectors.columns if name not in ("positions", "weights")
    ]
    entries = F.inline(F.arrays_zip("positions", "weights"))
    return vectors.select(*passthrough_cols, entries.alias("pos", "weight"))


def to_dense_vectors(
    weights: DataFrame, vector_size: int, with_presence: bool = False
) -> DataFrame:
    """Return one dense ``vector`` per article, with ``vector_size`` weights in vocabulary order.

    ``with_presence`` adds a ``presence`` array that is 1 for positive weights and 0 otherwise.
    """
    positions = F.col("positions")
    presence_flags = F.transform("weights", presence)
    dense = to_sparse_vectors(weights).select(
        "doc_id",
        to_dense_array(positions, F.col("weights"), vector_size).alias("vector"),
        to_dense_array(positions, presence_flags, vector_size, zero=0).alias(
            "presence"
        ),
    )
    return dense if with_presence else dense.drop("presence")


def with_norms(weights: DataFrame, key: str) -> DataFrame:
    """Add a ``norm`` column with the L2 norm of each key's vector."""
    sum_of_squares = F.sum(F.col("weight") * F.col("weight")).over(
        Window.partitionBy(key)
    )
    return weights.withColumn("norm", F.sqrt(sum_of_squares))


def divide_by_norm(weights: DataFrame) -> DataFrame:
    """Divide each ``weight`` by its ``norm``. Zero vectors are left unchanged."""
    scaled = F.coalesce(F.try_divide("weight", "norm"), F.lit(0.0))
    return weights.withColumn("weight", scaled).drop("norm")


def l2_normalize(weights: DataFrame, key: str) -> DataFrame:
    """Scale each key's ``weight`` values to unit L2 norm. Zero vectors are left unchanged."""
    return divide_by_norm(with_norms(weights, key))


def top_keywords(weights: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-weighted terms for each article."""
    top_terms = top_k_per_group(
        weights, ["doc_id"], [desc_rounded("weight"), "term"], k
    )
    return top_terms.select("doc_id", "place", "term", "weight")
