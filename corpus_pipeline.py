"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
Stage outputs are written as Parquet tables to shared storage, so losing an executor recomputes at
most part of one stage. See the operator docstrings for how nulls, duplicates and extra columns
are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import exact_dedup, language_id, mixing, near_dedup, packing
from tallyline.llm.queries import PACKING_TOKENIZER, load, repeating_weights
from tallyline.llm.tokens import resolve_tokenizer_path
from tallyline.sources.workspace import scratch_path, scratch_scope, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled rows and drop rows with no confident language match.

    Texts that are null, empty or have no letters are dropped. Rows with a null ``lang`` are
    scored like any other.
    """
    return language_id.filter_by_language_score(
        docs, language_id.fit_language_model(docs)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep each smallest id.

    Rows with no words or no id are always kept.
    """
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving the total word count.

    A document yields one row per epoch that samples from it, with its original id and the sampled
    words. Rows with no words are dropped, and a null source is treated as a separate source.
    """
    mixed = mixing.plan_mix(docs, repeating_weights).documents()
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks with token ids and a sequence position.

    A null or empty text yields a single end token.
    """
    packed = packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packed.placed_pieces().withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), output_path)
    return docs
