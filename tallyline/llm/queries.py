"""End-to-end queries that run the operators on the tables in a data directory.

Each query applies one operator to a full table and summarizes the output with counts and digests,
so that two runs, or a run and an independent implementation, can be compared row by row.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import (
    chat_layouts,
    chat_template,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from tallyline.llm.batches import unpack_lists
from tallyline.llm.tokens import resolve_tokenizer_path
from tallyline.operators.relational import Lookup
from tallyline.sources.workspace import scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
FILE_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through ``SOURCE_WEIGHTS``."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def compute_chat_digests(records: DataFrame) -> DataFrame:
    """Format records (``conv_id``, ``part``, ``record``), parse them back and hash the result.

    Each part is normalized, formatted and parsed independently. Only the few conversations with
    parts beyond part 0 are then shuffled, to merge their parts before hashing.
    """
    keyed = records.withColumn("conversation", F.xxhash64("conv_id"))
    multipart_keys = Lookup.of(
        keyed.filter("part != 0").select("conversation").distinct()
    )
    single_part, multipart = (
        _round_trip_chats(multipart_keys.join(keyed, "conversation", how))
        for how in ("left_anti", "left_semi")
    )
    merged = multipart.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        F.sort_array(F.collect_list("texts")).alias("texts"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    conversations = merged.unionByName(
        single_part.withColumn("texts", F.array("texts"))
    )
    loss_text = F.array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("texts.listing", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _round_trip_chats(records: DataFrame) -> DataFrame:
    template = chat_template.ChatTemplate()
    chats = chat_template.format_chats(
        chat_layouts.normalize_chat_records(records), template
    )
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    return chats.withColumn("turns", template.parse(formatted)).select(
        "conv_id",
        F.struct(
            "part",
            F.array_join(lines, "").alias("listing"),
            template.masked_text(formatted, F.col("loss_spans")).alias("loss"),
        ).alias("texts"),
        F.size("turns").alias("n_turns"),
        F.length(formatted).alias("formatted_chars"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens and return each piece's position."""
    docs = load(spark, data_dir, "documents")
    packed = packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packed.placed_pieces(F.crc32("ids").alias("ids_crc32"))


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, read them back and return a checksum per document."""
    docs = load(spark, data_dir, "documents")
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(docs, path, resolve_tokenizer_path(FILE_TOKENIZER))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return token_files.read_tokens(spark, path).mapInArrow(_with_checksums, schema)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of every 20th vector."""
    embeddings = load(spark, data_dir, "embeddings")
    index = vector_search.build_index(embeddings, scratch_path(spark, "graphs"))
    queries = embeddings.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return vector_search.find_nearest_neighbours(index, queries, NUM_NEIGHBOURS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    return mixing.plan_mix(
        load(spark, data_dir, "documents"), repeating_weights
    ).account()


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a quarter of them from training."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = language_id.fit_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.identify_languages(texts, model).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of all documents, holding out a fifth of them from training."""
    docs = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(
        docs, load(spark, data_dir, "labels").filter(~held_out)
    )
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    scored = toxicity.score_toxicity(texts, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    config = near_dedup.Similarity(shingle_words=4)
    return near_dedup.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), config
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    groups = exact_dedup.find_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards, balanced by row count."""
    sharded = sharding.assign_shards(load(spark, data_dir, "documents"), NUM_SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = unpack_lists(batch["ids"])
        ids = ids.astype("<u4")
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in zip(offsets[:-1], offsets[1:])
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
