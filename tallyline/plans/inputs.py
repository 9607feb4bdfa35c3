"""Shared helpers for loading and preparing query inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.articles import Corpus, term_statistics
from tallyline.operators.relational import repartition_if_small
from tallyline.operators.vocabulary import Vocabulary
from tallyline.sources.tables import load_table
from tallyline.sources.text import write_lines
from tallyline.sources.workspace import scratch_path


def load_repartitioned_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Load a table, repartitioning it if small so expensive per-row work uses all cores."""
    return repartition_if_small(load_table(spark, data_dir, table))


def export_as_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    """Export a table's lines unchanged for jobs that read text files, and return the directory."""
    path = scratch_path(spark, table)
    write_lines(load_table(spark, data_dir, table), F.col("line"), path)
    return path


def load_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the article dump lines for tokenization."""
    return load_repartitioned_table(spark, data_dir, "article_lines")


def build_dump_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Build the article dump's vocabulary for single-pass queries that need no term counts."""
    return Vocabulary.from_statistics(term_statistics(load_dump_lines(spark, data_dir)))


def build_corpus_and_vocabulary(
    spark: SparkSession, data_dir: str
) -> tuple[Corpus, Vocabulary]:
    """Build the corpus term counts and vocabulary from the article dump."""
    corpus = Corpus.of(load_dump_lines(spark, data_dir))
    return corpus, Vocabulary.of(corpus)
