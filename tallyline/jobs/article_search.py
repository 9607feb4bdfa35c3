"""From a raw article dump to one saved answer per search: the command ``article-search``."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.text import format_tuple
from tallyline.operators.index import build_index_for_searches
from tallyline.operators.relational import repartition_if_small
from tallyline.operators.topics import predict_articles
from tallyline.operators.vocabulary import VOCABULARY_SIZE
from tallyline.sources.text import (
    read_lines,
    require_no_keyed_outputs,
    write_lines_per_key,
)
from tallyline.sources.workspace import materialize

# Search queries used when the caller provides none, as (text, k) pairs.
DEFAULT_SEARCHES = [
    ("President Lincoln Hat", 10),
    ("Pearl Harbor Bombing", 30),
    ("Banksy Street Art", 1),
]


def save_search_results(
    spark: SparkSession,
    corpus_path: str,
    output_prefix: str,
    searches: DataFrame,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Index a dump with one article per line and find the top article for each query.

    Each result is saved as a ``(doc_id,votes)`` line in ``<output_prefix>/query_id=<id>``.
    """
    require_no_keyed_outputs(spark, "query_id", output_prefix)
    index = build_index_for_searches(
        repartition_if_small(read_lines(spark, corpus_path)), searches, vocabulary_size
    )
    results = materialize(predict_articles(index, searches), "answers")
    write_lines_per_key(
        results, format_tuple("doc_id", "votes"), "query_id", output_prefix
    )
    return results
