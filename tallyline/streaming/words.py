"""Word counts over a stream of text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.words import count_words
from tallyline.sources.store import TableStore
from tallyline.streaming.runner import start_store_updates


def start_word_counts(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``word_counts`` table, upserting only the words seen in each micro-batch."""

    def upsert_counts(batch_df: DataFrame, store: TableStore) -> None:
        store.upsert("word_counts", batch_df, "word")

    return start_store_updates(count_words(lines), path, upsert_counts, every, "update")
