"""Input table schemas and readers. A data directory holds one ``<name>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

# The 17 trip fields, in the order they appear in the raw CSV files.
TRIP_FIELDS = {
    "medallion": "string",
    "hack_license": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "trip_time_in_secs": "double",
    "trip_distance": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
    "payment_type": "string",
    "fare_amount": "double",
    "surcharge": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}

_TRIP_COLUMNS = ", ".join(f"{name} {dtype}" for name, dtype in TRIP_FIELDS.items())

SCHEMAS = {
    "trip_records": f"trip_id bigint, {_TRIP_COLUMNS}",
    "trip_lines": "line_id bigint, file_name string, received_at timestamp_ntz, line string",
    "text_lines": "line_id bigint, file_name string, line string",
    "article_lines": "line_id bigint, file_name string, line string",
    "article_revisions": "revision_id bigint, revised_at timestamp_ntz, line string",
    "article_topics": "doc_id string, topic string",
    "search_queries": "query_id bigint, asked_at timestamp_ntz, query_text string, k int",
}


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_table(spark, f"{data_dir}/{name}.parquet", name)


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's schema.

    Set ``files_per_batch`` to split a large backlog across several micro-batches.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(input_dir)


def searches_from_texts(
    spark: SparkSession, searches: list[tuple[str, int]]
) -> DataFrame:
    """Create a DataFrame of search queries from (text, k) pairs, with IDs starting at 1."""
    rows = [(query_id, text, k) for query_id, (text, k) in enumerate(searches, start=1)]
    return spark.createDataFrame(rows, "query_id bigint, query_text string, k int")
