"""Check that streaming results match batch results despite out-of-order data and restarts."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyline.jobs.article_index import build_index
from tallyline.plans import (
    articles_sql,
    fares_sql,
    fleet_sql,
    search_sql,
    trips_sql,
    words_sql,
)
from tallyline.sources.store import TableStore
from tallyline.sources.tables import SCHEMAS, load_table, stream_table
from tallyline.sources.text import stream_lines
from tallyline.streaming import articles, fares, trips, words
from tallyline.streaming.runner import replay
from tests.compare import assert_matches_sql, assert_rows, connect, rows_scanned
from tests.faults import stopping
from tests.made_up import article, trip_record

STREAMS = {
    "word_counts": (words.start_word_counts, "text_lines", words_sql.WORD_COUNT_SQL),
    "rankings": (
        trips.start_trip_rankings,
        "trip_records",
        fleet_sql.RECORD_RANKINGS_SQL,
    ),
    "hours": (
        trips.start_hourly_surcharge,
        "trip_records",
        fleet_sql.CLOCK_HOUR_SURCHARGE_SQL,
    ),
    "model": (fares.start_fare_fit, "trip_records", fares_sql.FITTED_LINE_SQL),
    "history": (fares.start_online_descent, "trip_lines", fares_sql.ONLINE_DESCENT_SQL),
    "answers": (articles.start_search, "search_queries", search_sql.TIMED_ANSWERS_SQL),
    "vocabulary": (
        articles.start_term_statistics,
        "article_lines",
        articles_sql.VOCABULARY_STATISTICS_SQL,
    ),
    "vectors": (
        articles.start_article_vectors,
        "article_revisions",
        articles_sql.FROZEN_IDF_VECTORS_SQL,
    ),
}


def write_landing_batch(
    spark, data_dir: str, name: str, bucket: int, landing_dir: str
) -> None:
    """Append every third row to ``landing_dir``, splitting deliveries and articles across batches."""
    df = load_table(spark, data_dir, name)
    df.filter(F.pmod(df.columns[0], F.lit(3)) == bucket).write.mode("append").parquet(
        landing_dir
    )


@pytest.mark.parametrize("result", STREAMS)
def test_stream_handles_restarts_and_out_of_order_data(
    spark, awkward_dir, tmp_path, result
):
    start_query, source, sql = STREAMS[result]
    landing_dir = f"{tmp_path}/landing"
    path = f"{tmp_path}/store"
    article_lines = load_table(spark, awkward_dir, "article_lines")
    if result == "answers":
        start_query = partial(
            start_query, index=build_index(article_lines, f"{tmp_path}/index")
        )
    if result == "vectors":
        articles.store_article_vectors(article_lines, path)

    def run_stream() -> None:
        start_query(
            stream_table(spark, landing_dir, source), path=path
        ).awaitTermination()

    write_landing_batch(spark, awkward_dir, source, 1, landing_dir)
    run_stream()
    for bucket, failure_point in ((0, "before commit"), (2, "after commit")):
        write_landing_batch(spark, awkward_dir, source, bucket, landing_dir)
        with stopping(failure_point):
            run_stream()
        run_stream()

    store = TableStore(spark, path)
    assert store.properties["last_batch"] == 2
    columns = connect(awkward_dir).sql(sql).columns
    assert_matches_sql(store.read(result).select(columns), sql, awkward_dir)


def test_every_line_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    path = f"{tmp_path}/ingest"
    for bucket in range(3):
        write_landing_batch(spark, awkward_dir, "trip_lines", bucket, landing_dir)
        stream = stream_table(spark, landing_dir, "trip_lines")
        if bucket == 1:
            line = F.when(F.col("line_id") < 50, F.col("line")).otherwise(
                F.raise_error("stopped")
            )
            with pytest.raises(Exception, match="stopped"):
                trips.start_trip_ingest(
                    stream.withColumn("line", line), path
                ).awaitTermination()
        trips.start_trip_ingest(stream, path).awaitTermination()

    valid_df = trips.read_ingested_trips(spark, path)
    assert_matches_sql(valid_df, trips_sql.INGESTED_TRIPS_SQL, awkward_dir)
    invalid_df = load_table(spark, awkward_dir, "trip_lines").join(
        valid_df, "line_id", "left_anti"
    )
    assert_rows(
        trips.read_quarantined_lines(spark, path).drop("verdict"),
        invalid_df.drop("received_at"),
    )


def test_stream_rejects_store_with_missing_checkpoint(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    store.properties["last_batch"] = 7
    store.commit()
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        words.start_word_counts(stream_lines(spark, str(tmp_path)), store.path)


def test_backlog_is_processed_in_micro_batches(spark, awkward_dir, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    path = f"{tmp_path}/store"
    for bucket in range(3):
        write_landing_batch(spark, awkward_dir, "trip_records", bucket, landing_dir)
    backlog = stream_table(spark, landing_dir, "trip_records", files_per_batch=1)
    fares.start_fare_fit(backlog, path).awaitTermination()
    store = TableStore(spark, path)
    assert store.version == 3
    assert_matches_sql(store.read("model"), fares_sql.FITTED_LINE_SQL, awkward_dir)


def test_running_stream_processes_new_text_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    path = f"{tmp_path}/store"
    landing_dir.mkdir()
    lines = stream_lines(spark, str(landing_dir))
    query = words.start_word_counts(lines, path, every="50 milliseconds")
    try:
        for i, text in enumerate(["a b\n", "b  c\n"]):
            staging_file = tmp_path / f"{i}.txt"
            staging_file.write_text(text)
            staging_file.rename(landing_dir / staging_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    counts = TableStore(spark, path).read("word_counts")
    assert_rows(counts, [("a", 1), ("b", 2), ("", 1), ("c", 1)])


def test_replay_includes_null_arrivals_and_preserves_session_conf(
    spark, table, tmp_path
):
    lines = table(
        [(1, "a"), (None, "a b"), (9, "b"), (None, "c")], "arrival bigint, line string"
    )
    original_conf = spark.conf.getAll

    def start_query(stream):
        assert spark.conf.getAll == original_conf
        assert (
            stream.sparkSession.conf.get("spark.sql.session.timeZone")
            == "America/New_York"
        )
        return words.start_word_counts(stream, str(tmp_path))

    replay(lines, F.col("arrival"), start_query)
    counts = TableStore(spark, str(tmp_path)).read("word_counts")
    assert_rows(counts, [("a", 2), ("b", 2), ("c", 1)])


def test_incremental_batch_emits_only_updated_measures(spark, table, tmp_path):
    landing_dir = f"{tmp_path}/landing"
    path = tmp_path / "store"
    first_batch = [
        trip_record(n, medallion=f"M{n % 40}", hack_license=f"D{n}") for n in range(400)
    ]
    second_batch = [first_batch[0], trip_record(400, medallion="M7", hack_license="D0")]
    for records in (first_batch, second_batch):
        table(records, SCHEMAS["trip_records"]).write.mode("append").parquet(
            landing_dir
        )
        stream = stream_table(spark, landing_dir, "trip_records")
        trips.start_trip_rankings(stream, str(path)).awaitTermination()
    emitted = spark.read.parquet(str(max(path.glob("measures/*")))).select(
        "key.entity", "measure"
    )
    assert_rows(emitted, [("M7", 11.0), ("D0", 0.9), ("07", 0.25)])


def test_incremental_batch_prunes_stored_count_buckets(
    spark, lines_of, tmp_path, monkeypatch
):
    landing_dir = f"{tmp_path}/landing"
    path = f"{tmp_path}/store"
    scans = []
    prune_buckets = articles._in_buckets_of
    monkeypatch.setattr(
        articles,
        "_in_buckets_of",
        lambda *args: scans.append(prune_buckets(*args)) or scans[-1],
    )
    corpus = spark.range(150_000).select(
        F.format_string(article("%d", "a b c"), "id").alias("line")
    )
    for lines in (corpus, lines_of([article(7, "a d")])):
        lines.write.mode("append").parquet(landing_dir)
        stream = stream_table(spark, landing_dir, "article_lines")
        articles.start_term_statistics(stream, path).awaitTermination()
    id_rows_scanned, count_rows_scanned = map(rows_scanned, scans)
    assert id_rows_scanned <= 150_000 / 3 and count_rows_scanned <= 600_000 / 10
    stats = TableStore(spark, path).read("vocabulary").filter("term IN ('a', 'd')")
    assert_rows(
        stats.select("term", "occurrences", "df"),
        [("a", 150_001, 150_000), ("d", 1, 1)],
    )
