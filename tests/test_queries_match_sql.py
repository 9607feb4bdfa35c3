"""Check each deterministic query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyline.plans import (
    articles,
    articles_sql,
    fares,
    fares_sql,
    fleet,
    fleet_sql,
    search,
    search_sql,
    trips,
    trips_sql,
    words,
    words_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    articles.article_keywords: articles_sql.ARTICLE_KEYWORDS_SQL,
    articles.article_line_report: articles_sql.LINE_REPORT_SQL,
    articles.build_vocabulary: articles_sql.VOCABULARY_SQL,
    articles.dense_frequencies: articles_sql.DENSE_FREQUENCIES_SQL,
    articles.document_frequency: articles_sql.DOCUMENT_FREQUENCY_SQL,
    articles.encode_articles: articles_sql.ENCODED_ARTICLES_SQL,
    articles.encoded_occurrences: articles_sql.ENCODED_OCCURRENCES_SQL,
    articles.export_vectors: articles_sql.VECTOR_CHECKSUMS_SQL,
    articles.full_width_vectors: articles_sql.FULL_WIDTH_VECTORS_SQL,
    articles.inverse_doc_frequency: articles_sql.INVERSE_DOC_FREQUENCY_SQL,
    articles.line_terms: articles_sql.LINE_TERMS_SQL,
    articles.parse_articles: articles_sql.PARSED_ARTICLES_SQL,
    articles.stream_article_vectors: articles_sql.FROZEN_IDF_VECTORS_SQL,
    articles.stream_term_stats: articles_sql.VOCABULARY_STATISTICS_SQL,
    articles.tagged_lines: articles_sql.TAGGED_LINES_SQL,
    articles.term_counts: articles_sql.TERM_COUNTS_SQL,
    articles.term_frequency: articles_sql.TERM_FREQUENCY_SQL,
    articles.term_occurrences: articles_sql.TERM_OCCURRENCES_SQL,
    articles.term_presence: articles_sql.TERM_PRESENCE_SQL,
    articles.tfidf_index: articles_sql.TFIDF_WEIGHTS_SQL,
    articles.tfidf_index_upsert: articles_sql.REVISED_WEIGHTS_SQL,
    articles.tfidf_weights: articles_sql.TFIDF_WEIGHTS_SQL,
    articles.vocabulary_coverage: articles_sql.VOCABULARY_COVERAGE_SQL,
    fares.descent_per_hour: fares_sql.HOURLY_DESCENT_SQL,
    fares.descent_trace: fares_sql.DESCENT_TRACE_SQL,
    fares.descent_warm_start: fares_sql.WARM_START_SQL,
    fares.fare_backtest: fares_sql.FARE_BACKTEST_SQL,
    fares.fare_distance_time_fit: fares_sql.DISTANCE_TIME_FIT_SQL,
    fares.fare_residuals: fares_sql.FARE_RESIDUALS_SQL,
    fares.full_batch_descent: fares_sql.FULL_BATCH_DESCENT_SQL,
    fares.gradient_step: fares_sql.GRADIENT_STEP_SQL,
    fares.learning_rate_sweep: fares_sql.RATE_SWEEP_SQL,
    fares.mse_gradient: fares_sql.MSE_GRADIENT_SQL,
    fares.ols_fit: fares_sql.FIT_SUMMARY_SQL,
    fares.ols_intercept: fares_sql.INTERCEPT_SQL,
    fares.ols_per_vehicle: fares_sql.VEHICLE_LINES_SQL,
    fares.ols_slope: fares_sql.SLOPE_SQL,
    fares.regression_sums: fares_sql.REGRESSION_SUMS_SQL,
    fares.stream_descent: fares_sql.ONLINE_DESCENT_SQL,
    fares.stream_fare_fit: fares_sql.FITTED_LINE_SQL,
    fares.top_drivers_by_residual: fares_sql.TOP_EXCESS_SQL,
    fleet.best_hour_per_driver: fleet_sql.BEST_HOUR_PER_DRIVER_SQL,
    fleet.daily_top_vehicles: fleet_sql.DAILY_TOP_VEHICLES_SQL,
    fleet.driver_earning_rates: fleet_sql.DRIVER_EARNING_RATES_SQL,
    fleet.driver_shifts: fleet_sql.DRIVER_SHIFTS_SQL,
    fleet.drivers_per_vehicle: fleet_sql.DRIVERS_PER_VEHICLE_SQL,
    fleet.hourly_surcharge_rates: fleet_sql.HOURLY_SURCHARGE_RATES_SQL,
    fleet.shared_licence_trips: fleet_sql.LICENCE_CONFLICTS_SQL,
    fleet.stream_hourly_surcharge: fleet_sql.CLOCK_HOUR_SURCHARGE_SQL,
    fleet.stream_trip_rankings: fleet_sql.RECORD_RANKINGS_SQL,
    fleet.top_drivers_per_hour: fleet_sql.TOP_DRIVERS_PER_HOUR_SQL,
    fleet.vehicle_driver_pairs: fleet_sql.VEHICLE_DRIVER_PAIRS_SQL,
    search.article_search_job: search_sql.WINNING_ARTICLES_SQL,
    search.centroid_label_articles: search_sql.CLOSEST_PROFILE_SQL,
    search.cosine_search: search_sql.NEAREST_BY_COSINE_SQL,
    search.encoded_searches: search_sql.ENCODED_SEARCHES_SQL,
    search.explain_search: search_sql.TERM_CONTRIBUTIONS_SQL,
    search.knn_query_topics: search_sql.SEARCH_TOPICS_SQL,
    search.knn_search: search_sql.NEAREST_ARTICLES_SQL,
    search.missed_query_terms: search_sql.MISSED_QUERY_TERMS_SQL,
    search.query_vectors: search_sql.QUERY_VECTORS_SQL,
    search.score_articles: search_sql.MATCH_SCORES_SQL,
    search.stream_search: search_sql.TIMED_ANSWERS_SQL,
    search.topic_keywords: search_sql.TOPIC_KEYWORDS_SQL,
    search.topic_votes: search_sql.TOPIC_VOTES_SQL,
    search.winning_articles: search_sql.WINNING_ARTICLES_SQL,
    trips.clean_trips: trips_sql.CLEAN_TRIPS_SQL,
    trips.complete_lines: trips_sql.COMPLETE_LINES_SQL,
    trips.driver_totals_merge: trips_sql.MERGED_DRIVER_TOTALS_SQL,
    trips.earning_fields: trips_sql.EARNING_FIELDS_SQL,
    trips.fare_band_job: trips_sql.THREE_FARE_BANDS_SQL,
    trips.fare_band_points: trips_sql.FARE_BAND_POINTS_SQL,
    trips.integer_duration_trips: trips_sql.WHOLE_SECOND_TRIPS_SQL,
    trips.line_fields: trips_sql.LINE_FIELDS_SQL,
    trips.load_trip_table: trips_sql.TYPED_TRIPS_SQL,
    trips.numeric_lines: trips_sql.NUMERIC_LINES_SQL,
    trips.pickup_hours: trips_sql.PICKUP_HOURS_SQL,
    trips.regression_points: trips_sql.REGRESSION_POINTS_SQL,
    trips.saved_top_vehicles: trips_sql.SAVED_TOP_VEHICLES_SQL,
    trips.stream_trip_ingest: trips_sql.INGESTED_TRIPS_SQL,
    trips.top_drivers_by_rate: trips_sql.TOP_DRIVERS_SQL,
    trips.top_hours_by_surcharge: trips_sql.TOP_HOURS_SQL,
    trips.top_vehicles_by_drivers: trips_sql.TOP_VEHICLES_SQL,
    trips.trip_field_profile: trips_sql.FIELD_PROFILE_SQL,
    trips.trip_minutes: trips_sql.TRIP_MINUTES_SQL,
    trips.trip_rankings_job: trips_sql.TRIP_RANKINGS_SQL,
    trips.trip_reject_report: trips_sql.REJECT_REPORT_SQL,
    words.count_lines: words_sql.LINE_COUNT_SQL,
    words.line_words: words_sql.LINE_WORDS_SQL,
    words.line_words_trimmed: words_sql.LINE_WORDS_TRIMMED_SQL,
    words.lines_per_file: words_sql.LINES_PER_FILE_SQL,
    words.scan_text: words_sql.LINES_SQL,
    words.stream_word_count: words_sql.WORD_COUNT_SQL,
    words.top_words_per_file: words_sql.TOP_WORDS_PER_FILE_SQL,
    words.word_count: words_sql.WORD_COUNT_SQL,
    words.word_count_job: words_sql.REPORTED_WORD_COUNTS_SQL,
    words.word_count_report: words_sql.REPORT_LINES_SQL,
    words.word_count_saved_job: words_sql.SAVED_WORD_COUNTS_SQL,
    words.word_count_trimmed: words_sql.WORD_COUNT_TRIMMED_SQL,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, data_dir: str) -> None:
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (query, tables): pool.submit(compare, query, request.getfixturevalue(tables))
        for query, tables in selected_cases
    }
    pool.shutdown(cancel_futures=True)


# The sample yields ten million cells, too many to collect; ``test_tfidf`` checks them in Spark.
FULL_WIDTH_QUERIES = (
    articles.dense_frequencies,
    articles.full_width_vectors,
    articles.term_presence,
)
CASES = [
    pytest.param(query, tables, id=f"{query.__name__}-{tables}")
    for query in SQL_BY_QUERY
    for tables in ("sample_dir", "awkward_dir", "empty_dir")
    if tables != "sample_dir" or query not in FULL_WIDTH_QUERIES
]


@pytest.mark.parametrize("query, tables", CASES)
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
