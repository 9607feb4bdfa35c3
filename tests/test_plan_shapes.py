"""Test the physical plan properties that queries depend on to scale."""

import pytest

from tallyline.plans import articles, fares, fleet, search, trips, words


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Yield a function that explains a query, with auto-broadcast disabled to mimic large tables."""

    def explain(query) -> str:
        result_df = query(spark, awkward_dir)
        capsys.readouterr()
        result_df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 9999,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield explain
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("query", [trips.clean_trips, trips.regression_points])
def test_raw_lines_are_split_once_and_not_shuffled(plan_of, query):
    plan = plan_of(query)
    assert plan.count("split(") == 1
    assert "Exchange" not in plan


def test_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(fares.ols_fit)
    assert "GreaterThan(fare_amount,5.0)" in plan
    assert "ReadSchema: struct<trip_distance:double,fare_amount:double>" in plan
    assert "Not(EqualTo(surcharge,0.0))" in plan_of(fleet.drivers_per_vehicle)


@pytest.mark.parametrize(
    "query", [fares.descent_trace, fares.learning_rate_sweep, fares.descent_per_hour]
)
def test_gradient_descent_uses_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "query", [words.top_words_per_file, fleet.top_drivers_per_hour, search.knn_search]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    limits = [
        line for line in plan_of(query).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limits)


def test_tfidf_weights_shuffle_once_by_doc_id(plan_of):
    plan = plan_of(articles.tfidf_weights)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(doc_id" in plan


def test_vocabulary_without_idf_does_not_use_doc_id(plan_of, written_plans):
    assert "doc_id" in plan_of(articles.inverse_doc_frequency)
    assert "doc_id" not in plan_of(search.encoded_searches) + "".join(written_plans)


def test_search_reads_only_query_terms(plan_of):
    plan = plan_of(search.knn_search)
    assert "In(pos," in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "query",
    [
        articles.inverse_doc_frequency,
        articles.vocabulary_coverage,
        fares.sample_size_study,
        fleet.driver_shifts,
        fleet.shared_licence_trips,
        search.approx_knn_search,
        search.centroid_label_articles,
        search.cosine_search,
        search.knn_accuracy_by_k,
        search.related_articles,
    ],
)
def test_no_cross_joins_or_python_udfs(plan_of, written_plans, query):
    plan = plan_of(query) + "".join(written_plans)
    for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "InArrow"):
        assert operator not in plan
