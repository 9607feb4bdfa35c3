"""End-to-end CLI tests, from input text files to saved output."""

import logging
import re
from pathlib import Path

import numpy as np
import pytest

from tallyline.cli import main
from tallyline.plans import fares
from tallyline.plans.fleet_sql import DRIVER_EARNING_RATES_SQL
from tallyline.plans.trips_sql import REGRESSION_POINTS_SQL
from tallyline.sources.store import TableStore
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, connect, read_output_lines
from tests.made_up import SAMPLE_ARTICLE_DUMP, HAND_CHECKED_TRIPS, article, trip_line

TEXT = ["a b a", "a  b", " a", "b  ", "", "  ", "A a,\ta"]

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def text_file(tmp_path):
    def write(lines: list[str], name: str = "input.txt") -> str:
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        return str(tmp_path / name)

    return write


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "word-count",
        "word-count in out",
        "save-word-count in",
        "trip-rankings in one two",
        "article-search corpus",
        "article-search corpus prefix --search no-k",
        "fare-regression in",
        "query no_such_query data",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2


def test_word_count_prints_report_lines(text_file, capsys):
    main(["word-count", text_file(TEXT)])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert sorted(stdout_lines) == [": 8", "A: 1", "a,\ta: 1", "a: 4", "b: 3"]


def test_saved_word_count_ignores_trailing_spaces(text_file, tmp_path):
    arguments = ["save-word-count", text_file(TEXT), f"{tmp_path}/out"]
    main(arguments)
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "(,3)",
        "(A,1)",
        "(a,\ta,1)",
        "(a,4)",
        "(b,3)",
    ]
    with pytest.raises(FileExistsError):
        main(arguments)


def test_rankings_are_saved_in_order(text_file, tmp_path):
    outputs = [tmp_path / name for name in ("vehicles", "drivers", "hours")]
    main(
        [
            "trip-rankings",
            text_file(HAND_CHECKED_TRIPS),
            *map(str, outputs),
            "--top",
            "3",
        ]
    )
    assert [read_output_lines(output) for output in outputs] == [
        ["(M1,2)", "(M2,1)", "(M3,1)"],
        ["(D3,3.0)", "(D2,1.6)", "(D4,0.9)"],
        ["(07,0.5)", "(20,0.2222222222222222)", "(03,-0.25)"],
    ]


def test_no_ranking_is_saved_if_any_output_exists(text_file, tmp_path):
    outputs = [f"{tmp_path}/vehicles", f"{tmp_path}/drivers", str(tmp_path)]
    with pytest.raises(FileExistsError):
        main(["trip-rankings", text_file(HAND_CHECKED_TRIPS), *outputs])
    assert not (tmp_path / "vehicles").exists()


def test_search_output_is_partitioned_by_query_id(text_file, tmp_path):
    arguments = [
        "article-search",
        text_file(SAMPLE_ARTICLE_DUMP),
        f"{tmp_path}/answers",
    ]
    main(
        [
            *arguments,
            "--search",
            "apple date:3",
            "--search",
            "zebra:1",
            "--search",
            "banana:1",
        ]
    )
    partitions = {
        path.name: read_output_lines(path)
        for path in tmp_path.glob("answers/query_id=*")
    }
    assert partitions == {"query_id=1": ["(3,1)"], "query_id=3": ["(2,1)"]}
    with pytest.raises(FileExistsError):
        main(arguments)


def test_article_search_uses_default_queries(text_file, tmp_path):
    main(
        [
            "article-search",
            text_file([*SAMPLE_ARTICLE_DUMP, article(9, "a harbor")]),
            str(tmp_path),
        ]
    )
    assert read_output_lines(tmp_path / "query_id=2") == ["(9,1)"]


def test_build_search_update_and_export_index(text_file, awkward_dir, tmp_path, capsys):
    index_path = f"{tmp_path}/index"

    def search_top_doc_ids(query_text: str, method: str) -> list[str]:
        main(["search", index_path, f"{query_text}:1", "--method", method])
        return [line.split("\t")[2] for line in capsys.readouterr().out.splitlines()]

    main(["build-index", text_file(SAMPLE_ARTICLE_DUMP), index_path])
    assert search_top_doc_ids("banana", "dot") == ["2"]
    assert search_top_doc_ids("kiwi", "approximate") == []
    main(["revise-index", f"{awkward_dir}/article_revisions.parquet", index_path])
    assert search_top_doc_ids("kiwi", "cosine") == ["1"]
    main(["export-vectors", index_path, f"{tmp_path}/vectors"])
    assert list(tmp_path.glob("vectors/part-*.gz"))


def test_raw_trip_files_are_loaded_validated_and_merged(
    spark, text_file, empty_dir, tmp_path, capsys
):
    trips_path = text_file(HAND_CHECKED_TRIPS, "monday.csv")
    totals_path = f"{tmp_path}/totals"
    main(["load-trips", trips_path, f"{tmp_path}/typed"])
    assert spark.read.parquet(f"{tmp_path}/typed").count() == 9
    main(["quarantine-trips", trips_path, f"{tmp_path}/quarantine"])
    assert "monday.csv\trankings\tkept\t5\n" in capsys.readouterr().out
    main(["start-driver-totals", f"{empty_dir}/trip_records.parquet", totals_path])
    for _ in range(2):
        main(["merge-trip-files", trips_path, totals_path])
    merged_df = (
        TableStore(spark, totals_path).read("totals").select("hack_license", "trips")
    )
    assert_rows(merged_df, [("D1", 2), ("D2", 1), ("D3", 1), ("D4", 1)])
    main(
        [
            "daily-top-vehicles",
            f"{tmp_path}/typed",
            f"{tmp_path}/daily",
            "--date",
            "2024-01-01",
        ]
    )
    daily_df = (
        TableStore(spark, f"{tmp_path}/daily").read("top_vehicles").drop("pickup_date")
    )
    assert_rows(daily_df, [(1, "M1", 2), (2, "M2", 1), (3, "M3", 1)])
    main(["stream", "fare-fit", f"{tmp_path}/typed", f"{tmp_path}/fit"])
    assert_rows(TableStore(spark, f"{tmp_path}/fit").read("model"), [(4, 2.4, 3.5)])


def test_query_saves_output_and_cleans_up_scratch_files(spark, awkward_dir, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main(["query", "driver_earning_rates", awkward_dir, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), DRIVER_EARNING_RATES_SQL, awkward_dir
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_fare_regression_logs_progress_and_saves_model(text_file, tmp_path, caplog):
    arguments = [
        text_file(HAND_CHECKED_TRIPS),
        f"{tmp_path}/model",
        "--max-iterations",
        "25",
    ]
    with caplog.at_level(logging.INFO, "tallyline"):
        main(["fare-regression", *arguments])
    points = np.array([(2.0, 8.0), (1.0, 6.0), (4.0, 13.0), (3.0, 11.0)])
    saved_coefs = [float(line) for line in read_output_lines(tmp_path / "model")]
    assert saved_coefs == pytest.approx(brute_force.run_gradient_descent(points, 25))
    number = r"\d+\.\d{10}"
    pattern = (
        rf"iteration (\d+): intercept {number}, slope {number}, step size {number}\b"
    )
    assert re.findall(pattern, caplog.text) == ["10", "20"]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fare_job_returns_seven_estimates(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    points = np.array(connect(data_dir).execute(REGRESSION_POINTS_SQL).fetchall())[
        :, 1:
    ]
    closed_form, descent, *samples = sorted(
        fares.fare_regression_job(spark, data_dir).collect()
    )

    ols_coefs = np.polyfit(*points.T, 1)
    assert_rows(
        [closed_form], [("closed_form", 0, len(points), *ols_coefs, None, None, None)]
    )
    assert descent[:3] == ("descent", 0, len(points))
    assert descent[3:5] == pytest.approx(
        brute_force.run_gradient_descent(points, descent.iterations), rel=0.1
    )
    assert [sample[:2] for sample in samples] == [
        ("sample", run) for run in range(1, 6)
    ]
    for sample in samples:
        assert sample.n_points == len(sample.xs) == min(1000, len(points))
        assert set(zip(sample.xs, sample.ys)) <= set(map(tuple, points))
        assert sample[3:5] == pytest.approx(np.polyfit(sample.xs, sample.ys, 1))


def test_fare_job_returns_null_estimates_for_empty_input(spark, empty_dir):
    estimates_df = fares.fare_regression_job(spark, empty_dir).select(
        "n_points", "slope", "intercept"
    )
    assert_rows(estimates_df, [(0, None, None)] * 7)


def test_word_count_can_be_written_instead_of_printed(text_file, tmp_path, capsys):
    main(["word-count", text_file(TEXT), "--output", f"{tmp_path}/out"])
    assert sorted(read_output_lines(tmp_path / "out")) == [
        ": 8",
        "A: 1",
        "a,\ta: 1",
        "a: 4",
        "b: 3",
    ]
    assert not capsys.readouterr().out


def test_merge_deduplicates_files_by_path_not_name(
    spark, text_file, empty_dir, tmp_path
):
    totals_path = f"{tmp_path}/totals"
    main(["start-driver-totals", f"{empty_dir}/trip_records.parquet", totals_path])
    for depot in ("north", "south", "north"):
        (tmp_path / depot).mkdir(exist_ok=True)
        input_path = text_file(
            [trip_line(hack_license=depot)], f"{depot}/2024-03-01.csv"
        )
        main(["merge-trip-files", input_path, totals_path])
    merged_df = (
        TableStore(spark, totals_path).read("totals").select("hack_license", "trips")
    )
    assert_rows(merged_df, [("north", 1), ("south", 1)])


def test_fare_band_applies_custom_bounds(spark, text_file, tmp_path):
    lines = [
        trip_line(fare_amount=fare, trip_distance=-3) for fare in (-50, -4, 0, 7, 7.5)
    ]
    main(["fare-band", text_file(lines), "-50", "7.5", f"{tmp_path}/band"])
    assert_rows(spark.read.parquet(f"{tmp_path}/band"), [(-3.0, -4.0), (-3.0, 7.0)])


def test_saved_classifier_labels_new_articles(spark, text_file, awkward_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    labels_path = f"{awkward_dir}/article_topics.parquet"
    main(["train-topics", text_file(SAMPLE_ARTICLE_DUMP), labels_path, model_path])
    new_dump_path = text_file([article(50, "banana cherry kiwi")], "new.txt")
    main(["classify", new_dump_path, model_path, f"{tmp_path}/out"])
    top_prediction = (
        spark.read.parquet(f"{tmp_path}/out").orderBy("probability").tail(1)[0]
    )
    assert top_prediction[:2] == ("50", "yellow")


def test_cluster_shift_licence_and_fare_range_commands(
    spark, text_file, sample_dir, tmp_path, capsys
):
    trips_path = f"{sample_dir}/trip_records.parquet"
    jobs = {
        "cluster": text_file(SAMPLE_ARTICLE_DUMP),
        "driver-shifts": trips_path,
        "shared-licences": trips_path,
    }
    for job, input_path in jobs.items():
        main([job, input_path, f"{tmp_path}/{job}"])
        assert not spark.read.parquet(f"{tmp_path}/{job}").isEmpty()
    main(
        [
            "fare-range",
            text_file(HAND_CHECKED_TRIPS, "trips.csv"),
            "--percentiles",
            "50",
        ]
    )
    assert capsys.readouterr().out.startswith("50\t4\t2.33333")
