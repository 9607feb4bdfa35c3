"""Tests for sample size, uniformity, independence and reproducibility."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyline.operators import sampling
from tallyline.plans import fares
from tallyline.sources.tables import load_table
from tests import brute_force, made_up
from tests.compare import assert_rows


@pytest.mark.parametrize("population", [0, 7, 50, 51, 20_000])
def test_samples_have_exact_size_without_replacement(spark, population):
    sampled_rows = sampling.draw_samples(
        spark.range(population), 50, 3, ["id"]
    ).collect()
    size = min(50, population)
    assert len({(row.run, row.id) for row in sampled_rows}) == len(sampled_rows)
    assert sorted((row.run, row.draw) for row in sampled_rows) == [
        (run, draw) for run in (1, 2, 3) for draw in range(1, size + 1)
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sample = sampling.sample_exact(df, 100, ["id"]).collect()
    assert_rows(sampling.sample_exact(df.repartition(3), 100, ["id"]), sample)
    assert set(sampling.sample_exact(df, 100, ["id"], seed=1).collect()) != set(sample)


def test_sample_is_unchanged_above_task_row_limit(spark, monkeypatch):
    expected = sampling.draw_samples(spark.range(5000), 100, 2, ["id"]).collect()
    monkeypatch.setattr(sampling, "MAX_ROWS_PER_TASK", 10)
    assert_rows(sampling.draw_samples(spark.range(5000), 100, 2, ["id"]), expected)


def test_runs_are_uniform_and_independent(spark):
    population, size, runs = 2000, 100, 400
    sampled_rows = sampling.draw_samples(
        spark.range(population), size, runs, ["id"]
    ).toPandas()
    inclusion_prob = size / population
    counts = np.bincount(sampled_rows["id"], minlength=population)
    assert counts.var() == pytest.approx(
        runs * inclusion_prob * (1 - inclusion_prob), rel=0.15
    )
    samples = sampled_rows.groupby("run")["id"].agg(set)
    overlaps = [len(first & second) for first, second in combinations(samples, 2)]
    assert np.mean(overlaps) == pytest.approx(size * inclusion_prob, rel=0.02)
    assert max(overlaps) < size / 4


def test_size_must_be_positive(spark):
    with pytest.raises(ValueError):
        sampling.sample_exact(spark.range(5), 0, ["id"])


def test_pool_and_batch_are_uniform_across_trip_id_deciles(spark, large_sample_dir):
    points = brute_force.read_points(large_sample_dir)
    pool = fares.sample_points(spark, large_sample_dir).toPandas()
    batch = pool[pool.in_batch]
    assert (len(pool), len(batch)) == (100_000, 1_000)
    assert Counter(zip(pool.trip_id, pool.x, pool.y)) <= Counter(points)
    deciles = np.quantile([trip_id for trip_id, _, _ in points], np.linspace(0, 1, 11))
    for sample in (pool, batch):
        proportions = np.histogram(sample.trip_id, deciles)[0] / len(sample)
        assert proportions == pytest.approx(0.1, abs=0.04)


def test_duplicate_trips_are_sampled_independently(spark, tmp_path):
    records = [made_up.trip_record(max(i, 0)) for i in range(-3000, 6000)]
    pool = fares.sample_points(
        spark, made_up.write_tables(tmp_path, trip_records=records)
    )
    assert pool.where("in_batch AND trip_id = 0").count() == pytest.approx(333, abs=60)


@pytest.mark.parametrize(
    "query, name",
    [
        (fares.sample_points, "trip_records"),
        (fares.sampled_ols, "trip_records"),
        (fares.fare_regression_job, "trip_lines"),
    ],
)
def test_sampling_ignores_file_layout_and_row_order(
    spark, sample_dir, tmp_path, query, name
):
    load_table(spark, sample_dir, name).repartition(5).write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    assert_rows(query(spark, str(tmp_path)), query(spark, sample_dir))
