"""Exact-size uniform sampling without replacement.

Randomness comes from hashing each row's key with the seed, so task retries are deterministic. The
scan oversamples slightly, and only those candidates are shuffled and truncated to the sample size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.ranking import MAX_ROWS_PER_TASK, rank_all

DEFAULT_SEED = 42
# Acceptable probability that the scan returns fewer rows than the sample size.
SHORTFALL_RISK = 1e-18


def draw_samples(
    rows: DataFrame,
    size: int,
    runs: int,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> DataFrame:
    """Draw independent samples of exactly ``size`` rows each (all rows, if there are fewer).

    Adds ``run``, from 1 to ``runs``, and ``draw``, the row number within the run. The first n draws
    of a run are also a uniform sample. ``key`` must uniquely identify every row, including
    duplicates. ``population`` is the input row count; passing it avoids a count action.
    """
    if size < 1 or runs < 1:
        raise ValueError("size and runs must be at least 1")
    if population is None:
        population = rows.count()
    candidates = _bernoulli_sample_runs(
        rows, _sampling_probability(size, population), runs, key, seed
    )
    sort_keys = [F.xxhash64(F.lit(seed), F.lit("order"), "run", *key), *key]
    if size <= MAX_ROWS_PER_TASK:
        window = Window.partitionBy("run").orderBy(*sort_keys)
        ranked = candidates.withColumn("draw", F.row_number().over(window))
    else:
        ranked = rank_all(candidates, sort_keys, ["run"]).withColumnRenamed(
            "place", "draw"
        )
    return ranked.filter(F.col("draw") <= size)


def sample_exact(
    rows: DataFrame,
    size: int,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> DataFrame:
    """Draw one sample of exactly ``size`` rows (all, if fewer), numbered from 1 in ``draw``."""
    return draw_samples(rows, size, 1, key, seed, population).drop("run")


def _sampling_probability(size: int, population: int) -> float:
    """Return the per-row probability needed for at least ``size`` rows, by the Chernoff bound."""
    margin = -math.log(SHORTFALL_RISK)
    expected_rows = size + margin + math.sqrt(margin * (margin + 2 * size))
    return min(1.0, expected_rows / max(population, 1))


def _uniform_hash(seed: int, salt: str, *columns: str) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *columns), 12)
    return (bits + 0.5) / 2.0**52


def _bernoulli_sample_runs(
    rows: DataFrame, probability: float, runs: int, key: Sequence[str], seed: int
) -> DataFrame:
    """Include each row in each run independently with the given probability.

    The first run that includes a row is geometrically distributed. A single hash therefore filters
    out nearly all rows of a large table, regardless of the number of runs.
    """
    if probability == 1.0:
        return rows.withColumn("run", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    first_run = (
        F.floor(F.log(_uniform_hash(seed, "first", *key)) / math.log1p(-probability))
        + 1
    )
    is_sampled = (F.col("run") == F.col("_first")) | (
        _uniform_hash(seed, "later", "run", *key) < probability
    )
    return (
        rows.withColumn("_first", first_run)
        .filter(F.col("_first") <= runs)
        .withColumn(
            "run", F.explode(F.sequence(F.col("_first").cast("int"), F.lit(runs)))
        )
        .filter(is_sampled)
        .drop("_first")
    )
