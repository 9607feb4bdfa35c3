"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import is_finite
from tallyline.operators.words import explode_words
from tallyline.sources.workspace import materialize

# HyperLogLog precision (log2 of the bucket count), for standard errors of about 1.6% and 0.8%.
DRIVER_SKETCH_BITS = 12
WORD_SKETCH_BITS = 14
# A frequent-items sketch with m counters has a count error of at most this factor times total / m.
FREQUENT_ITEMS_ERROR = 3.5
# Per-partition sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256
# Quantile summaries cannot be merged in stages, so their number is capped instead.
MAX_SUMMARIES = 10_000
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _distinct_sketch(value: Column, precision: int) -> Column:
    # Hash values first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), precision)


def estimate_drivers_per_vehicle(
    trips: DataFrame, precision: int = DRIVER_SKETCH_BITS
) -> DataFrame:
    """Return ``drivers_estimate`` and the exact count of known-driver ``trips`` per vehicle."""
    estimate = F.hll_sketch_estimate(_distinct_sketch(F.col("hack_license"), precision))
    return (
        trips.dropna(subset=["medallion", "hack_license"])
        .groupBy("medallion")
        .agg(F.count("*").alias("trips"), estimate.alias("drivers_estimate"))
    )


def estimate_distinct_words(
    lines: DataFrame, precision: int = WORD_SKETCH_BITS
) -> DataFrame:
    """Return total and approximate distinct counts of non-empty words, per file and overall.

    The overall row merges the per-file sketches, so the text is scanned once.
    """
    word = F.nullif("word", F.lit(""))
    per_file = materialize(
        explode_words(lines, ["file_name"])
        .groupBy("file_name")
        .agg(
            F.count(word).alias("words"),
            _distinct_sketch(word, precision).alias("sketch"),
        ),
        "word-sketches",
    )
    merge_aggs = [
        F.coalesce(F.sum("words"), F.lit(0)).alias("words"),
        F.hll_union_agg("sketch").alias("sketch"),
    ]
    overall = per_file.agg(*merge_aggs).withColumns(
        {"scope": F.lit("all"), "file_name": F.lit("")}
    )
    estimate = F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0))
    return (
        per_file.withColumn("scope", F.lit("file"))
        .unionByName(overall)
        .select("scope", "file_name", "words", estimate.alias("distinct_estimate"))
    )


def estimate_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all non-empty words with a relative frequency of at least ``share``.

    Words below ``share / 2`` are never returned. Runs in one pass with a fixed number of counters
    per task and shuffles only sketches. The sketch is sized to keep the frequency error within
    ``share / 4``.
    """
    if not 0 < share <= 1:
        raise ValueError("share must lie above 0 and at most at 1")
    max_error = share / 4
    num_counters = math.ceil(FREQUENT_ITEMS_ERROR / max_error)
    max_results = math.ceil(2 / share)
    sketches = (
        explode_words(lines)
        .filter(F.col("word") != "")
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
            F.count("*").alias("words"),
        )
    )
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("words").alias("total_words"),
    )
    frequent_words = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_results})"))
    return merged.select(
        frequent_words.alias("word", "occurrences_estimate"), "total_words"
    ).filter(
        F.col("occurrences_estimate") >= (share - max_error) * F.col("total_words")
    )


def estimate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the finite values of several columns in one pass.

    Each ``estimate`` is an input value with a rank error of at most ``n_values / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in percentiles]

    def build_summary(measure: str) -> Column:
        value = F.when(is_finite(F.col(measure)), F.col(measure))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("n_values"),
            F.percentile_approx(value, probabilities, accuracy).alias("estimates"),
        )

    summaries = df.coalesce(MAX_SUMMARIES).agg(
        F.array(*map(build_summary, measures)).alias("all")
    )
    percentile = F.get(F.lit(list(percentiles)), "index").alias("percentile")
    return (
        summaries.select(F.inline("all"))
        .select(
            "measure", "n_values", F.posexplode("estimates").alias("index", "estimate")
        )
        .select("measure", percentile, "n_values", "estimate")
    )
