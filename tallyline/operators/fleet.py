"""Metrics and rankings for vehicles, drivers and hours. All operators expect cleaned trips.

They all use partial aggregation before the shuffle, so a skewed key, such as a placeholder
medallion or licence shared by many trips, costs no more than any other key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.numbers import desc_rounded, safe_divide, snap_to_zero
from tallyline.functions.times import to_minutes
from tallyline.operators.ranking import (
    first_per_group,
    rank_all,
    top_k,
    top_k_per_group,
)
from tallyline.operators.relational import count_distinct_by, ratio_of_sums

DEFAULT_TOP_K = 10
VEHICLE_DRIVERS = "vehicle_drivers"
DRIVER_RATE = "driver_rate"
HOUR_SURCHARGE = "hour_surcharge"
RANKINGS = (VEHICLE_DRIVERS, DRIVER_RATE, HOUR_SURCHARGE)


def _known(trips: DataFrame, *keys: str) -> DataFrame:
    for key in keys:
        trips = trips.filter(F.col(key).isNotNull())
    return trips


def _compute_rate_per_minute(amount: Column, seconds: Column) -> Column:
    return F.try_divide(snap_to_zero(amount), to_minutes(snap_to_zero(seconds)))


def aggregate_vehicle_driver_pairs(trips: DataFrame) -> DataFrame:
    """Return the trip count and the first and last pickup time for each vehicle-driver pair."""
    return (
        _known(trips, "medallion", "hack_license")
        .groupBy("medallion", "hack_license")
        .agg(
            F.count("*").alias("trips"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def count_drivers_per_vehicle(trips: DataFrame) -> DataFrame:
    """Count each vehicle's distinct ``drivers`` and its ``trips``, including null-driver trips."""
    return (
        _known(trips, "medallion")
        .groupBy("medallion")
        .agg(
            F.count_distinct("hack_license").alias("drivers"),
            F.count("*").alias("trips"),
        )
    )


def aggregate_earnings(trips: DataFrame, *keys: str) -> DataFrame:
    """Total ``trips``, ``earned`` and ``seconds`` per key. The totals allow incremental updates."""
    return (
        _known(trips, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("earned"),
            F.sum("trip_time_in_secs").alias("seconds"),
        )
    )


def compute_earning_rates(totals: DataFrame) -> DataFrame:
    """Convert ``aggregate_earnings`` totals to ``minutes`` and add the ``rate`` per minute."""
    earned = F.col("earned")
    seconds = F.col("seconds")
    derived_columns = {
        "earned": snap_to_zero(earned),
        "minutes": to_minutes(snap_to_zero(seconds)),
        "rate": _compute_rate_per_minute(earned, seconds),
    }
    return totals.withColumns(derived_columns).drop("seconds")


def compute_surcharge_rates(trips: DataFrame, *keys: str) -> DataFrame:
    """Return ``trips``, ``surcharge``, ``miles`` and per-mile ``rate`` by key. Supports streams."""
    sums = ratio_of_sums(_known(trips, *keys), keys, "surcharge", "trip_distance")
    return sums.withColumnsRenamed({"n_rows": "trips", "trip_distance": "miles"})


def rank_drivers(trips: DataFrame) -> DataFrame:
    """Return every driver's earnings per minute and fleet-wide rank (``place``)."""
    rates = compute_earning_rates(aggregate_earnings(trips, "hack_license"))
    return rank_all(rates, [desc_rounded("rate"), "hack_license"])


def top_vehicles(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` vehicles by distinct driver count."""
    counts = count_distinct_by(
        _known(trips, "medallion"), ["medallion"], "hack_license", "drivers"
    )
    ranked = top_k(counts, [F.desc("drivers"), "medallion"], k)
    return ranked.select("place", "medallion", "drivers")


def top_drivers(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` drivers by earnings per minute."""
    rates = compute_earning_rates(aggregate_earnings(trips, "hack_license"))
    ranked = top_k(rates, [desc_rounded("rate"), "hack_license"], k)
    return ranked.select("place", "hack_license", "rate")


def top_hours(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` hours of the day by surcharge per mile."""
    ranked = top_k(
        compute_surcharge_rates(trips, "pickup_hour"),
        [desc_rounded("rate"), "pickup_hour"],
        k,
    )
    return ranked.select("place", "pickup_hour", "rate")


def top_drivers_per_hour(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` drivers by earnings per minute for each hour of the day."""
    rates = compute_earning_rates(
        aggregate_earnings(trips, "pickup_hour", "hack_license")
    )
    ranked = top_k_per_group(
        rates, ["pickup_hour"], [desc_rounded("rate"), "hack_license"], k
    )
    return ranked.select("pickup_hour", "place", "hack_license", "rate")


def best_hour_per_driver(trips: DataFrame) -> DataFrame:
    """Return each driver's hour with the highest surcharge per mile; ties go to the earliest."""
    rates = compute_surcharge_rates(trips, "hack_license", "pickup_hour")
    best_hours = first_per_group(
        rates, ["hack_license"], [desc_rounded("rate"), "pickup_hour"]
    )
    return best_hours.select("hack_license", "pickup_hour", "rate", "trips")


def top_vehicles_per_day(trips: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` vehicles by distinct driver count for each pickup date."""
    dated_trips = _known(
        trips, "medallion", "hack_license", "pickup_datetime"
    ).withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
    counts = count_distinct_by(
        dated_trips, ["pickup_date", "medallion"], "hack_license", "drivers"
    )
    ranked = top_k_per_group(
        counts, ["pickup_date"], [F.desc("drivers"), "medallion"], k
    )
    return ranked.select("pickup_date", "place", "medallion", "drivers")


def _explode_ranking_contributions(trips: DataFrame) -> DataFrame:
    """Explode each trip into its contribution to one ``entity`` of each ``ranking``.

    Each is either a vehicle's driver (``member``) or a rate's ``numerator`` and ``denominator``.
    """

    def build_struct(
        ranking: str, entity_col: str, member, numerator, denominator
    ) -> Column:
        return F.struct(
            F.lit(ranking).alias("ranking"),
            F.col(entity_col).alias("entity"),
            F.lit(member).cast("string").alias("member"),
            F.lit(numerator).alias("numerator"),
            F.lit(denominator).alias("denominator"),
        )

    contributions = F.array(
        build_struct(VEHICLE_DRIVERS, "medallion", F.col("hack_license"), 0.0, 0.0),
        build_struct(
            DRIVER_RATE,
            "hack_license",
            None,
            F.col("total_amount"),
            F.col("trip_time_in_secs"),
        ),
        build_struct(
            HOUR_SURCHARGE,
            "pickup_hour",
            None,
            F.col("surcharge"),
            F.col("trip_distance"),
        ),
    )
    return _known(trips.select(F.inline(contributions)), "entity")


def aggregate_ranking_sums(trips: DataFrame) -> DataFrame:
    """Aggregate the inputs of all three rankings with one scan and one shuffle.

    Returns one row per vehicle-driver pair, per driver, and per hour.
    """
    return (
        _explode_ranking_contributions(trips)
        .groupBy("ranking", "entity", "member")
        .agg(
            F.sum("numerator").alias("numerator"),
            F.sum("denominator").alias("denominator"),
        )
    )


def _compute_measures(sums: DataFrame) -> DataFrame:
    totals = F.sum("numerator"), F.sum("denominator")
    measure = (
        F.when(F.col("ranking") == VEHICLE_DRIVERS, F.count("member").cast("double"))
        .when(F.col("ranking") == DRIVER_RATE, _compute_rate_per_minute(*totals))
        .otherwise(safe_divide(*totals))
    )
    return sums.groupBy("ranking", "entity").agg(measure.alias("measure"))


def compute_running_measures(trips: DataFrame) -> DataFrame:
    """Compute the running ``measure`` per ``ranking`` and ``entity`` over a stream of trips.

    Vehicle-driver pairs are deduplicated so that each is counted once.
    """
    contributions = _explode_ranking_contributions(trips)
    is_pair = F.col("ranking") == VEHICLE_DRIVERS
    distinct_pairs = contributions.filter(is_pair).dropDuplicates(["entity", "member"])
    return _compute_measures(distinct_pairs.unionByName(contributions.filter(~is_pair)))


def rankings_from_measures(measures: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` per ranking as ``ranking``, ``place``, ``entity`` and ``measure``."""
    ranked = top_k_per_group(
        measures, ["ranking"], [desc_rounded("measure"), "entity"], k
    )
    return ranked.select("ranking", "place", "entity", "measure")


def rankings_from_sums(sums: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute the ``rankings_from_measures`` result from ``aggregate_ranking_sums`` output."""
    return rankings_from_measures(_compute_measures(sums), k)
