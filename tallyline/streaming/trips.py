"""Validation, rankings and hourly rates over streams of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.times import hour_start
from tallyline.operators import fleet
from tallyline.operators.trips import (
    CLEAN_TRIP_COLUMNS,
    KEPT,
    clean_trip_records,
    validate_trip_lines,
)
from tallyline.sources.store import TableStore
from tallyline.streaming.runner import checkpointed_writer, start_store_updates

INGEST_SCHEMA = (
    "line_id bigint, file_name string, verdict string, line string, medallion string, "
    "hack_license string, pickup_hour string, trip_minutes double, trip_distance double, "
    "surcharge double, total_amount double, destination string"
)


def start_trip_ingest(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to the clean trips and quarantine invalid lines unchanged.

    Both outputs are partitions of one file sink, so each line is parsed once and the outputs are
    committed together.
    """
    is_valid = F.col("verdict") == KEPT
    routed = validate_trip_lines(lines).select(
        "line_id",
        "file_name",
        "verdict",
        F.when(~is_valid, F.col("line")).alias("line"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in CLEAN_TRIP_COLUMNS),
        F.when(is_valid, "trips").otherwise("quarantine").alias("destination"),
    )
    writer = (
        checkpointed_writer(routed, path, every)
        .format("parquet")
        .partitionBy("destination")
    )
    return writer.start(f"{path}/lines")


def _read_ingested(spark: SparkSession, path: str, destination: str) -> DataFrame:
    lines = spark.read.schema(INGEST_SCHEMA).parquet(f"{path}/lines")
    return lines.filter(F.col("destination") == destination)


def read_ingested_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean trips committed by ``start_trip_ingest``."""
    return _read_ingested(spark, path, "trips").select(
        "line_id", "file_name", *CLEAN_TRIP_COLUMNS
    )


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines rejected by ``start_trip_ingest``, with the reason in ``verdict``."""
    return _read_ingested(spark, path, "quarantine").select(
        "line_id", "file_name", "verdict", "line"
    )


def start_trip_rankings(
    records: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Write the three top-ten lists to the ``rankings`` table after each micro-batch.

    A batch emits updates only for vehicles with a new driver and for the drivers and hours present
    in that batch. These are upserted into the ``measures`` table, which has one row per entity.
    Rates can decrease as well as increase, so rankings are recomputed from that full table.
    """

    def update_rankings(batch_df: DataFrame, store: TableStore) -> None:
        keyed_updates = batch_df.select(
            F.struct("ranking", "entity").alias("key"), "measure"
        )
        store.upsert("measures", keyed_updates, "key")
        measures = store.read("measures").select("key.*", "measure")
        store.replace("rankings", fleet.rankings_from_measures(measures))

    measure_updates = fleet.compute_running_measures(clean_trip_records(records))
    return start_store_updates(measure_updates, path, update_rankings, every, "update")


def start_hourly_surcharge(
    records: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly surcharge per mile in the ``hours`` table, including late-arriving trips."""

    def upsert_rates(batch_df: DataFrame, store: TableStore) -> None:
        store.upsert("hours", batch_df, "hour_start")

    hour = hour_start(F.col("pickup_datetime"))
    trips = clean_trip_records(records).withColumn("hour_start", hour)
    return start_store_updates(
        fleet.compute_surcharge_rates(trips, "hour_start"),
        path,
        upsert_rates,
        every,
        "update",
    )
