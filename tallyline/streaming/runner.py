"""Exactly-once streaming writes to a ``TableStore``, and replay of historical data as a stream."""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyline.operators.relational import MIN_SPLIT_BYTES
from tallyline.session import PARTITIONS_SETTING, estimate_input_bytes
from tallyline.sources.files import exists
from tallyline.sources.store import TableStore
from tallyline.sources.workspace import scratch_path, scratch_scope

CHECKPOINT_FOLDER = "_checkpoint"
REPLAY_BATCHES = 3
# Minimum input size that justifies a separate state partition.
MIN_STATE_PARTITION_BYTES = 2**20


def checkpointed_writer(
    stream: DataFrame, path: str, every: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints under ``path``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{path}/{CHECKPOINT_FOLDER}"
    )
    return writer.trigger(**trigger)


def start_store_updates(
    stream: DataFrame,
    path: str,
    update_store: Callable[[DataFrame, TableStore], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies ``update_store`` to the store at ``path`` once per micro-batch.

    The batch ID is committed together with the changes, so a batch that Spark retries after a
    restart is not applied twice.
    """
    store = TableStore(stream.sparkSession, path)
    if "last_batch" in store.properties and not exists(
        store.spark, f"{path}/{CHECKPOINT_FOLDER}"
    ):
        # Batch IDs would restart at 0, so new input would be skipped as already committed.
        raise FileNotFoundError(f"the stream that fed {path} has lost its checkpoint")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.properties.get("last_batch", -1):
            # Evaluate the already committed batch anyway, so Spark can rebuild its streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(store.spark):
            update_store(batch_df, store)
        store.properties["last_batch"] = batch_id
        store.commit()

    return (
        checkpointed_writer(stream, path, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def replay(
    history: DataFrame,
    arrival: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Backfill a streaming job with every row of a table, unchanged and in order of ``arrival``.

    The numeric range of ``arrival`` is split into ``num_batches`` equal-width intervals. Each is
    written to a scratch directory, and the job is resumed to process it. Rows with a null arrival
    go in the first batch.
    """
    spark = history.sparkSession
    landing_path = scratch_path(spark, "landing")
    low, high = (
        bound or 0 for bound in history.agg(F.min(arrival), F.max(arrival)).first()
    )
    boundaries = [
        low + math.ceil((high - low) * i / num_batches) for i in range(1, num_batches)
    ]
    predicates = [
        F.lit(True),
        *(arrival.isNotNull() & (arrival >= bound) for bound in boundaries),
        F.lit(False),
    ]
    replay_session = _create_replay_session(history)
    for at_least_lower, at_least_upper in pairwise(predicates):
        writer = history.filter(at_least_lower & ~at_least_upper).write.mode("append")
        # Small row groups let all cores read a batch in parallel, even if it has few files.
        writer.option("parquet.block.size", MIN_SPLIT_BYTES).parquet(landing_path)
        start_query(
            replay_session.readStream.schema(history.schema).parquet(landing_path)
        ).awaitTermination()


def _create_replay_session(history: DataFrame) -> SparkSession:
    """Create a session with the caller's config, capping state partitions by the input size.

    Adaptive query execution cannot coalesce state partitions, and each writes several files per
    batch.
    """
    parent = history.sparkSession
    input_bytes = estimate_input_bytes(history)
    session = parent.newSession()
    for name, value in parent.conf.getAll.items() - session.conf.getAll.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    parallelism = min(
        parent.sparkContext.defaultParallelism, input_bytes // MIN_STATE_PARTITION_BYTES
    )
    target_partitions = max(1, parallelism, input_bytes // MIN_SPLIT_BYTES)
    session.conf.set(
        PARTITIONS_SETTING,
        min(int(parent.conf.get(PARTITIONS_SETTING)), target_partitions),
    )
    return session
