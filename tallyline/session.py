"""Spark session creation and tuning. Library functions use the session passed to them."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ALL_JOIN_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
INPUT_BYTES_PER_PARTITION = 64 * 2**20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Jobs run many short queries, so capturing the Python call site of every expression and
    # recompiling the same generated code would add significant overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Keep streaming state on disk rather than on the heap, unless the cluster overrides these defaults.
FALLBACK_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(app_name: str = "tallyline") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        spark = (
            SparkSession.builder.appName(app_name)
            .config(map=SESSION_SETTINGS)
            .getOrCreate()
        )
        for name, value in FALLBACK_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a scan, in bytes, without reading any data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the maximum number of shuffle partitions. Adaptive execution may coalesce them."""
    num_partitions = spark.conf.get(PARTITIONS_SETTING)
    return max(
        int(num_partitions),
        int(spark.conf.get(INITIAL_PARTITIONS_SETTING, num_partitions)),
    )


@contextmanager
def changed_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let tables co-partitioned on a subset of the join keys skip the shuffle."""
    return changed_setting(spark, ALL_JOIN_KEYS_SETTING, "false")


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete an action's shuffle files as soon as it finishes."""
    return changed_setting(spark, SHUFFLE_CLEANUP_SETTING, "true")


def tune_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(PARTITIONS_SETTING, None) is None:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(input_path)
        )
        num_partitions = estimate_input_bytes(files) // INPUT_BYTES_PER_PARTITION
        spark.conf.set(
            PARTITIONS_SETTING,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
