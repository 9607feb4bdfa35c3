"""Top-k and full rankings that avoid shuffling an entire group into a single task.

Each ranking adds a one-based ``place`` column. ``order_by`` should end with a unique column so
that ties are broken deterministically.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.relational import lookup_join
from tallyline.session import changed_setting, get_shuffle_partitions
from tallyline.sources.workspace import materialize

Order = Sequence[Column | str]

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Maximum number of rows to sort in a single task.
MAX_ROWS_PER_TASK = 5_000_000
MIN_HEAPS = 16


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps a heap, and only the final rows are ranked."""
    max_heaps = MAX_ROWS_PER_TASK // max(k, 1)
    if max_heaps < MIN_HEAPS:
        return top_k_per_group(df, [], order_by, k)
    if get_shuffle_partitions(df.sparkSession) > max_heaps:
        # With too many small partitions, the heaps would prune nothing before the final merge.
        df = df.repartition(max_heaps)
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def get_group_limit(df: DataFrame) -> int:
    """Return the largest ``k`` for which Spark applies a window group limit before the shuffle."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING))


def override_group_limit(df: DataFrame, k: int) -> AbstractContextManager[None]:
    """Temporarily raise the group limit to at least ``k``, for groups sent to one task anyway."""
    return changed_setting(
        df.sparkSession, GROUP_LIMIT_SETTING, max(k, get_group_limit(df))
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    If ``k`` is within the window group limit, Spark prunes each group to ``k`` rows per task before
    the shuffle. Otherwise, this falls back to a distributed ranking.
    """
    if k <= get_group_limit(df):
        window = Window.partitionBy(*by).orderBy(*order_by)
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= k
        )
    top_rows = rank_all(df, order_by, by).filter(F.col("place") <= k)
    return top_rows.withColumn("place", F.col("place").cast("int"))


def first_per_group(df: DataFrame, by: Sequence[str], order_by: Order) -> DataFrame:
    """Return the first row of each group, without a ``place`` column."""
    return top_k_per_group(df, by, order_by, 1).drop("place")


def rank_all(df: DataFrame, order_by: Order, by: Sequence[str] = ()) -> DataFrame:
    """Assign consecutive row numbers, either globally or within each group.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the
    per-partition row counts are combined, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*by, *order_by).sortWithinPartitions(
        *by, *order_by
    )
    segment_key = F.struct(*by, F.spark_partition_id().alias("_range"))
    numbered = materialize(
        sorted_df.withColumns(
            {"_stretch": segment_key, "_number": F.monotonically_increasing_id()}
        ),
        "ranked",
    )
    segment_stats = numbered.groupBy("_stretch").agg(
        F.count("*").alias("size"), F.min("_number").alias("first")
    )
    window = Window.partitionBy(*(F.col("_stretch")[name] for name in by)).orderBy(
        "first"
    )
    start_rank = F.sum("size").over(window) - F.col("size") + 1
    offsets = segment_stats.select(
        "_stretch", (start_rank - F.col("first")).alias("_shift")
    )
    if by:
        joined = numbered.join(offsets, "_stretch")
    else:
        joined = lookup_join(
            numbered, offsets, "_stretch", get_shuffle_partitions(df.sparkSession)
        )
    return joined.select(
        *df.columns, (F.col("_number") + F.col("_shift")).alias("place")
    )


def with_running_totals(
    df: DataFrame, order_by: Order, num_partitions: int = 0, /, **exprs: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each named integer expression, and return the grand totals.

    Rows are range-partitioned and summed within each partition. Only one row per partition is
    collected to the driver. Spark evaluates ``df`` twice, so it should be cheap to compute.
    Spark also chooses the partition count unless ``num_partitions`` is given.
    """
    partitioned = (
        df.repartitionByRange(num_partitions, *order_by)
        if num_partitions
        else df.repartitionByRange(*order_by)
    )
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    sums = partitioned.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    sums = sorted(sums.collect())
    offsets = {"_range": pa.array([row["_range"] for row in sums], pa.int32())}
    totals = {}
    for name in exprs:
        *prefix_sums, totals[name] = accumulate((row[name] for row in sums), initial=0)
        offsets[name] = pa.array(prefix_sums, pa.int64())

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(name) + F.sum(expr).over(window) - expr
        for name, expr in exprs.items()
    }
    offsets = df.sparkSession.createDataFrame(pa.table(offsets))
    # Hash partitioning would put several ranges into one task and leave others idle.
    repartitioned = partitioned.repartitionById(
        sums[-1]["_range"] + 1 if sums else 1, "_range"
    )
    result = lookup_join(repartitioned, offsets, "_range", len(sums)).withColumns(
        running_totals
    )
    return result.select(*df.columns, *exprs), totals
