"""Readers and writers for line-oriented text files. Writers never overwrite existing output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.files import list_names

BYTE_ORDER_MARK = "\ufeff"
# ``monotonically_increasing_id`` starts each partition at a multiple of this value.
ROW_IDS_PER_TASK = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as one row per ``line``, including blank lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines_with_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a unique ``line_id`` and the source ``file_name``.

    ``file_name`` is the full path, since files in different directories may share a name.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def stream_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream text files from a directory as one row per ``line``."""
    return spark.readStream.schema("line string").text(input_dir)


def write_lines(
    df: DataFrame, line: Column, path: str, compression: str | None = None
) -> None:
    """Write one line per row to a new directory, in parallel and with no ordering guarantee."""
    text = F.col("line")
    # Readers strip a file's leading BOM, so prepend an extra one if the first line starts with one.
    is_first_line = F.monotonically_increasing_id() % ROW_IDS_PER_TASK == 0
    extra_bom = F.when(
        is_first_line & text.startswith(BYTE_ORDER_MARK), F.lit(BYTE_ORDER_MARK)
    )
    lines = df.select(line.alias("line")).select(
        F.coalesce(F.concat(extra_bom, text), text)
    )
    lines.write.option("zlib.compress.level", "BEST_SPEED").text(
        path, compression=compression
    )


def write_in_order(df: DataFrame, line: Column, sort_key: str, path: str) -> None:
    """Write a small result, such as a top-ten list, to a new directory as a single sorted file."""
    write_lines(df.repartition(1).sortWithinPartitions(sort_key), line, path)


def require_no_keyed_outputs(
    spark: SparkSession, partition_key: str, prefix: str
) -> None:
    """Fail if ``prefix`` already contains a partition written by ``write_lines_per_key``."""
    for name in list_names(spark, prefix):
        if name.startswith(f"{partition_key}="):
            raise FileExistsError(f"output already exists: {prefix}/{name}")


def write_lines_per_key(
    df: DataFrame, line: Column, partition_key: str, prefix: str
) -> None:
    """Write lines partitioned into ``<prefix>/<partition_key>=<value>``, in a single job."""
    require_no_keyed_outputs(df.sparkSession, partition_key, prefix)
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    lines = df.select(partition_key, line.alias("line")).repartition(
        num_partitions, partition_key
    )
    lines.write.partitionBy(partition_key).mode("append").text(prefix)
