"""Scratch space that is shared by all executors and survives executor loss.

Each process creates its own subdirectories in the shared directory and deletes only those.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import enable_shuffle_cleanup
from tallyline.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_process_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _create_process_folder(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted on process exit."""
    process_dir = f"{shared_folder(spark)}/tallyline-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, process_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return process_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up with the enclosing ``scratch_scope`` or on process exit."""
    scratch_dir = _scope_folder.get()
    if scratch_dir is None:
        shared_dir = shared_folder(spark)
        if shared_dir not in _process_folders:
            _process_folders[shared_dir] = _create_process_folder(spark)
        scratch_dir = _process_folders[shared_dir]
    return f"{scratch_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created within this context on exit.

    Results may depend on scratch tables, so they must be saved or consumed before the scope ends.
    """
    scope_dir = _create_process_folder(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to a scratch table so it can be reused without recomputation.

    Unlike a cache, the table survives executor loss and gives the optimizer an accurate size.
    """
    return write_table(rows, scratch_path(rows.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize ``build_df()``, then delete its intermediate scratch tables and shuffle files."""
    path = scratch_path(spark, label)
    with scratch_scope(spark), enable_shuffle_cleanup(spark):
        return write_table(build_df(), path)
