"""Parquet tables with atomic multi-table commits, for incremental jobs.

Plain Parquet directories do not support upserts, and a failed overwrite loses the data. Here
every write goes to a new directory, and a small versioned commit file lists the directories that
make up each table. Data from a run that failed before committing is never read, so retries are safe.
"""

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.relational import Lookup
from tallyline.sources import files
from tallyline.sources.workspace import write_table

# Number of appends or upserts that triggers compaction into a single directory.
MAX_PILE = 16


class TableStore:
    """Named tables under one path, as of the latest commit. Supports one writer at a time.

    Changes are visible to this instance immediately, and to other readers after ``commit``. The
    same applies to ``properties``, a dictionary of small JSON values.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.version = 0
        self.properties: dict = {}
        # Per-table metadata: the schema, the base directories with their append counts, the
        # directories of subsequent upserts (oldest first) and the upsert key.
        self._tables: dict[str, dict] = {}
        names = files.list_names(spark, f"{path}/_commits")
        commits = [name for name in names if name.endswith(".json")]
        if commits:
            snapshot = json.loads(
                files.read_small_file(spark, f"{path}/_commits/{commits[-1]}")
            )
            self.version = snapshot["version"]
            self.properties = snapshot["properties"]
            self._tables = snapshot["tables"]

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "TableStore":
        """Create a store for an initial load. Fails if the path already has a commit."""
        store = cls(spark, path)
        if store.version:
            raise FileExistsError(f"tables are already stored in {path}")
        return store

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def get(self, name: str) -> DataFrame | None:
        """Like ``read``, but return ``None`` if the table does not exist."""
        return self.read(name) if name in self else None

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table. Later writes do not affect the returned DataFrame."""
        if name not in self:
            raise FileNotFoundError(f"no table {name!r} has been stored in {self.path}")
        metadata = self._tables[name]
        schema = StructType.fromJson(metadata["schema"])
        base_df = self._scan(metadata["folders"], schema)
        if not metadata["upserts"]:
            return base_df
        key = metadata["key"]
        change_schema = (
            StructType(list(schema)).add("_upsert", "integer").add("_live", "boolean")
        )
        changes = self._scan(metadata["upserts"], change_schema)
        latest_upserts = changes.groupBy(key).agg(F.max("_upsert").alias("_newest"))
        row_versions = base_df.unionByName(
            changes.filter("_live"), allowMissingColumns=True
        )
        # Measure the lookup: Spark assumes one key per changed row and would shuffle the table.
        return (
            Lookup.measure(latest_upserts)
            .join(row_versions, key, "left")
            .filter(F.col("_upsert").eqNullSafe(F.col("_newest")))
            .select(schema.names)
        )

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written rows."""
        directory = self._new_folder(name)
        written_df = write_table(rows, f"{self.path}/{directory}")
        self._tables[name] = {
            "schema": rows.schema.jsonValue(),
            "folders": {directory: 1},
            "upserts": [],
        }
        return written_df

    def append(
        self, name: str, rows: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``rows`` to an unkeyed table and return the written rows.

        Tiered compaction merges directories with the same append count, so a long-running stream
        keeps few directories and rewrites each row only a few times. Each directory is sorted by
        ``order``, which enables data skipping for filters on those columns.
        """

        def sort_rows(rows: DataFrame) -> DataFrame:
            return rows.orderBy(*order) if order else rows

        if name not in self:
            return self.replace(name, sort_rows(rows))
        append_counts = self._tables[name]["folders"]
        directory = self._new_folder(name)
        written_df = write_table(sort_rows(rows), f"{self.path}/{directory}")
        append_counts[directory] = num_appends = 1
        while (
            len(
                tier_dirs := [
                    d for d in append_counts if append_counts[d] == num_appends
                ]
            )
            >= MAX_PILE
        ):
            directory = self._new_folder(name)
            sort_rows(self._scan(tier_dirs, rows.schema)).write.parquet(
                f"{self.path}/{directory}"
            )
            append_counts[directory] = num_appends = sum(
                append_counts.pop(d) for d in tier_dirs
            )
        return written_df

    def upsert(
        self, name: str, rows: DataFrame, key: str, cleared: DataFrame | None = None
    ) -> None:
        """Replace all stored rows for each key in ``rows`` or ``cleared``, writing only the delta.

        Keys found only in ``cleared`` are deleted. Keys may have several rows but must not be null.
        """
        if name not in self:
            self.replace(name, rows)
            return
        metadata = self._tables[name]
        changes = rows.withColumn("_live", F.lit(True))
        if cleared is not None:
            tombstones = cleared.select(key, F.lit(False).alias("_live"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        directory = self._new_folder(name)
        versioned_changes = changes.withColumn(
            "_upsert", F.lit(len(metadata["upserts"]))
        )
        versioned_changes.write.parquet(f"{self.path}/{directory}")
        metadata["key"] = key
        metadata["upserts"].append(directory)
        if len(metadata["upserts"]) >= MAX_PILE:
            self.replace(name, self.read(name))

    def commit(self) -> None:
        """Atomically publish all changes since the last commit."""
        version = self.version + 1
        snapshot = {
            "version": version,
            "properties": self.properties,
            "tables": self._tables,
        }
        commit_file = f"{self.path}/_commits/{version:012d}.json"
        files.write_small_file_atomically(self.spark, commit_file, json.dumps(snapshot))
        self.version = version

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data directories.

        Deletion is left to a retention job, since a reader may still be using them.
        """
        unused_dirs = []
        for name, metadata in self._tables.items():
            active_dirs = {*metadata["folders"], *metadata["upserts"]}
            for child in files.list_names(self.spark, f"{self.path}/{name}"):
                if f"{name}/{child}" not in active_dirs:
                    unused_dirs.append(f"{self.path}/{name}/{child}")
        return unused_dirs

    def _new_folder(self, name: str) -> str:
        return f"{name}/{self.version + 1:012d}-{uuid.uuid4().hex}"

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)
