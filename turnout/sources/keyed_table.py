"""A merge-on-read Parquet table with one row per key and idempotent upserts.

An upsert writes only the changed rows to a versioned folder, so its cost scales with the size of
the change. Rewriting a version overwrites only that folder, which makes it safe to replay a
micro-batch. Reads return the latest row per key. The table is periodically compacted into a
snapshot; folders older than the last two snapshots are never read again and can be expired by
the storage retention policy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnout.sources import files
from turnout.sources.tables import create_local_table, write_table

_COMMITTED = "_COMMITTED"


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table, deduplicated per key by highest ``newest_by`` and then latest version."""

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    newest_by: Sequence[str] = ()
    snapshot_every: int = 16

    def upsert(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Commit ``changes_df`` (at most one row per key) as ``version`` and return the written rows."""
        columns = StructType.fromDDL(self.schema).names
        committed_df = self._commit(changes_df.select(*columns), "changes", version)
        if len(self._folders(version)) > self.snapshot_every:
            self._commit(self.read(version), "snapshot", version)
        return committed_df

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        folders = self._folders(version)
        if not folders:
            return create_local_table(self.spark, [], self.schema)
        reader = self.spark.read.schema(f"{self.schema}, version bigint")
        df = committed_df = reader.parquet(*map(files.escape_glob, folders))
        if len(folders) > 1:
            newest_first = [
                F.desc_nulls_last(name) for name in (*self.newest_by, "version")
            ]
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(*newest_first)
            )
            df = df.withColumn("_age", recency_rank).filter("_age = 1")
        return df.select(*committed_df.columns).drop("version")

    def plus(self, increments_df: DataFrame, version: int) -> DataFrame:
        """Add ``increments_df`` to the totals before ``version``, returning only the affected keys."""
        value_columns = [
            name for name in increments_df.columns if name not in self.keys
        ]
        previous_df = self.read(version - 1).select(
            *increments_df.columns, F.lit(False).alias("_new")
        )
        combined_df = previous_df.unionByName(
            increments_df.withColumn("_new", F.lit(True))
        )
        sums = [F.sum(name).alias(name) for name in value_columns]
        return (
            combined_df.groupBy(*self.keys)
            .agg(*sums, F.max("_new").alias("_new"))
            .filter("_new")
            .drop("_new")
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max(self._versions("changes", None), default=-1) + 1

    def _commit(self, df: DataFrame, kind: str, version: int) -> DataFrame:
        path = self._path(kind, version)
        written_df = write_table(
            df.withColumn("version", F.lit(version).cast("bigint")), path
        )
        files.write_bytes(self.spark, f"{path}/{_COMMITTED}", b"")
        return written_df.drop("version")

    def _folders(self, version: int | None) -> list[str]:
        """List the paths of the latest snapshot and subsequent changes, as of ``version``."""
        snapshot_version = max(self._versions("snapshot", version), default=-1)
        change_paths = [
            self._path("changes", v)
            for v in self._versions("changes", version)
            if v > snapshot_version
        ]
        return (
            change_paths
            if snapshot_version < 0
            else [self._path("snapshot", snapshot_version), *change_paths]
        )

    def _versions(self, kind: str, max_version: int | None) -> list[int]:
        markers = files.glob_paths(self.spark, self.folder, f"{kind}-*/{_COMMITTED}")
        versions = (
            int(marker.split("/")[-2].removeprefix(f"{kind}-")) for marker in markers
        )
        return [
            version
            for version in versions
            if max_version is None or version <= max_version
        ]

    def _path(self, kind: str, version: int) -> str:
        return f"{self.folder}/{kind}-{version:010d}"
