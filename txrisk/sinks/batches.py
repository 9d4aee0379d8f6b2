"""Idempotent sinks for jobs that process data in batches and may retry a batch after a crash."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from txrisk.operators.keys import get_first_per_key
from txrisk.schemas import LONG_TYPE, schema
from txrisk.session import create_empty_df
from txrisk.storage import OwnFolder, SharedPath, all_or_nothing


def current_stream_id(spark: SparkSession) -> str | None:
    """Return this thread's streaming query ID, which is stable for the lifetime of the checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


class BatchFolders:
    """A sink that writes each batch to its own Parquet directory, atomically and only once."""

    def __init__(self, spark: SparkSession, path: str, table_schema: StructType):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._columns = table_schema
        self._claimed_by: str | None = None
        self._written: dict[int, OwnFolder] = {}

    def _folder(self, batch_id: int) -> SharedPath:
        return self._root / f"batch-{batch_id:012d}"

    def numbers(self) -> list[int]:
        return sorted(
            int(batch_dir.name.removeprefix("batch-"))
            for batch_dir in self._root.glob("batch-*")
        )

    def claim(self) -> None:
        """Bind the sink to the current query. Reject new checkpoints: their batch IDs restart at 0 and look like retries."""
        stream_id = current_stream_id(self._spark)
        if stream_id and stream_id != self._claimed_by:
            marker = self._root / f"_stream-{stream_id}"
            if any(other.name != marker.name for other in self._root.glob("_stream-*")):
                raise RuntimeError(
                    f"{self._root.path} is the output of a stream with another checkpoint"
                )
            marker.make_folder()
            self._claimed_by = stream_id

    def write(self, batch_id: int, rows: DataFrame) -> bool:
        """Write the batch. Return False without writing if it already exists."""
        self.claim()
        batch_dir = self._folder(batch_id)
        if batch_dir.exists():
            return False
        with all_or_nothing(batch_dir) as staging_dir:
            rows.write.parquet(staging_dir.path)
        self._written[batch_id] = OwnFolder(self._spark, batch_dir.path)
        return True

    def drop_own(self, before: int) -> None:
        """Delete the batches this instance wrote with IDs below `before`. Batches from other runs are retained."""
        for batch_id in [batch_id for batch_id in self._written if batch_id < before]:
            self._written.pop(batch_id).remove()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        paths = [
            self._folder(batch_id).path
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]
        if not paths:
            return create_empty_df(self._spark, self._columns)
        return self._spark.read.schema(self._columns).parquet(*paths)


class KeyedTable:
    """A merge-on-read table with one row per key and versioned, idempotent upserts from a single writer.

    An upsert writes only the changed rows, and readers select the latest row per key. Every `fold_after`
    upserts the table is compacted into a full snapshot, which bounds the number of directories to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: StructType,
        keys: Sequence[str],
        fold_after: int = 24,
    ):
        versioned_schema = schema(table_schema, version=LONG_TYPE)
        self._changes = BatchFolders(spark, f"{path}/changes", versioned_schema)
        self._snapshots = BatchFolders(spark, f"{path}/snapshots", versioned_schema)
        self._keys, self._fold_after = keys, fold_after
        self._versions, self._folded = (
            self._changes.numbers(),
            self._snapshots.numbers(),
        )

    def _parts(self, before: float = math.inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the subsequent change versions, all below `before`."""
        snapshot_versions = [version for version in self._folded if version < before][
            -1:
        ]
        return snapshot_versions, [
            version
            for version in self._versions
            if max(snapshot_versions, default=-1) < version < before
        ]

    def written_rows(self, before: float = math.inf) -> DataFrame:
        """Return rows with a `version` below `before`, including superseded rows. Requires no shuffle."""
        snapshot_versions, change_versions = self._parts(before)
        return self._snapshots.read(snapshot_versions).unionByName(
            self._changes.read(change_versions)
        )

    def newest(self, versioned_df: DataFrame) -> DataFrame:
        """Return the latest row per key from the output of `written_rows`, which may be filtered by key."""
        return get_first_per_key(versioned_df, self._keys, [-col("version")]).drop(
            "version"
        )

    def read(self) -> DataFrame:
        snapshot_versions, change_versions = self._parts()
        versioned_df = self.written_rows()
        return (
            self.newest(versioned_df)
            if len(snapshot_versions) + len(change_versions) > 1
            else versioned_df.drop("version")
        )

    def upsert(self, version: int, rows: DataFrame) -> bool:
        """Insert or replace `rows`. Return False without writing if `version` was already applied.

        Versions must be consecutive from 0, because a skipped version would later be mistaken for a retry.
        """
        self._changes.claim()
        expected_version = self._versions[-1] + 1 if self._versions else 0
        if version > expected_version:
            raise ValueError(
                f"version {expected_version} must be applied before version {version}"
            )
        if version < expected_version:
            return False
        self._changes.write(
            version, rows.withColumn("version", lit(version).cast(LONG_TYPE))
        )
        self._versions.append(version)
        if len(self._parts()[1]) >= self._fold_after:
            self._fold(version)
        return True

    def _fold(self, version: int) -> None:
        self._snapshots.write(
            version, self.read().withColumn("version", lit(version).cast(LONG_TYPE))
        )
        # Retain the previous snapshot and its changes for in-flight readers and for a retry of this batch.
        self._folded = [*self._folded[-1:], version]
        min_retained_version = self._folded[0] if len(self._folded) > 1 else 0
        self._versions = [
            change_version
            for change_version in self._versions
            if change_version >= min_retained_version
        ]
        self._snapshots.drop_own(before=min_retained_version)
        self._changes.drop_own(before=min_retained_version)
