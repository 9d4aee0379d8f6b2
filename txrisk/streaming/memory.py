"""Expiring state shared across micro-batches, stored as Parquet under the job's checkpoint directory."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk.schemas import LONG_TYPE, schema
from txrisk.session import create_empty_df
from txrisk.storage import OwnFolder, SharedPath, all_or_nothing
from txrisk.streaming.run import MicroBatch, StreamRun

_MERGED_AT = 8


class _StateSegment(NamedTuple):
    """Metadata for the state rows written by one batch.

    Attributes:
        number: ID of the batch that wrote the segment.
        merges: compaction level.
        first: minimum `until` in the segment.
        last: maximum `until` in the segment.
        passed: latest watermark applied. Rows whose `until` is below it have expired.
    """

    number: int
    merges: int
    first: int
    last: int
    passed: int


class ExpiringStateStore:
    """Stores rows of `row_schema` until the job's watermark passes their `until` value, in epoch microseconds.

    Spark's stream-stream joins send all rows for a key to one task and compare them pairwise. Jobs that must
    handle a hot key keep their state here instead and look up only the keys they need.

    Each batch writes only its own rows, plus a manifest of the live segments. To limit small files at short
    trigger intervals, every eighth segment is compacted with the previous seven. With a five-second trigger,
    a row retained for an hour is written at most four times. Compaction is skipped if the watermark is unchanged.
    """

    def __init__(self, spark: SparkSession, config: StreamRun, row_schema: StructType):
        self._spark = spark
        self._columns = schema(row_schema, until=LONG_TYPE)
        self._root = SharedPath(spark, config.checkpoint) / "memory"
        self._written: dict[int, OwnFolder] = {}

    def _folder(self, batch_id: int) -> SharedPath:
        return self._root / f"batch-{batch_id:012d}"

    def _left_for(self, batch: MicroBatch) -> dict:
        if not batch.number:
            return {"parts": [], "clock": None, "notes": {}}
        manifest = json.loads(
            (self._folder(batch.number - 1) / "_contents").read_bytes()
        )
        return {
            **manifest,
            "parts": [_StateSegment(*segment) for segment in manifest["parts"]],
        }

    def _read(self, segments: Sequence[_StateSegment]) -> DataFrame:
        scans = [create_empty_df(self._spark, self._columns)]
        for watermark, group in groupby(segments, lambda segment: segment.passed):
            df = self._spark.read.schema(self._columns).parquet(
                *(self._folder(segment.number).path for segment in group)
            )
            scans.append(df.filter(col("until") >= watermark))
        return reduce(DataFrame.union, scans)

    def recall(self, batch: MicroBatch) -> DataFrame:
        """Return the rows that had not expired by the end of the previous batch."""
        return self._read(self._left_for(batch)["parts"])

    def expiring(self, batch: MicroBatch, clock: int) -> DataFrame:
        """Return the rows from `recall` that have expired at watermark `clock`, pruning segments that have none."""
        segments = [
            segment
            for segment in self._left_for(batch)["parts"]
            if max(segment.first, segment.passed) < clock
        ]
        return self._read(segments).filter(col("until") < clock)

    def notes(self, batch: MicroBatch) -> dict[str, int]:
        """Return the metadata saved by the previous batch."""
        return self._left_for(batch)["notes"]

    def add(
        self,
        batch: MicroBatch,
        df: DataFrame,
        clock: int,
        metadata: dict[str, int] | None = None,
    ) -> None:
        """Add `df` to the state and evict rows that have expired at watermark `clock`. Call once for every batch."""
        batch_dir = self._folder(batch.number)
        prev_manifest = self._left_for(batch)
        if batch_dir.exists():
            return
        segments = [
            segment._replace(passed=max(segment.passed, clock))
            for segment in prev_manifest["parts"]
            if segment.last >= clock
        ]
        to_compact, level, max_per_level = [], 0, _MERGED_AT - 1
        while (
            clock != prev_manifest["clock"]
            and [segment.merges for segment in segments[-max_per_level:]]
            == [level] * max_per_level
        ):
            to_compact += [segment for segment in segments if segment.merges == level]
            segments, level = [
                segment for segment in segments if segment.merges != level
            ], level + 1

        live_df = (
            df.select(*self._columns.names)
            .filter(col("until") >= clock)
            .union(self._read(to_compact))
        )
        with all_or_nothing(batch_dir) as staging:
            live_df.hint("rebalance").sortWithinPartitions("until").write.parquet(
                staging.path
            )
            written_df = self._spark.read.schema(self._columns).parquet(staging.path)
            min_expiry, max_expiry = written_df.agg(
                F.min("until"), F.max("until")
            ).first()
            if min_expiry is not None:
                segments.append(
                    _StateSegment(batch.number, level, min_expiry, max_expiry, clock)
                )
            manifest = {"parts": segments, "clock": clock, "notes": metadata or {}}
            (staging / "_contents").write_bytes(json.dumps(manifest).encode())
        self._written[batch.number] = OwnFolder(self._spark, batch_dir.path)

        # Retrying this batch requires the previous batch's state. Directories from earlier runs are never deleted.
        retained_ids = {
            batch.number,
            batch.number - 1,
            *(segment.number for segment in prev_manifest["parts"]),
        }
        for batch_id in self._written.keys() - retained_ids:
            self._written.pop(batch_id).remove()
