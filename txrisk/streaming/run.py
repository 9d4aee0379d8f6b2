"""Streaming job configuration and lifecycle: checkpointing, triggers and termination."""

import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from txrisk.session import PARQUET_DEFAULTS, cached, session_defaults
from txrisk.sinks.console import print_rows
from txrisk.storage import SharedPath

STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce the partitions of a small cached batch, which produces fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # An idle ledger query would otherwise list its input directory 100 times per second.
    "spark.sql.streaming.pollingDelay": "40ms",
    **PARQUET_DEFAULTS,
}
# On a mounted disk, both of Spark's checkpoint file managers commit with the same rename, but the default one
# first spawns several `readlink` processes for every log entry and every state partition.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}

MIN_TIME_MICROS = -(2**60)


@dataclass
class MicroBatch:
    """A single micro-batch of a stream.

    Attributes:
        number: batch ID, starting at 0. A retried batch has the same ID and the same rows.
        rows: batch data, cached during processing so the source is read and parsed once.
        disorder: watermark delay in microseconds, from `StreamRun`.
        read_at: `time.monotonic` value at the start of the read.
    """

    number: int
    rows: DataFrame
    disorder: int
    read_at: float = field(default_factory=time.monotonic)

    @cached_property
    def clock(self) -> int:
        """Watermark in epoch microseconds. In an arrival-ordered stream, no later batch has an earlier `arrived_at`."""
        max_arrival = self.rows.agg(unix_micros(F.max("arrived_at"))).first()[0]
        return MIN_TIME_MICROS if max_arrival is None else max_arrival - self.disorder


@dataclass(frozen=True)
class StreamRun:
    """Configuration for a streaming job.

    Attributes:
        checkpoint: durable checkpoint directory. A job restarted with the same one resumes where it stopped.
        every: trigger interval, such as "5 seconds". If unset, the job processes the available data and stops.
        disorder: watermark delay, i.e. how many microseconds a record's `arrived_at` may lag behind that of an
            earlier batch, as happens across partitions of a live topic. Windows stay open that much longer.
        after_batch: called with the batch ID after its output is written and before the checkpoint is committed.
    """

    checkpoint: str
    every: str | None = None
    disorder: int = 0
    after_batch: Callable[[int], None] | None = None

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = dict(STREAM_DEFAULTS)
        sc = stream.sparkSession.sparkContext
        if sc.master.startswith("local"):
            # State store partitions are never coalesced, and Spark's default of 200 overloads a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        if SharedPath(stream.sparkSession, self.checkpoint).uri.startswith("file:"):
            defaults |= _MOUNTED_DISK_DEFAULTS
        with session_defaults(stream.sparkSession, defaults):
            return (
                writer.option("checkpointLocation", f"{self.checkpoint}/progress")
                .trigger(**trigger)
                .start()
            )

    def _for_each(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str,
    ) -> StreamingQuery:
        def process_and_notify(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, batch_id)
            if self.after_batch:
                self.after_batch(batch_id)

        return self._start(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_and_notify),
        )

    def to_console(self, stream: DataFrame) -> StreamingQuery:
        """Print every row without truncation."""
        return self._for_each(
            stream, lambda batch_df, _: print_rows(batch_df), "append"
        )

    def to_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Append to a Parquet directory using Spark's exactly-once file sink."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def each_update(
        self, aggregate: DataFrame, write: Callable[[int, DataFrame], bool]
    ) -> StreamingQuery:
        """Pass a streaming aggregate's updated groups to `write`, which returns whether it wrote the batch."""

        def write_updates(updates: DataFrame, batch_id: int) -> None:
            if not write(batch_id, updates):
                # A retried batch must still be evaluated for the state store to commit.
                updates.write.format("noop").mode("append").save()

        return self._for_each(aggregate, write_updates, "update")

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` for every micro-batch. If the stream is stateful, `handler` must consume all rows."""

        def process_cached(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                handler(MicroBatch(batch_id, batch_df, self.disorder))

        return self._for_each(stream, process_cached, output_mode)


class Job:
    """A main query and its helper queries, which are stopped when the job is stopped or fails to start."""

    def __init__(self, start: Callable[[], StreamingQuery], *helpers: StreamingQuery):
        with ExitStack() as stack:
            for helper in helpers:
                stack.callback(helper.stop)
            self.query = start()
            stack.callback(self.query.stop)
            self.stop = stack.pop_all().close


def await_jobs(*jobs: StreamingQuery | Job) -> None:
    """Wait for all jobs to terminate. If one fails, stop the others and raise its error."""
    active_queries = [job.query if isinstance(job, Job) else job for job in jobs]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for job in jobs:
            job.stop()
