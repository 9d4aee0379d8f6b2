"""Replay a static Parquet table as a stream."""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from txrisk.functions.clock import DAY, timestamp_lit
from txrisk.schemas import ARRIVAL_ORDER
from txrisk.storage import SharedPath, all_or_nothing

BATCH_BYTES_CONF_KEY = "spark.txrisk.replay.batchBytes"
# By default the file source ignores files over a week older than the newest one, such as restored files.
UNLIMITED_FILE_AGE = "365000d"

_BATCH_BYTES_PER_CORE = 64 * 2**20
_SINK_LOG_ENTRY_DEFAULTS = {
    "action": "add",
    "isDir": False,
    "blockReplication": 1,
    "blockSize": 0,
}
# Later than any timestamp a message can contain.
_END_MARKER_MICROS = 10_000 * 366 * DAY


def is_end_marker() -> Column:
    """Return a predicate matching the end-of-stream marker row of a bounded stream.

    The marker has no ID or payload, only a far-future `arrived_at` that closes every open window.
    """
    return col("message_id").isNull()


def create_end_marker_row(spark: SparkSession) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        timestamp_lit(_END_MARKER_MICROS).alias("arrived_at")
    )


def _get_batch_bytes(spark: SparkSession) -> int:
    default_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_CONF_KEY, str(default_bytes)))


def estimate_batch_count(spark: SparkSession, *paths: str) -> int:
    """Estimate the number of micro-batches needed to replay these tables together."""
    total_bytes = sum(SharedPath(spark, path).size() for path in paths)
    return max(1, math.ceil(total_bytes / _get_batch_bytes(spark)))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: int | bool
) -> DataFrame:
    """Read a Parquet file or directory as a stream, passing `options` to Spark's file source."""
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    table_path = SharedPath(spark, path)
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, **options
    )
    return reader.parquet((table_path.parent / f"{{{table_path.name}}}").path)


def stream_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the table in place, in size-limited micro-batches with no ordering guarantee."""
    return read_parquet_stream(
        spark, path, schema, maxBytesPerTrigger=_get_batch_bytes(spark)
    )


def _write_in_arrival_order(
    df: DataFrame, num_files: int, output_dir: SharedPath
) -> None:
    """Write files range-partitioned by arrival order and list them in a Spark file sink metadata log.

    The file source takes its ordering from this log, so the actual file modification times do not matter.
    """
    with all_or_nothing(output_dir) as staging_dir:
        df.repartitionByRange(num_files, *ARRIVAL_ORDER, "_copy").drop(
            "_copy"
        ).write.parquet(staging_dir.path)
        part_files = sorted(
            staging_dir.glob("part-*"), key=lambda part: int(part.name.split("-")[1])
        )
        base_uri = output_dir.uri
        log_entries = (
            json.dumps(
                {
                    "path": f"{base_uri}/{part.name}",
                    "size": part.size(),
                    "modificationTime": index,
                    **_SINK_LOG_ENTRY_DEFAULTS,
                }
            )
            for index, part in enumerate(part_files)
        )
        (staging_dir / "_spark_metadata" / "0").write_bytes(
            "\n".join(["v1", *log_entries]).encode()
        )


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    replay_dir: str,
    num_batches: int | None = None,
    end_mark: bool = False,
) -> DataFrame:
    """Replay the table as a stream of bounded micro-batches in arrival order.

    The table is first copied to `replay_dir`, one file per core per batch. Pass the same `replay_dir` to resume
    a job from the existing copy. With `end_mark`, the last batch includes the row matched by `is_end_marker`.
    """
    replay_path = SharedPath(spark, replay_dir)
    num_batches = num_batches or estimate_batch_count(spark, path)
    if not replay_path.exists():
        # The row index breaks ties in arrival order, so duplicate records can be split across partitions.
        df = (
            spark.read.schema(schema)
            .parquet(path)
            .withColumn("_copy", col("_metadata.row_index"))
        )
        if end_mark:
            df = df.unionByName(create_end_marker_row(spark), allowMissingColumns=True)
        _write_in_arrival_order(
            df, num_batches * spark.sparkContext.defaultParallelism, replay_path
        )
    files_per_batch = max(1, math.ceil(len(replay_path.glob("part-*")) / num_batches))
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(replay_path.path)
    )
