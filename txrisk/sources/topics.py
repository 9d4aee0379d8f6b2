"""Kafka-backed and file-backed topics. Both read and write records with the same schema."""

import json
from collections.abc import Mapping
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    replace,
    shiftleft,
    unix_millis,
    when,
)

from txrisk.schemas import RECORD_SCHEMA
from txrisk.sinks.batches import BatchFolders, current_stream_id
from txrisk.sources.replay import read_parquet_stream
from txrisk.storage import JsonStateFile, SharedPath, all_or_nothing

START_POSITIONS = ("earliest", "latest")

_PARTITION_BITS = 16


class Topic(Protocol):
    """The backend-independent topic interface used by the streaming jobs."""

    def subscribe(self, start_position: str, checkpoint_dir: str) -> DataFrame:
        """Return the records as a stream. `start_position` applies only on the first use of `checkpoint_dir`."""

    def publish(self, batch_id: int, records_df: DataFrame) -> bool:
        """Publish the records of one micro-batch. Return False if the batch is known to be published already."""

    def progress(self, checkpoint_dir: str) -> DataFrame:
        """Return all records with their `state` for this checkpoint's consumer: skipped, consumed or waiting."""


def _read_committed_offset(checkpoint_path: SharedPath) -> dict | None:
    """Return the offset of the query's first source as of the last committed batch, if any."""
    committed_batch_ids = [
        int(file.name) for file in checkpoint_path.glob("progress/commits/[0-9]*")
    ]
    if not committed_batch_ids:
        return None
    _version, _metadata, offset_json, *_ = (
        (checkpoint_path / f"progress/offsets/{max(committed_batch_ids)}")
        .read_bytes()
        .splitlines()
    )
    return None if offset_json == b"-" else json.loads(offset_json)


def _consumption_state(is_skipped: Column, is_consumed: Column) -> Column:
    return (
        when(is_skipped, "skipped")
        .when(is_consumed, "consumed")
        .otherwise("waiting")
        .alias("state")
    )


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize file URIs, since Spark reports the same local file with either `file:/` or `file:///`."""
    return replace(uri_col, lit(":///"), lit(":/")).alias("file")


def _file_modified_millis() -> Column:
    return unix_millis("_metadata.file_modification_time")


class FolderTopic:
    """A topic backed by a Parquet directory, or read from a single file. Publishing is idempotent per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = SharedPath(spark, path)
        self._batches = BatchFolders(spark, path, RECORD_SCHEMA)

    def _readable_path(self) -> str:
        """Return the topic path, creating it if missing because a consumer may start before any producer."""
        if not self._folder.exists():
            self._folder.make_folder()
        return self._folder.path

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return self._spark.read.schema(RECORD_SCHEMA).parquet(
            self._readable_path(), recursiveFileLookup=True
        )

    def _skipped_until(self, start_position: str, checkpoint_dir: str) -> int:
        """Return the modification time of the newest file the subscription skips. Persisted on first start."""
        cutoff_dir = SharedPath(self._spark, checkpoint_dir) / "skipped-until"
        if not cutoff_dir.exists():
            cutoff_millis = (
                self.read().agg(F.max(_file_modified_millis())).first()[0]
                if start_position == "latest"
                else None
            )
            with all_or_nothing(cutoff_dir) as staging_dir:
                (
                    staging_dir / str(-1 if cutoff_millis is None else cutoff_millis)
                ).make_folder()
        return int(cutoff_dir.glob("*")[0].name)

    def subscribe(self, start_position: str, checkpoint_dir: str) -> DataFrame:
        stream_df = read_parquet_stream(
            self._spark, self._readable_path(), RECORD_SCHEMA, recursiveFileLookup=True
        )
        return stream_df.filter(
            _file_modified_millis()
            > self._skipped_until(start_position, checkpoint_dir)
        )

    def publish(self, batch_id: int, records_df: DataFrame) -> bool:
        return self._batches.write(batch_id, records_df)

    def progress(self, checkpoint_dir: str) -> DataFrame:
        checkpoint_path = SharedPath(self._spark, checkpoint_dir)
        cutoff_millis = max(
            (int(entry.name) for entry in checkpoint_path.glob("skipped-until/*")),
            default=-1,
        )
        records_df = self.read().select(
            "*",
            _normalize_file_uri("_metadata.file_path"),
            _file_modified_millis().alias("written_at"),
        )
        is_consumed = lit(False)
        if committed_offset := _read_committed_offset(checkpoint_path):
            source_log_df = self._spark.read.schema("path string, batchId long").json(
                (checkpoint_path / "progress/sources/0").path
            )
            records_df = records_df.join(
                source_log_df.select(_normalize_file_uri("path"), "batchId").distinct(),
                "file",
                "left",
            )
            is_consumed = col("batchId") <= committed_offset["logOffset"]
        return records_df.select(
            *RECORD_SCHEMA.names,
            _consumption_state(col("written_at") <= cutoff_millis, is_consumed),
        )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the record schema, deriving `message_id` from the partition and offset."""
    return kafka_df.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("offset").alias("topic_offset"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` package.

    Spark's Kafka writes are at-least-once. With a `receipt` file, a fully published batch is skipped on retry.
    A crash during publishing, or before the receipt is saved, can still produce duplicates, which the landing
    jobs deduplicate. Records have no key, which avoids partition skew from high-volume cardholders.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic_name: str,
        options: Mapping[str, str] | None = None,
        receipt: str | None = None,
    ):
        self._spark, self._name = spark, topic_name
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }
        self._receipt = JsonStateFile(SharedPath(spark, receipt)) if receipt else None

    def reader_options(self, start_position: str) -> dict[str, str]:
        return {
            "subscribe": self._name,
            "startingOffsets": start_position,
            "failOnDataLoss": "false",
            # Split skewed Kafka partitions across multiple tasks.
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
            **self._options,
        }

    def writer_options(self) -> dict[str, str]:
        return {"topic": self._name, **self._options}

    def subscribe(self, start_position: str, checkpoint_dir: str) -> DataFrame:
        return from_kafka_rows(
            self._spark.readStream.format("kafka")
            .options(**self.reader_options(start_position))
            .load()
        )

    def read(self) -> DataFrame:
        """Read all records the broker still retains."""
        return from_kafka_rows(
            self._spark.read.format("kafka")
            .options(**self.reader_options("earliest"))
            .load()
        )

    def send(self, records_df: DataFrame) -> None:
        records_df.select(col("payload").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def publish(self, batch_id: int, records_df: DataFrame) -> bool:
        batch_key = {"stream": current_stream_id(self._spark), "batch": batch_id}
        if self._receipt and self._receipt.read() == batch_key:
            return False
        self.send(records_df)
        if self._receipt:
            self._receipt.write(**batch_key)
        return True

    def _is_before(self, offsets: dict) -> Column:
        partition_offsets = from_json(
            lit(json.dumps(offsets.get(self._name, {}))), "map<string, long>"
        )
        return (
            col("topic_offset")
            < partition_offsets[col("topic_partition").cast("string")]
        )

    def progress(self, checkpoint_dir: str) -> DataFrame:
        checkpoint_path = SharedPath(self._spark, checkpoint_dir)
        start_offsets_file = checkpoint_path / "progress/sources/0/0"
        start_offsets = (
            json.loads(start_offsets_file.read_bytes().splitlines()[-1])
            if start_offsets_file.exists()
            else {}
        )
        return self.read().select(
            "*",
            _consumption_state(
                self._is_before(start_offsets),
                self._is_before(
                    _read_committed_offset(checkpoint_path) or start_offsets
                ),
            ),
        )


def open_topic(spark: SparkSession, address: str, receipt: str | None = None) -> Topic:
    """Open the topic at `address`: a directory path or `kafka://host:port[,host:port]/name[?option=value&...]`.

    Query parameters are Spark Kafka connector options, such as `maxOffsetsPerTrigger`. Producers should provide
    a durable `receipt` file; see `KafkaTopic`.
    """
    parsed_url = urlsplit(address)
    if parsed_url.scheme != "kafka":
        return FolderTopic(spark, address)
    topic_name = parsed_url.path.removeprefix("/")
    if not parsed_url.netloc or not topic_name:
        raise ValueError("a Kafka address must have the form kafka://host:port/name")
    return KafkaTopic(
        spark, parsed_url.netloc, topic_name, dict(parse_qsl(parsed_url.query)), receipt
    )
