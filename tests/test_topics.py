"""Tests for file-backed and Kafka topics. Kafka reads and writes are stubbed, so no broker is needed."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    FileStreamFeed,
    at_minute,
    create_df,
    raw_record,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_column
from txrisk.jobs.drills import crash_and_resume
from txrisk.schemas import RECORD_SCHEMA
from txrisk.sources.tables import table_path
from txrisk.sources.topics import from_kafka_rows, open_topic
from txrisk.streaming.health import compute_consumer_lag
from txrisk.streaming.monitors import appended
from txrisk.streaming.run import StreamRun, await_jobs


@pytest.mark.parametrize(
    ("start", "expected"), [("earliest", [b"new", b"old"]), ("latest", [b"new"])]
)
def test_start_position_persists_across_restarts(spark, tmp_path, start, expected):
    topic = open_topic(spark, str(tmp_path / "topic"))
    config = StreamRun(str(tmp_path / "checkpoint"))
    for batch_id, message in enumerate([raw_record("old", 5), raw_record("new", 1)]):
        topic.publish(batch_id, create_df(spark, [message], RECORD_SCHEMA))
        await_jobs(
            config.to_parquet(
                topic.subscribe(start, config.checkpoint), str(tmp_path / "read")
            )
        )
    assert (
        collect_column(spark.read.parquet(str(tmp_path / "read")), "payload")
        == expected
    )


def test_latest_start_position_skips_files_with_epoch_mtime(spark, tmp_path):
    file = table_path(
        write_tables(tmp_path / "data", tx_messages=[raw_record("old")]), "tx_messages"
    )
    os.utime(file, (0, 0))
    config = StreamRun(str(tmp_path / "checkpoint"))
    records_df = open_topic(spark, file).subscribe("latest", config.checkpoint)
    assert appended(records_df, str(tmp_path / "read"), config).result().isEmpty()


def test_kafka_url_is_parsed_into_connector_options(spark):
    topic = open_topic(
        spark, "kafka://a.example:9092,b.example:9092/payments?maxOffsetsPerTrigger=500"
    )
    assert topic.reader_options("latest") == {
        "kafka.bootstrap.servers": "a.example:9092,b.example:9092",
        "subscribe": "payments",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.writer_options()["topic"] == "payments"
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a.example:9092")


def test_kafka_rows_get_unique_message_ids(spark):
    kafka_df = spark.range(12).selectExpr(
        "int(id % 3) partition", "id div 3 offset", "now() timestamp", "X'00' value"
    )
    records_df = from_kafka_rows(kafka_df)
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert len(set(collect_column(records_df, "message_id"))) == 12


def test_file_with_old_mtime_is_read_after_restart(spark, tmp_path):
    feed = FileStreamFeed(spark, tmp_path / "topic", RECORD_SCHEMA)
    config = StreamRun(str(tmp_path / "checkpoint"))
    for age_days in (0, 30, 1):
        existing_files = set(feed.folder.iterdir())
        feed.send(raw_record(f"{age_days} days old"))
        (file,) = set(feed.folder.iterdir()) - existing_files
        os.utime(file, (time.time() - age_days * 86_400,) * 2)
        records_df = open_topic(spark, str(feed.folder)).subscribe(
            "earliest", config.checkpoint
        )
        result_df = appended(records_df, str(tmp_path / "read"), config).result()
    assert collect_column(result_df, "payload") == [
        b"0 days old",
        b"1 days old",
        b"30 days old",
    ]


def record_at_offset(partition: int, offset: int) -> dict:
    return {
        **raw_record(None, offset),
        "topic_partition": partition,
        "topic_offset": offset,
    }


_SKIPPED = [record_at_offset(0, 5), record_at_offset(0, 6)]
_CONSUMED = [record_at_offset(0, 9), record_at_offset(0, 9), record_at_offset(1, 3)]
_PENDING_RECORDS = [
    record_at_offset(0, 10),
    record_at_offset(0, 14),
    record_at_offset(2, 7),
]
_EXPECTED_BACKLOG = [
    (0, 7, 10, 15, 2, 1, 2, 5, at_minute(10)),
    (1, 3, 4, 4, 0, 1, 0, 0, None),
    (2, 7, 7, 8, 0, 0, 1, 1, at_minute(7)),
]


def test_consumer_lag_uses_committed_batches_without_modifying_checkpoint(
    spark, tmp_path
):
    feed = FileStreamFeed(spark, tmp_path / "a topic", RECORD_SCHEMA)
    config = StreamRun(str(tmp_path / "checkpoint"))
    topic = open_topic(spark, str(feed.folder))
    for records in (_SKIPPED, _CONSUMED):
        feed.send(*records)
        await_jobs(
            config.each_batch(
                topic.subscribe("latest", config.checkpoint), lambda batch: None
            )
        )
    feed.send(*_PENDING_RECORDS)
    with pytest.raises(StreamingQueryException):
        await_jobs(
            config.each_batch(
                topic.subscribe("latest", config.checkpoint), lambda batch: 1 / 0
            )
        )

    original_mtimes = {
        file: file.stat().st_mtime_ns for file in (tmp_path / "checkpoint").rglob("*")
    }
    assert_rows_equal(
        compute_consumer_lag(topic.progress(config.checkpoint)), _EXPECTED_BACKLOG
    )
    assert {
        file: file.stat().st_mtime_ns for file in (tmp_path / "checkpoint").rglob("*")
    } == original_mtimes


def test_kafka_consumer_lag_uses_checkpointed_offsets(spark, tmp_path, monkeypatch):
    # Build a fake checkpoint in the format used by Spark's Kafka source.
    for relative_path, contents in {
        "sources/0/0": '\0v1\n{"payments":{"0":7,"1":3}}',
        "offsets/10": 'v1\n{}\n{"payments":{"0":10,"1":4}}\n-',
        "offsets/11": 'v1\n{}\n{"payments":{"0":15,"1":4}}\n-',
        "commits/9": "v1\n{}",
        "commits/10": "v1\n{}",
    }.items():
        (tmp_path / "progress" / relative_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "progress" / relative_path).write_text(contents)
    topic = open_topic(spark, "kafka://a.example:9092/payments")
    monkeypatch.setattr(
        topic,
        "read",
        lambda: create_df(
            spark, _SKIPPED + _CONSUMED + _PENDING_RECORDS, RECORD_SCHEMA
        ),
    )
    assert_rows_equal(
        compute_consumer_lag(topic.progress(str(tmp_path))), _EXPECTED_BACKLOG
    )


def test_retried_batch_is_not_republished_to_kafka(spark, tmp_path, monkeypatch):
    feed = FileStreamFeed(spark, tmp_path / "in", RECORD_SCHEMA)
    sent_payloads = []

    def start_query(config: StreamRun):
        topic = open_topic(
            spark, "kafka://a.example:9092/alerts", receipt=str(tmp_path / "receipt")
        )
        monkeypatch.setattr(
            topic,
            "send",
            lambda records_df: sent_payloads.extend(
                collect_column(records_df, "payload")
            ),
        )
        return config.each_batch(
            feed.stream, lambda batch: topic.publish(batch.number, batch.rows)
        )

    for batch_id, payload in enumerate("ab"):
        feed.send(raw_record(payload))
        assert crash_and_resume(start_query, str(tmp_path / "checkpoint"), batch_id)
    assert sent_payloads == [b"a", b"b"]
