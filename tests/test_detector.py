"""Tests for the streaming detector, which is stopped and restarted from its checkpoint between micro-batches."""

import threading

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    TICK,
    FileStreamFeed,
    at_minute,
    raw_record,
    record,
    read_state_ids,
    spark_work,
)
from tests.compare import collect_column, collect_dicts, collect_tuples
from txrisk.jobs.drills import crash_and_resume
from txrisk.operators.messages import decode_payments
from txrisk.plans.detection import stream_detection_latency
from txrisk.policy import HIGH_VALUE, IMPOSSIBLE_TRAVEL
from txrisk.schemas import ALERT_FIELDS, RECORD_SCHEMA
from txrisk.session import concurrently
from txrisk.sources.topics import FolderTopic
from txrisk.storage import SharedPath
from txrisk.streaming.detector import start_detector, start_high_value_alerts
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import StreamRun, await_jobs


class DetectorHarness:
    def __init__(self, spark, base_dir):
        self.feed = FileStreamFeed(spark, base_dir / "in", RECORD_SCHEMA)
        self.run = StreamRun(str(base_dir / "checkpoint"))
        self.alerts, self.valid = (
            FolderTopic(spark, str(base_dir / name)) for name in ("alerts", "valid")
        )

    def detect(self, *records: dict) -> list[tuple]:
        self.feed.send(*records)
        await_jobs(start_detector(self.feed.stream, self.alerts, self.valid, self.run))
        return self.raised()

    def raised(self) -> list[tuple]:
        alerts_df = decode_payments(self.alerts.read(), ALERT_FIELDS)
        return sorted(
            collect_tuples(alerts_df.select("transaction_id", "fraud_type", "amount"))
        )


@pytest.fixture
def job(spark, tmp_path) -> DetectorHarness:
    return DetectorHarness(spark, tmp_path)


def travel_alert(transaction_id: str, amount: float = 10) -> tuple:
    return (transaction_id, IMPOSSIBLE_TRAVEL, amount)


def test_emits_alerts_immediately_and_exactly_once_and_evicts_closed_windows(
    spark, job
):
    high_value_alert = ("a", HIGH_VALUE, 6000)
    assert job.detect(record("a", 1, amount=6000), raw_record(None)) == [
        high_value_alert
    ]
    assert job.detect(record("b", 9, "Peru", arrived_at=at_minute(39))) == [
        high_value_alert,
        travel_alert("a", 6000),
        travel_alert("b"),
    ]
    assert read_state_ids(spark, job.run) == ["a", "b"]

    late_record = record("c", 9, arrived_at=at_minute(39) + TICK)
    assert job.detect(late_record, record("a", 5000, amount=7000)) == [
        high_value_alert,
        travel_alert("a", 6000),
        travel_alert("b"),
    ]
    assert read_state_ids(spark, job.run) == ["a"]
    assert collect_column(decode_payments(job.valid.read()), "transaction_id") == [
        "b",
        "c",
    ]


def test_alert_is_deferred_until_window_of_earlier_duplicate_is_resolved(job):
    early_records = [
        record(
            transaction_id,
            600,
            user_id=transaction_id,
            amount=1,
            arrived_at=at_minute(0),
        )
        for transaction_id in "ab"
    ]
    assert (
        job.detect(
            *early_records, record("a", 1, amount=2), record("b", 2, "Peru", amount=2)
        )
        == []
    )
    assert job.detect(record("c", 601, "Peru", user_id="a")) == [
        travel_alert("a", 1),
        travel_alert("c"),
    ]
    assert job.detect(raw_record("no message, but time passes", 700)) == [
        travel_alert("a", 1),
        travel_alert("b", 2),
        travel_alert("c"),
    ]


@pytest.mark.parametrize("output", ["alerts", "valid", "raised", "memory"])
def test_partially_written_batch_is_completed_on_restart(job, monkeypatch, output):
    original_move_to = SharedPath.move_to

    def fail_for_output(source: SharedPath, target: SharedPath) -> None:
        if f"/{output}/" in target.path:
            raise OSError("a disk failure made up for the test")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk failure"
    ):
        patch.setattr(SharedPath, "move_to", fail_for_output)
        job.detect(record("a", 1, amount=6000), record("b", 2))

    alerts = job.detect(record("a", 3, "Peru", amount=7000))
    assert alerts == [
        ("a", HIGH_VALUE, 6000),
        travel_alert("a", 6000),
        travel_alert("b"),
    ]
    assert collect_column(decode_payments(job.valid.read()), "transaction_id") == ["b"]


def test_high_value_alerts_are_published_without_waiting_for_travel_rule(
    job, monkeypatch
):
    published = threading.Event()
    original_publish = job.alerts.publish
    original_recall = ExpiringStateStore.recall

    def blocking_recall(*args):
        assert published.wait(timeout=120) and job.raised() == [("a", HIGH_VALUE, 6000)]
        return original_recall(*args)

    monkeypatch.setattr(
        job.alerts, "publish", lambda *args: (original_publish(*args), published.set())
    )
    monkeypatch.setattr(ExpiringStateStore, "recall", blocking_recall)
    assert len(job.detect(record("a", amount=6000), record("b", 1, "Peru"))) == 3


def test_batch_does_not_scan_past_alerts_or_rewrite_existing_state(spark, job):
    job.detect(*(record(f"old {i}", user_id=None, amount=6000) for i in range(3000)))
    job.feed.send(
        record("old 5", amount=7000, user_id=None),
        record("new", amount=7000, user_id=None),
    )
    with spark_work(spark) as metrics:
        await_jobs(start_detector(job.feed.stream, job.alerts, job.valid, job.run))
    assert metrics.read < 100 and len(job.raised()) == 3001

    job.detect(*(record(f"open {i}", 1) for i in range(3000)))
    with spark_work(spark) as metrics:
        job.detect(record("one more", 2))
    assert metrics.wrote == 2 and len(read_state_ids(spark, job.run)) == 3001


def test_batch_is_parsed_before_concurrent_steps_run(spark, job, monkeypatch):
    read_counts = []

    def instrumented_concurrently(*args) -> list:
        with spark_work(spark) as metrics:
            results = concurrently(*args)
        read_counts.append(metrics.read)
        return results

    monkeypatch.setattr(
        "txrisk.streaming.detector.concurrently", instrumented_concurrently
    )
    null_id_record = record(None, amount=6000)
    valid_records = (record("t", user_id=None) for _ in range(3000))
    alerts = job.detect(
        null_id_record, null_id_record, raw_record(None), raw_record(""), *valid_records
    )
    assert (alerts, job.valid.read().count()) == ([(None, HIGH_VALUE, 6000)], 3000)
    assert max(read_counts) < 100


def test_new_checkpoint_cannot_write_to_existing_outputs(job, tmp_path):
    job.detect(record("a", amount=6000))
    job.run = StreamRun(str(tmp_path / "new"))
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.detect(record("b", amount=6000))


def test_high_value_alerts_are_emitted_exactly_once_across_crashes(job):
    def start_query(config: StreamRun):
        return start_high_value_alerts(job.feed.stream, job.alerts, config)

    job.feed.send(record("a", 2, amount=7000), record("a", 1, amount=6000))
    assert crash_and_resume(start_query, job.run.checkpoint)
    assert job.raised() == [("a", HIGH_VALUE, 6000)]

    job.feed.send(
        record("a", 9000, amount=8000),
        record("b", 0, amount=9000, arrived_at=at_minute(9000)),
    )
    assert crash_and_resume(start_query, job.run.checkpoint, batch=1)
    assert job.raised() == [("a", HIGH_VALUE, 6000), ("b", HIGH_VALUE, 9000)]


def test_batch_log_accounts_for_every_message(spark, awkward_tables, awkward_dir):
    expected_backlog = len(awkward_tables["tx_messages"])
    for batch in collect_dicts(
        stream_detection_latency(spark, awkward_dir).orderBy("batch")
    ):
        expected_backlog -= batch["messages"]
        assert batch["backlog"] == expected_backlog
        assert batch["alerts"] > 0 and batch["within_goal"] == (
            0 < batch["alert_seconds"] < 1
        )
    assert expected_backlog == 0
