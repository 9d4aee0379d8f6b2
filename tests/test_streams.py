"""Tests for streaming output timing and state eviction. Jobs restart from their checkpoint for every batch."""

import math
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    TICK,
    FileStreamFeed,
    at_minute,
    delivery,
    create_df,
    record,
    read_state_ids,
    settings,
    spark_work,
    landed_row,
)
from tests.compare import assert_rows_equal, collect_column, collect_tuples
from txrisk.functions.clock import MINUTE
from txrisk.jobs.drills import crash_and_resume
from txrisk.operators.reconcile import union_landed_tables
from txrisk.schemas import (
    LONG_TYPE,
    DELIVERY_SCHEMA,
    FRAUD_TABLE_SCHEMA,
    HISTORY_SCHEMA,
    RECORD_SCHEMA,
    VALID_TABLE_SCHEMA,
    schema,
)
from txrisk.sinks.batches import BatchFolders, KeyedTable
from txrisk.sources.replay import BATCH_BYTES_CONF_KEY, estimate_batch_count, replay
from txrisk.sources.tables import table_path
from txrisk.streaming import (
    live_tables,
    monitors,
    recalls,
    retries,
    travel_pairs,
    users,
    windows,
)
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import MicroBatch, StreamRun, await_jobs


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamFeed:
    return FileStreamFeed(spark, tmp_path / "in", HISTORY_SCHEMA)


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(spark, tmp_path) -> BatchFolders:
    return BatchFolders(spark, str(tmp_path / "out"), DELIVERY_SCHEMA)


def latest_batch_ids(sink: BatchFolders) -> list[str]:
    return collect_column(sink.read(sink.numbers()[-1:]), "transaction_id")


def test_future_dated_payment_does_not_close_windows(spark, feed, run, tmp_path):
    def run_batch(*rows: dict) -> tuple[list, int]:
        feed.send(*rows)
        with settings(
            spark,
            {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
        ):
            query = run.to_parquet(
                windows.aggregate_travel_windows(feed.stream), str(tmp_path / "out")
            )
        await_jobs(query)
        state_row_count = sum(
            operator.numRowsTotal for operator in query.lastProgress.stateOperators
        )
        return (
            collect_tuples(spark.read.parquet(str(tmp_path / "out"))),
            state_row_count,
        )

    assert run_batch(
        delivery("a", 1), delivery("ahead", 9000, arrived_at=at_minute(2))
    ) == ([], 2)
    assert run_batch(delivery("b", 9, "Peru", arrived_at=at_minute(39))) == ([], 3)
    assert run_batch(delivery("c", 41, user_id=None)) == (
        [("U1", at_minute(0), at_minute(10), 2, 2)],
        1,
    )


def test_travel_pair_alert_is_emitted_in_batch_that_completes_pair(
    spark, feed, run, output
):
    def run_batch(*rows: dict) -> list[str]:
        feed.send(*rows)
        await_jobs(travel_pairs.start_travel_pair_alerts(feed.stream, output, run))
        return latest_batch_ids(output)

    assert run_batch(delivery("a", 0), delivery("other", 40, user_id="U2")) == []
    assert run_batch(delivery("b", 10, "Peru", arrived_at=at_minute(40))) == ["a", "b"]
    assert run_batch(delivery("c", 20, "India", arrived_at=at_minute(45))) == ["c"]
    assert run_batch(
        delivery("d", 20, "UK", arrived_at=at_minute(50)), delivery("e", 51, None)
    ) == ["d"]
    assert read_state_ids(spark, run) == ["b", "c", "d", "other"]


def test_strict_release_buffers_payment_until_no_conflict_can_arrive(
    spark, feed, run, output, tmp_path
):
    late_sink = BatchFolders(spark, str(tmp_path / "late"), HISTORY_SCHEMA)

    def run_batch(*rows: dict) -> list[str]:
        feed.send(*rows)
        await_jobs(
            travel_pairs.start_strict_release(feed.stream, output, late_sink, run)
        )
        return latest_batch_ids(output)

    assert run_batch(
        delivery("a", 0), delivery("b", 0, user_id="U2"), delivery("nowhere", 40, None)
    ) == ["nowhere"]
    at_lateness_limit = delivery("conflict", 10, "Peru", arrived_at=at_minute(40))
    assert run_batch(
        at_lateness_limit,
        delivery("late", 10, "Peru", user_id="U2", arrived_at=at_minute(40) + TICK),
    ) == ["b"]
    assert (latest_batch_ids(late_sink), read_state_ids(spark, run)) == (
        ["late"],
        ["conflict"],
    )


def test_out_of_order_tolerance_extends_state_retention(feed, output, tmp_path):
    run = StreamRun(str(tmp_path / "checkpoint"), disorder=5 * MINUTE)
    fast_partition_row = delivery("other", 44, user_id="U2")
    for rows in (
        [delivery("a", 0), fast_partition_row],
        [delivery("b", 10, "Peru", arrived_at=at_minute(40))],
    ):
        feed.send(*rows)
        await_jobs(travel_pairs.start_travel_pair_alerts(feed.stream, output, run))
    assert latest_batch_ids(output) == ["a", "b"]


def test_each_retry_extends_deduplication_window(spark, feed, run, output):
    def run_batch(*rows: dict) -> list[str]:
        feed.send(*rows)
        await_jobs(retries.start_retry_filter(feed.stream, output, run))
        return latest_batch_ids(output)

    assert run_batch(
        delivery("a", 0), delivery("b", 0), delivery("c", 0), delivery("a", 30)
    ) == ["a", "b", "c"]
    assert run_batch(
        delivery("b", 31), delivery("a", 60), delivery(None, 60), delivery(None, 60)
    ) == ["b", None, None]
    state_df = spark.read.format("statestore").load(f"{run.checkpoint}/progress")
    assert collect_column(
        state_df.select("key.transaction_id").distinct(), "transaction_id"
    ) == ["a", "b"]
    assert run_batch(delivery("far out of order", -900), delivery("a", 61)) == [
        "far out of order"
    ]


def test_retry_filter_joins_only_candidate_time_buckets(
    spark, feed, run, output, as_if_large
):
    feed.send(*(delivery(f"t{i}", i) for i in range(1000)), delivery("t29", 31))
    with spark_work(spark) as metrics:
        await_jobs(retries.start_retry_filter(feed.stream, output, run))
    # Each delivery is shuffled three times: into two state buckets, and once to select the first row per bucket.
    assert (metrics.wrote, metrics.shuffled // 1000) == (1000, 3)


def test_retry_filter_handles_edge_cases_across_batches(feed, run, output):
    def run_batch(*rows: dict) -> list[str]:
        feed.send(*rows)
        await_jobs(retries.start_retry_filter(feed.stream, output, run))
        return latest_batch_ids(output)

    duplicates = [
        delivery("a", 1),
        delivery(None, 1),
        delivery("undated", arrived_at=None),
    ] * 2
    assert run_batch(*duplicates, delivery("", 2), delivery("b", 2)) == [
        "",
        "a",
        "b",
        "undated",
        None,
        None,
    ]
    just_outside_window = delivery("b", 32, arrived_at=at_minute(32) + TICK)
    assert run_batch(
        delivery("a", 3), delivery("A", 3), delivery("", 32), just_outside_window
    ) == ["A", "b"]


def test_alert_is_matched_after_lagging_topic_catches_up(spark, run, tmp_path):
    alerts_feed, valid_feed = (
        FileStreamFeed(spark, tmp_path / name, RECORD_SCHEMA)
        for name in ("alerts", "valid")
    )
    output = BatchFolders(spark, str(tmp_path / "out"), recalls.RECALL_SCHEMA)

    def run_batch(*rows: dict) -> list[tuple]:
        valid_feed.send(*rows)
        await_jobs(
            recalls.start_recalls(alerts_feed.stream, valid_feed.stream, output, run)
        )
        return collect_tuples(
            output.read().select(
                "transaction_id", "first_valid_arrived_at", "match_count"
            )
        )

    alerts_feed.send(record("a", 100), record("newest alert", 900))
    redelivered = record("a", 40)
    assert run_batch(record("a", 39), redelivered) == []
    assert run_batch(
        redelivered, record("a", 160), record("a", 161), record("newest valid", 900)
    ) == [("a", at_minute(40), 2)]
    assert read_state_ids(spark, run) == ["newest alert", "newest valid"]


def test_buffered_state_is_not_read_or_rewritten_while_one_topic_is_idle(
    spark, run, tmp_path
):
    alerts_feed, valid_feed = (
        FileStreamFeed(spark, tmp_path / name, RECORD_SCHEMA)
        for name in ("alerts", "valid")
    )
    output = BatchFolders(spark, str(tmp_path / "out"), recalls.RECALL_SCHEMA)
    for day, num_records in enumerate((2000, 10)):
        valid_feed.send(*(record(f"t{i}", 1440 * day) for i in range(num_records)))
        with spark_work(spark) as metrics:
            await_jobs(
                recalls.start_recalls(
                    alerts_feed.stream, valid_feed.stream, output, run
                )
            )
    assert metrics.wrote == 10 and metrics.read < 100

    alerts_feed.send(record("t7", 5), record("newest", 9000))
    await_jobs(
        recalls.start_recalls(alerts_feed.stream, valid_feed.stream, output, run)
    )
    assert collect_tuples(output.read().select("transaction_id", "match_count")) == [
        ("t7", 1)
    ]


def test_state_store_compacts_and_retains_rows_until_expiry(spark, run, monkeypatch):
    monkeypatch.setattr("txrisk.streaming.memory._MERGED_AT", 2)
    store, expected_state = ExpiringStateStore(spark, run, schema(added=LONG_TYPE)), {}
    for batch_id, watermark in enumerate([0, 1, 2, 3, 6, 2, 2, 7, 8, 99, 99]):
        batch = MicroBatch(batch_id, None, 0)
        assert collect_column(store.recall(batch), "added") == list(expected_state)
        assert collect_column(store.expiring(batch, watermark), "added") == [
            added for added in expected_state if expected_state[added] < watermark
        ]
        store.add(
            batch,
            spark.range(batch_id, batch_id + 1).selectExpr(
                "id AS added", "id + 4 AS until"
            ),
            watermark,
        )
        expected_state = {
            added: expiry
            for added, expiry in (expected_state | {batch_id: batch_id + 4}).items()
            if expiry >= watermark
        }
    assert len(list(Path(run.checkpoint).glob("memory/batch-*"))) == 2


def test_burst_is_emitted_once_on_window_close_and_state_is_evicted(
    spark, feed, run, tmp_path
):
    def run_batch(*rows: dict) -> list[tuple]:
        feed.send(*rows)
        return collect_tuples(
            monitors.bursts(feed.stream, str(tmp_path / "out"), run).result()
        )

    assert (
        run_batch(
            *(
                delivery(transaction_id, minute)
                for minute, transaction_id in enumerate("aabcde", 2)
            )
        )
        == []
    )
    expected = [("U1", at_minute(0), at_minute(10), 5, at_minute(2), at_minute(7))]
    assert run_batch(delivery(None, 41)) == run_batch(delivery(None, 500)) == expected
    for operator_id in range(2):
        assert (
            spark.read.format("statestore")
            .load(f"{run.checkpoint}/progress", operatorId=operator_id)
            .isEmpty()
        )


def test_running_totals_do_not_double_count_after_crash(spark, run, tmp_path):
    valid_feed = FileStreamFeed(spark, tmp_path / "valid", VALID_TABLE_SCHEMA)
    fraud_feed = FileStreamFeed(spark, tmp_path / "fraud", FRAUD_TABLE_SCHEMA)
    totals_df = live_tables.compute_category_totals(
        union_landed_tables(valid_feed.stream, fraud_feed.stream)
    )

    def start_monitor(run: StreamRun) -> monitors.Monitor:
        return monitors.kept_current(
            totals_df, live_tables.TOTALS_KEY, str(tmp_path / "table"), run
        )

    valid_feed.send(landed_row("a", 1, "30"), landed_row("b", 400, "5"))
    assert crash_and_resume(lambda run: start_monitor(run).query, run.checkpoint)
    fraud_feed.send(landed_row("late", 2, "10"))
    assert_rows_equal(
        start_monitor(run).result(),
        [
            (at_minute(0), "Fuel", 1, 30.0, 1, 10.0, 25.0),
            (at_minute(360), "Fuel", 1, 5.0, 0, 0.0, 0.0),
        ],
    )


def test_watchlist_hit_is_emitted_in_same_batch(spark, feed, run, output):
    for transaction_id in "ab":
        feed.send(delivery(transaction_id), delivery("unlisted", user_id="u1"))
        await_jobs(
            users.start_watchlist_hits(
                feed.stream, spark.sql("SELECT 'U1' AS user_id"), output, run
            )
        )
        assert latest_batch_ids(output) == [transaction_id]


def test_late_payment_does_not_overwrite_last_seen_country(spark, feed, run, tmp_path):
    last_seen_df = live_tables.get_last_seen(feed.stream)
    for rows in (
        [delivery("new", 50), delivery("other", 50, user_id="U2")],
        [delivery("old", 1, "Peru")],
    ):
        feed.send(*rows)
        table = KeyedTable(
            spark, str(tmp_path / "table"), last_seen_df.schema, ["user_id"]
        )
        await_jobs(run.each_update(last_seen_df, table.upsert))
    assert_rows_equal(
        table.read(),
        [
            ("U1", at_minute(50), "UK", "new", 2),
            ("U2", at_minute(50), "UK", "other", 1),
        ],
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_multi_file_table_is_replayed_in_arrival_order(spark, run, tmp_path, batches):
    rows = [delivery("t", i % 7) for i in range(90)]
    create_df(spark, rows, HISTORY_SCHEMA).repartition(4).write.parquet(
        str(tmp_path / "table")
    )
    stream_df = replay(
        spark,
        str(tmp_path / "table"),
        HISTORY_SCHEMA,
        str(tmp_path / "replay"),
        batches,
    )
    collected_batches = []
    await_jobs(
        run.each_batch(
            stream_df.select("arrived_at", "message_id"),
            lambda batch: collected_batches.append(collect_tuples(batch.rows)),
        )
    )
    assert len(collected_batches) == batches
    assert [key for batch in collected_batches for key in sorted(batch)] == sorted(
        (r["arrived_at"], r["message_id"]) for r in rows
    )


def test_replay_batch_count_scales_with_table_size(spark, awkward_dir):
    path = table_path(awkward_dir, "tx_messages")
    with settings(spark, {BATCH_BYTES_CONF_KEY: "100"}):
        assert (
            estimate_batch_count(spark, path)
            == math.ceil(Path(path).stat().st_size / 100)
            > 100
        )


def test_query_failure_stops_other_queries(feed, run, tmp_path):
    feed.send(delivery("a"))
    long_running_query = StreamRun(
        str(tmp_path / "endless"), every="1 second"
    ).each_batch(feed.stream, lambda batch: None)
    with pytest.raises(StreamingQueryException):
        await_jobs(
            long_running_query,
            run.each_batch(
                feed.stream, lambda batch: batch.rows.select("no_such_column")
            ),
        )
    assert not long_running_query.isActive
