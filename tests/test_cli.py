"""The commands, used the way an operator would. All messages are made up for the tests."""

import pytest

from tests.builders import (
    FileStreamFeed,
    at_minute,
    delivery,
    raw_record,
    record,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_column, collect_tuples
from txrisk.cli import main
from txrisk.operators.messages import decode_payments
from txrisk.plans.catalog import QUERIES
from txrisk.schemas import ALERT_FIELDS, RECORD_SCHEMA
from txrisk.sources.topics import FolderTopic

_LONG_ID = "long-" * 40


@pytest.fixture
def txrisk(tmp_path, capsys):
    """Return a CLI runner that expands `@name` to `tmp_path / name`, checks the exit status and returns the output."""

    def run(command: str, status: int = 0) -> str:
        assert (
            main(
                [
                    str(tmp_path / arg[1:]) if arg[0] == "@" else arg
                    for arg in command.split()
                ]
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run


def test_detect_land_and_reconcile(spark, txrisk, tmp_path):
    FileStreamFeed(spark, tmp_path / "in", RECORD_SCHEMA).send(
        record(_LONG_ID, amount=300), record("b", amount=100), raw_record("{")
    )
    source_args = "--source @in --start earliest"
    assert _LONG_ID in txrisk(f"tail {source_args} --checkpoint @c0")
    output_args = "--alerts @alerts --valid @valid --console --log @log"
    assert _LONG_ID in txrisk(
        f"detect {source_args} --checkpoint @c1 --amount-limit 250 {output_args}"
    )
    assert "|0    |3 " in txrisk("health --log @log --source @in --checkpoint @c1")

    assert "create it first" in txrisk(
        "land valid --warehouse @tables --check-only", status=1
    )
    txrisk("init --warehouse @tables")
    assert "is ready" in txrisk("land valid --warehouse @tables --check-only")
    for route in ("alerts", "valid"):
        path_args = (
            f"--source @{route} --checkpoint @c-{route} --rejects @rejects-{route}"
        )
        txrisk(f"land {route} --warehouse @tables --start earliest {path_args}")

    assert "$300.00  (75.0%)" in txrisk("reconcile --warehouse @tables --output @out")
    txrisk("compact --lake @out --output @compacted")
    assert collect_column(
        spark.read.parquet(str(tmp_path / "compacted")), "transaction_id"
    ) == ["b"]


@pytest.mark.parametrize("monitor", ["pair-alerts --travel-minutes 60", "last-seen"])
def test_monitor_resumes_from_checkpoint(spark, txrisk, tmp_path, monitor):
    feed = FileStreamFeed(spark, tmp_path / "in", RECORD_SCHEMA)
    command = f"watch {monitor} --source @in --checkpoint @c --output @out"
    feed.send(record("a", 0))
    assert "Peru" not in txrisk(f"{command} --start earliest")
    feed.send(record("b", 50, "Peru"))
    assert "Peru" in txrisk(command)


def test_console_prints_all_messages_unless_limited(spark, txrisk, tmp_path):
    write_tables(
        tmp_path / "data", tx_messages=[raw_record(f"message {i}") for i in range(5000)]
    )
    assert (
        txrisk(
            "tail --source @data/tx_messages.parquet --start earliest --checkpoint @c"
        ).count("message ")
        == 5000
    )
    assert txrisk("query tail_raw_topic --data @data").count("message ") == 5000
    assert txrisk("query tail_raw_topic --data @data --show 7").count("message ") == 7


def test_finish_flag_flushes_pending_detector_alerts(spark, txrisk, tmp_path):
    messages = [
        record("a", 600, user_id="U2", arrived_at=at_minute(0)),
        record("a", 1),
        record("b", 2, "Peru"),
    ]
    data_dir = write_tables(tmp_path / "data", tx_messages=messages)
    command = "detect --source @data/tx_messages.parquet --start earliest --checkpoint @c --alerts @alerts --valid @valid"

    def read_alerts():
        return decode_payments(
            FolderTopic(spark, str(tmp_path / "alerts")).read(), ALERT_FIELDS
        ).select(*ALERT_FIELDS)

    txrisk(command)
    assert collect_column(read_alerts(), "transaction_id") == ["b"]
    txrisk(f"{command} --finish")
    assert_rows_equal(
        read_alerts(),
        collect_tuples(
            QUERIES["detect_fraud_job"](spark, data_dir)
            .filter("route = 'alert'")
            .drop("route")
        ),
    )
    assert "was finished" in txrisk(command, status=1)


@pytest.mark.parametrize(
    ("monitor", "held_back"), [("strict-release", "U2"), ("travel-windows", "U1")]
)
def test_finish_flag_closes_open_monitor_windows(
    spark, txrisk, tmp_path, monitor, held_back
):
    FileStreamFeed(spark, tmp_path / "in", RECORD_SCHEMA).send(
        record("a"), record("b", 1, "Peru"), record("c", user_id="U2")
    )
    assert held_back in txrisk(
        f"watch {monitor} --source @in --start earliest --checkpoint @c --output @out --finish"
    )


def test_chain_command_is_idempotent(spark, txrisk, tmp_path):
    write_tables(
        tmp_path / "data",
        tx_messages=[
            record("a", amount=6000),
            record("b", 1, "Peru"),
            record(None, 800),
        ],
    )
    for _ in range(2):
        txrisk("chain --source @data/tx_messages.parquet --output @out")

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / "out" / name))

    fraud_df = read_output("tables/fraud_transactions").select(
        "transaction_id", "fraud_type"
    )
    assert_rows_equal(fraud_df, [("a", "HIGH_VALUE"), ("b", "IMPOSSIBLE_TRAVEL")])
    assert collect_column(read_output("valid_transactions"), "transaction_id") == ["b"]
    assert collect_column(
        read_output("rejects/valid_transactions"), "reject_reason"
    ) == ["null_transaction_id"]


def test_each_dump_file_is_loaded_exactly_once(spark, txrisk, tmp_path):
    for arrival_date, transaction_id in (("2026-03-08", "a"), ("2026-03-09", "b")):
        partition_dir = tmp_path / "dumps" / f"arrival_date={arrival_date}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "messages.jsonl").write_bytes(
            record(transaction_id)["payload"]
            + f"\n{{cut short {transaction_id}\n".encode()
        )
        txrisk("load-files --dumps @dumps --output @out")

    loaded_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}/batch-*")
        for name in ("loaded", "quarantined")
    )
    assert collect_column(loaded_df, "transaction_id") == ["a", "b"]
    assert collect_column(quarantined_df, "payload") == ["{cut short a", "{cut short b"]


def test_queries_are_listed_and_run_by_name(spark, txrisk, tmp_path, capsys):
    with pytest.raises(SystemExit):
        txrisk("query --help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())

    write_tables(
        tmp_path / "data", tx_history=[delivery("a", amount=6000.0), delivery("b")]
    )
    txrisk("query flag_high_value --data @data --output @result")
    assert collect_column(
        spark.read.parquet(str(tmp_path / "result")), "transaction_id"
    ) == ["a"]
