"""Tests for the reconciliation batch job's output files and rerun behaviour."""

import re

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    TICK,
    at_minute,
    create_df,
    to_epoch_micros,
    spark_work,
    landed_row,
    write_tables,
)
from tests.compare import assert_rows_equal, collect_column, run_sql, collect_tuples
from txrisk.jobs.compaction import compact_lake
from txrisk.jobs.reconciliation import extract_runs, reconcile_all, reconcile_runs
from txrisk.plans.reconciliation import RECONCILIATION_JOB_SQL, reconciliation_reports
from txrisk.schemas import FRAUD_TABLE_SCHEMA, RUNS_SCHEMA, VALID_TABLE_SCHEMA
from txrisk.sinks.lake import Lake

_VALID_ROWS = [
    landed_row("second", 10, "1000.50"),
    landed_row("undated", 20, None, event_time=None),
    landed_row("first", 30, "204", event_time=at_minute(5)),
]


def create_runs_df(spark, *end_minutes: float):
    return create_df(
        spark,
        [
            {"run_id": run_id, "window_end": at_minute(end)}
            for run_id, end in enumerate(end_minutes)
        ],
        RUNS_SCHEMA,
    )


@pytest.fixture
def reconcile(spark, tmp_path):
    valid_df = create_df(spark, _VALID_ROWS, VALID_TABLE_SCHEMA)
    fraud_df = create_df(spark, [landed_row("blocked", 40, "6000")], FRAUD_TABLE_SCHEMA)
    return lambda *end_minutes: reconcile_runs(
        valid_df, fraud_df, create_runs_df(spark, *end_minutes), str(tmp_path)
    )


def read_ids_by_partition(output_dir) -> dict[str, list[str]]:
    return {
        partition_dir.name: pq.read_table(partition_dir)["transaction_id"].to_pylist()
        for partition_dir in output_dir.glob(
            "valid_transactions/year=2026/month=03/day=08/*"
        )
    }


def test_run_overwrites_only_its_own_partition_and_report(reconcile, tmp_path):
    reconcile(60, 360, 900)
    ids_in_event_order = ["first", "second", "undated"]
    assert read_ids_by_partition(tmp_path) == {
        "hour=01": ids_in_event_order,
        "hour=06": ids_in_event_order,
        "hour=15": [],
    }
    other_partition_files = sorted(tmp_path.glob("**/hour=01/*"))

    reconcile(360, 385)
    assert read_ids_by_partition(tmp_path)["hour=06"] == ["first"]
    reconcile(400)
    assert read_ids_by_partition(tmp_path)["hour=06"] == []
    assert sorted(tmp_path.glob("**/hour=01/*")) == other_partition_files
    end_times = ["01-00-00", "06-00-00", "06-25-00", "06-40-00", "15-00-00"]
    report_names = sorted(file.name for file in tmp_path.glob("reports/[!.]*"))
    assert report_names == [
        f"reconciliation_2026-03-08_{end_time}.txt" for end_time in end_times
    ]


def test_empty_windows_write_readable_files_without_a_spark_job_per_window(
    spark, tmp_path
):
    job_counts = []
    for days in (1, 20):
        valid_df = create_df(
            spark,
            [landed_row("first"), landed_row("last", 1440 * days)],
            VALID_TABLE_SCHEMA,
        )
        with spark_work(spark) as metrics:
            reconcile_all(
                valid_df,
                create_df(spark, [], FRAUD_TABLE_SCHEMA),
                str(tmp_path / str(days)),
            )
        job_counts.append(metrics.jobs)
    assert job_counts[1] <= job_counts[0] + 2
    tables = [
        pq.ParquetFile(file).read()
        for file in tmp_path.glob("20/valid_transactions/**/part-*.parquet")
    ]
    assert (
        sorted(map(len, tables)) == [0] * 79 + [1, 1]
        and len({tuple(table.column_names) for table in tables}) == 1
    )
    merged_df = spark.read.parquet(
        str(tmp_path / "20/valid_transactions"), mergeSchema=True
    )
    assert collect_column(merged_df, "transaction_id") == ["first", "last"]


def test_report_lists_each_metric_in_its_section(reconcile, tmp_path):
    reconcile(360)
    report = (
        tmp_path / "reports" / "reconciliation_2026-03-08_06-00-00.txt"
    ).read_text()
    header, *sections = report.split("\n\n")
    assert "2026-03-08T00:00:00 -> 2026-03-08T06:00:00" in header
    assert re.search(r"Created: \d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC", header)
    assert {
        section.splitlines()[0]: re.findall(": (.*)", section) for section in sections
    } == {
        "INGRESS SUMMARY": ["4", "$7,204.50"],
        "VALIDATED (NON-FRAUD)": ["3", "$1,204.50  (16.7%)"],
        "FRAUD BLOCKED": ["1", "$6,000.00  (83.3%)"],
        "RECONCILIATION CHECK": ["$1,204.50", "$6,000.00", "$7,204.50  (Balanced)"],
    }


def test_rates_round_half_to_even_without_negative_zero(spark, tmp_path):
    cases = [
        ("399", "1", "99.8%", "0.2%"),
        ("1997", "3", "99.9%", "0.1%"),
        ("401", "-1", "100.2%", "-0.2%"),
        ("100000", "-0.01", "100.0%", "0.0%"),
        ("20", "-19", "2000.0%", "-1900.0%"),
        ("1", "-3", "0.0%", "0.0%"),
    ]
    data_dir = write_tables(
        tmp_path,
        valid_transactions=[
            landed_row(f"v{i}", 360 * i, case[0]) for i, case in enumerate(cases)
        ],
        fraud_transactions=[
            landed_row(f"f{i}", 360 * i, case[1]) for i, case in enumerate(cases)
        ],
        reconciliation_runs=[
            {"window_end": at_minute(360 * i) + TICK} for i in range(len(cases))
        ],
    )
    reports_df = reconciliation_reports(spark, data_dir).orderBy("file_name")
    assert collect_tuples(reports_df.select("validation_rate", "fraud_rate")) == [
        case[2:] for case in cases
    ]


def test_reports_format_metrics_of_latest_run_per_second(spark, awkward_dir):
    expected = {}
    for run in run_sql(
        f"{RECONCILIATION_JOB_SQL} ORDER BY window_end", awkward_dir
    ).to_pylist():
        fields = [
            f"{run['window_start'].isoformat()} -> {run['window_end'].isoformat()}".replace(
                "+00:00", ""
            )
        ]
        total = run["total_amount"]
        for prefix in ("total", "valid", "fraud"):
            fields += [
                f"{run[f'{prefix}_count']:,}",
                f"${run[f'{prefix}_amount']:,.2f}",
            ]
            if prefix != "total":
                fields.append(
                    f"{run[f'{prefix}_amount'] / total * 100 if total > 0 else 0:z.1f}%"
                )
        expected[f"reconciliation_{run['window_end']:%Y-%m-%d_%H-%M-%S}.txt"] = fields

    reports = collect_tuples(reconciliation_reports(spark, awkward_dir))
    assert {file_name: fields for file_name, *fields, _ in reports} == expected
    assert all(field in report for _, *fields, report in reports for field in fields)


def test_read_window_does_not_open_other_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    extract_runs(
        create_df(spark, _VALID_ROWS, VALID_TABLE_SCHEMA),
        create_runs_df(spark, 15, 360),
        lake,
    )
    for file in tmp_path.glob("**/hour=06/*.parquet"):
        file.write_text("made unreadable for the test")
    assert collect_column(
        lake.read_window(to_epoch_micros(at_minute(15))), "transaction_id"
    ) == ["second"]


def test_compaction_is_idempotent_and_does_not_modify_lake(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    extract_runs(
        create_df(spark, _VALID_ROWS, VALID_TABLE_SCHEMA),
        create_runs_df(spark, 25, 360, 900),
        lake,
    )
    files_before = sorted(tmp_path.glob("lake/**/*"))
    for _ in range(2):
        summary_df = compact_lake(lake, str(tmp_path / "table"))
        assert_rows_equal(
            summary_df, [(at_minute(0).date(), 3, 2, 1, 1204.5), (None, 2, 1, 1, 0.0)]
        )
    assert sorted(tmp_path.glob("lake/**/*")) == files_before
