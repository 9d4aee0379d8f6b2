"""Six-hourly batch job: extract valid transactions to the lake, aggregate both tables and write the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from txrisk.functions.clock import (
    HOUR,
    REPORT_PERIOD,
    timestamp_lit,
    add_micros,
    window_start,
)
from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import get_first_per_key
from txrisk.operators.reconcile import (
    compute_aligned_totals,
    assign_to_windows,
    union_landed_tables,
    with_run_windows,
    compute_window_totals,
)
from txrisk.session import concurrently
from txrisk.sinks.lake import Lake
from txrisk.sinks.landed import LandedTable
from txrisk.sinks.reports import ReportFileSink, render_reports
from txrisk.storage import materialize

WAIT_SECONDS = 300


def extract_runs(
    valid_df: DataFrame, runs_df: DataFrame, lake: Lake, period: int = REPORT_PERIOD
) -> None:
    """Write the extracts of all runs to the lake, with the same result as running them sequentially.

    Runs that end in the same hour share a partition, so only the latest of them is written.
    """
    run_windows = with_run_windows(runs_df.select("window_end"), period).withColumn(
        "hour", window_start("window_end", HOUR)
    )
    latest_runs = materialize(
        get_first_per_key(run_windows, ["hour"], [-unix_micros("window_end")])
    )
    extracts = assign_to_windows(valid_df, latest_runs)
    lake.write(extracts)
    lake.write_empty(
        latest_runs.join(
            extracts.select("window_end").distinct(), "window_end", "left_anti"
        )
    )


def extract_aligned(
    valid_df: DataFrame, lake: Lake, period: int = REPORT_PERIOD
) -> None:
    """Write each row to the partition for the end of its aligned window. The input must contain complete windows."""
    window_end = add_micros(window_start("created_at", period), period)
    lake.write(
        valid_df.filter(all_not_null("created_at")).withColumn("window_end", window_end)
    )


def reconcile_runs(
    valid_df: DataFrame,
    fraud_df: DataFrame,
    runs_df: DataFrame,
    output_dir: str,
    period: int = REPORT_PERIOD,
) -> DataFrame:
    """Write each run's extract and then its report, and return the runs with their totals.

    A run is a row with a `window_end`. A rerun overwrites only that run's partition and report file.
    """
    spark = valid_df.sparkSession
    totals, _ = concurrently(
        spark,
        lambda: materialize(
            compute_window_totals(
                union_landed_tables(valid_df, fraud_df),
                with_run_windows(runs_df, period),
            )
        ),
        lambda: extract_runs(valid_df, runs_df, Lake(spark, output_dir), period),
    )
    ReportFileSink(spark, output_dir).write(render_reports(totals))
    return totals


def reconcile_window(
    spark: SparkSession,
    valid_table: LandedTable,
    fraud_table: LandedTable,
    window_end: int,
    output_dir: str,
    period: int = REPORT_PERIOD,
    wait_seconds: float = WAIT_SECONDS,
) -> DataFrame:
    """Execute one scheduled run, reading only its window from the two tables.

    A batch is timestamped before it becomes readable, so the run waits for in-flight batches in its window, which
    no later run would count. Raises `TableNotReady` if the wait exceeds `wait_seconds`.
    """
    for table in (valid_table, fraud_table):
        table.wait_for_landings(window_end, wait_seconds)
    run_df = spark.range(0, 1, 1, 1).select(
        timestamp_lit(window_end).alias("window_end")
    )
    window_dfs = (
        table.read_between(window_end - period, window_end)
        for table in (valid_table, fraud_table)
    )
    return reconcile_runs(*window_dfs, run_df, output_dir, period)


def reconcile_all(
    valid_df: DataFrame,
    fraud_df: DataFrame,
    output_dir: str,
    period: int = REPORT_PERIOD,
) -> DataFrame:
    """Write extracts and reports for every aligned window from the earliest landing time to the latest."""
    spark = valid_df.sparkSession
    lake = Lake(spark, output_dir)
    totals, _ = concurrently(
        spark,
        lambda: compute_aligned_totals(union_landed_tables(valid_df, fraud_df), period),
        lambda: extract_aligned(valid_df, lake, period),
    )
    lake.write_empty(totals.filter("valid_count = 0"))
    ReportFileSink(spark, output_dir).write(render_reports(totals))
    return totals
