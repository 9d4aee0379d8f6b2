"""Queries for the six-hourly reconciliation job: window totals, data lake extracts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros, zeroifnull

from txrisk.functions.clock import REPORT_PERIOD
from txrisk.functions.money import exact_sum
from txrisk.jobs.chain import run_pipeline
from txrisk.jobs.compaction import compact_lake
from txrisk.jobs.reconciliation import extract_aligned, extract_runs, reconcile_runs
from txrisk.operators import reconcile
from txrisk.operators.reconcile import (
    METRIC_COLUMNS,
    cast_amounts_to_double,
    filter_landed_between,
    union_landed_tables,
)
from txrisk.plans import sql_parts as sql
from txrisk.plans.detection import PUBLISHED_MESSAGES_SQL
from txrisk.sinks.lake import PARTITION_COLUMNS, Lake
from txrisk.sinks.reports import ReportFileSink, render_reports
from txrisk.sources.tables import read_landed, read_table, replay_table
from txrisk.storage import materialize, new_scratch_path

_RUNS_SQL = "(SELECT run_id, window_end - INTERVAL 6 HOUR AS window_start, window_end FROM reconciliation_runs)"
_IN_WINDOW_SQL = "created_at >= window_start AND created_at < window_end"
_FOLDER_SQL = ", ".join(
    f"{column}(timezone('UTC', window_end))::INT AS {column}"
    for column in PARTITION_COLUMNS
)


def _get_timestamp_range(rows: DataFrame, time_col: str) -> tuple[int, int]:
    """Return the min and max of a timestamp column in epoch microseconds, or (0, 0) if it has no non-null values."""
    return tuple(
        rows.agg(
            *(
                zeroifnull(unix_micros(agg_func(time_col)))
                for agg_func in (F.min, F.max)
            )
        ).first()
    )


def _read_landed_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the valid table, the fraud table and the run log, pruning rows that landed before or after all runs."""
    runs_df = read_table(spark, data_dir, "reconciliation_runs")
    min_end, max_end = _get_timestamp_range(runs_df, "window_end")
    valid_df, fraud_df = (
        filter_landed_between(df, min_end - REPORT_PERIOD, max_end)
        for df in read_landed(spark, data_dir)
    )
    return valid_df, fraud_df, runs_df


RECONCILIATION_JOB_SQL = f"""
SELECT run_id, window_start, window_end, {sql.METRIC_AGGREGATES}
FROM {_RUNS_SQL} LEFT JOIN {sql.LANDED_ROWS} ON {_IN_WINDOW_SQL} GROUP BY 1, 2, 3
"""


def reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every logged run of the batch job (extract, totals, report) and return the metrics for each run.

    A run covers rows that landed in the six hours before its `window_end`, so run windows may overlap.
    The rates are each table's percentage of the combined amount.
    """
    totals_df = reconcile_runs(
        *_read_landed_and_runs(spark, data_dir),
        new_scratch_path(spark, "reconciliation"),
    )
    return cast_amounts_to_double(totals_df).select(
        "run_id", "window_start", "window_end", *METRIC_COLUMNS
    )


def reconciliation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a text report for every logged run and return each file's metrics and stored contents.

    Files are named after the window end, to the second. The report's total is the sum of its subtotals, so
    it always says 'Balanced'; use `reconcile_check` to validate against the archive.
    """
    valid_df, fraud_df, runs_df = _read_landed_and_runs(spark, data_dir)
    totals_df = reconcile.compute_window_totals(
        union_landed_tables(valid_df, fraud_df), reconcile.with_run_windows(runs_df)
    )
    reports_df = materialize(render_reports(totals_df))
    report_sink = ReportFileSink(spark, new_scratch_path(spark, "reports"))
    report_sink.write(reports_df)
    return reports_df.drop("report").join(report_sink.read(), "file_name")


RECONCILE_BACKFILL_SQL = f"""
SELECT window_start, window_end, {sql.METRIC_AGGREGATES}
FROM {sql.generate_periods(sql.LANDED_ROWS)} LEFT JOIN {sql.LANDED_ROWS} ON {_IN_WINDOW_SQL} GROUP BY 1, 2
"""


def reconcile_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both landed tables into six-hour tumbling windows by landing time, including empty windows.

    Windows based on a run's wall-clock time leave gaps and overlaps. Tumbling windows count every row with a
    landing time exactly once.
    """
    totals_df = reconcile.compute_aligned_totals(
        union_landed_tables(*read_landed(spark, data_dir))
    )
    return cast_amounts_to_double(totals_df).select(
        "window_start", "window_end", *METRIC_COLUMNS
    )


END_TO_END_JOB_SQL = f"""
WITH landed AS (
    SELECT if(route = 'valid', 'valid_transactions', 'fraud_transactions') AS source, fraud_type,
        {sql.DECIMAL_AMOUNT} AS amount, arrived_at AS created_at
    FROM {PUBLISHED_MESSAGES_SQL}
    WHERE transaction_id IS NOT NULL AND (amount IS NULL OR {sql.DECIMAL_AMOUNT} IS NOT NULL) AND NOT {sql.EXCEEDS_MAX_LENGTH}
    QUALIFY row_number() OVER (PARTITION BY route, transaction_id ORDER BY fraud_type, arrived_at, message_id) = 1
)
SELECT window_start, window_end, count(*) FILTER (fraud_type = 'HIGH_VALUE') AS high_value_count, {sql.METRIC_AGGREGATES}
FROM {sql.generate_periods("landed")} LEFT JOIN landed ON {_IN_WINDOW_SQL} GROUP BY 1, 2
"""


def end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the payment topic: detection, landing, lake extracts and six-hourly reports.

    Starts from empty tables and returns the metrics per window, using each message's arrival time as its
    landing time.
    """
    totals_df = run_pipeline(
        replay_table(spark, data_dir, "tx_messages", end_mark=True),
        new_scratch_path(spark, "chain"),
    )
    return cast_amounts_to_double(totals_df).select(
        "window_start", "window_end", "high_value_count", *METRIC_COLUMNS
    )


EXTRACT_WINDOW_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time NULLS LAST, transaction_id) AS row_position, {sql.PAYMENT_COLUMNS}, created_at
FROM valid_transactions JOIN (SELECT * FROM {_RUNS_SQL} ORDER BY window_end DESC LIMIT 1) ON {_IN_WINDOW_SQL}
"""


def extract_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid transactions that landed in the latest run's window, numbered in event-time order.

    Null event times sort last, and ties are broken by transaction ID.
    """
    _, window_end = _get_timestamp_range(
        read_table(spark, data_dir, "reconciliation_runs"), "window_end"
    )
    return reconcile.build_ordered_extract(
        read_table(spark, data_dir, "valid_transactions"), window_end
    )


RUN_COVERAGE_SQL = f"""
WITH cuts AS (SELECT window_start AS cut FROM {_RUNS_SQL} UNION SELECT window_end FROM {_RUNS_SQL}),
stretches AS (
    SELECT cut AS stretch_start, lead(cut) OVER (ORDER BY cut) AS stretch_end,
        (SELECT count(*) FROM {_RUNS_SQL} WHERE cut >= window_start AND cut < window_end) AS runs
    FROM cuts
)
SELECT stretch_start, stretch_end, runs,
    {sql.VALID_COUNT} AS valid_count, {sql.FRAUD_COUNT} AS fraud_count, {sql.TOTAL_AMOUNT} AS amount
FROM stretches LEFT JOIN {sql.LANDED_ROWS} ON created_at >= stretch_start AND created_at < stretch_end
WHERE runs <> 1 AND stretch_end IS NOT NULL GROUP BY 1, 2, 3
"""


def run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps where missed, late or repeated runs left amounts unreported or double-counted.

    The timeline is split at every window boundary. Each interval not covered by exactly one run is returned
    with the number of `runs` covering it and the totals of the rows that landed in it.
    """
    valid_df, fraud_df, runs_df = _read_landed_and_runs(spark, data_dir)
    return reconcile.find_coverage_gaps_and_overlaps(
        union_landed_tables(valid_df, fraud_df), runs_df
    )


def _build_lake_from_runs(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    valid_df, _, runs_df = _read_landed_and_runs(spark, data_dir)
    extract_runs(valid_df, runs_df, lake)
    return lake


LAKE_EXTRACT_RUNS_SQL = f"""
SELECT {_FOLDER_SQL}, {sql.PAYMENT_COLUMNS}, created_at
FROM valid_transactions JOIN (
    SELECT max(window_start) AS window_start, max(window_end) AS window_end
    FROM {_RUNS_SQL} run GROUP BY {sql.time_bucket("run.window_end", "1 HOUR")}
) ON {_IN_WINDOW_SQL}
"""


def lake_extract_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake from the logged runs and return its contents.

    Each run overwrites the partition for the hour in which its window ends, so a transaction can appear in
    several partitions or in none.
    """
    return _build_lake_from_runs(spark, data_dir).read()


LAKE_COMPACTION_SQL = f"""
WITH once AS (SELECT transaction_id, event_time, amount, count(*) AS copies FROM ({LAKE_EXTRACT_RUNS_SQL}) GROUP BY ALL)
SELECT {sql.utc_day("event_time")} AS event_date, sum(copies)::BIGINT AS lake_rows, count(*) AS row_count,
    lake_rows - row_count AS copies_removed, {sql.TOTAL_AMOUNT} AS amount
FROM once GROUP BY 1
"""


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact overlapping extracts into one deduplicated table partitioned by event date, to avoid double counting.

    Returns the number of duplicates removed per date. Rows that no run extracted are not backfilled.
    """
    return compact_lake(
        _build_lake_from_runs(spark, data_dir), new_scratch_path(spark, "compacted")
    )


LAKE_BACKFILL_SQL = f"""
SELECT {_FOLDER_SQL}, count(*) AS row_count, {sql.TOTAL_AMOUNT} AS amount,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT *, {sql.time_bucket("created_at")} + INTERVAL 6 HOUR AS window_end FROM valid_transactions)
WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the lake from the valid table in tumbling windows, rewrite the latest, and summarise each partition.

    The latest window is rewritten because it may have been incomplete. The overwrite creates no duplicates.
    """
    valid_df = read_table(spark, data_dir, "valid_transactions")
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    extract_aligned(valid_df, lake)
    latest_start = (
        _get_timestamp_range(valid_df, "created_at")[1] // REPORT_PERIOD * REPORT_PERIOD
    )
    extract_aligned(
        filter_landed_between(valid_df, latest_start, latest_start + REPORT_PERIOD),
        lake,
    )
    return (
        lake.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            exact_sum("amount").cast("double").alias("amount"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )
