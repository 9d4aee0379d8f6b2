"""Reconciliation totals for the valid and fraud tables, windowed by landing time (`created_at`).

Amounts stay decimal through every step; `cast_amounts_to_double` converts them for presentation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, when

from txrisk.functions.clock import (
    REPORT_PERIOD,
    timestamp_lit,
    add_micros,
    window_start,
    window_starts,
)
from txrisk.functions.money import exact_sum, percentage
from txrisk.functions.predicates import all_not_null
from txrisk.operators.running import max_before, sum_before, with_running_aggregates
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import HIGH_VALUE
from txrisk.schemas import EXTRACT_SCHEMA
from txrisk.storage import materialize

VALID_SOURCE = "valid_transactions"
FRAUD_SOURCE = "fraud_transactions"

ROUTE_TOTAL_COLUMNS = ("valid_count", "valid_amount", "fraud_count", "fraud_amount")
METRIC_COLUMNS = (
    "valid_count",
    "fraud_count",
    "total_count",
    "valid_amount",
    "fraud_amount",
    "total_amount",
    "validation_rate",
    "fraud_rate",
)


def union_landed_tables(valid_df: DataFrame, fraud_df: DataFrame) -> DataFrame:
    """Union the valid and fraud tables, adding a `source` column. A transaction in both yields two rows."""
    return valid_df.withColumn("source", lit(VALID_SOURCE)).unionByName(
        fraud_df.withColumn("source", lit(FRAUD_SOURCE)), allowMissingColumns=True
    )


def route_total_aggregates() -> list[Column]:
    """Return the aggregates that compute `ROUTE_TOTAL_COLUMNS` from the output of `union_landed_tables`."""
    aggregates = []
    for route, source in (("valid", VALID_SOURCE), ("fraud", FRAUD_SOURCE)):
        matches_source = col("source") == source
        aggregates.append(count_if(matches_source).alias(f"{route}_count"))
        aggregates.append(
            exact_sum(when(matches_source, col("amount"))).alias(f"{route}_amount")
        )
    return aggregates


def with_rates(totals: DataFrame) -> DataFrame:
    """Add grand totals and each route's percentage of the total amount, derived from `ROUTE_TOTAL_COLUMNS`."""
    total_amount = col("valid_amount") + col("fraud_amount")
    return totals.withColumns(
        {
            "total_count": col("valid_count") + col("fraud_count"),
            "total_amount": total_amount,
            "validation_rate": percentage(col("valid_amount"), total_amount),
            "fraud_rate": percentage(col("fraud_amount"), total_amount),
        }
    )


def cast_amounts_to_double(totals: DataFrame) -> DataFrame:
    """Cast every column whose name ends in `amount` to double."""
    return totals.withColumns(
        {
            name: col(name).cast("double")
            for name in totals.columns
            if name.endswith("amount")
        }
    )


def with_run_windows(runs: DataFrame, period: int = REPORT_PERIOD) -> DataFrame:
    """Add `window_start` to each run, which covers the half-open interval [`window_end` - `period`, `window_end`)."""
    return runs.withColumn("window_start", add_micros("window_end", -period))


def assign_to_windows(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Join each row to every distinct window that contains its `created_at`, adding the window bounds.

    Windows may overlap and need not be aligned. Exploding each into the aligned periods it touches turns
    the range join into an equi-join, which is salted if the exploded windows are too large to broadcast.
    """
    periods = explode(window_starts("window_start", "window_end", REPORT_PERIOD)).alias(
        "period"
    )
    binned_windows = (
        windows.select("window_start", "window_end").distinct().select("*", periods)
    )
    binned_rows = df.withColumn("period", window_start("created_at", REPORT_PERIOD))
    joined = SaltedFrame(binned_rows, ["period"], "transaction_id").join(binned_windows)
    return joined.filter("created_at >= window_start AND created_at < window_end").drop(
        "period"
    )


def compute_window_totals(landed_df: DataFrame, windows: DataFrame) -> DataFrame:
    """Add `METRIC_COLUMNS`, aggregated from the landed rows, to each row of `windows`. Empty windows get zeros."""
    window_keys = ["window_start", "window_end"]
    totals = (
        assign_to_windows(landed_df, windows)
        .groupBy(*window_keys)
        .agg(*route_total_aggregates())
    )
    return with_rates(
        windows.join(totals, window_keys, "left").fillna(0, ROUTE_TOTAL_COLUMNS)
    )


def compute_aligned_totals(
    landed_df: DataFrame, period: int = REPORT_PERIOD
) -> DataFrame:
    """Compute `METRIC_COLUMNS` and `high_value_count` for every tumbling window from the first `created_at` to the last."""
    totals = materialize(
        landed_df.filter(all_not_null("created_at"))
        .groupBy(window_start("created_at", period).alias("window_start"))
        .agg(
            *route_total_aggregates(),
            count_if(col("fraud_type") == HIGH_VALUE).alias("high_value_count"),
        )
    )
    time_range = totals.agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last")
    )
    time_spine = time_range.select(
        explode(window_starts("first", "last", period)).alias("window_start")
    )
    windows = time_spine.withColumn("window_end", add_micros("window_start", period))
    return with_rates(windows.join(totals, "window_start", "left").fillna(0))


def filter_landed_between(df: DataFrame, start: int, end: int) -> DataFrame:
    """Return rows with `created_at` in [`start`, `end`). The predicate is pushed down to the scan."""
    return df.filter(
        (col("created_at") >= timestamp_lit(start))
        & (col("created_at") < timestamp_lit(end))
    )


def build_ordered_extract(
    valid_df: DataFrame, window_end: int, period: int = REPORT_PERIOD
) -> DataFrame:
    """Return one window's valid rows, with a `row_position` ordered by event time (nulls last) and id."""
    window_rows = filter_landed_between(
        valid_df, window_end - period, window_end
    ).select(*EXTRACT_SCHEMA.names)
    order = [~all_not_null("event_time"), "event_time", "transaction_id"]
    numbered = with_running_aggregates(window_rows, [], order, ahead=sum_before(lit(1)))
    return numbered.select(
        (col("ahead") + 1).alias("row_position"), *EXTRACT_SCHEMA.names
    )


def find_coverage_gaps_and_overlaps(
    landed_df: DataFrame, runs: DataFrame, period: int = REPORT_PERIOD
) -> DataFrame:
    """Find intervals between consecutive window bounds covered by zero or multiple runs, with their landed totals."""
    bounds = with_run_windows(runs, period).selectExpr(
        "stack(2, window_start, 1, window_end, -1) AS (window_end, change)"
    )
    deltas = bounds.groupBy("window_end").agg(F.sum("change").alias("change"))
    intervals = with_running_aggregates(
        deltas,
        [],
        ["window_end"],
        window_start=max_before("window_end"),
        runs=sum_before("change"),
    )
    return compute_window_totals(
        landed_df, intervals.filter(all_not_null("window_start") & (col("runs") != 1))
    ).selectExpr(
        "window_start AS stretch_start",
        "window_end AS stretch_end",
        "runs",
        "valid_count",
        "fraud_count",
        "double(total_amount) AS amount",
    )
