"""Impossible-travel detection based on the exact time gap between payments, without a self-join.

Sorted by time, a cardholder's payments form runs in the same country (gaps and islands). A payment's
*partner*, the nearest payment in another country, lies just before or after its run, so one sort finds it.

Candidate partners are represented as *observations*: structs of `at` and `location`, where `at` is in
microseconds along the search direction (negated when searching backwards). The minimum struct is therefore
always the nearest, with ties broken by the country that sorts first.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    least,
    row_number,
    struct,
    unix_micros,
    when,
)

from txrisk.functions.clock import SECOND
from txrisk.functions.predicates import all_not_null
from txrisk.operators.skew import SLICE_COLUMN, slice_hot_keys
from txrisk.policy import DEFAULT_POLICY, Policy

_DIRECTIONS = {"earlier": -1, "later": 1}


def _observation_struct(signed_micros: Column) -> Column:
    return struct(signed_micros.alias("at"), "location")


def _with_next_run(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `_moved`, true where the country changes, and `_next_run`, the first observation of the next run."""
    next_run = expr(
        "lead(CASE WHEN _moved THEN struct(_at AS at, location) END) IGNORE NULLS"
    )
    location_changed = lag("location").over(window) != col("location")
    return df.withColumn("_moved", location_changed).withColumn(
        "_next_run", next_run.over(window)
    )


def _find_slice_neighbours(hot_rows: DataFrame) -> DataFrame:
    """For each slice and direction, find the `nearest` observation outside it and a `runner_up` in another country.

    Regardless of a payment's country, one of the two is its nearest partner outside the slice in that direction.
    """
    country_bounds = (
        hot_rows.groupBy("user_id", SLICE_COLUMN, "location")
        .agg(
            *(
                F.min(sign * col("_at")).alias(direction)
                for direction, sign in _DIRECTIONS.items()
            )
        )
        .unpivot(
            ["user_id", SLICE_COLUMN, "location"], list(_DIRECTIONS), "side", "_at"
        )
    )
    country_rank = row_number().over(
        Window.partitionBy("user_id", "side", SLICE_COLUMN).orderBy("_at", "location")
    )
    direction_window = Window.partitionBy("user_id", "side")
    boundary_rows = country_bounds.withColumn("place", country_rank).filter(
        "place <= 2"
    )
    boundary_rows = _with_next_run(
        boundary_rows, direction_window.orderBy("_at", "location")
    )

    slice_order = when(col("side") == "earlier", col(SLICE_COLUMN)).otherwise(
        -col(SLICE_COLUMN)
    )
    other_slices_window = direction_window.orderBy(slice_order).rangeBetween(
        Window.unboundedPreceding, -1
    )
    nearest_two = F.min(
        struct(
            _observation_struct(col("_at")).alias("nearest"),
            col("_next_run").alias("runner_up"),
        )
    )
    return (
        boundary_rows.withColumn("best", nearest_two.over(other_slices_window))
        .groupBy("user_id", SLICE_COLUMN)
        .agg(
            *(
                F.min(when(col("side") == direction, col("best"))).alias(
                    f"_{direction}_beyond"
                )
                for direction in _DIRECTIONS
            )
        )
    )


def _slice_window() -> WindowSpec:
    return Window.partitionBy("user_id", SLICE_COLUMN).orderBy("_at", "location")


def _cumulative_slice_window() -> WindowSpec:
    return _slice_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _partner_struct(observation_col: str, direction: str) -> Column:
    """Convert an observation to a struct of `gap` and `location`, or null if it is in the row's own country."""
    gap = col(f"{observation_col}.at") - _DIRECTIONS[direction] * col("_at")
    location = col(f"{observation_col}.location")
    return when(
        location != col("location"),
        struct(gap.alias("gap"), location.alias("location")),
    )


def _compute_country_gaps(payments: DataFrame) -> DataFrame:
    """Compute `with_country_gaps`, keeping the intermediate columns and `_candidate`, the nearest partner so far."""
    event_micros = col("_at")
    complete_df = payments.filter(all_not_null("user_id", "location")).withColumn(
        "_at", unix_micros("event_time")
    )
    sliced = slice_hot_keys(complete_df, ["user_id"], ["_at", "message_id"])
    df = _with_next_run(
        sliced.rows.withColumn("_previous_at", lag(event_micros).over(_slice_window())),
        _slice_window(),
    )
    df = df.withColumn(
        "_left_at",
        F.max(when(col("_moved"), col("_previous_at"))).over(
            _cumulative_slice_window()
        ),
    )

    gaps = {
        "earlier": event_micros - col("_left_at"),
        "later": col("_next_run.at") - event_micros,
    }
    candidate = _partner_struct("_next_run", "later")
    if sliced.busy is not None:
        df = df.join(
            broadcast(_find_slice_neighbours(sliced.busy)),
            ["user_id", SLICE_COLUMN],
            "left",
        )
        for direction in _DIRECTIONS:
            cross_slice = coalesce(
                *(
                    _partner_struct(f"_{direction}_beyond.{rank}", direction)
                    for rank in ("nearest", "runner_up")
                )
            )
            gaps[direction], candidate = least(
                gaps[direction], cross_slice["gap"]
            ), least(candidate, cross_slice)
    gap_cols = {f"{direction}_gap": gap for direction, gap in gaps.items()}
    return df.withColumns(
        {**gap_cols, "gap": least(*gaps.values()), "_candidate": candidate}
    )


def with_country_gaps(payments: DataFrame) -> DataFrame:
    """Add the time gap to the user's nearest payment in another country, dropping rows with a null user or country.

    Adds `earlier_gap` and `later_gap` in microseconds, and their minimum as `gap`; each is null if no such payment
    exists. A payment in another country with the same timestamp gives a gap of 0 in at least one direction.
    """
    return _compute_country_gaps(payments).select(
        *payments.columns, "earlier_gap", "later_gap", "gap"
    )


def find_travel_pairs(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return payments with a partner within the travel limit, adding `other_location` and `gap_seconds`.

    Several countries can share the last timestamp before a run. The first in sort order is the partner, or the
    second if the first is the run's own country. Partners are flagged too, so only flagged rows are searched.
    """
    backward_observation = _observation_struct(-col("_at"))
    location_changed = col("_moved")
    flagged_df = _compute_country_gaps(payments).filter(
        col("gap") <= policy.travel_span
    )
    flagged_df = flagged_df.withColumns(
        {
            "_before": F.min(backward_observation).over(
                _slice_window().rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_second": F.min(
                when(
                    location_changed & expr("_at = _previous_at"), backward_observation
                )
            ).over(_cumulative_slice_window()),
        }
    ).withColumn(
        "_smallest",
        F.min(when(location_changed, col("_before"))).over(_cumulative_slice_window()),
    )
    nearest_partner = least(
        "_candidate",
        _partner_struct("_smallest", "earlier"),
        _partner_struct("_second", "earlier"),
    )
    return flagged_df.select(
        *payments.columns,
        nearest_partner["location"].alias("other_location"),
        (col("gap") / SECOND).alias("gap_seconds"),
    )
