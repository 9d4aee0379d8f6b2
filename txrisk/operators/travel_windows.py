"""Impossible-travel detection: flag cardholders seen in multiple countries within one tumbling window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    when,
)

from txrisk.functions.clock import add_micros, window_start
from txrisk.functions.predicates import all_not_null, is_late, has_multiple_values
from txrisk.functions.text import normalise_name
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import DEFAULT_POLICY, Policy

_WINDOW_KEY = ["user_id", "window_start"]


def _with_window(payments: DataFrame, policy: Policy) -> DataFrame:
    return payments.withColumn(
        "window_start", window_start("event_time", policy.travel_span)
    )


def find_travel_windows(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY, exact: bool = True
) -> DataFrame:
    """Return the windows that contain multiple countries, with `distinct_locations` and `row_count`.

    If `exact` is false, the country count is a HyperLogLog estimate, which saves a shuffle. The set of
    windows returned is exact either way.
    """
    location_count = (
        count_distinct("location")
        if exact
        else greatest(approx_count_distinct("location"), lit(2))
    )
    return (
        _with_window(payments.filter(all_not_null("user_id")), policy)
        .groupBy(*_WINDOW_KEY)
        .agg(
            location_count.alias("distinct_locations"),
            count("*").alias("row_count"),
            has_multiple_values("location").alias("hit"),
        )
        .filter("hit")
        .select(
            *_WINDOW_KEY,
            add_micros("window_start", policy.travel_span).alias("window_end"),
            "distinct_locations",
            "row_count"
        )
    )


def _join_travel_windows(
    payments: DataFrame, evidence: DataFrame, policy: Policy, how: str
) -> DataFrame:
    windowed_evidence = _with_window(
        evidence.filter(all_not_null("user_id", "location")), policy
    )
    windows = windowed_evidence.groupBy(*_WINDOW_KEY).agg(
        has_multiple_values("location").alias("tumbling")
    )
    return SaltedFrame(_with_window(payments, policy), _WINDOW_KEY, "message_id").join(
        windows.filter("tumbling"), how
    )


def filter_in_travel_windows(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every payment in a multi-country window, including those with a null location."""
    return _join_travel_windows(
        payments.filter(all_not_null("user_id")), payments, policy, "left_semi"
    ).select(*payments.columns)


def flag_travel_windows(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    evidence: DataFrame | None = None,
) -> DataFrame:
    """Add a `tumbling` flag that is true for payments in a multi-country window.

    Countries are taken from `evidence` if given, otherwise from `payments`.
    """
    joined = _join_travel_windows(
        payments, payments if evidence is None else evidence, policy, "left"
    )
    return joined.select(*payments.columns, all_not_null("tumbling").alias("tumbling"))


def find_late_travel_hits(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the travel hits that the streaming job misses because it drops late rows.

    `cause` is `late_row` if the row itself arrived late, and `late_evidence` if the second country did.
    """
    windowed = _with_window(
        deliveries.filter(all_not_null("user_id")), policy
    ).withColumn("late", is_late(policy))
    affected_windows = (
        windowed.groupBy(*_WINDOW_KEY)
        .agg(
            (has_multiple_values("location") & bool_or("late")).alias("affected"),
            has_multiple_values(when(~col("late"), col("location"))).alias(
                "seen_in_time"
            ),
        )
        .filter("affected")
    )
    missed_hits = (
        SaltedFrame(windowed, _WINDOW_KEY, "message_id")
        .join(affected_windows)
        .filter("late OR NOT seen_in_time")
    )
    cause = when(col("late"), "late_row").otherwise("late_evidence")
    return missed_hits.select(*deliveries.columns, cause.alias("cause"))


def find_spelling_variant_windows(
    payments: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return travel windows whose countries differ only in case, surrounding whitespace or Unicode normalisation."""
    hits = filter_in_travel_windows(
        payments.select("message_id", "user_id", "event_time", "location"), policy
    )
    location_counts = (
        _with_window(hits, policy).groupBy(*_WINDOW_KEY, "location").count()
    )
    return (
        location_counts.withColumn("plain", normalise_name(col("location")))
        .groupBy(*_WINDOW_KEY)
        .agg(
            count("location").alias("raw_locations"),
            count_distinct("plain").alias("clean_locations"),
            F.sum("count").alias("row_count"),
        )
        .filter("clean_locations < 2")
    )
