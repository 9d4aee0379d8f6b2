"""Predicates on the standard payment columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan

from txrisk.functions.clock import elapsed_micros
from txrisk.policy import Policy


def is_high_value(policy: Policy) -> Column:
    """Check whether the amount exceeds the limit or is NaN. Never evaluates to null.

    Spark orders NaN above every number, but Parquet statistics exclude it, so predicate pushdown
    of a plain comparison could skip a row group whose only match is NaN.
    """
    amount = col("amount")
    return amount.isNotNull() & ((amount > policy.amount_limit) | isnan(amount))


def is_within_limit(policy: Policy) -> Column:
    """Check whether the amount is at most the limit. Null amounts match neither this nor `is_high_value`."""
    return col("amount") <= policy.amount_limit


def is_late(policy: Policy) -> Column:
    """Check whether the delay from event time to arrival exceeds the allowed lateness."""
    return elapsed_micros("event_time", "arrived_at") > policy.late_span


def all_not_null(*columns: str) -> Column:
    """Check that all the given columns are non-null."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has two or more distinct non-null values, using min/max to avoid a distinct count."""
    return ~F.min(column).eqNullSafe(F.max(column))
