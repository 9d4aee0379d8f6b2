"""Sessionization of payments by inactivity gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from txrisk.functions.clock import elapsed_micros, window_start
from txrisk.functions.predicates import all_not_null
from txrisk.operators.skew import SaltedFrame


def sessionize(transactions: DataFrame, keys: Sequence[str], max_gap: int) -> DataFrame:
    """Add the session start time as `opened_at`, dropping transactions with a null key or event time.

    A key's session ends after an inactivity gap longer than `max_gap`. Payments in the same aligned time
    bucket of that length always share a session, so sessions are built from buckets. Even for a hot key,
    the number of buckets is bounded by the time range.
    """
    bucketed_df = transactions.filter(all_not_null(*keys, "event_time")).withColumn(
        "_slot", window_start("event_time", max_gap)
    )
    buckets = bucketed_df.groupBy(*keys, "_slot").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    is_same_session = elapsed_micros(lag("last").over(key_window), "first") <= max_gap
    session_start = F.max(when(is_same_session, None).otherwise(col("first"))).over(
        key_window
    )
    bucket_sessions = buckets.select(*keys, "_slot", session_start.alias("opened_at"))
    return (
        SaltedFrame(bucketed_df, [*keys, "_slot"], "transaction_id")
        .join(bucket_sessions)
        .drop("_slot")
    )
