"""Event-time window aggregations that Spark emits and evicts from its state store once each window closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from txrisk.functions.predicates import all_not_null, is_late
from txrisk.policy import DEFAULT_POLICY, Policy


def _filter_on_time(
    deliveries: DataFrame, is_valid: Column, policy: Policy, out_of_order_micros: int
) -> DataFrame:
    """Return the valid, on-time rows with a watermark that never drops any of them.

    A single future-dated payment would advance a plain event-time watermark past windows that are still
    open. Spark uses the minimum watermark of a query, so a second watermark on `arrived_at` caps it.
    Excluded rows, such as an end-of-stream marker, advance both watermarks by their arrival time.
    """
    delay = f"{(policy.late_span + out_of_order_micros + 999) // 1000} milliseconds"
    event_stream = deliveries.withColumn("counts", is_valid & ~is_late(policy))
    event_stream = event_stream.withColumn(
        "event_time", expr("if(counts, event_time, arrived_at)")
    )
    arrival_stream = deliveries.selectExpr("arrived_at AS event_time")
    watermarked = event_stream.withWatermark("event_time", delay).unionByName(
        arrival_stream.withWatermark("event_time", delay), allowMissingColumns=True
    )
    # Referencing `event_time` prevents the optimizer from pushing this filter below the watermarks.
    return watermarked.filter("counts OR event_time IS NULL")


def _window_bounds() -> list[Column]:
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def aggregate_travel_windows(
    deliveries: DataFrame, policy: Policy = DEFAULT_POLICY, out_of_order_micros: int = 0
) -> DataFrame:
    """Return a stream of the tumbling windows in which a cardholder paid in multiple countries.

    Streaming aggregations do not support exact distinct counts, so rows are counted per country, then per window.
    """
    window = F.window("event_time", f"{policy.travel_minutes} minutes")
    return (
        _filter_on_time(
            deliveries, all_not_null("user_id"), policy, out_of_order_micros
        )
        .groupBy("user_id", window, "location")
        .count()
        .groupBy("user_id", "window")
        .agg(
            count("location").alias("distinct_locations"),
            F.sum("count").alias("row_count"),
        )
        .filter("distinct_locations > 1")
        .select("user_id", *_window_bounds(), "distinct_locations", "row_count")
    )


def aggregate_burst_windows(
    deliveries: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    out_of_order_micros: int = 0,
    min_transactions: int = 5,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Return a stream of the sliding windows in which a cardholder made at least `min_transactions` distinct transactions.

    State is keyed by transaction and window, so a burst on one card is spread across all tasks, avoiding skew.
    """
    return (
        _filter_on_time(
            deliveries,
            all_not_null("user_id", "transaction_id"),
            policy,
            out_of_order_micros,
        )
        .groupBy(
            "user_id",
            F.window("event_time", window_duration, slide_duration),
            "transaction_id",
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .groupBy("user_id", "window")
        .agg(
            count("*").alias("transactions"),
            F.min("first").alias("first_event_time"),
            F.max("last").alias("last_event_time"),
        )
        .filter(col("transactions") >= min_transactions)
        .select(
            "user_id",
            *_window_bounds(),
            "transactions",
            "first_event_time",
            "last_event_time",
        )
    )
