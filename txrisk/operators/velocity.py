"""Velocity features: rolling aggregates of a cardholder's activity before each payment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lead,
    least,
    lit,
    struct,
    when,
)

from txrisk.functions.clock import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    add_micros,
    window_start,
)
from txrisk.functions.money import to_money
from txrisk.functions.predicates import all_not_null
from txrisk.operators.deliveries import get_first_deliveries
from txrisk.operators.running import max_before, sum_before, with_running_aggregates
from txrisk.operators.skew import SaltedFrame
from txrisk.storage import materialize


def _compute_payment_deltas(payments: DataFrame) -> DataFrame:
    """Emit +1 when a payment enters the 10-minute and 24-hour lookback windows, and -1 when it expires from each."""

    def build_delta(offset_micros: int, delta_10m: int, delta_24h: int):
        return struct(
            add_micros("event_time", offset_micros).alias("event_time"),
            lit(delta_10m).alias("in_10m"),
            lit(delta_24h).alias("in_24h"),
        )

    deltas = array(
        build_delta(0, 1, 1), build_delta(10 * MINUTE, -1, 0), build_delta(DAY, 0, -1)
    )
    return payments.select("user_id", "message_id", "amount", inline(deltas))


def _compute_country_deltas(payments: DataFrame) -> DataFrame:
    """Emit +1/-1 deltas for each cardholder's 24-hour distinct country count.

    A country's interval starts at the day's first payment there. It ends 24 hours after that day's last
    payment there, or when the country's next interval starts, whichever is earlier.
    """
    daily_visits = (
        payments.filter(all_not_null("location"))
        .groupBy("user_id", "location", window_start("event_time", DAY))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    )
    next_visit_start = lead("first").over(
        Window.partitionBy("user_id", "location").orderBy("first")
    )
    intervals = daily_visits.withColumn(
        "until", least(add_micros("last", DAY), next_visit_start)
    )
    return intervals.selectExpr(
        "user_id", "stack(2, first, 1, until, -1) AS (event_time, countries)"
    )


def compute_velocity_features(history: DataFrame) -> DataFrame:
    """Compute features for each transaction from its cardholder's strictly earlier transactions.

    A sliding window frame would rescan a busy day's payments for every row. Instead, each entry into or
    exit from a lookback window becomes a delta on the cardholder's timeline, and each feature is a
    running sum of the deltas before the payment.
    """
    first_deliveries = get_first_deliveries(
        history, "message_id", "user_id", "event_time", "amount", "location"
    )
    payments = materialize(
        first_deliveries.filter(all_not_null("user_id")).withColumn(
            "amount", to_money(col("amount"))
        )
    )

    first_visits = payments.groupBy("user_id", "location").agg(
        F.min("event_time").alias("first_visit")
    )
    is_first_visit = col("event_time").eqNullSafe(col("first_visit"))
    flagged_payments = (
        SaltedFrame(payments, ["user_id", "location"], "message_id")
        .join(first_visits, "left")
        .select(
            "transaction_id",
            "user_id",
            "event_time",
            "message_id",
            is_first_visit.alias("new_location"),
        )
    )
    deltas = _compute_payment_deltas(payments).unionByName(
        materialize(_compute_country_deltas(payments)), allowMissingColumns=True
    )
    timeline = materialize(flagged_payments).unionByName(
        deltas, allowMissingColumns=True
    )

    # Sort payments before deltas with the same timestamp, so simultaneous payments do not count toward each other.
    features = with_running_aggregates(
        timeline,
        ["user_id"],
        ["event_time", ~all_not_null("transaction_id"), "message_id"],
        count_10m=sum_before("in_10m"),
        count_24h=sum_before("in_24h"),
        locations_24h=sum_before("countries"),
        amount_24h=sum_before(
            expr("CASE in_24h WHEN 1 THEN amount WHEN -1 THEN -amount END")
        ),
        previous=max_before(when(col("in_24h") == 1, col("event_time"))),
    )
    return features.filter(all_not_null("transaction_id")).select(
        "transaction_id",
        "user_id",
        "event_time",
        "count_10m",
        "count_24h",
        "locations_24h",
        col("amount_24h").cast("double"),
        (elapsed_micros("previous", "event_time") / SECOND).alias(
            "seconds_since_previous"
        ),
        "new_location",
    )
