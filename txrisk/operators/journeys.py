"""Analyze cardholder travel: hops between countries, and the payments that a blocking rule would decline."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    struct,
    unix_micros,
    when,
)

from txrisk.functions.clock import SECOND, elapsed_micros, window_start
from txrisk.functions.predicates import all_not_null
from txrisk.operators.deliveries import get_first_deliveries
from txrisk.operators.running import max_before, min_before, with_running_aggregates
from txrisk.operators.skew import SaltedFrame
from txrisk.operators.travel_pairs import find_travel_pairs
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.storage import ScratchTable, materialize

_PAYMENT_ORDER = ["event_time", "message_id"]


def _get_located_payments(history: DataFrame) -> DataFrame:
    return get_first_deliveries(history, "user_id", *_PAYMENT_ORDER, "location").filter(
        all_not_null("user_id", "location")
    )


def summarize_corridors(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count total and impossible-travel hops between consecutive payments, per ordered pair of countries."""
    with_previous = with_running_aggregates(
        materialize(_get_located_payments(history).drop("transaction_id")),
        ["user_id"],
        _PAYMENT_ORDER,
        previous=max_before(struct(*_PAYMENT_ORDER, "location")),
    )
    gap = elapsed_micros("previous.event_time", "event_time")
    is_impossible = gap <= policy.travel_span
    return (
        with_previous.filter("previous.location != location")
        .groupBy(
            col("previous.location").alias("from_location"),
            col("location").alias("to_location"),
        )
        .agg(
            count("*").alias("hops"),
            count_if(is_impossible).alias("impossible_hops"),
            count_distinct(when(is_impossible, col("user_id"))).alias(
                "impossible_users"
            ),
            (F.min(gap) / SECOND).alias("min_gap_seconds"),
        )
    )


def with_trip_id(payments: DataFrame, max_gap: int) -> DataFrame:
    """Add `trip`, a session id for a cardholder's consecutive payments that are at most `max_gap` apart.

    A time bucket of length `max_gap` cannot contain a longer gap, so only one row per cardholder and bucket is sorted.
    """
    bucketed = payments.withColumn("slot", window_start("event_time", max_gap))
    buckets = bucketed.groupBy("user_id", "slot").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    continues_trip = col("first") - lag("last").over(user_window) <= max_gap
    trip_starts = buckets.withColumn(
        "start", when(continues_trip, None).otherwise(col("first"))
    )
    trip_id = struct("user_id", F.max("start").over(user_window).alias("start")).alias(
        "trip"
    )
    return (
        SaltedFrame(bucketed, ["user_id", "slot"], "message_id")
        .join(trip_starts.select("user_id", "slot", trip_id))
        .drop("slot")
    )


def _compute_stay_ends(payments: DataFrame, max_gap: int) -> DataFrame:
    """Return the end time of each stay: a sequence of a trip's payments in one country, at most `max_gap` apart."""
    buckets = payments.groupBy(
        "trip", "location", window_start("event_time", max_gap)
    ).agg(F.min("at").alias("first"), F.max("at").alias("ended"))
    next_start = lead("first").over(
        Window.partitionBy("trip", "location").orderBy("first")
    )
    stay_ends = buckets.withColumn("pause", next_start - col("ended")).filter(
        ~all_not_null("pause") | (col("pause") > max_gap)
    )
    return stay_ends.select("trip", "location", "ended")


def _find_stay_successors(payments: DataFrame, max_gap: int) -> DataFrame:
    """Return each stay with its successor (`heir`), the first payment after the stay's blocking period expires.

    Each trip also gets an initial row with no stay, whose successor is the trip's first payment.
    """
    payment = struct("at", "message_id", "location")
    expirations = materialize(_compute_stay_ends(payments, max_gap)).withColumn(
        "at", col("ended") + max_gap
    )
    timeline = payments.select("trip", "at", "message_id", "location").unionByName(
        expirations, allowMissingColumns=True
    )
    reverse_time_order = [-col("at"), "message_id"]
    stays = with_running_aggregates(
        timeline,
        ["trip"],
        reverse_time_order,
        heir=min_before(when(all_not_null("message_id"), payment)),
    )
    first_payments = payments.groupBy("trip").agg(F.min(payment).alias("heir"))
    successors = stays.filter(all_not_null("ended", "heir")).select(
        "trip", "location", "ended", "heir"
    )
    return successors.unionByName(first_payments, allowMissingColumns=True)


def _follow_accepted_chain(successors: DataFrame) -> DataFrame:
    """Traverse each trip from its first payment, repeatedly moving to the successor of the current payment's stay."""

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_location = accepted_at = None
        for batch in batches:
            mask = []
            columns = (
                batch[name].to_pylist() for name in ("left", "ended", "location", "at")
            )
            for stay_location, stay_end, next_location, next_time in zip(*columns):
                mask.append(
                    stay_end is None
                    or (stay_location == current_location and stay_end >= accepted_at)
                )
                if mask[-1]:
                    current_location = next_location
                    accepted_at = next_time
            yield batch.filter(pa.array(mask, pa.bool_()))

    flattened = successors.select(
        "trip", col("location").alias("left"), "ended", "heir.*"
    )
    ordered = flattened.repartition("trip").sortWithinPartitions("trip", "ended")
    return ordered.mapInArrow(filter_accepted, flattened.schema).drop("left", "ended")


def find_declined_payments(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find payments made in another country within the travel limit of the cardholder's last *accepted* payment.

    Each decision depends on the previous one, but most of the work can run in parallel. A payment with no
    payment from another country within the limit is accepted and blocks nothing. Once one payment of a stay is
    accepted, so is the rest of that stay, and all others are declined until the limit has elapsed after it ends.
    Only transitions between stays are processed sequentially, and only within a trip, since a payment after a gap
    longer than the limit is always accepted. A high-volume cardholder's trips are thus distributed across all tasks.
    """
    payments = materialize(_get_located_payments(history))
    paired_payments = find_travel_pairs(payments, policy).select(
        *payments.columns, unix_micros("event_time").alias("at")
    )
    with ScratchTable(paired_payments) as staged_payments:
        candidates = materialize(with_trip_id(staged_payments, policy.travel_span))
    transitions = materialize(
        _follow_accepted_chain(_find_stay_successors(candidates, policy.travel_span))
    )

    is_payment = all_not_null("transaction_id")
    with_position = with_running_aggregates(
        candidates.unionByName(transitions, allowMissingColumns=True),
        ["trip"],
        ["at", "message_id", is_payment],
        position=max_before(when(~is_payment, struct("at", "message_id", "location"))),
    )
    is_accepted = (col("location") == col("position.location")).alias("accepted")
    decisions = materialize(
        with_position.filter(is_payment).select(*payments.columns, is_accepted)
    )

    accepted_payment = when(
        col("accepted"), struct(*_PAYMENT_ORDER, "transaction_id", "location")
    )
    declined = with_running_aggregates(
        decisions, ["user_id"], _PAYMENT_ORDER, blocker=max_before(accepted_payment)
    ).filter("NOT accepted")
    return declined.selectExpr(
        "transaction_id",
        "user_id",
        "event_time",
        "location",
        "blocker.transaction_id AS accepted_transaction_id",
        "blocker.location AS accepted_location",
    )
