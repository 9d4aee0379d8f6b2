"""Streaming impossible-travel rule based on the exact time between payments: immediate alerts and delayed release.

Event time is bucketed into slots as long as the travel limit, so conflicting payments are in the same or adjacent slots.
A bounded set of conflict candidates per cardholder and slot is enough to check any number of payments in that slot.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    exists,
    lit,
    row_number,
    size,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import window_start
from txrisk.functions.predicates import all_not_null, is_late
from txrisk.operators.keys import prefilter_by_batch_keys
from txrisk.operators.rules import filter_within_limit
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import DELIVERY_SCHEMA
from txrisk.session import cached
from txrisk.sinks.batches import BatchFolders
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import MicroBatch, StreamRun

_SLOT_KEY = ["user_id", "slot"]


def _to_state_rows(deliveries: DataFrame, policy: Policy, ttl_micros: int) -> DataFrame:
    eligible = deliveries.filter(~is_late(policy) & all_not_null("user_id", "location"))
    return eligible.select(
        *DELIVERY_SCHEMA.names, (unix_micros("event_time") + ttl_micros).alias("until")
    )


def _with_time_slot(payments: DataFrame, policy: Policy) -> DataFrame:
    slot = unix_micros(window_start("event_time", policy.travel_span))
    return payments.withColumns({"slot": slot, "at": unix_micros("event_time")})


def _union_state_and_batch(state_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    return state_rows.withColumn("new", lit(False)).unionByName(
        new_rows.withColumn("new", lit(True))
    )


def _find_conflict_candidates(payments: DataFrame, policy: Policy) -> DataFrame:
    """Collect up to two countries from each slot and the two closest in time from each adjacent slot.

    Two are enough because at least one differs from any payment's own country. Candidates are selected separately
    for state rows and `new` rows. Only slots whose candidates span multiple countries are returned.
    """
    by_location = _with_time_slot(payments, policy).groupBy(
        *_SLOT_KEY, "new", "location"
    )
    time_bounds = by_location.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    slot_offsets = time_bounds.selectExpr(
        "*", "stack(3, -1, first, 0, first, 1, last) AS (step, at)"
    )
    rank = row_number().over(
        Window.partitionBy(*_SLOT_KEY, "new", "step").orderBy(-col("step") * col("at"))
    )
    return (
        slot_offsets.withColumn("place", rank)
        .filter("place <= 2")
        .groupBy(
            "user_id",
            (col("slot") + col("step").cast("long") * policy.travel_span).alias("slot"),
        )
        .agg(collect_list(struct("new", "location", "at")).alias("witnesses"))
        .filter(size(array_distinct("witnesses.location")) > 1)
    )


def _join_conflict_candidates(
    payments: DataFrame, candidates: DataFrame, policy: Policy, how: str
) -> DataFrame:
    return SaltedFrame(_with_time_slot(payments, policy), _SLOT_KEY, "message_id").join(
        candidates, how
    )


def _has_conflict(policy: Policy, new: bool) -> Column:
    def is_conflict(candidate: Column) -> Column:
        within_travel_limit = F.abs(candidate["at"] - col("at")) <= policy.travel_span
        return (
            (candidate["new"] == new)
            & (candidate["location"] != col("location"))
            & within_travel_limit
        )

    return exists("witnesses", is_conflict).eqNullSafe(True)


def start_travel_pair_alerts(
    deliveries: DataFrame,
    alert_sink: BatchFolders,
    config: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Write both payments of an impossible-travel pair, each once, in the batch that completes the pair.

    A payment stays in state for one travel limit after the last conflicting payment could arrive, so that the
    payments it conflicts with are still recognized as already alerted.
    """
    state_store = ExpiringStateStore(deliveries.sparkSession, config, DELIVERY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        new_rows = _to_state_rows(
            batch.rows, policy, policy.late_span + 2 * policy.travel_span
        )
        state_rows = state_store.recall(batch)
        combined = _union_state_and_batch(
            prefilter_by_batch_keys(state_rows, new_rows, "user_id"), new_rows
        )
        with cached(
            _find_conflict_candidates(combined, policy).filter(
                array_contains("witnesses.new", True)
            )
        ) as updated_slots:
            # Materialize the cache so Spark has the size statistics to decide on a broadcast join.
            updated_slots.count()
            to_check = _union_state_and_batch(
                prefilter_by_batch_keys(state_rows, updated_slots, "user_id"), new_rows
            )
            has_old_conflict = _has_conflict(policy, new=False)
            has_new_conflict = _has_conflict(policy, new=True)
            is_first_conflict = when(
                col("new"), has_old_conflict | has_new_conflict
            ).otherwise(has_new_conflict & ~has_old_conflict)
            flagged = _join_conflict_candidates(
                to_check, updated_slots, policy, "inner"
            ).filter(is_first_conflict)
            alert_sink.write(batch.number, flagged.select(*DELIVERY_SCHEMA.names))
        state_store.add(batch, new_rows, batch.clock)

    return config.each_batch(deliveries, process_batch)


def start_strict_release(
    deliveries: DataFrame,
    release_sink: BatchFolders,
    late_sink: BatchFolders,
    config: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Release payments within the amount limit once no conflict can arise, and route late ones to `late_sink`.

    Each payment is evaluated once, in the batch in which its hold period ends. Its event time and country then stay
    in state for one more travel limit, to detect conflicts with payments that are still pending.
    """
    state_store = ExpiringStateStore(deliveries.sparkSession, config, DELIVERY_SCHEMA)

    def process_batch(batch: MicroBatch) -> None:
        new_rows = _to_state_rows(
            batch.rows, policy, policy.late_span + policy.travel_span
        )
        due = new_rows.filter(col("until") < batch.clock).unionByName(
            state_store.expiring(batch, batch.clock)
        )
        combined = _union_state_and_batch(
            prefilter_by_batch_keys(state_store.recall(batch), due, "user_id"), new_rows
        )
        joined = _join_conflict_candidates(
            filter_within_limit(due, policy),
            _find_conflict_candidates(combined, policy),
            policy,
            "left",
        )
        cleared = joined.filter(
            ~_has_conflict(policy, new=False) & ~_has_conflict(policy, new=True)
        )
        travel_exempt = filter_within_limit(
            batch.rows.filter(~is_late(policy) & ~all_not_null("user_id", "location")),
            policy,
        )
        release_sink.write(
            batch.number,
            cleared.select(*DELIVERY_SCHEMA.names).union(
                travel_exempt.select(*DELIVERY_SCHEMA.names)
            ),
        )
        late_sink.write(batch.number, batch.rows.filter(is_late(policy)))
        extended_expiry = (col("until") + policy.travel_span).alias("until")
        location_history = due.filter(all_not_null("message_id")).select(
            "user_id", "event_time", "location", extended_expiry
        )
        state_store.add(
            batch,
            new_rows.unionByName(location_history, allowMissingColumns=True),
            batch.clock,
        )

    return config.each_batch(deliveries, process_batch)
