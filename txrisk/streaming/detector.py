"""Streaming fraud detector that routes raw payment messages to the alert and valid topics."""

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import window_start
from txrisk.functions.predicates import all_not_null, is_late, has_multiple_values
from txrisk.operators.keys import prefilter_by_batch_keys
from txrisk.operators.messages import decode_payments, encode_payments, parse_payloads
from txrisk.operators.rules import (
    ALERT_KEY,
    tag_as_alerts,
    dedupe_alerts,
    detect_high_value_alerts,
    filter_within_limit,
)
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import (
    DEFAULT_POLICY,
    FRAUD_TYPES,
    HIGH_VALUE,
    IMPOSSIBLE_TRAVEL,
    Policy,
)
from txrisk.schemas import (
    ALERT_FIELDS,
    ARRIVAL_ORDER,
    LONG_TYPE,
    DECODED_SCHEMA,
    BOOLEAN_TYPE,
    TIMESTAMP_TYPE,
    STRING_TYPE,
    schema,
)
from txrisk.session import cached, concurrently
from txrisk.sinks.console import print_rows
from txrisk.sources.topics import Topic
from txrisk.streaming.ledger import Ledger
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import Job, MicroBatch, StreamRun

# The arrival-order columns come first, so min() over a struct of these columns returns the earliest message.
_PAYMENT_SCHEMA = schema(
    schema(arrived_at=TIMESTAMP_TYPE, message_id=LONG_TYPE), DECODED_SCHEMA
)
_ALERT_SCHEMA = schema(
    _PAYMENT_SCHEMA, fraud_type=STRING_TYPE, fraud_reason=STRING_TYPE
)


def _get_travel_candidates(payments: DataFrame, policy: Policy) -> DataFrame:
    """Return payments eligible for the travel rule, with `until` set to their window's last on-time arrival time."""
    window_close = (
        unix_micros(window_start("event_time", policy.travel_span))
        + policy.travel_span
        + policy.late_span
    )
    return payments.filter(all_not_null("user_id") & ~is_late(policy)).withColumns(
        {"waits": lit(False), "until": window_close - 1}
    )


@contextmanager
def _find_new_hits(watched: DataFrame, remembered: DataFrame) -> Iterator[DataFrame]:
    """Yield the batch's payments in multi-country windows, plus stored payments from newly flagged windows."""
    window_key = struct("user_id", "until")
    batch_df, state_df = (
        df.withColumn("window", window_key) for df in (watched, remembered)
    )
    matching_state = prefilter_by_batch_keys(state_df, batch_df, "window").withColumn(
        "known_location", col("location")
    )
    by_window = batch_df.unionByName(matching_state, allowMissingColumns=True).groupBy(
        "window"
    )
    window_flags = by_window.agg(
        has_multiple_values("location").alias("flagged"),
        has_multiple_values("known_location").alias("flagged_before"),
    )
    with cached(window_flags.filter("flagged")) as flagged:
        # Materialize the cache so Spark has the size statistics to decide on a broadcast join.
        flagged.count()
        newly_flagged = flagged.filter("NOT flagged_before")
        join_inputs = (batch_df, flagged), (
            prefilter_by_batch_keys(state_df, newly_flagged, "window"),
            newly_flagged,
        )
        batch_hits, state_hits = (
            SaltedFrame(df, ["window"], "message_id").join(windows, "left_semi")
            for df, windows in join_inputs
        )
        yield batch_hits.unionByName(state_hits).drop("window")


def _dedupe_hits(hits: DataFrame, undecided: DataFrame) -> DataFrame:
    """Return the earliest hit for each transaction.

    A flagged window stays flagged, so a hit can be emitted before its window closes. It is deferred (`waits`)
    only if an earlier message with the same ID is in `undecided`, meaning its window is still open, because the
    alert must come from the first qualifying message.
    """
    open_candidates = prefilter_by_batch_keys(
        undecided.select("transaction_id", *ARRIVAL_ORDER), hits, "transaction_id"
    )
    return (
        hits.withColumn("hit", struct(*_PAYMENT_SCHEMA.names))
        .unionByName(open_candidates, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(F.min("hit").alias("hit"), F.min(struct(*ARRIVAL_ORDER)).alias("first"))
        .filter(all_not_null("hit"))
        .selectExpr("hit.*", "first < struct(hit.arrived_at, hit.message_id) AS waits")
    )


def start_detector(
    records: DataFrame,
    alerts_topic: Topic,
    valid_topic: Topic | None,
    config: StreamRun,
    policy: Policy = DEFAULT_POLICY,
    console: bool = False,
    on_alerts: Callable[[MicroBatch, int, Mapping[str, float]], None] | None = None,
    fraud_types: Sequence[str] = FRAUD_TYPES,
) -> Job:
    """Apply the fraud rules to a stream of raw records and publish alerts and valid transactions as JSON.

    Each transaction is published to `alerts_topic` at most once per fraud type, and the travel rule never blocks
    high-value alerts. Every decoded message within the amount limit is published to `valid_topic`, if given.
    Malformed messages are skipped. The output is independent of micro-batch boundaries and restarts.

    Args:
        console: also print all alerts, without truncation.
        on_alerts: callback that receives the batch, its alert count and each rule's publish latency in seconds.
        fraud_types: the rules to apply.
    """
    spark, alert_counts = records.sparkSession, []

    def publish_alerts(alert_batch: MicroBatch) -> None:
        # State store partitions are never coalesced, so rebalance to avoid writing one file per partition.
        alerts_topic.publish(
            alert_batch.number, encode_payments(alert_batch.rows).hint("rebalance")
        )
        alert_counts.append(alert_batch.rows.count())
        if console and alert_counts[-1]:
            print_rows(alert_batch.rows.select(*ALERT_FIELDS))

    state_store = ExpiringStateStore(
        spark, config, schema(_PAYMENT_SCHEMA, waits=BOOLEAN_TYPE)
    )
    # Duplicates can arrive days later, so alert keys are stored without a TTL.
    ledger = Ledger(
        spark, f"{config.checkpoint}/raised", _ALERT_SCHEMA, ALERT_KEY, publish_alerts
    )

    def emit_alerts(batch: MicroBatch, alerts: DataFrame) -> float:
        ledger.offer(alerts)
        return time.monotonic() - batch.read_at

    def apply_amount_rule(batch: MicroBatch, payments: DataFrame) -> float:
        return emit_alerts(
            batch, dedupe_alerts(detect_high_value_alerts(payments, policy))
        )

    def apply_travel_rule(
        batch: MicroBatch, payments: DataFrame, watermark: int
    ) -> float:
        candidates = _get_travel_candidates(payments, policy)
        state_df = state_store.recall(batch)
        undecided = candidates.unionByName(state_df.filter("NOT waits")).filter(
            col("until") >= watermark
        )
        with (
            _find_new_hits(candidates, state_df.filter("NOT waits")) as new_hits,
            cached(new_hits.unionByName(state_df.filter("waits"))) as hits,
            cached(_dedupe_hits(hits, undecided)) as first_hits,
        ):
            deferred_hits = first_hits.filter("waits").withColumn(
                "until", lit(watermark)
            )
            latency, _ = concurrently(
                spark,
                partial(
                    emit_alerts,
                    batch,
                    tag_as_alerts(
                        first_hits.filter("NOT waits"), IMPOSSIBLE_TRAVEL, policy
                    ),
                ),
                partial(
                    state_store.add,
                    batch,
                    candidates.unionByName(deferred_hits),
                    watermark,
                ),
            )
        return latency

    def process_batch(batch: MicroBatch) -> None:
        # Computing the watermark also populates the cache. On a cold cache, every step would parse the batch.
        watermark = batch.clock
        payments = batch.rows.filter(all_not_null("event_time"))
        rules = {
            HIGH_VALUE: apply_amount_rule,
            IMPOSSIBLE_TRAVEL: partial(apply_travel_rule, watermark=watermark),
        }
        steps = [
            partial(rules[fraud_type], batch, payments) for fraud_type in fraud_types
        ]
        if valid_topic:
            steps.append(
                lambda: valid_topic.publish(
                    batch.number, encode_payments(filter_within_limit(payments, policy))
                )
            )
        # Each step is independently idempotent, so they can run concurrently.
        latency_by_rule = dict(zip(fraud_types, concurrently(spark, *steps)))
        if on_alerts:
            on_alerts(batch, sum(alert_counts), latency_by_rule)
        alert_counts.clear()

    # Keep malformed records in the stream, since their arrival times also advance the watermark.
    return Job(
        lambda: config.each_batch(
            parse_payloads(records).select(*_PAYMENT_SCHEMA.names), process_batch
        ),
        ledger.query,
    )


def start_high_value_alerts(
    records: DataFrame,
    alerts_topic: Topic,
    config: StreamRun,
    policy: Policy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Run only the amount rule, publishing each transaction's first high-value message in the batch that reads it.

    Seen IDs are kept in Spark's state store, so each batch is a single job regardless of the alert history.
    `dropDuplicates` would keep an arbitrary duplicate. This aggregation keeps the earliest, and treats an ID
    as new when all its messages have the same batch timestamp.
    """
    hits = detect_high_value_alerts(decode_payments(records), policy).withColumn(
        "batch_time", current_timestamp()
    )
    updates = hits.groupBy("transaction_id").agg(
        F.min(struct(*_PAYMENT_SCHEMA.names)).alias("first"),
        (~has_multiple_values("batch_time")).alias("is_new"),
    )
    new_alerts = tag_as_alerts(
        updates.filter("is_new").select("first.*"), HIGH_VALUE, policy
    )
    return config.each_update(encode_payments(new_alerts), alerts_topic.publish)
