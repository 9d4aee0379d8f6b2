"""Match the alert and valid topics to recall transactions that were published to both."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import HOUR
from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import prefilter_by_batch_keys
from txrisk.operators.messages import parse_payloads
from txrisk.operators.running import min_before, sum_before, with_running_aggregates
from txrisk.schemas import (
    ALERT_FIELDS,
    LONG_TYPE,
    BOOLEAN_TYPE,
    TIMESTAMP_TYPE,
    STRING_TYPE,
    schema,
)
from txrisk.session import cached
from txrisk.sinks.batches import BatchFolders
from txrisk.streaming.memory import ExpiringStateStore
from txrisk.streaming.run import MIN_TIME_MICROS, MicroBatch, StreamRun

RECALL_SCHEMA = schema(
    message_id=LONG_TYPE,
    transaction_id=STRING_TYPE,
    fraud_type=STRING_TYPE,
    alert_arrived_at=TIMESTAMP_TYPE,
    first_valid_arrived_at=TIMESTAMP_TYPE,
    match_count=LONG_TYPE,
)
_MESSAGE_SCHEMA = schema(
    message_id=LONG_TYPE,
    transaction_id=STRING_TYPE,
    fraud_type=STRING_TYPE,
    arrived_at=TIMESTAMP_TYPE,
    is_alert=BOOLEAN_TYPE,
)


def match_valid_messages(
    alerts: DataFrame, valid_messages: DataFrame, tolerance: int
) -> DataFrame:
    """Return alerts that have same-ID valid messages within `tolerance`, with the match count and first arrival.

    Rows are sorted newest first per transaction ID, and the match count is the difference between the running
    counts of valid messages at the two bounds of the alert's interval. An ID that is a hot key in both topics
    therefore costs a sort rather than a Cartesian product.
    """
    sort_key = -unix_micros("arrived_at")
    bound_sign = col("end").cast("long")
    alert_bounds = alerts.withColumn("end", explode(lit([-1, 1]))).withColumn(
        "age", sort_key + bound_sign * tolerance
    )
    timeline = alert_bounds.unionByName(
        valid_messages.withColumns({"end": lit(0), "age": sort_key})
    )
    is_valid = bound_sign == 0
    running_counts = with_running_aggregates(
        timeline,
        ["transaction_id"],
        ["age", "end", "message_id"],
        passed=sum_before(is_valid.cast("int")),
        oldest=min_before(when(is_valid, col("arrived_at"))),
    )
    return (
        running_counts.filter(~is_valid)
        .groupBy(
            "message_id",
            "transaction_id",
            "fraud_type",
            col("arrived_at").alias("alert_arrived_at"),
        )
        .agg(
            F.min("oldest").alias("first_valid_arrived_at"),
            F.sum(bound_sign * col("passed")).alias("match_count"),
        )
        .filter("match_count > 0")
    )


def start_recalls(
    alert_records: DataFrame,
    valid_records: DataFrame,
    sink: BatchFolders,
    config: StreamRun,
    tolerance: int = HOUR,
) -> StreamingQuery:
    """Write each matched alert once, after both topics have advanced more than `tolerance` past its arrival.

    Messages stay in state only while they can still match, and are compared only when an alert with the same
    transaction ID expires. While one topic is idle, each batch just buffers the other topic's messages.
    """
    state_store = ExpiringStateStore(
        alert_records.sparkSession, config, _MESSAGE_SCHEMA
    )

    def parse_messages(records: DataFrame, is_alert: bool) -> DataFrame:
        return (
            parse_payloads(records, ALERT_FIELDS)
            .withColumn("is_alert", lit(is_alert))
            .select(*_MESSAGE_SCHEMA.names)
        )

    def process_batch(batch: MicroBatch) -> None:
        is_alert = col("is_alert")
        arrival_micros = unix_micros("arrived_at")
        latest_by_topic = state_store.notes(batch) or dict.fromkeys(
            ("alerts", "valid"), MIN_TIME_MICROS
        )
        batch_latest = batch.rows.agg(
            F.max(when(is_alert, arrival_micros)),
            F.max(when(~is_alert, arrival_micros)),
        ).first()
        latest_by_topic |= {
            topic: max(ts, latest_by_topic[topic])
            for topic, ts in zip(("alerts", "valid"), batch_latest)
            if ts is not None
        }
        watermark = min(latest_by_topic.values()) - config.disorder

        expires_at = arrival_micros + when(is_alert, tolerance).otherwise(2 * tolerance)
        incoming = batch.rows.filter(all_not_null("transaction_id")).withColumn(
            "until", expires_at
        )
        expiring = incoming.filter(col("until") < watermark).unionByName(
            state_store.expiring(batch, watermark)
        )
        with cached(expiring.filter(is_alert).distinct()) as expired_alerts:
            if expired_alerts.count():
                valid_messages = incoming.unionByName(state_store.recall(batch)).filter(
                    ~is_alert
                )
                with cached(
                    prefilter_by_batch_keys(
                        valid_messages, expired_alerts, "transaction_id"
                    ).distinct()
                ) as candidates:
                    sink.write(
                        batch.number,
                        match_valid_messages(expired_alerts, candidates, tolerance),
                    )
        state_store.add(batch, incoming, watermark, latest_by_topic)

    return config.each_batch(
        parse_messages(alert_records, True).unionByName(
            parse_messages(valid_records, False)
        ),
        process_batch,
    )
