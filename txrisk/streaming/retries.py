"""Deduplicate producer retries in a stream of deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when, window
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.clock import MINUTE, elapsed_micros, add_micros, window_start
from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import get_first_per_key
from txrisk.schemas import ARRIVAL_ORDER
from txrisk.sinks.batches import BatchFolders
from txrisk.streaming.run import MicroBatch, StreamRun

_SLOT_KEY = ["transaction_id", "slot"]


def _summarize_slot_arrivals(
    deliveries: DataFrame, dedup_gap: int, watermark_delay: int
) -> DataFrame:
    """Summarize earlier arrivals for each transaction ID and arrival-time `slot`.

    `previous` is the ID's last arrival in the preceding slot, and `opened` is true if an earlier batch already
    saw the ID in this slot. Most slots have neither, or have no delivery yet, so they need no retry lookup.
    Those update the state store but are not emitted.
    """
    slot_start = add_micros("window.start", dedup_gap)
    batch_time = col("batch_time")
    two_slot_window = window(
        "arrived_at", f"{2 * dedup_gap} microseconds", f"{dedup_gap} microseconds"
    )
    return (
        deliveries.filter(all_not_null("transaction_id"))
        .withColumn("at", col("arrived_at"))
        .withWatermark("arrived_at", f"{(watermark_delay + 999) // 1000} milliseconds")
        .select(
            "transaction_id",
            two_slot_window,
            "at",
            current_timestamp().alias("batch_time"),
        )
        .groupBy("transaction_id", "window")
        .agg(
            F.max(when(col("at") < slot_start, col("at"))).alias("previous"),
            (
                F.min(when(col("at") >= slot_start, batch_time)) < F.max(batch_time)
            ).alias("opened"),
        )
        .filter(col("opened") | all_not_null("opened", "previous"))
        .select("transaction_id", slot_start.alias("slot"), "previous", "opened")
    )


def start_retry_filter(
    deliveries: DataFrame,
    sink: BatchFolders,
    config: StreamRun,
    dedup_gap: int = 30 * MINUTE,
) -> StreamingQuery:
    """Immediately forward each delivery whose transaction ID was not seen in the preceding `dedup_gap`.

    Every retry resets the gap, whereas Spark's `dropDuplicatesWithinWatermark` measures from the first
    occurrence and keeps an arbitrary duplicate. Here arrival time is bucketed into slots of length `dedup_gap`,
    and only an ID's first delivery in each slot can be forwarded. The state store holds a few timestamps per ID
    and slot, and evicts them when the next slot ends. A delivery too far out of order to be looked up is
    forwarded rather than dropped.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.rows.count():
            return
        incoming = batch.rows.filter(all_not_null("message_id")).select(
            *deliveries.columns
        )
        slotted = incoming.filter(all_not_null("transaction_id")).withColumn(
            "slot", window_start("arrived_at", dedup_gap)
        )
        slot_summaries = batch.rows.filter(all_not_null("slot")).select(
            *_SLOT_KEY, "previous", "opened"
        )
        is_retry = col("opened") | (
            elapsed_micros("previous", "arrived_at") <= dedup_gap
        )
        first_per_slot = get_first_per_key(slotted, _SLOT_KEY, ARRIVAL_ORDER).join(
            slot_summaries, _SLOT_KEY, "left"
        )
        deduped = first_per_slot.filter(~is_retry.eqNullSafe(True)).select(
            *deliveries.columns
        )
        sink.write(
            batch.number,
            deduped.union(incoming.filter(~all_not_null("transaction_id"))),
        )

    combined_stream = deliveries.unionByName(
        _summarize_slot_arrivals(deliveries, dedup_gap, config.disorder),
        allowMissingColumns=True,
    )
    return config.each_batch(combined_stream, process_batch, "update")
