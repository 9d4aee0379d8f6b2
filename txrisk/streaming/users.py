"""Streaming queries that track watchlisted cardholders and heavy hitters."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txrisk.operators.sketches import update_user_counters
from txrisk.operators.skew import SaltedFrame
from txrisk.sinks.batches import BatchFolders
from txrisk.storage import materialize
from txrisk.streaming.run import MicroBatch, StreamRun


def start_watchlist_hits(
    payments: DataFrame, watchlist: DataFrame, hit_sink: BatchFolders, config: StreamRun
) -> StreamingQuery:
    """Join each micro-batch to the watchlist on `user_id` and write the matching payments with the watchlist columns.

    The watchlist is snapshotted at startup. Its size scales with the data, so Spark decides whether to broadcast it.
    """
    watchlist_snapshot = materialize(watchlist)

    def process_batch(batch: MicroBatch) -> None:
        hit_sink.write(
            batch.number,
            SaltedFrame(batch.rows, ["user_id"], "message_id").join(watchlist_snapshot),
        )

    return config.each_batch(payments, process_batch)


def start_user_counting(
    deliveries: DataFrame,
    counter_sink: BatchFolders,
    config: StreamRun,
    capacity: int = 2000,
) -> StreamingQuery:
    """Write a counter snapshot (`USER_COUNTERS_SCHEMA`) after each batch. It is the only state the next batch reads."""

    def process_batch(batch: MicroBatch) -> None:
        previous_counters = counter_sink.read(
            [batch.number - 1] if batch.number else []
        )
        counter_sink.write(
            batch.number, update_user_counters(previous_counters, batch.rows, capacity)
        )
        counter_sink.drop_own(before=batch.number - 1)

    return config.each_batch(deliveries.select("user_id"), process_batch)
