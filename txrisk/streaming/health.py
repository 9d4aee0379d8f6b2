"""Health metrics for a running job: consumer lag and alert latency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.types import DoubleType

from txrisk.operators.running import sum_before, with_running_aggregates
from txrisk.policy import HIGH_VALUE, IMPOSSIBLE_TRAVEL
from txrisk.schemas import LONG_TYPE, TIMESTAMP_TYPE, schema
from txrisk.sinks.batches import BatchFolders
from txrisk.sources.replay import is_end_marker
from txrisk.streaming.run import MicroBatch

_LATENCY_COLUMN_BY_RULE = {
    HIGH_VALUE: "high_value_seconds",
    IMPOSSIBLE_TRAVEL: "travel_seconds",
}
_BATCH_METRICS_SCHEMA = schema(
    batch=LONG_TYPE,
    messages=LONG_TYPE,
    read_up_to=TIMESTAMP_TYPE,
    alerts=LONG_TYPE,
    **dict.fromkeys([*_LATENCY_COLUMN_BY_RULE.values(), "alert_seconds"], DoubleType()),
)


def compute_consumer_lag(progress: DataFrame) -> DataFrame:
    """Return the consumer's start offset, resume offset and lag for each partition in a topic's `progress`.

    Offsets are one past the last relevant record, or the partition's lowest offset if there is none.
    `offset_lag` includes offset gaps, while the counts include each record once, even if it was redelivered.
    """
    offset = col("topic_offset")
    state = col("state")
    # File-based topics published by this library have no offsets, so fall back to the message ID.
    record_key = "topic_partition", offset, when(offset.isNull(), col("message_id"))
    records = progress.groupBy(*record_key).agg(
        F.min("arrived_at").alias("arrived_at"),
        bool_or(state == "skipped").alias("is_skipped"),
        bool_and(state == "waiting").alias("is_waiting"),
    )
    is_skipped = col("is_skipped")
    is_waiting = col("is_waiting")
    start_offset, resume_offset = (
        coalesce(F.max(when(condition, offset)) + 1, F.min(offset))
        for condition in (is_skipped, ~is_waiting)
    )
    return records.groupBy("topic_partition").agg(
        start_offset.alias("start_offset"),
        resume_offset.alias("resume_offset"),
        (F.max(offset) + 1).alias("end_offset"),
        count_if(is_skipped).alias("skipped"),
        count_if(~is_skipped & ~is_waiting).alias("consumed"),
        count_if(is_waiting).alias("waiting"),
        (F.max(offset) + 1 - resume_offset).alias("offset_lag"),
        F.min(when(is_waiting, col("arrived_at"))).alias("oldest_waiting_at"),
    )


class DetectorMetricsLog:
    """Persistent per-batch metrics, readable while the detector runs. Pass `record` as the `on_alerts` callback."""

    def __init__(self, spark: SparkSession, path: str):
        self._measurements = BatchFolders(spark, path, _BATCH_METRICS_SCHEMA)

    def record(
        self, batch: MicroBatch, alert_count: int, latency_by_rule: Mapping[str, float]
    ) -> None:
        """Write the batch size and each rule's latency, in seconds from the start of the read to publication."""
        metrics = batch.rows.filter(~is_end_marker()).agg(
            lit(batch.number).cast(LONG_TYPE).alias("batch"),
            count("*").alias("messages"),
            F.max("arrived_at").alias("read_up_to"),
            lit(alert_count).cast(LONG_TYPE).alias("alerts"),
            *(
                lit(latency_by_rule.get(rule)).cast("double").alias(name)
                for rule, name in _LATENCY_COLUMN_BY_RULE.items()
            ),
            lit(max(latency_by_rule.values())).alias("alert_seconds"),
        )
        self._measurements.write(batch.number, metrics)

    def batches(self, target_latency_seconds: float = 1.0) -> DataFrame:
        """Return each non-empty batch with its throughput and whether all its alerts met the latency target."""
        non_empty_batches = self._measurements.read().filter("messages + alerts > 0")
        throughput = col("messages") / col("alert_seconds")
        meets_target = col("alert_seconds") < target_latency_seconds
        return non_empty_batches.withColumns(
            {"messages_per_second": throughput, "within_goal": meets_target}
        )

    def report(self, topic_size: int, target_latency_seconds: float = 1.0) -> DataFrame:
        """Return `batches` for a replay of `topic_size` records, with the `backlog` remaining after each batch."""
        batches = with_running_aggregates(
            self.batches(target_latency_seconds),
            [],
            ["batch"],
            backlog=sum_before("messages"),
        )
        return batches.withColumn(
            "backlog", topic_size - col("backlog") - col("messages")
        )
