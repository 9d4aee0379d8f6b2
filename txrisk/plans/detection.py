"""Queries that run the streaming detector, or one part of it, over the payment topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from txrisk.functions.clock import utc_date
from txrisk.jobs.drills import crash_and_resume
from txrisk.operators.messages import decode_payments, decode_raw_text
from txrisk.operators.rules import filter_within_limit
from txrisk.plans import sql_parts as sql
from txrisk.policy import IMPOSSIBLE_TRAVEL
from txrisk.schemas import ALERT_FIELDS, DECODED_SCHEMA
from txrisk.sources.replay import estimate_batch_count
from txrisk.sources.tables import read_table, replay_table, stream_table, table_path
from txrisk.sources.topics import FolderTopic
from txrisk.storage import new_scratch_path
from txrisk.streaming.detector import start_detector, start_high_value_alerts
from txrisk.streaming.health import DetectorMetricsLog
from txrisk.streaming.monitors import appended, run_once
from txrisk.streaming.run import StreamRun, await_jobs


def _open_output_topics(
    spark: SparkSession, folder: str
) -> tuple[FolderTopic, FolderTopic]:
    return FolderTopic(spark, f"{folder}/alerts"), FolderTopic(spark, f"{folder}/valid")


def _read_output_topics(alerts: FolderTopic, valid: FolderTopic) -> DataFrame:
    """Read, union and decode both output topics, tagging each row with its `route`."""
    route_dfs = [
        topic.read().withColumn("route", lit(route))
        for route, topic in (("alert", alerts), ("valid", valid))
    ]
    return decode_payments(route_dfs[0].unionByName(route_dfs[1]), ALERT_FIELDS)


def _replay_payment_topic(
    spark: SparkSession, data_dir: str, min_batches: int = 1
) -> DataFrame:
    num_batches = max(
        min_batches, estimate_batch_count(spark, table_path(data_dir, "tx_messages"))
    )
    return replay_table(spark, data_dir, "tx_messages", num_batches, end_mark=True)


PUBLISHED_MESSAGES_SQL = f"""(
    WITH decoded AS (SELECT message_id, arrived_at, event_time, {sql.MESSAGE_COLUMNS} FROM {sql.DECODED_MESSAGES}),
    hits AS (
        SELECT *, {sql.HIGH_VALUE_TAG} FROM decoded WHERE amount > 5000
        UNION ALL (SELECT *, {sql.TRAVEL_TAG} FROM decoded WHERE {sql.IS_ON_TIME} QUALIFY {sql.IS_TUMBLING_HIT})
    )
    SELECT 'valid' AS route, * FROM decoded WHERE amount <= 5000
    UNION ALL BY NAME (
        SELECT 'alert' AS route, * FROM hits
        QUALIFY row_number() OVER (PARTITION BY transaction_id, fraud_type ORDER BY arrived_at, message_id) = 1)
)"""

DETECT_FRAUD_JOB_SQL = f"SELECT route, {sql.MESSAGE_COLUMNS}, fraud_type, fraud_reason FROM {PUBLISHED_MESSAGES_SQL}"


def detect_fraud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the detector over the payment topic and return every message it published.

    Rows are read back from both output topics. The 'valid' route has every decodable message within the amount
    limit, including duplicates and travel hits. The 'alert' route is deduplicated by transaction and fraud type.
    """
    folder = new_scratch_path(spark, "detector")
    alert_topic, valid_topic = _open_output_topics(spark, folder)
    await_jobs(
        start_detector(
            _replay_payment_topic(spark, data_dir),
            alert_topic,
            valid_topic,
            StreamRun(f"{folder}/checkpoint"),
        )
    )
    return _read_output_topics(alert_topic, valid_topic).select("route", *ALERT_FIELDS)


DETECTION_RESTART_SQL = f"""
SELECT {sql.utc_day("event_time")} AS event_date, coalesce(fraud_type, 'VALID') AS kind, count(*) AS messages,
    count(DISTINCT transaction_id) AS transactions, count(DISTINCT user_id) AS users
FROM {PUBLISHED_MESSAGES_SQL} GROUP BY ALL
"""


def detection_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the detector in its second micro-batch, restart it, and count its output per date and `kind`.

    The failure is injected between writing output and committing the checkpoint, the only point at which a
    restart could produce duplicates. The counts must match those of an uninterrupted run.
    """
    folder = new_scratch_path(spark, "detector-drill")
    alert_topic, valid_topic = _open_output_topics(spark, folder)
    records = _replay_payment_topic(spark, data_dir, min_batches=3)
    crash_and_resume(
        lambda config: start_detector(records, alert_topic, valid_topic, config),
        f"{folder}/checkpoint",
        batch=1,
    )
    return (
        _read_output_topics(alert_topic, valid_topic)
        .groupBy(
            utc_date("event_time").alias("event_date"),
            coalesce("fraud_type", lit("VALID")).alias("kind"),
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("transaction_id").alias("transactions"),
            count_distinct("user_id").alias("users"),
        )
    )


def stream_detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the detector's backlog and read-to-alert latency in seconds for each micro-batch.

    `within_goal` is true if the batch's alerts were published within one second. Latencies are wall-clock
    measurements, so they vary between runs.
    """
    folder = new_scratch_path(spark, "detector-health")
    metrics_log = DetectorMetricsLog(spark, f"{folder}/log")
    records = _replay_payment_topic(spark, data_dir, min_batches=3)
    config = StreamRun(f"{folder}/checkpoint")
    await_jobs(
        start_detector(
            records,
            *_open_output_topics(spark, folder),
            config,
            on_alerts=metrics_log.record,
        )
    )
    return metrics_log.report(
        topic_size=read_table(spark, data_dir, "tx_messages").count()
    )


STREAM_HIGH_VALUE_ALERTS_SQL = f"""
SELECT {sql.MESSAGE_COLUMNS}, {sql.HIGH_VALUE_TAG} FROM {sql.DECODED_MESSAGES} WHERE amount > 5000 QUALIFY {sql.IS_FIRST_ARRIVAL}
"""


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the amount rule: alert on a transaction in the micro-batch that reads its first high-value message.

    The rule uses no windowing and never drops late messages. All null IDs are deduplicated as one transaction.
    """
    folder = new_scratch_path(spark, "high-value")
    alert_topic = FolderTopic(spark, f"{folder}/alerts")
    records = replay_table(spark, data_dir, "tx_messages")
    await_jobs(
        start_high_value_alerts(records, alert_topic, StreamRun(f"{folder}/checkpoint"))
    )
    return decode_payments(alert_topic.read(), ALERT_FIELDS).select(*ALERT_FIELDS)


STREAM_TRAVEL_TUMBLING_SQL = f"""
SELECT {sql.MESSAGE_COLUMNS}, fraud_type, fraud_reason FROM {PUBLISHED_MESSAGES_SQL} WHERE fraud_type = 'IMPOSSIBLE_TRAVEL'
"""


def stream_travel_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the travel rule: alert on a window's transactions as soon as it contains a second country.

    Late messages neither raise alerts nor count as evidence; `late_travel_repair` backfills the missed alerts.
    """
    folder = new_scratch_path(spark, "travel-alerts")
    alert_topic = FolderTopic(spark, f"{folder}/alerts")
    config = StreamRun(f"{folder}/checkpoint")
    await_jobs(
        start_detector(
            _replay_payment_topic(spark, data_dir),
            alert_topic,
            None,
            config,
            fraud_types=[IMPOSSIBLE_TRAVEL],
        )
    )
    return decode_payments(alert_topic.read(), ALERT_FIELDS).select(*ALERT_FIELDS)


STREAM_VALID_SQL = f"SELECT message_id, {sql.MESSAGE_COLUMNS}, event_time FROM {sql.DECODED_MESSAGES} WHERE amount <= 5000"


def stream_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the valid route: a stateless filter that forwards every payment within the amount limit."""
    payments = decode_payments(stream_table(spark, data_dir, "tx_messages"))
    return run_once(
        appended,
        filter_within_limit(payments).select("message_id", *DECODED_SCHEMA.names),
    )


TAIL_RAW_TOPIC_SQL = """
SELECT message_id, try(decode(payload)) AS json, octet_length(payload) AS payload_bytes FROM tx_messages
"""


def tail_raw_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record on the payment topic as unparsed text, for debugging a producer.

    `json` is null if the payload is missing or not valid UTF-8; `payload_bytes` distinguishes the two cases.
    """
    return run_once(
        appended, decode_raw_text(stream_table(spark, data_dir, "tx_messages"))
    )
