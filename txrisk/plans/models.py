"""Machine learning queries. They are evaluated on model quality, so none has reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.predicates import is_high_value
from txrisk.models import behaviour, classifier, forecast, segments
from txrisk.models.holdout import latest_days_range
from txrisk.operators.deliveries import (
    CONTENT_COLUMNS,
    get_first_deliveries,
    get_latest_labels,
)
from txrisk.operators.messages import decode_payments
from txrisk.policy import DEFAULT_POLICY
from txrisk.sources.tables import read_table, stream_table
from txrisk.storage import materialize, new_scratch_path
from txrisk.streaming.monitors import appended, run_once


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the labels and score the latest week, which is held out from training.

    The model and its holdout metrics are saved. `is_fraud` is included for comparison where a label
    exists.
    """
    history = read_table(spark, data_dir, "tx_history")
    labels = read_table(spark, data_dir, "fraud_labels")
    return classifier.score_latest_week(
        history, labels, new_scratch_path(spark, "classifier")
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then load it to score the payment topic alongside the amount rule.

    The model only uses features from the message itself, so scoring is stateless.
    """
    history = read_table(spark, data_dir, "tx_history")
    labels = read_table(spark, data_dir, "fraud_labels")
    model_path = new_scratch_path(spark, "message-model")
    classifier.train_message_model(history, labels).save(model_path)

    scored = classifier.FraudModel.load(model_path).score(
        decode_payments(stream_table(spark, data_dir, "tx_messages"))
    )
    high_value = is_high_value(DEFAULT_POLICY).alias("high_value")
    return run_once(
        appended, scored.select("message_id", "transaction_id", high_value, "score")
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how far each transaction deviates from its cardholder's usual location, amount, velocity and hour.

    Higher scores are more anomalous. Scoring is unsupervised (labels are joined only for comparison), so it can
    find fraud patterns that have not been labelled.
    """
    transactions = materialize(
        get_first_deliveries(
            read_table(spark, data_dir, "tx_history"), *CONTENT_COLUMNS
        )
    )
    scored = behaviour.with_signals(transactions).withColumn(
        "score", behaviour.anomaly_score()
    )
    labelled = scored.join(
        get_latest_labels(read_table(spark, data_dir, "fraud_labels")),
        "transaction_id",
        "left",
    )
    return labelled.select("transaction_id", "user_id", "is_fraud", "score")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cardholders into four segments by payment count, typical amount and night-time share.

    Limits can then be set per segment. Cardholders with fewer than three charges are excluded.
    """
    return segments.with_segments(
        segments.build_spending_profiles(
            read_table(spark, data_dir, "valid_transactions")
        )
    )


def window_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest week's transaction volume per merchant category and six-hour window from earlier weeks.

    An `actual` far below its `forecast` suggests data loss, and one far above it suggests an attack.
    """
    history = read_table(spark, data_dir, "tx_history")
    return forecast.forecast_volumes(
        forecast.count_volumes(history), *latest_days_range(history)
    )
