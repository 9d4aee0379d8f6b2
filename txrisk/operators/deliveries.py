"""Deduplicate deliveries into transactions. Senders may resend a payment, sometimes with different contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from txrisk.functions.predicates import all_not_null
from txrisk.operators.keys import get_first_per_key
from txrisk.schemas import ARRIVAL_ORDER

CONTENT_COLUMNS = ("user_id", "event_time", "merchant_category", "amount", "location")


def get_first_deliveries(history: DataFrame, *columns: str) -> DataFrame:
    """Return `transaction_id` and `columns` from the first delivery of each transaction with a non-null id."""
    required_columns = dict.fromkeys(["transaction_id", *columns, *ARRIVAL_ORDER])
    deliveries = history.filter(all_not_null("transaction_id")).select(
        *required_columns
    )
    return get_first_per_key(deliveries, ["transaction_id"], ARRIVAL_ORDER).select(
        "transaction_id", *columns
    )


def summarize_deliveries(history: DataFrame) -> DataFrame:
    """Return each transaction's first delivery, with counts of its `deliveries` and distinct `versions`."""
    versions = (
        history.filter(all_not_null("transaction_id"))
        .groupBy("transaction_id", *CONTENT_COLUMNS)
        .agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("arrival"),
            F.max("arrived_at").alias("last_arrived_at"),
            count("*").alias("deliveries"),
        )
    )
    first_delivery = min_by(
        struct(*CONTENT_COLUMNS, "arrival.message_id", "arrival.arrived_at"), "arrival"
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            first_delivery.alias("first"),
            F.max("last_arrived_at").alias("last_arrived_at"),
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
        )
        .select(
            "transaction_id", "first.*", "last_arrived_at", "deliveries", "versions"
        )
    )


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return each reviewed transaction's latest `is_fraud`. A null `decided_at` sorts oldest; ties resolve to fraud."""
    latest_label = F.max(struct("decided_at", "is_fraud"))["is_fraud"]
    return (
        labels.filter(all_not_null("transaction_id", "is_fraud"))
        .groupBy("transaction_id")
        .agg(latest_label.alias("is_fraud"))
    )
