"""Streaming aggregates that accept arbitrarily late data. `monitors.kept_current` upserts them into a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from txrisk.functions.clock import REPORT_PERIOD, window_start
from txrisk.functions.predicates import all_not_null
from txrisk.operators.reconcile import (
    ROUTE_TOTAL_COLUMNS,
    cast_amounts_to_double,
    route_total_aggregates,
    with_rates,
)

TOTALS_KEY = ("window_start", "merchant_category")


def compute_category_totals(
    routed_payments: DataFrame, period: int = REPORT_PERIOD
) -> DataFrame:
    """Return valid and fraud totals per event-time window and merchant category."""
    windowed = routed_payments.withColumn(
        "window_start", window_start("event_time", period)
    )
    totals = with_rates(windowed.groupBy(*TOTALS_KEY).agg(*route_total_aggregates()))
    return cast_amounts_to_double(totals).select(
        *TOTALS_KEY, *ROUTE_TOTAL_COLUMNS, "fraud_rate"
    )


def get_last_seen(payments: DataFrame) -> DataFrame:
    """Return each cardholder's latest payment with a non-null location. Late messages never overwrite newer ones."""
    latest = F.max(struct("event_time", "message_id", "location", "transaction_id"))
    return (
        payments.filter(all_not_null("user_id", "location"))
        .groupBy("user_id")
        .agg(latest.alias("latest"), count("*").alias("messages"))
        .select(
            "user_id",
            *(
                col(f"latest.{name}").alias(f"last_{name}")
                for name in ("event_time", "location", "transaction_id")
            ),
            "messages",
        )
    )
