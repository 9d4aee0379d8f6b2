"""Analyze the feed of payments with merchant ids: points of compromise and irregular refunds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from txrisk.functions.clock import DAY, elapsed_micros
from txrisk.functions.money import to_money
from txrisk.functions.predicates import all_not_null
from txrisk.operators.deliveries import get_first_deliveries, get_latest_labels
from txrisk.operators.running import sum_before, with_running_aggregates
from txrisk.operators.skew import SaltedFrame
from txrisk.storage import materialize


def get_first_fraud_times(history: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the event time of each cardholder's earliest confirmed fraud as `defrauded_at`."""
    transactions = get_first_deliveries(history, "user_id", "event_time").filter(
        all_not_null("user_id")
    )
    confirmed_fraud = transactions.join(
        get_latest_labels(labels).filter("is_fraud"), "transaction_id"
    )
    return confirmed_fraud.groupBy("user_id").agg(
        F.min("event_time").alias("defrauded_at")
    )


def find_points_of_compromise(
    payments: DataFrame, first_fraud_times: DataFrame, lookback: int = 7 * DAY
) -> DataFrame:
    """Count each merchant's `users` and those who paid there within `lookback` before their first fraud, with `lift`.

    Payments at or after the first fraud are excluded, as the fraudster may have made them. The lift is relative
    to `expected_users`, the number of defrauded users expected at the overall rate across all merchants.
    """
    transactions = get_first_deliveries(
        payments, "user_id", "merchant_id", "event_time"
    )
    salted = SaltedFrame(
        transactions.filter(all_not_null("user_id", "merchant_id")),
        ["user_id"],
        "transaction_id",
        like=payments,
    )
    time_to_fraud = elapsed_micros("event_time", "defrauded_at")
    eligible_payments = salted.join(materialize(first_fraud_times), "left").filter(
        ~all_not_null("defrauded_at") | (time_to_fraud > 0)
    )
    merchant_users = eligible_payments.groupBy("merchant_id", "user_id").agg(
        bool_or(time_to_fraud <= lookback).alias("defrauded")
    )
    counts = count("*").alias("users"), count_if("defrauded").alias("defrauded_users")
    merchants = materialize(merchant_users.groupBy("merchant_id").agg(*counts))
    base_rate = merchants.select(F.sum("defrauded_users") / F.sum("users")).scalar()
    with_expected = merchants.withColumn("expected_users", col("users") * base_rate)
    return with_expected.withColumn(
        "lift", try_divide("defrauded_users", "expected_users")
    )


def find_irregular_refunds(payments: DataFrame) -> DataFrame:
    """Find refunds inconsistent with the charge referenced by `refund_of`, with the first failed check as `finding`.

    Refunds are applied against their charge in order of event time and id, even if they fail other checks.
    `excess_amount` is the part of a refund above the charge's remaining balance, or null if there is no such charge.
    """
    transactions = get_first_deliveries(
        payments, "user_id", "merchant_id", "event_time", "amount", "refund_of"
    )
    transactions = materialize(
        transactions.withColumn("amount", to_money(col("amount")))
    )
    refunds = transactions.filter("amount < 0").withColumn("amount", -col("amount"))
    charges = transactions.selectExpr(
        "transaction_id AS refund_of",
        "struct(user_id, merchant_id, event_time, amount) AS charge",
    )
    with_repaid = with_running_aggregates(
        refunds,
        ["refund_of"],
        ["event_time", "transaction_id"],
        repaid=sum_before("amount"),
    )
    matched = SaltedFrame(
        with_repaid, ["refund_of"], "transaction_id", like=refunds
    ).join(charges, "left")

    is_charge = (col("charge.amount") > 0).eqNullSafe(True)
    uncovered_amount = least(
        "amount", greatest(col("repaid") + col("amount") - col("charge.amount"), lit(0))
    )
    finding = (
        when(~all_not_null("refund_of"), "unlinked")
        .when(~is_charge, "no_such_charge")
        .when(expr("user_id != charge.user_id"), "other_card")
        .when(expr("merchant_id != charge.merchant_id"), "other_merchant")
        .when(expr("event_time < charge.event_time"), "before_charge")
        .when(uncovered_amount > 0, "exceeds_charge")
    )
    excess_amount = when(is_charge, uncovered_amount).alias("excess_amount")
    return matched.select(
        *refunds.columns, finding.alias("finding"), excess_amount
    ).filter(all_not_null("finding"))
