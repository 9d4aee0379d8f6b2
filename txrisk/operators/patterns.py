"""Detect abuse patterns that span multiple payments and are missed by both fraud rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit

from txrisk.functions.clock import MINUTE
from txrisk.functions.money import to_money
from txrisk.functions.predicates import all_not_null, is_within_limit
from txrisk.operators.deliveries import get_first_deliveries
from txrisk.operators.running import min_before, sum_before, with_running_aggregates
from txrisk.operators.sessions import sessionize
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.storage import materialize

_ACCOUNT_KEY = ("user_id", "merchant_category")


def _get_account_transactions(history: DataFrame) -> DataFrame:
    return get_first_deliveries(history, *_ACCOUNT_KEY, "event_time", "amount").filter(
        all_not_null(*_ACCOUNT_KEY)
    )


def _with_decimal_amount(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("amount", to_money(col("amount")))


def find_split_purchases(
    history: DataFrame, policy: Policy = DEFAULT_POLICY, max_gap: int = 30 * MINUTE
) -> DataFrame:
    """Find sessions of charges, per card and merchant category, that are each within the amount limit but exceed it in total."""
    charges = materialize(
        _with_decimal_amount(
            _get_account_transactions(history).filter(is_within_limit(policy))
        ).filter("amount > 0")
    )
    return (
        sessionize(charges, _ACCOUNT_KEY, max_gap)
        .groupBy(*_ACCOUNT_KEY, "opened_at")
        .agg(
            F.max("event_time").alias("closed_at"),
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
        )
        .filter((col("payments") > 1) & (col("amount") > policy.amount_limit))
    )


def find_uncovered_refunds(history: DataFrame) -> DataFrame:
    """Find refunds that exceed their card's prior spend in that merchant category, with the `uncovered_amount`.

    A charge covers refunds at or after its event time. A shortfall is not carried over to the next refund, so
    the uncovered amount is how far the running balance drops below the lower of zero and its previous minimum.
    """
    order_by = ["event_time", col("amount") < 0, "transaction_id"]
    transactions = materialize(
        _with_decimal_amount(_get_account_transactions(history)).filter("amount != 0")
    )
    balances = with_running_aggregates(
        transactions, _ACCOUNT_KEY, order_by, balance=sum_before("amount")
    )
    refunds = materialize(
        balances.filter("amount < 0").withColumn(
            "balance", col("balance") + col("amount")
        )
    )
    return (
        with_running_aggregates(
            refunds, _ACCOUNT_KEY, order_by, lowest=min_before("balance")
        )
        .select(
            *transactions.columns,
            (least("lowest", lit(0)) - col("balance")).alias("uncovered_amount")
        )
        .filter("uncovered_amount > 0")
    )
