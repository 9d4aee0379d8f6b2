"""Unsupervised anomaly signals that compare a transaction with its cardholder and merchant category baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from txrisk.functions.clock import MINUTE, utc_hour, window_start
from txrisk.functions.money import is_finite
from txrisk.functions.predicates import all_not_null
from txrisk.operators.skew import SaltedFrame
from txrisk.storage import materialize

NIGHT_END_HOUR = 6
SIGNALS = ("rare_country", "user_deviation", "category_deviation", "burst", "rare_hour")

_BURST_WINDOW = 10 * MINUTE
# Smooth short histories with a prior of this many pseudo-payments with unit variance, 10% of them at night.
_PRIOR_PAYMENTS = 5
_PRIOR_NIGHT_SHARE = 0.1


def is_night() -> Column:
    return utc_hour("event_time") < NIGHT_END_HOUR


def log_amount() -> Column:
    """Return the natural log of `amount`, or null unless it is positive and finite."""
    amount = col("amount")
    return when((amount > 0) & is_finite(amount), ln(amount))


def _spending_stats(prefix: str) -> list[Column]:
    count = F.count("log_amount")
    variance = (zeroifnull(var_pop("log_amount")) * count + _PRIOR_PAYMENTS) / (
        count + _PRIOR_PAYMENTS
    )
    return [
        avg("log_amount").alias(f"{prefix}_mean"),
        sqrt(variance).alias(f"{prefix}_spread"),
    ]


def _build_user_baselines(
    user_transactions: DataFrame, window_counts: DataFrame
) -> DataFrame:
    """Return one row per cardholder and country, joined with the cardholder's overall statistics."""
    user_stats = user_transactions.groupBy("user_id").agg(
        F.count("*").alias("payments"),
        count_if(is_night()).alias("at_night"),
        *_spending_stats("user"),
    )
    burst_stats = window_counts.groupBy("user_id").agg(
        expr("sum(in_slot * in_slot) AS crowding")
    )
    country_counts = materialize(
        user_transactions.groupBy("user_id", "country").agg(
            F.count("*").alias("in_country")
        )
    )
    return SaltedFrame(country_counts, ["user_id"], "country").join(
        user_stats.join(burst_stats, "user_id")
    )


def with_signals(transactions: DataFrame) -> DataFrame:
    """Add the non-null `SIGNALS` columns to `transactions`. The input is scanned several times.

    `rare_country` and `rare_hour` are surprisals: the negative log of the share of the cardholder's
    payments made in that country, or at night (night-time transactions only). The deviations are signed
    z-scores of the log amount. `burst` is the log ratio of the payment count in the transaction's
    ten-minute window to the average for the cardholder's other payments, floored at zero.
    """
    prepared = transactions.withColumns(
        {
            "log_amount": log_amount(),
            "slot": window_start("event_time", _BURST_WINDOW),
            # Wrap in a struct to make the join key null-safe.
            "country": struct("location"),
        }
    )
    user_transactions = prepared.filter(all_not_null("user_id"))
    window_counts = user_transactions.groupBy("user_id", "slot").agg(
        F.count("*").alias("in_slot")
    )
    lookups = {
        ("user_id", "slot"): window_counts.filter("in_slot > 1"),
        ("user_id", "country"): _build_user_baselines(user_transactions, window_counts),
        ("merchant_category",): prepared.groupBy("merchant_category").agg(
            *_spending_stats("category")
        ),
    }
    joined = prepared
    for join_keys, lookup in lookups.items():
        joined = SaltedFrame(joined, join_keys, "transaction_id", like=prepared).join(
            materialize(lookup), "left"
        )

    night_share = (col("at_night") + _PRIOR_NIGHT_SHARE * _PRIOR_PAYMENTS) / (
        col("payments") + _PRIOR_PAYMENTS
    )
    baseline_window_count = expr(
        "(crowding - in_slot * in_slot + 1) / (payments - in_slot + 1)"
    )
    signals = {
        "rare_country": when(
            all_not_null("location"), ln(col("payments") / col("in_country"))
        ),
        "user_deviation": expr("(log_amount - user_mean) / user_spread"),
        "category_deviation": expr("(log_amount - category_mean) / category_spread"),
        "burst": greatest(ln(col("in_slot") / baseline_window_count), lit(0.0)),
        "rare_hour": when(is_night(), -ln(night_share)),
    }
    # Round away floating-point noise from the nondeterministic order of partial aggregation.
    return joined.select(
        *transactions.columns,
        *(F.round(zeroifnull(signals[n]), 6).alias(n) for n in SIGNALS),
    )


def anomaly_score(max_deviation: float = 4.0) -> Column:
    """Return a weighted sum of `SIGNALS`; higher is more anomalous. Deviations are capped so outliers can't dominate."""
    deviations = [
        least(F.abs(name), lit(max_deviation))
        for name in ("user_deviation", "category_deviation")
    ]
    return (
        col("rare_country")
        + 2 * col("burst")
        + (col("rare_hour") + deviations[0] + deviations[1]) / 2
    )
