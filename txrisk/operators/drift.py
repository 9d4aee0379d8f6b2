"""Measure daily data drift against the archive used to fit limits and train models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, ln, when, zeroifnull

from txrisk.functions.clock import utc_date, utc_hour
from txrisk.functions.money import is_finite
from txrisk.operators.keys import join_null_safe
from txrisk.operators.running import compute_value_ranks
from txrisk.storage import materialize

# Additive smoothing, so that a bin missing from one distribution still has a non-zero proportion there.
_SMOOTHING = 0.5


def _compute_deciles(archive: DataFrame) -> list[float]:
    """Return the exact deciles of the finite amounts, using the nearest-rank method."""
    ranks = compute_value_ranks(archive.filter(is_finite(col("amount"))), [], "amount")
    decile_conditions = (
        10 * (col("below") + col("copies")) >= decile * col("total")
        for decile in range(1, 10)
    )
    deciles = ranks.agg(
        *(F.min(when(condition, col("amount"))) for condition in decile_conditions)
    ).first()
    return [amount for amount in deciles if amount is not None]


def _count_by_bin(
    payments: DataFrame, deciles: Sequence[float], *keys: str
) -> DataFrame:
    amount = col("amount")
    amount_bin = sum(((amount > decile).cast("int") for decile in deciles), lit(0))
    bins = {
        "merchant_category": col("merchant_category"),
        "location": col("location"),
        "hour": utc_hour("event_time"),
        "amount": when(is_finite(amount), amount_bin).when(amount.isNotNull(), -1),
    }
    binned = payments.select(
        *keys, *(value.cast("string").alias(feature) for feature, value in bins.items())
    )
    return (
        binned.unpivot(list(keys), list(bins), "feature", "bin")
        .groupBy(*keys, "feature", "bin")
        .count()
    )


def _psi_terms(count: Column) -> dict[str, Column]:
    """Return the contribution of a bin with `count` messages to each of the four sums that make up the PSI."""
    observed = count + _SMOOTHING
    expected = zeroifnull("archived") + _SMOOTHING
    return {
        "new": observed,
        "old": expected,
        "new_ratio": observed * ln(observed / expected),
        "old_ratio": expected * ln(observed / expected),
    }


def compute_daily_drift(archive: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per UTC arrival date and feature.

    Returns the `messages` count, the count in bins `unseen` in the archive, and the PSI as `stability_index`.

    The PSI is the sum of (p - q) ln(p / q) over the proportions of all bins in either distribution. Both sets of
    proportions sum to one, so the log ratio can use counts instead. Each day starts from the archive's sums for
    an empty day and adjusts them for its observed bins, which avoids a cross join of days and bins.
    """
    deciles = _compute_deciles(archive)
    expected = materialize(
        _count_by_bin(archive, deciles).withColumnRenamed("count", "archived")
    )
    observed = _count_by_bin(
        payments.withColumn("arrival_date", utc_date("arrived_at")),
        deciles,
        "arrival_date",
    )
    is_known_bin = col("archived").isNotNull()
    empty_terms = _psi_terms(lit(0))
    observed_terms = _psi_terms(col("count"))

    empty_day_sums = expected.groupBy("feature").agg(
        *(F.sum(term).alias(f"quiet_{name}") for name, term in empty_terms.items())
    )
    daily_adjustments = (
        join_null_safe(observed, expected, ["feature", "bin"], "left")
        .groupBy("arrival_date", "feature")
        .agg(
            F.sum("count").alias("messages"),
            F.sum(when(is_known_bin, 0).otherwise(col("count"))).alias("unseen"),
            *(
                F.sum(
                    observed_terms[name]
                    - when(is_known_bin, empty_terms[name]).otherwise(0)
                ).alias(name)
                for name in observed_terms
            ),
        )
    )
    sums = {name: col(name) + zeroifnull(f"quiet_{name}") for name in observed_terms}
    psi = greatest(
        sums["new_ratio"] / sums["new"] - sums["old_ratio"] / sums["old"], lit(0.0)
    )
    # Safe to broadcast: the empty-day sums have one row per feature.
    joined = daily_adjustments.join(broadcast(empty_day_sums), "feature", "left")
    return joined.select(
        "arrival_date", "feature", "messages", "unseen", psi.alias("stability_index")
    )
