"""Tuning of the high-value limit: threshold sweeps and recommended limits per merchant category."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ln,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from txrisk.functions.money import is_finite
from txrisk.functions.predicates import all_not_null, is_high_value
from txrisk.operators.deliveries import get_first_deliveries, get_latest_labels
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.storage import materialize

# Prevents floating-point error from excluding a value that lies exactly on a trimming bound.
_TOLERANCE = 1e-11


def _highest_step_exceeded(step: int, max_threshold: int) -> Column:
    """Return the largest multiple of `step`, up to `max_threshold`, that `amount` exceeds; negative if `amount` <= 0."""
    amount = col("amount")
    floored = floor(greatest(least(amount, lit(max_threshold)), lit(0)) / step) * step
    return when(amount > floored, floored).otherwise(floored - step).cast("int")


def sweep_thresholds(
    history: DataFrame, step: int = 500, max_threshold: int = 12_000
) -> DataFrame:
    """Count the transactions and cardholders above each threshold, and the transactions exactly equal to it.

    Each transaction is bucketed once, into the `band` of the highest threshold it exceeds.
    """
    amounts = get_first_deliveries(history, "user_id", "amount").filter(
        all_not_null("amount")
    )
    banded = amounts.withColumn(
        "band", greatest(_highest_step_exceeded(step, max_threshold), lit(0))
    )
    per_user = banded.groupBy("user_id", "band").agg(
        count("*").alias("payments"),
        count_if(col("amount") == col("band") + step).alias("on_next"),
    )
    # Each cardholder has at most one row per threshold here and is counted only in their highest band.
    is_top_band = all_not_null("user_id") & (
        col("band") == F.max("band").over(Window.partitionBy("user_id"))
    )
    bands = (
        per_user.withColumn("is_top_band", is_top_band)
        .groupBy("band")
        .agg(
            *(F.sum(name).alias(name) for name in ("payments", "on_next")),
            count_if("is_top_band").alias("users"),
        )
    )

    def sum_where(column: str, condition: str) -> Column:
        return expr(f"zeroifnull(sum({column}) FILTER (WHERE {condition}))")

    threshold_stats = [
        struct(
            lit(threshold).alias("threshold"),
            sum_where("payments", f"band >= {threshold}").alias("flagged"),
            sum_where("on_next", f"band = {threshold - step}").alias("at_threshold"),
            sum_where("users", f"band >= {threshold}").alias("flagged_users"),
        )
        for threshold in range(step, max_threshold + 1, step)
    ]
    return (
        bands.agg(
            array(*threshold_stats).alias("lines"), F.sum("payments").alias("payments")
        )
        .select(inline("lines"), "payments")
        .withColumn("flagged_share", zeroifnull(col("flagged") / col("payments")))
        .drop("payments")
    )


def find_best_thresholds(
    history: DataFrame,
    labels: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    step: int = 50,
    max_threshold: int = 12_000,
) -> DataFrame:
    """Return the threshold with the best F1 for each category with confirmed fraud. Ties go to the largest.

    `f1_at_limit` is the category's F1 at the policy's limit.
    """
    labelled = (
        get_first_deliveries(history, "merchant_category", "amount")
        .filter(all_not_null("merchant_category", "amount"))
        .join(get_latest_labels(labels), "transaction_id")
    )
    bands = labelled.groupBy(
        "merchant_category",
        _highest_step_exceeded(step, max_threshold).alias("threshold"),
    ).agg(
        count("*").alias("reviewed"),
        count_if("is_fraud").alias("frauds"),
        count_if(is_high_value(policy)).alias("flagged_at_limit"),
        count_if(is_high_value(policy) & col("is_fraud")).alias("caught_at_limit"),
    )
    # Empty bands can be skipped: they flag the same rows as the next higher band, which wins the tie.
    category_window = Window.partitionBy("merchant_category")
    cumulative_window = category_window.orderBy(desc("threshold"))
    flagged = F.sum("reviewed").over(cumulative_window)
    f1 = (
        2
        * F.sum("frauds").over(cumulative_window)
        / (flagged + F.sum("frauds").over(category_window))
    )
    candidate = when(
        col("threshold") >= 0,
        struct(f1.alias("f1"), "threshold", flagged.alias("flagged")),
    )
    default_candidate = expr(
        f"named_struct('f1', 0d, 'threshold', {max_threshold // step * step}, 'flagged', 0L)"
    )
    return (
        bands.withColumn("option", candidate)
        .groupBy("merchant_category")
        .agg(
            F.sum("reviewed").alias("reviewed"),
            F.sum("frauds").alias("frauds"),
            greatest(F.max("option"), default_candidate).alias("best"),
            expr(
                "try_divide(2 * sum(caught_at_limit), sum(flagged_at_limit + frauds))"
            ).alias("f1_at_limit"),
        )
        .filter("frauds > 0")
        .select(
            "merchant_category",
            "reviewed",
            "frauds",
            "best.threshold",
            "best.flagged",
            "best.f1",
            "f1_at_limit",
        )
    )


def _trim_once(value_counts: DataFrame, num_stddevs: float) -> DataFrame:
    """Compute each category's weighted moments, trimming bounds and convergence flag (`settled`) for one iteration."""
    # Centre on the previous mean to avoid catastrophic cancellation in the variance.
    centred = col("value") - col("mean")
    mean_shift = F.sum(col("copies") * centred) / F.sum("copies")
    variance = (
        F.sum(col("copies") * centred * centred) / F.sum("copies")
        - mean_shift * mean_shift
    )
    moments = value_counts.groupBy("merchant_category").agg(
        coalesce(F.max("transactions"), F.sum("copies")).alias("transactions"),
        F.sum("copies").alias("kept"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        (F.max("mean") + mean_shift).alias("mean"),
        when(count("*") > 1, num_stddevs * sqrt(greatest(variance, lit(0))))
        .otherwise(0)
        .alias("reach"),
    )
    half_width = col("reach") * (1 + _TOLERANCE)
    bounded = moments.withColumns(
        {
            "low": greatest("least", col("mean") - half_width),
            "high": least("most", col("mean") + half_width),
        }
    )
    return bounded.withColumn(
        "settled", expr("reach = 0 OR (low = least AND high = most)")
    )


def compute_trimmed_limits(
    history: DataFrame, num_stddevs: float = 3, min_transactions: int = 20
) -> DataFrame:
    """Compute a limit per category, `num_stddevs` standard deviations above its mean log amount.

    Outliers are removed iteratively until none remain (sigma clipping). The history is scanned once; each
    iteration runs over the distinct amounts and their counts, for all unconverged categories at once.
    """
    amount = col("amount")
    value_counts = materialize(
        get_first_deliveries(history, "merchant_category", "amount")
        .filter(all_not_null("merchant_category") & (amount > 0) & is_finite(amount))
        .groupBy("merchant_category", ln(amount).alias("value"))
        .agg(count("*").alias("copies"))
    )
    salted_counts = SaltedFrame(value_counts, ["merchant_category"], "value")
    untrimmed = value_counts.withColumns(
        {"mean": lit(0.0), "transactions": lit(None).cast("long")}
    )
    iterations = [
        materialize(
            _trim_once(untrimmed, num_stddevs).filter(
                col("transactions") >= min_transactions
            )
        )
    ]
    while not (unconverged := iterations[-1].filter("NOT settled")).isEmpty():
        inliers = salted_counts.join(unconverged).filter("value BETWEEN low AND high")
        iterations.append(materialize(_trim_once(inliers, num_stddevs)))

    converged = [
        state.filter("settled").withColumn("rounds", lit(iteration))
        for iteration, state in enumerate(iterations)
    ]
    return reduce(DataFrame.unionByName, converged).selectExpr(
        "merchant_category",
        "transactions",
        "rounds",
        "kept",
        "exp(mean) AS typical_amount",
        "exp(mean + reach) AS amount_limit",
    )
