"""Approximate distinct counts, quantiles and heavy hitters from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    nth_value,
    percentile_approx,
    when,
    xxhash64,
    zeroifnull,
)

from txrisk.functions.clock import DAY, REPORT_PERIOD, window_start
from txrisk.functions.money import is_finite
from txrisk.functions.predicates import all_not_null, is_high_value
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.schemas import LONG_TYPE, STRING_TYPE, schema

QUANTILES = (0.5, 0.9, 0.95, 0.99, 0.999)

# Counters for the most frequent cardholders. The row with a null `user_id` holds the exact total row count.
USER_COUNTERS_SCHEMA = schema(user_id=STRING_TYPE, count=LONG_TYPE)


def build_user_sketches(landed_df: DataFrame, precision: int = 14) -> DataFrame:
    """Build one HyperLogLog `sketch` of cardholders per table and report period (8 kB and 0.8% error by default)."""
    # Hash the ids first, because the sketch ignores empty strings.
    return (
        landed_df.filter(all_not_null("user_id", "created_at"))
        .groupBy(
            "source", window_start("created_at", REPORT_PERIOD).alias("window_start")
        )
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("user_id"), precision).alias("sketch"),
        )
    )


def estimate_distinct_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cardholders per window, per day and overall by merging the output of `build_user_sketches`."""
    sketches_by_grain = sketches.withColumn(
        "day", window_start("window_start", DAY)
    ).selectExpr(
        "*",
        "stack(3, 'window', window_start, 'day', day, 'all', NULL) AS (grain, period_start)",
    )
    return sketches_by_grain.groupBy("source", "grain", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("users"),
    )


def estimate_amount_quantiles(
    payments: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    quantiles: Sequence[float] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate quantiles of finite amounts per merchant category, with a relative rank error of at most 1 / `accuracy`."""
    category_stats = (
        payments.filter(is_finite(col("amount")))
        .groupBy("merchant_category")
        .agg(
            count("*").alias("row_count"),
            count_if(is_high_value(policy)).alias("above_limit"),
            percentile_approx("amount", list(quantiles), accuracy).alias("amounts"),
        )
    )
    quantile_amounts = explode(map_from_arrays(lit(list(quantiles)), "amounts")).alias(
        "quantile", "amount"
    )
    exploded = category_stats.select("*", quantile_amounts)
    return exploded.select(
        "merchant_category", "quantile", "row_count", "above_limit", "amount"
    )


def update_user_counters(
    counters: DataFrame, payments: DataFrame, capacity: int
) -> DataFrame:
    """Merge payments into a Misra-Gries summary that tracks at most `capacity` cardholders.

    Regardless of order and batching, counters never overestimate, and they underestimate by at most
    total / (`capacity` + 1) (Agarwal et al., "Mergeable Summaries").
    """
    batch_counts = payments.filter(all_not_null("user_id")).rollup("user_id").count()
    merged = (
        counters.unionByName(batch_counts)
        .groupBy("user_id")
        .agg(F.sum("count").alias("count"))
    )
    # The total row, the retained counters and the largest evicted one, whose count is subtracted from each user counter.
    row_limit = capacity + 2
    order = [desc("count"), asc_nulls_first("user_id")]
    global_window = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    decrement = zeroifnull(
        when(all_not_null("user_id"), nth_value("count", row_limit).over(global_window))
    )
    return (
        merged.orderBy(*order)
        .limit(row_limit)
        .withColumn("count", col("count") - decrement)
        .filter("count > 0")
    )


def find_heavy_hitters(counters: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return cardholders whose counter, a lower bound on their row count, exceeds `min_share` of all rows."""
    total_rows = (
        counters.filter(~all_not_null("user_id")).select(F.max("count")).scalar()
    )
    user_counters = counters.filter(all_not_null("user_id"))
    estimates = user_counters.select(
        "user_id", col("count").alias("estimated_rows"), total_rows.alias("total_rows")
    )
    return estimates.filter(col("estimated_rows") > min_share * col("total_rows"))
