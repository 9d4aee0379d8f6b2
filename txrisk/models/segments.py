"""Cardholder segmentation by transaction frequency, amount and time of day."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, lit, ln, stddev_pop

from txrisk.functions.predicates import all_not_null
from txrisk.models.behaviour import is_night
from txrisk.storage import materialize

_USERS_PER_TASK = 250_000
_MIN_TASKS = 8
# Features are rounded so that floating-point summation order across tasks cannot change the clusters.
_DIGITS = 9


def build_spending_profiles(
    valid_transactions: DataFrame, min_transactions: int = 3
) -> DataFrame:
    """Return the transaction count, mean log amount and night-time share per cardholder.

    Only positive amounts with an event time count. Cardholders with fewer than `min_transactions` are dropped.
    """
    return (
        valid_transactions.filter(
            all_not_null("user_id", "event_time") & (col("amount") > 0)
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("transactions"),
            avg(ln("amount")).alias("mean_log_amount"),
            (count_if(is_night()) / count("*")).alias("night_share"),
        )
        .filter(col("transactions") >= min_transactions)
    )


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    return (
        F.round((feature - mean) / stddev, _DIGITS)
        if round(stddev, _DIGITS)
        else lit(0.0)
    )


def with_segments(
    profiles: DataFrame, num_segments: int = 4, seed: int = 1, max_iter: int = 100
) -> DataFrame:
    """Add `segment`, each profile's k-means cluster. The three features are standardised to weigh equally.

    Runs until convergence or for `max_iter` iterations. Either way, each profile is assigned its nearest centroid.
    """
    profiles = materialize(profiles)
    features = [ln("transactions"), col("mean_log_amount"), col("night_share")]
    num_users, *feature_stats = profiles.agg(
        count("*"), *(array(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    if not num_users:
        return profiles.withColumn("segment", lit(0))

    scaled_features = array(
        *(
            _standardise(feature, *stats)
            for feature, stats in zip(features, feature_stats)
        )
    )
    # Spark's k-means fails if there are fewer distinct points than clusters.
    num_segments = (
        profiles.select(scaled_features).distinct().limit(num_segments).count()
    )
    if num_segments == 1:
        return profiles.withColumn("segment", lit(0))

    vectorised = profiles.withColumn("features", array_to_vector(scaled_features))
    # Initialisation samples per partition, so reproducible results need deterministic partitioning and row order.
    num_partitions = max(_MIN_TASKS, math.ceil(num_users / _USERS_PER_TASK))
    repartitioned = vectorised.repartition(
        num_partitions, "user_id"
    ).sortWithinPartitions("user_id")
    model = KMeans(
        k=num_segments, seed=seed, maxIter=max_iter, tol=5e-3, predictionCol="segment"
    ).fit(repartitioned)
    return model.transform(vectorised).drop("features")
