"""Fraud rings: cardholders linked by high-value charges with the same amount, merchant category, country and window."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from txrisk.functions.clock import window_start
from txrisk.functions.money import is_finite
from txrisk.functions.predicates import all_not_null, is_high_value, has_multiple_values
from txrisk.operators.components import connected_components
from txrisk.operators.deliveries import (
    CONTENT_COLUMNS,
    get_first_deliveries,
    get_latest_labels,
)
from txrisk.operators.skew import SaltedFrame
from txrisk.policy import DEFAULT_POLICY, Policy
from txrisk.session import cached
from txrisk.storage import ScratchTable, materialize


def find_shared_charges(
    history: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per cardholder and shared `charge`, with the charge's minimum user id as `hub`.

    A charge shared by n cardholders produces n rows; it is never expanded into cardholder pairs.
    """
    time_bucket = window_start("event_time", policy.travel_span).alias("slot")
    charges = materialize(
        get_first_deliveries(history, *CONTENT_COLUMNS)
        .filter(
            all_not_null("user_id", "merchant_category", "location")
            & is_high_value(policy)
            & is_finite(col("amount"))
        )
        .select(
            "user_id",
            struct("amount", "merchant_category", "location", time_bucket).alias(
                "charge"
            ),
        )
        .distinct()
    )
    charge_hubs = charges.groupBy("charge").agg(
        when(has_multiple_values("user_id"), F.min("user_id")).alias("hub")
    )
    return materialize(
        SaltedFrame(charges, ["charge"], "user_id").join(
            charge_hubs.filter(all_not_null("hub"))
        )
    )


def find_fraud_rings(charges: DataFrame) -> DataFrame:
    """Find connected components in the output of `find_shared_charges`, using the minimum user id as `ring_id`."""
    members = connected_components(charges.select("user_id", "hub")).toDF(
        "user_id", "ring_id"
    )
    ring_sizes = members.groupBy("ring_id").agg((F.count("*") + 1).alias("ring_size"))
    roots = ring_sizes.select(col("ring_id").alias("user_id"), "ring_id", "ring_size")
    return roots.unionByName(
        SaltedFrame(members, ["ring_id"], "user_id").join(ring_sizes)
    )


def get_confirmed_fraud_users(
    history: DataFrame, labels: DataFrame, min_frauds: int = 2
) -> DataFrame:
    """Return cardholders with at least `min_frauds` transactions whose latest label is fraud."""
    fraud_df = get_first_deliveries(history, "user_id").join(
        get_latest_labels(labels).filter("is_fraud"), "transaction_id"
    )
    fraud_counts = fraud_df.filter(all_not_null("user_id")).groupBy("user_id").count()
    return fraud_counts.filter(col("count") >= min_frauds).select("user_id")


def compute_hop_distances(charges: DataFrame, seed_users: DataFrame) -> DataFrame:
    """Return the nearest seed user and the distance in `hops` for each cardholder from `find_shared_charges`.

    Runs a multi-source breadth-first search from `seed_users` with no depth limit. Visited charges are
    pruned, so each iteration reads only the remaining edges.
    """
    nearest_user = F.min("nearest_user_id").alias("nearest_user_id")
    linked_users = charges.select("user_id").distinct()
    seeds = linked_users.join(seed_users, "user_id", "left_semi").withColumn(
        "nearest_user_id", col("user_id")
    )
    visited = ScratchTable(seeds.withColumn("hops", lit(0)))
    edges = ScratchTable(
        SaltedFrame(charges.drop("hub"), ["user_id"], "charge").join(
            visited.rows.drop("hops"), "left"
        )
    )

    for hops in count(1):
        visited_charges = (
            edges.rows.filter(all_not_null("nearest_user_id"))
            .groupBy("charge")
            .agg(nearest_user)
        )
        unvisited = edges.rows.filter(~all_not_null("nearest_user_id")).drop(
            "nearest_user_id"
        )
        by_charge = SaltedFrame(unvisited, ["charge"], "user_id")
        with cached(
            by_charge.join(visited_charges).groupBy("user_id").agg(nearest_user)
        ) as frontier:
            if not frontier.count():
                break
            visited.append(frontier.withColumn("hops", lit(hops)))
            remaining_edges = SaltedFrame(
                by_charge.join(visited_charges, "left_anti"),
                ["user_id"],
                "charge",
                like=unvisited,
            )
            edges = edges.replaced_by(remaining_edges.join(frontier, "left"))
    edges.remove()
    return linked_users.join(visited.rows, "user_id", "left").select(
        "user_id", "hops", "nearest_user_id"
    )
