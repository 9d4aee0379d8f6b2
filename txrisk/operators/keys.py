"""Null-safe helpers for deduplicating, joining and filtering by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, min_by, struct, xxhash64

from txrisk.operators.skew import is_broadcastable

# Broadcasting 8-byte hashes of this many keys takes a few tens of megabytes.
MAX_BROADCAST_KEYS = 1_000_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`. Each task shuffles only one row per key."""
    non_key_struct = struct(*(column for column in df.columns if column not in keys))
    first_rows = df.groupBy(*keys).agg(
        min_by(non_key_struct, struct(*order_by)).alias("_first")
    )
    return first_rows.select(
        *(column if column in keys else f"_first.{column}" for column in df.columns)
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left or left anti join on `keys` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_batch_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in `stored` whose `key` appears in `batch`. `batch` should be cached.

    A small batch is broadcast as key hashes, so the stored table is scanned but not shuffled. If `stored` is
    broadcastable or the batch exceeds `MAX_BROADCAST_KEYS` rows, all filtering is left to the downstream join.
    """
    if is_broadcastable(stored) or batch.count() > MAX_BROADCAST_KEYS:
        return stored
    key_hashes = broadcast(batch.select(xxhash64(key).alias("_hash")))
    return stored.join(key_hashes, xxhash64(key) == col("_hash"), "left_semi")
