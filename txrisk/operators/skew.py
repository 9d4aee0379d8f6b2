"""Data skew handling: spread the rows of a hot key across multiple tasks.

A corporate card can account for a third of all payments, many of them within minutes. Aggregations tolerate
this thanks to partial aggregation before the shuffle; joins and ordered windows do not. These helpers detect
hot keys from a small sample. The sample only affects partitioning: results never depend on it.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    from_json,
    get,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

SLICE_COLUMN = "_slice"

# With these settings a key is considered hot once it would fill about a third of a shuffle partition by itself.
_SAMPLES_PER_PARTITION = 16
_HOT_KEY_MIN_SAMPLES = 6
_MAX_SAMPLES = 65_536
# The final sample is taken from an initial one whose fraction is derived from the estimated input size. Assuming
# wide rows oversamples that first stage, which is necessary because the planner's estimates ignore filters.
_ASSUMED_ROW_BYTES = 1024
_MIN_SAMPLE_FRACTION = 1 / 2048
_MIN_PARTITION_BYTES = 2**20
# Sampled values are serialized as JSON so that thousands can be passed back to Spark as one lossless, typed literal.
_JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys) if keys else lit(0)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within Spark's auto-broadcast join threshold."""
    threshold = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return _estimate_size_bytes(rows) <= int(number) * 1024 ** "bkmgtp".index(unit)


def _sample_hot_keys(rows: DataFrame, sort_key: Column) -> list[Row]:
    """Sample the `sort_key` struct and return the sorted values, as JSON, whose `key` field is hot.

    Collects at most `_MAX_SAMPLES` rows, regardless of input size.
    """
    conf = rows.sparkSession.conf
    estimated_bytes = _estimate_size_bytes(rows)
    if (
        estimated_bytes < _MIN_PARTITION_BYTES
        and conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    ):
        # AQE would coalesce the partitions of such a small input anyway.
        return []
    sample_size = min(
        _SAMPLES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        _MAX_SAMPLES,
    )
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            sample_size * _ASSUMED_ROW_BYTES / (estimated_bytes + 1),
        ),
    )
    initial_sample = rows.sample(fraction, seed=1).select(
        sort_key.alias("_position"), rand(2).alias("draw")
    )
    # Rebalance first so that the final merge reads a few full partitions instead of one per input file.
    sample = (
        initial_sample.hint("rebalance")
        .orderBy("draw")
        .limit(sample_size)
        .orderBy("_position")
    )
    sampled_rows = sample.select(
        "_position.key", to_json("_position", _JSON_OPTIONS).alias("json")
    ).collect()
    key_counts = Counter(row.key for row in sampled_rows)
    return [row for row in sampled_rows if key_counts[row.key] >= _HOT_KEY_MIN_SAMPLES]


class SaltedFrame:
    """The large side of a many-to-one join on `keys`, with hot keys salted to spread them across tasks.

    `salt_source` names a column that varies within a key. The salt is derived from its hash, so task
    retries partition rows deterministically. If `rows` is expensive to compute, pass a cheaper DataFrame
    with the same keys as `like` to sample for hot keys instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_source: str,
        like: DataFrame | None = None,
    ):
        self._rows = rows
        self._keys = list(keys)
        self._spread_by = salt_source
        self._like = rows if like is None else like

    @cached_property
    def _busy(self) -> Counter[int]:
        sample = _sample_hot_keys(
            self._like, struct(_key_hash(self._keys).alias("key"))
        )
        return Counter(row.key for row in sample)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `lookup`, replicating its hot-key rows for every salt value. Right joins are not supported."""
        if is_broadcastable(lookup) or not self._busy:
            return self._rows.join(lookup, self._keys, how)
        num_salts = when(
            _key_hash(self._keys).isin(list(self._busy)), max(self._busy.values())
        ).otherwise(1)
        salted_rows = self._rows.withColumn(
            "_salt", pmod(F.hash(self._spread_by), num_salts)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_rows.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )


@dataclass(frozen=True)
class SlicedFrame:
    """All `rows` with `SLICE_COLUMN` added, and the hot-key subset as `busy` (None if there are no hot keys).

    There are at most 2 * `_MAX_SAMPLES` slices, so a summary with one row per slice can be broadcast.
    """

    rows: DataFrame
    busy: DataFrame | None


def slice_hot_keys(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SlicedFrame:
    """Range-partition the rows of each hot key by `order` into slices of similar size.

    `SLICE_COLUMN` increases with `order` and is null for all other keys. Rows that tie in `order` share
    a slice, so `order` should end with a tiebreaker column.
    """
    sort_cols = [
        (F.col(col) if isinstance(col, str) else col).alias(f"by_{i}")
        for i, col in enumerate(order)
    ]
    sort_key = struct(_key_hash(keys).alias("key"), *sort_cols)
    sample = _sample_hot_keys(rows, sort_key)
    if not sample:
        return SlicedFrame(rows.withColumn(SLICE_COLUMN, lit(None).cast("int")), None)

    boundaries = [row.json for row in sample]
    is_hot_key = _key_hash(keys).isin(sorted({row.key for row in sample}))
    sliced_rows = _assign_slices(rows, when(is_hot_key, sort_key), boundaries)
    hot_rows = _assign_slices(rows.filter(is_hot_key), sort_key, boundaries)
    return SlicedFrame(
        sliced_rows.withColumn(SLICE_COLUMN, when(is_hot_key, F.col(SLICE_COLUMN))),
        hot_rows,
    )


def _assign_slices(
    rows: DataFrame, sort_key: Column, boundaries: Sequence[str]
) -> DataFrame:
    """Add `SLICE_COLUMN`: the number of `boundaries` (ascending, JSON-encoded) at or below the row's `sort_key`.

    The binary search resolves one bit of the result per projection, which keeps it within Spark's codegen.
    The bits resolved so far select the next boundary to compare against.
    """
    rows = rows.withColumns({"_position": sort_key, SLICE_COLUMN: lit(0)})
    array_type = ArrayType(rows.schema["_position"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = get(
            from_json(lit(f"[{midpoints}]"), array_type, _JSON_OPTIONS), SLICE_COLUMN
        )
        rows = rows.withColumn(
            SLICE_COLUMN,
            2 * F.col(SLICE_COLUMN)
            + when(midpoint <= F.col("_position"), 1).otherwise(0),
        )
    return rows.drop("_position")
