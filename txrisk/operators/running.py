"""Running aggregates over ordered rows that stay parallel with skewed keys or no partition key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    zeroifnull,
)

from txrisk.operators.keys import join_null_safe
from txrisk.operators.skew import SLICE_COLUMN, slice_hot_keys
from txrisk.storage import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate computed per slice, with a function that merges in the partial result from other slices."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    frame_end: int = -1

    def over(self, value: Column | str, window: WindowSpec) -> Column:
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, self.frame_end)
        )


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum `value` over the key's preceding rows, or return 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda carry, local: zeroifnull(carry) + zeroifnull(local)
    )


def max_before(value: Column | str) -> RunningAggregate:
    """Take the maximum over the key's preceding rows. A struct led by the sort columns yields the previous row."""
    return RunningAggregate(value, F.max, greatest)


def min_before(value: Column | str) -> RunningAggregate:
    """Take the minimum over the key's preceding rows."""
    return RunningAggregate(value, F.min, least)


def sum_overall(value: Column | str) -> RunningAggregate:
    """Sum `value` over all rows of the key."""
    return RunningAggregate(value, F.sum, coalesce, Window.unboundedFollowing)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add `aggregates` as columns, equivalent to a window partitioned by `keys` and sorted ascending by `order`.

    Hot keys are split into slices. Each slice is its own window partition and receives the partial
    aggregates of the other slices as one broadcast row. `rows` is scanned up to three times and shuffled
    once, so materialize it first if it is expensive to compute.
    """
    sliced = slice_hot_keys(rows, keys, order)
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    result = sliced.rows.withColumns(
        {name: agg.over(agg.value, slice_window) for name, agg in aggregates.items()}
    )
    carry_cols = dict.fromkeys(aggregates, lit(None))

    if sliced.busy is not None:
        slice_partials = sliced.busy.groupBy(*keys, SLICE_COLUMN).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        carry_df = slice_partials.select(
            *keys,
            SLICE_COLUMN,
            *(
                agg.over(name, key_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
        result = join_null_safe(
            result, broadcast(carry_df), [*keys, SLICE_COLUMN], "left"
        )
        carry_cols = {name: col(f"_carried_{name}") for name in aggregates}

    merged_cols = (
        agg.merge(carry_cols[name], col(name)).alias(name)
        for name, agg in aggregates.items()
    )
    return result.select(*rows.columns, *merged_cols)


def compute_value_ranks(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per key and distinct value, with the counts needed for exact percentiles.

    `copies` counts the key's rows with that value, `below` those with a smaller value, and `total` all of them.
    """
    value_counts = materialize(
        rows.groupBy(*keys, value).agg(count("*").alias("copies"))
    )
    return with_running_aggregates(
        value_counts,
        keys,
        [value],
        below=sum_before("copies"),
        total=sum_overall("copies"),
    )
