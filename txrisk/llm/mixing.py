"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size in the mix divided by its current size. Each of its documents is
emitted a Poisson-distributed number of times with that mean, which handles both downsampling and upsampling
without ordering or ranking rows within a source. All randomness is hash-based, so reruns produce the same mix.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from txrisk.operators.skew import SaltedFrame
from txrisk.storage import ScratchTable

# Above this rate a small source could skew its few tasks, so copies are first repartitioned in chunks of this size.
_RUN = 32


@dataclass(frozen=True)
class Mixture:
    """The share of each source in the mix, and the mix size as a multiple (`epochs`) of the corpus size.

    Shares are proportional to `weights`: unlisted sources get zero weight, and the key None matches rows with a
    null source. Without `weights` they are proportional to size ** `temperature`, which favours small sources
    when `temperature` is below 1.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= value < math.inf
            for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError("weights and epochs must be finite and not negative")

    def weight(self, source: Column, size: Column) -> Column:
        if self.weights is None:
            return F.pow(size, self.temperature)
        named_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        lookup = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        ).cast("map<string, double>")
        return when(source.isNull(), float(self.weights.get(None, 0))).otherwise(
            coalesce(lookup[source], lit(0))
        )


def compute_source_rates(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return the `size`, `target_share` and sampling `rate` of each `source`.

    A document's size is its character count plus one separator. The shares of the sources present sum to 1.
    """
    size = F.sum(coalesce(length("text"), lit(0)) + 1).alias("size")
    sizes_df = docs.groupBy(col("source").cast("string").alias("source")).agg(size)
    table = ScratchTable(
        sizes_df.withColumn("weight", mixture.weight(col("source"), col("size")))
    )
    total_size, total_weight = table.rows.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1)
    rate = share * (mixture.epochs * (total_size or 0)) / col("size")
    return table.replaced_by(
        table.rows.select(
            "source", "size", share.alias("target_share"), rate.alias("rate")
        )
    ).rows


def _hash_to_uniform(hash_col: Column) -> Column:
    return (shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def poisson_quantile(rate: Column, probability: Column) -> Column:
    """Return the smallest count at which the CDF of a Poisson distribution with mean `rate` reaches `probability`.

    Only counts within nine standard deviations plus a margin are evaluated; the remaining mass is below double
    precision. Masses are relative to that of the first count, since exp(-rate) underflows for large rates.
    """
    spread = 9 * sqrt(rate)
    min_count = greatest(floor(rate - spread), lit(0))
    counts = sequence(min_count + 1, ceil(rate + spread) + 12)

    def accumulate_cdf(target_mass: Column) -> Column:
        def merge(acc: Column, count: Column) -> Column:
            total = acc["total"] + acc["mass"]
            num_below = acc["below"] + (total < acc["goal"]).cast("long")
            return make_state(acc["goal"], acc["mass"] * rate / count, total, num_below)

        return aggregate(
            counts, make_state(target_mass, lit(1.0), lit(0.0), min_count), merge
        )

    def make_state(*fields: Column) -> Column:
        return struct(
            *(
                field.alias(name)
                for field, name in zip(fields, ("goal", "mass", "total", "below"))
            )
        )

    return accumulate_cdf(probability * accumulate_cdf(lit(0.0))["total"])["below"]


def _with_counts(docs: DataFrame, rates_df: DataFrame, seed: int) -> DataFrame:
    """Return the sampled rows with a per-row `seed` and copy `count`. Input columns are renamed `_0`, `_1`, etc."""
    # Wrap the join key in a struct so that null sources match each other.
    join_key = struct(col("source").cast("string").alias("source")).alias("origin")
    row_seed = xxhash64(
        lit(seed), coalesce(col("doc_id").cast("string"), "text")
    ).alias("seed")
    positional_cols = [f"_{i}" for i in range(len(docs.columns))]
    keyed_df = docs.select("*", join_key, row_seed).toDF(
        *positional_cols, "origin", "seed"
    )
    joined_df = SaltedFrame(keyed_df, ["origin"], "seed").join(
        rates_df.select(join_key, "rate")
    )
    # Emit the count from a generator so that it is computed once and not re-evaluated by the filter.
    count = explode(array(poisson_quantile(col("rate"), _hash_to_uniform(col("seed")))))
    return joined_df.select(*positional_cols, "seed", count.alias("count")).filter(
        "count > 0"
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), numbered: bool = True
) -> DataFrame:
    """Replicate each row of `docs` by its sampled count and shuffle the result across and within partitions.

    With `numbered`, adds `copy` (zero-based per document) and `shuffle_key`, which can be sorted on to restore
    the order.

    Rows with a null source are treated as a separate source, and null text is treated as empty. The count is
    seeded by the id, or by the text if the id is null, so duplicate rows get the same count. If every source
    present has zero weight, the result is empty.
    """
    rates_df = compute_source_rates(docs, mixture)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_start = explode(sequence(lit(0), col("count") - 1, lit(_RUN)))
    chunks_df = _with_counts(docs, rates_df, mixture.seed).withColumn(
        "first", chunk_start
    )
    if not rates_df.filter(col("rate") > _RUN).isEmpty():
        chunks_df = chunks_df.repartition(num_partitions, "seed", "first")
    copies_df = chunks_df.withColumn(
        "copy", explode(sequence("first", least(col("first") + _RUN, "count") - 1))
    )
    keyed_df = copies_df.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("seed", "copy"))
    )

    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass to find the bounds.
    partitioned_df = keyed_df.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    added_cols = ["copy", "shuffle_key"] if numbered else []
    original_cols = (
        col(f"_{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in added_cols
    )
    return partitioned_df.sortWithinPartitions("shuffle_key").select(
        *original_cols, *added_cols
    )
