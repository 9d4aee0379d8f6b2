"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit

from tests.compare import collect_dicts, collect_tuples
from txrisk.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_quantile,
    compute_source_rates,
)


@pytest.fixture(scope="module")
def docs(spark):
    source_expr = "CASE WHEN id < 9000 THEN 'hot' WHEN id < 9900 THEN 'long' WHEN id < 9990 THEN 'unwanted' END AS source"
    return spark.range(10_000).selectExpr(
        "id AS doc_id", source_expr, "repeat('x', if(source = 'long', 39, 9)) AS text"
    )


def reference_quantile(rate: float, probability: float) -> int:
    pmf = (
        math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else 1
        for k in count()
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


def test_poisson_quantile_matches_reference(spark):
    rates = (0.0, 1e-6, 0.3, 1.0, 7.5, 90.0, 2000.0)
    probabilities = (1e-9, 0.01, 0.37, 0.5, 0.93, 1 - 1e-9)
    cases = [(rate, probability) for rate in rates for probability in probabilities]
    quantiles_df = spark.createDataFrame(cases, "rate double, p double").select(
        poisson_quantile(col("rate"), col("p"))
    )
    assert collect_tuples(quantiles_df) == [
        (reference_quantile(*case),) for case in cases
    ]


def test_mix_matches_target_shares_and_size(docs, as_if_large):
    mixed_df = mix_sources(
        docs, Mixture({"hot": 1, "long": 2, None: 1, "absent": 5}, epochs=2)
    )
    size_by_source = dict(
        collect_tuples(mixed_df.groupBy("source").agg(F.sum(length("text") + 1)))
    )
    assert size_by_source == pytest.approx(
        {"hot": 63_500, "long": 127_000, None: 63_500}, rel=0.05
    )
    copy_stats_df = mixed_df.groupBy("doc_id").agg(
        F.count("*").alias("n"), count_distinct("copy").alias("k"), F.max("copy")
    )
    assert all(
        n_rows == n_distinct == max_copy + 1
        for _, n_rows, n_distinct, max_copy in collect_tuples(copy_stats_df)
    )


def test_temperature_flattens_source_shares(docs):
    shares = dict(
        collect_tuples(
            compute_source_rates(docs, Mixture(temperature=0.5)).select(
                "source", "target_share"
            )
        )
    )
    assert shares["hot"] == pytest.approx(10 * shares["unwanted"]) and sum(
        shares.values()
    ) == pytest.approx(1)


def test_copy_counts_are_poisson_and_order_depends_only_on_seed(docs):
    def collect_shuffle_order(df, seed: int) -> list[tuple]:
        return collect_tuples(
            mix_sources(df, Mixture(temperature=1, seed=seed)).select(
                "shuffle_key", "doc_id"
            )
        )

    order = collect_shuffle_order(docs, 0)
    assert (
        order
        == sorted(order)
        == collect_shuffle_order(docs.repartition(7), 0)
        != collect_shuffle_order(docs, 1)
    )
    histogram = Counter(Counter(doc_id for _, doc_id in order).values())
    assert [histogram[k] / 10_000 for k in (1, 2, 3)] == pytest.approx(
        [0.368, 0.184, 0.061], abs=0.015
    )


def test_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (None, None, None),
        (1, "", "a"),
        (1, "", "a"),
        (None, "long " * 100_000, "b"),
    ]
    extra_columns = {
        name: lit(name) for name in ("row", "rate", "count", "seed", "copy")
    }
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).withColumns(extra_columns)
    mixture = Mixture(temperature=1, epochs=20)
    unnumbered_df = mix_sources(docs, mixture, numbered=False)
    assert unnumbered_df.columns == docs.columns and set(
        collect_tuples(unnumbered_df)
    ) == set(collect_tuples(docs))
    assert sum(
        row["copy"] == 0 for row in collect_dicts(mix_sources(docs, mixture))
    ) == len(rows)


def test_empty_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, Mixture({})).isEmpty()
    with pytest.raises(ValueError):
        Mixture({"hot": -1})
