"""Tests for the quality rules, the line-level CRF and the sampling of their training data."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    junk,
    labels,
    prose,
    words,
)
from txrisk.llm import line_quality, quality_rules
from txrisk.llm.training import SampleLimits, labelled_sample, minimise


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    label_values = [int(i % 4 > 0) for i in range(120)]
    return create_documents_df(
        spark, [prose(rng) if label else junk(rng) for label in label_values]
    ), labels(spark, label_values)


@pytest.fixture(scope="module")
def regression(examples):
    return quality_rules.fit_regression(*examples)


@pytest.fixture(scope="module")
def field(examples):
    return line_quality.fit_crf(*examples)


@pytest.fixture(scope="module")
def unseen(spark):
    rng = random.Random(2)
    return create_documents_df(
        spark,
        [generate_text(rng) for _ in range(20) for generate_text in (junk, prose)],
    )


def counts_by_hand(text: str | None) -> dict:
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_counts_match_reference(spark, regression):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices("ab é#<\n\t", k=rng.randrange(400))) for _ in range(100)
    ]
    half_repeated = " ".join(map(str, [*range(25), *range(25), *range(100, 150)]))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        half_repeated,
        half_repeated.removesuffix(" 149"),
    ]
    rows = collect_sorted_by_id(
        quality_rules.apply_rules(create_documents_df(spark, texts), regression)
    )
    assert [{name: row[name] for name in counts_by_hand("")} for row in rows] == list(
        map(counts_by_hand, texts)
    )
    assert [row["base_failed"] for row in rows[-2:]] == [False, True]
    assert all(
        0 <= row["probability"] <= 1 and not (row["base_failed"] and row["kept"])
        for row in rows
    )


def test_regression_classifies_unseen_junk_and_prose(unseen, regression):
    rows = collect_sorted_by_id(quality_rules.apply_rules(unseen, regression))
    assert [row["probability"] > 0.5 for row in rows] == [False, True] * 20
    assert [row["grade"] for row in rows] == ["rejected", "high"] * 20


def test_probabilities_are_calibrated_on_noisy_labels(spark):
    rng = random.Random(4)
    docs = create_documents_df(spark, [prose(rng) for _ in range(300)])
    model = quality_rules.fit_regression(
        docs, labels(spark, [int(i % 10 < 7) for i in range(200)])
    )
    unlabelled_rows = collect_sorted_by_id(quality_rules.apply_rules(docs, model))[200:]
    assert np.mean([row["probability"] for row in unlabelled_rows]) == pytest.approx(
        0.7, abs=0.05
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(5)
    chain_lengths = np.array([1, 0, 7, 2, 0, 5])
    log_odds = rng.normal(0, 4, chain_lengths.sum())
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for chain_log_odds in np.split(log_odds, np.cumsum(chain_lengths)[:-1]):
        paths = np.array(
            list(itertools.product((0, 1), repeat=len(chain_log_odds))), int
        )
        weights = np.exp(
            paths @ chain_log_odds
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            weights[:, None] / weights.sum(),
        )
    result = line_quality.forward_backward(log_odds, transitions, chain_lengths)
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected)


def test_crf_filter_keeps_unseen_prose_and_drops_junk(unseen, field):
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(line_quality.filter_by_quality(unseen, field))
    ] == list(range(1, 40, 2))


def test_lines_are_scored_individually_and_weighted_by_length(spark, field):
    rng = random.Random(6)
    text = "\n".join([prose(rng, lines=3), junk(rng, lines=2), prose(rng, lines=3)])
    (row,) = collect_sorted_by_id(
        line_quality.score_quality(create_documents_df(spark, [text]), field)
    )
    assert [round(score) for score in row["line_scores"]] == [1, 1, 1, 0, 0, 1, 1, 1]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=list(map(len, text.split("\n"))))
    )


def test_scoring_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, field, regression
):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"score": lit("old"), "kept": lit("old"), "other": lit(1)}
    )
    rows = collect_sorted_by_id(
        quality_rules.apply_rules(line_quality.score_quality(docs, field), regression)
    )
    scores = [row["score"] for row in rows]
    assert scores[:4] == [0] * 4 and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert {(row["kept"], row["other"]) for row in rows} == {(False, 1)}


def test_sample_excludes_invalid_labels_and_duplicates(spark):
    docs = create_documents_df(
        spark, ["copy", "copy", "disputed", "undecided", None, "out of range"]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (5, 7),
        (99, 1),
        (None, 1),
    ]
    with labelled_sample(
        docs,
        spark.createDataFrame(label_rows, "doc_id long, label int"),
        SampleLimits(99, 999),
    ) as sample_df:
        assert sorted((row.text, row.label) for row in sample_df.collect()) == [
            ("", 0),
            ("copy", 1),
        ]


@pytest.mark.parametrize(
    ("bound", "expected"),
    [
        (SampleLimits(7, 999), 7),
        (SampleLimits(99, 95), 9),
        (SampleLimits(99, 999, 45), 11),
    ],
)
def test_sample_respects_all_limits(spark, bound, expected):
    docs = create_documents_df(spark, [f"{i:08}\n\n" for i in range(40)])
    with labelled_sample(docs, labels(spark, [1] * 40), bound) as sample_df:
        assert sample_df.count() == expected


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1, 30, 900])
    optimum = np.array([3, -2, 0.5])
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), 3
    )
    np.testing.assert_allclose(solution, optimum, atol=1e-3)
