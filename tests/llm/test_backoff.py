"""Test the sharded backoff automaton against the textbook recursion over raw n-gram counts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    lower_words,
)
from txrisk.llm.backoff import Smoothing, score_texts
from txrisk.llm.word_blocks import BlockLayout

BEGIN, END = object(), object()


class ReferenceModel:
    def __init__(self, texts: list[str | None], smoothing: Smoothing):
        self.rule, self.counts = smoothing, Counter()
        for tokens in map(self.tokens, texts):
            for order in range(1, smoothing.order + 1):
                self.counts.update(
                    tokens[start : start + order]
                    for start in range(len(tokens) - order + 1)
                )
        unigram_counts = [
            count
            for ngram, count in self.counts.items()
            if len(ngram) == 1 and ngram != (BEGIN,)
        ]
        self.total = sum(unigram_counts)
        self.mass = sum(unigram_counts) + len(unigram_counts) + 1

    @staticmethod
    def tokens(text: str | None) -> tuple:
        return (BEGIN, *lower_words(text), END)

    def probability(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.mass
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        weight = self.rule.strength * context_count**self.rule.growth
        return (
            (self.counts[ngram] + weight * backoff_prob) / (context_count + weight)
            if context_count
            else backoff_prob
        )

    def scores(self, text: str | None) -> dict:
        tokens = self.tokens(text)
        ngrams = [
            tokens[max(end - self.rule.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": self.total,
            "base_score": sum(
                math.log10(self.probability(ngram[-1:])) for ngram in ngrams
            ),
            "score": sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize(
    ("order", "layout"),
    [(1, BlockLayout()), (3, BlockLayout(2_000, 9_000)), (4, BlockLayout())],
)
def test_scores_match_reference_for_any_block_layout(spark, order, layout):
    rng = random.Random(order)
    smoothing = Smoothing(order)
    vocabulary = ["a", "A", "b", "É", "é", "</s>", *map(str, range(40))]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(vocabulary, weights, k=rng.randrange(300)))
            for _ in range(40)
        ),
    ]
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 3], smoothing
    )

    actual = collect_sorted_by_id(
        score_texts(
            create_documents_df(spark, texts), col("doc_id") % 3 > 0, smoothing, layout
        )
    )
    assert [(row.pop("doc_id"), row.pop("trained")) for row in actual] == [
        (n, n % 3 > 0) for n in range(len(texts))
    ]
    assert actual == [pytest.approx(model.scores(text), rel=1e-9) for text in texts]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "b b a", ""], Smoothing())
    for history in [(), (BEGIN,), ("a", "b"), ("c", "b"), ("never", "seen")]:
        assert sum(
            model.probability((*history, word))
            for word in ("a", "b", "c", END, "unknown")
        ) == pytest.approx(1)


def test_counts_duplicate_and_null_id_rows_and_ignores_extra_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a b", 0), (1, "a b", 0), (None, "a", 0)],
        "doc_id long, text string, block int",
    )
    actual = collect_sorted_by_id(score_texts(docs, lit(True), Smoothing(order=2)))
    counts = [(row["doc_id"], row["n_tokens"], row["train_tokens"]) for row in actual]
    assert counts == [(1, 3, 8), (1, 3, 8), (None, 2, 8)]


def test_log_probability_is_zero_without_training_data(spark):
    (row,) = collect_sorted_by_id(
        score_texts(create_documents_df(spark, ["a b"]), lit(None).cast("boolean"))
    )
    assert (row["n_known"], row["train_tokens"], row["base_score"], row["score"]) == (
        0,
        0,
        0,
        0,
    )
