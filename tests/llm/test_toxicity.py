"""The grammar of abusive clauses and the lexicon behind it. All insults and threats are made up for the tests."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    labels,
    prose,
)
from txrisk.llm.queries import TOXICITY_THRESHOLD
from txrisk.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from txrisk.llm.transducers import Transducer


def scores(*texts: str, lexicon: Lexicon = Lexicon()) -> list[float]:
    return lexicon.judge(pa.array(texts)).field("score").to_pylist()


@pytest.mark.parametrize(
    "text",
    [
        "You are an IDIOT.",
        "moron",
        "I'll kill you",
        "We’ll hurt all of them!",
        "It is not raining, you fool",
        "I do not like that idiot",
        "He said hello. You are pathetic.",
        "'loser'",
    ],
)
def test_abusive_clauses_are_toxic(text):
    assert scores(text)[0] >= TOXICITY_THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        "You are not an idiot.",
        "You aren’t a stupid fool",
        "I will never hurt you",
        "This will kill the process",
        "Prices hurt, you know",
        "She said that you are a moron",
        'The word "idiot" is Greek',
        "A foolproof plan",
    ],
)
def test_lexicon_words_in_benign_contexts_are_not_toxic(text):
    assert scores(text)[0] < TOXICITY_THRESHOLD


def test_targets_intensifiers_and_additional_clauses_increase_score():
    actual = scores(
        "fine",
        "a fool",
        "you are a fool",
        "you are a total fool",
        "you total fool; I will hurt you",
    )
    assert actual == sorted(set(actual))


def test_clauses_do_not_span_documents():
    assert scores(
        "not", "fool", "I will kill", "you", "don'", "t fool"
    ) == pytest.approx([0, 0.567, 0, 0, 0, 0.567])


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(1)

    def random_transducer() -> Transducer:
        return Transducer.of(
            lambda state, symbol: (rng.randrange(4), rng.randrange(3), rng.random()),
            0,
            range(3),
        )

    first = random_transducer()
    second = random_transducer()
    symbols = rng.choices(range(3), k=200)
    first_outputs, first_weights = zip(*first.run(symbols))
    expected = [
        (output, first_weight * second_weight)
        for first_weight, (output, second_weight) in zip(
            first_weights, second.run(first_outputs)
        )
    ]
    assert list(first.then(second).run(symbols)) == expected


def test_fit_lexicon_learns_new_stems_overrides_seed_words_and_ignores_cooccurring_words(
    spark,
):
    rng = random.Random(2)
    toxic_texts = [
        f"{prose(rng)} zgrob{suffix} {prose(rng)}"
        for suffix in ("a", "el", "ish", "ok", "un", "y") * 3
    ]
    cooccurrence_texts = [f"{prose(rng)} moron harmless" for _ in range(3)]
    clean_texts = [f"{prose(rng)} jerk chicken" for _ in range(60)]
    lexicon = fit_lexicon(
        create_documents_df(spark, toxic_texts + cooccurrence_texts + clean_texts),
        labels(spark, [1] * 21 + [0] * 60),
    )
    actual = scores(
        "Zgrobnik!",
        "not a zgrobnik",
        "jerk chicken",
        "harmless",
        prose(rng, lines=50),
        lexicon=lexicon,
    )
    assert [score >= TOXICITY_THRESHOLD for score in actual] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_edge_case_rows_score_zero_and_long_texts_are_not_truncated(spark):
    docs = create_documents_df(
        spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "fine " * 300_000 + "you idiot"]
    ).withColumn("score", lit("old"))
    *edge_case_rows, long_text_row = collect_sorted_by_id(
        score_toxicity(docs, Lexicon())
    )
    assert {(row["score"], row["n_clauses"]) for row in edge_case_rows} == {(0, 0)}
    assert long_text_row["score"] > 0.8 and long_text_row["n_clauses"] == 1
