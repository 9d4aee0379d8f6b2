"""Tests for language identification with hyperdimensional profiles."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_documents_df,
    prose,
)
from txrisk.llm.language import (
    Encoder,
    fit_profiles,
    identify_language,
    filter_by_language,
)


@pytest.fixture(scope="module")
def known(spark):
    rng = random.Random(1)
    rows = [(lang, prose(rng, lang)) for lang in SYLLABLES for _ in range(10)]
    rows += [(None, "no language"), ("dd", None), ("ee", "123")]
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(known):
    return fit_profiles(known)


def test_encoding_is_sum_of_rotated_letter_vector_products():
    encoder = Encoder(dimensions=256, seed=3)
    texts = ["Abab, ABAB  abab9çж!", "12", "a", "", "?z"]

    def letter_vector(character: str, shift: int) -> np.ndarray:
        signs = 1 - 2 * np.unpackbits(
            encoder.letter_bits(np.array([ord(character)]))
        ).astype(int)
        return np.roll(signs, 8 * shift)

    def reference_encoding(text: str) -> np.ndarray:
        normalised = f" {' '.join(re.findall(r'[^\W\d]+', text.lower()))} "
        trigram_counts = Counter(
            zip(normalised, normalised[1:], normalised[2:])
        ).items()
        trigram_vectors = (
            math.ceil(n**0.5)
            * letter_vector(a, 2)
            * letter_vector(b, 1)
            * letter_vector(c, 0)
            for (a, b, c), n in trigram_counts
        )
        return sum(trigram_vectors, np.zeros(256))

    np.testing.assert_array_equal(
        encoder.bundle(pa.array(texts), np.arange(len(texts))),
        list(map(reference_encoding, texts)),
    )


def test_identifies_language_of_unseen_texts(spark, profiles):
    rng = random.Random(2)
    expected = list(SYLLABLES) * 20
    rows = collect_sorted_by_id(
        identify_language(
            create_documents_df(
                spark, [prose(rng, lang, lines=1) for lang in expected]
            ),
            profiles,
        )
    )
    assert [row["lang_pred"] for row in rows] == expected
    assert all(0.3 < row["score"] <= 1 for row in rows)


def test_prediction_uses_the_full_text(spark, profiles):
    rng = random.Random(3)
    text = prose(rng, "aa", lines=20) + prose(rng, "cc", lines=2000)
    assert (
        identify_language(create_documents_df(spark, [text]), profiles)
        .first()
        .lang_pred
        == "cc"
    )


def test_profiles_require_letters_and_are_independent_of_partitioning(known, profiles):
    assert profiles.languages == tuple(SYLLABLES)
    np.testing.assert_array_equal(
        fit_profiles(known.repartition(5)).prototypes, profiles.prototypes
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(known, max_languages=2)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs = create_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumn(
        "score", lit("old")
    )
    for row in collect_sorted_by_id(identify_language(docs, profiles)):
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= (row["lang_pred"] != "und")


def test_filter_drops_unknown_and_excluded_languages(spark, profiles):
    rng = random.Random(4)
    docs = create_documents_df(
        spark,
        [prose(rng, "aa"), prose(rng, "bb"), "αβγ δεζ ηθι κλμ νξο πρσ", None, "42"],
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_by_language(docs, profiles))
    ] == [0, 1]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(filter_by_language(docs, profiles, {"bb"}))
    ] == [1]
