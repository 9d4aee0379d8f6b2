"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    lower_words,
)
from txrisk.llm import jaccard
from txrisk.llm.prefixes import PrefixScheme
from txrisk.llm.word_blocks import BlockLayout


def reference_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    return [
        {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        }
        for tokens in map(lower_words, texts)
    ]


def reference_groups(
    texts: list[str | None], width: int, threshold: Fraction
) -> list[dict]:
    shingle_sets = reference_shingle_sets(texts, width)
    component_ids = list(range(len(texts)))
    for (a, set_a), (b, set_b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and component_ids[a] != component_ids[b]
            and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ):
            merged_ids = component_ids[a], component_ids[b]
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return [
        {
            "doc_id": n,
            "n_shingles": len(shingle_sets[n]),
            "component_id": component_ids[n],
        }
        for n in range(len(texts))
    ]


def generate_near_duplicates(rng: random.Random, count: int) -> list[str]:
    """Generate texts by randomly editing earlier ones, so that many pairs fall near any similarity threshold."""
    texts = [
        [f"w{rng.randrange(400)}" for _ in range(size)]
        for size in (3, 9, 20, 36, 68, 130)
    ]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        start = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
        variant[start : start + rng.randrange(4)] = [
            f"W{rng.randrange(400)}" for _ in range(rng.randrange(5))
        ]
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 10), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_similar_sets_share_a_signature_after_size_filtering(threshold):
    rng = np.random.default_rng(1)
    scheme = PrefixScheme(threshold, class_limits=(2, 3))
    for _ in range(400):
        union_size = int(rng.integers(1, 200))
        overlap = -int(-threshold * union_size // 1)
        tokens = rng.integers(-(2**63), 2**63, union_size)
        widths = scheme.widths(np.sort(rng.integers(rng.integers(2, 5), 5, union_size)))
        # In the worst case, all tokens in the symmetric difference sort first.
        diff_indices = (
            np.arange(union_size - overlap)
            if rng.random() < 0.5
            else rng.permutation(union_size)[: union_size - overlap]
        )
        missing_indices = np.split(diff_indices, [rng.integers(len(diff_indices) + 1)])
        set_indices = [
            np.delete(np.arange(union_size), missing) for missing in missing_indices
        ]
        eligible_signatures = []
        for indices, other_indices in itertools.permutations(set_indices):
            signatures, max_match_sizes = scheme.signatures(
                len(indices), tokens[indices], widths[indices]
            )
            eligible_signatures.append(
                set(signatures[max_match_sizes >= len(other_indices)])
            )
        assert eligible_signatures[0] & eligible_signatures[1]


def test_frequent_tokens_are_indexed_only_in_combinations():
    scheme = PrefixScheme()
    tokens = np.random.default_rng(2).integers(0, 2**63, 200)
    signatures, _ = scheme.signatures(
        200, tokens, scheme.widths(np.repeat([5, 100, 10_000], [10, 15, 175]))
    )
    assert set(signatures) & set(tokens) == set(tokens[:10]) and len(signatures) > 40


@pytest.mark.parametrize(
    ("width", "scheme", "layout"),
    [
        (5, PrefixScheme(), BlockLayout()),
        (2, PrefixScheme(Fraction(9, 10), (2, 20)), BlockLayout(3_000, 20_000)),
    ],
)
def test_groups_match_all_pairs_reference(spark, as_if_large, width, scheme, layout):
    texts = [
        *generate_near_duplicates(random.Random(width), 400),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE  two\nthree four",
        "X x",
    ]
    groups_df = jaccard.find_similar_groups(
        create_documents_df(spark, texts), width, scheme, layout
    )
    assert collect_sorted_by_id(groups_df) == reference_groups(
        texts, width, scheme.threshold
    )


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    texts = [*generate_near_duplicates(random.Random(3), 300), None, ""]
    shingle_sets = reference_shingle_sets(texts, 3)
    canonical_ids = [
        doc_id
        for doc_id, shingles in enumerate(shingle_sets)
        if shingles and shingle_sets.index(shingles) == doc_id
    ]
    pairs = [
        (
            b,
            a,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in itertools.combinations(canonical_ids, 2)
    ]
    result = jaccard.find_similar_pairs(
        create_documents_df(spark, texts), 3, PrefixScheme(class_limits=(3, 15))
    )
    assert_rows_equal(result.links, [pair for pair in pairs if pair[2] >= 0.8])
    assert_rows_equal(
        result.copies,
        [
            (n, shingle_sets.index(shingles))
            for n, shingles in enumerate(shingle_sets)
            if shingles and n not in canonical_ids
        ],
    )


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs verified in each pass."""
    pair_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or original_verify(*args),
    )
    return pair_counts


def test_near_duplicate_cluster_needs_about_one_comparison_per_document(
    spark, compared
):
    passage = " ".join(map(str, range(100)))
    texts = [*(f"{passage} ending{i}" for i in range(300)), *[passage] * 300]
    assert {
        row["component_id"]
        for row in collect_sorted_by_id(
            jaccard.find_similar_groups(create_documents_df(spark, texts))
        )
    } == {0}
    assert sum(compared) == 300


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def generate_borderline_clusters(cluster_size: int) -> list[str]:
    """Generate three near-duplicate clusters with 100 shared and 16 unshared words, just too dissimilar to merge."""
    base_texts = (
        f"{numbered_words(f'{name}start', 4)} {numbered_words('', 100)} {numbered_words(name, 11)}"
        for name in "abc"
    )
    return [
        f"{base_text} ending{i}"
        for base_text in base_texts
        for i in range(cluster_size)
    ]


def test_clusters_just_below_threshold_are_not_compared_pairwise(spark, compared):
    rows = collect_sorted_by_id(
        jaccard.find_similar_groups(
            create_documents_df(spark, generate_borderline_clusters(200))
        )
    )
    assert [row["component_id"] for row in rows] == [0] * 200 + [200] * 200 + [
        400
    ] * 200
    assert sum(compared) <= 2 * 600


def test_single_similar_pair_of_outliers_merges_two_clusters(spark, compared):
    texts = generate_borderline_clusters(40)
    texts[7], texts[50] = texts[7].replace("astart", "xstart"), texts[50].replace(
        "bstart", "xstart"
    )
    # Make the leading shingles too frequent to appear in any prefix, so the two outliers share only the clusters' buckets.
    texts += [f"{numbered_words(f'{name}start', 4)} 0 1 2 3" for name in "abcx"] * 130
    rows = collect_sorted_by_id(
        jaccard.find_similar_groups(create_documents_df(spark, texts))
    )
    assert rows == reference_groups(texts, 5, Fraction(4, 5))
    assert {row["component_id"] for row in rows[:120]} == {0, 80} and 0 < compared[
        -1
    ] <= 2 * 40


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    at_threshold = "a b c d e f g h i"
    below_threshold = "k l m n o p q r"
    rows = [
        (7, at_threshold),
        (3, at_threshold[:-2]),
        (3, at_threshold[:-2]),
        (4, below_threshold),
        (5, below_threshold[:-2]),
        (1, None),
        (2, ""),
        (None, at_threshold),
    ]
    extra_columns = {name: lit(name) for name in ("row", "place", "component_id")}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        extra_columns
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [
        (row["doc_id"], row["place"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(n, "place") for n in (1, 2, 3, 4, 5, None)]
