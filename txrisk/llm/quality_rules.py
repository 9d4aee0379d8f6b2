"""Quality filtering: heuristic rules on word counts, then a calibrated logistic regression on hashed n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from txrisk.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    group_sums,
    owners,
    is_duplicate_in_group,
    tally,
    window_hashes,
)
from txrisk.llm.tasks import apply_text_udf
from txrisk.llm.text import TextBatch
from txrisk.llm.training import SampleLimits, dot, labelled_sample, minimise, sigmoid

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)
SLOT_BITS = 18
DEFAULT_SAMPLE = SampleLimits(rows=2_000, text_bytes=8 * 2**20)

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_FOLDS = 3


@dataclass(frozen=True)
class Thresholds:
    """Cutoffs for the heuristic rules and the classifier.

    A text fails if it has fewer than `min_words` words, or if over `max_repeat_percent` of them are in repeated
    trigrams. Other texts are kept if their probability is at least `keep`, and graded high if it is at least `high`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    keep: float = 0.5
    high: float = 0.9

    def base_failed(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        is_repetitive = (
            100 * counts["n_repeat_words"] > self.max_repeat_percent * counts["n_words"]
        )
        return (counts["n_words"] < self.min_words) | is_repetitive


def _base_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    words, lines = texts.words, texts.lines
    starts, trigram_hashes = window_hashes(texts.word_hashes, words.counts, 3)
    is_repeated = np.zeros(len(words.starts), np.int64)
    is_repeated[
        starts[is_duplicate_in_group(trigram_hashes, words.owners[starts])][:, None]
        + np.arange(3)
    ] = 1
    _, unique_line_indices = np.unique(
        texts.hashes(lines) + lines.owners.astype(np.uint64) * GOLDEN_GAMMA,
        return_index=True,
    )
    # Word separators are ASCII whitespace, so their byte count equals their character count.
    whitespace_counts = np.diff(texts.offsets) - group_sums(
        words.ends - words.starts, words.counts
    )
    return {
        "n_words": words.counts,
        "word_chars": np.diff(texts.character_offsets) - whitespace_counts,
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(texts.bytes)), texts.offsets)
        ),
        "n_dup_lines": lines.counts
        - np.bincount(lines.owners[unique_line_indices], minlength=len(texts)),
        "n_repeat_words": group_sums(is_repeated, words.counts),
    }


def _hashed_ngrams(texts: TextBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash slot of every occurrence and the number of n-grams per text."""
    for tokens, lengths, orders in (
        (texts.word_hashes, texts.words.counts, WORD_ORDERS),
        (
            texts.code_points + GOLDEN_GAMMA,
            np.diff(texts.character_offsets),
            CHARACTER_ORDERS,
        ),
    ):
        for order in orders:
            _, hashes = window_hashes(tokens, lengths, order)
            yield ((hashes * GOLDEN_GAMMA) >> (64 - SLOT_BITS)).view(
                np.int64
            ), np.maximum(lengths - order + 1, 0)


def _extract_features(texts: TextBatch) -> pa.ListArray:
    """Return each text's sparse features: hash slots with their relative frequency within each n-gram type."""
    keys, frequencies = [], []
    for slots, lengths in _hashed_ngrams(texts):
        unique_keys, counts = tally(owners(lengths) << SLOT_BITS | slots)
        keys.append(unique_keys)
        frequencies.append(counts / lengths[unique_keys >> SLOT_BITS])
    keys = np.concatenate(keys)
    frequencies = np.concatenate(frequencies)
    order = np.argsort(keys, kind="stable")
    entries = to_struct_array(
        slot=(keys[order] % 2**SLOT_BITS).astype(np.int32),
        share=frequencies[order].astype(np.float32),
    )
    return to_list_array(entries, np.bincount(keys >> SLOT_BITS, minlength=len(texts)))


@dataclass(frozen=True)
class NgramRegression:
    """One weight per hash slot plus a bias, calibrated so that the sigmoid of a margin is a probability."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        mean_weights = (
            group_sums(self.weights.take(slots), n) / np.maximum(n, 1)
            for slots, n in _hashed_ngrams(texts)
        )
        return sigmoid(self.bias + sum(mean_weights))


class _SparseExamples:
    """A sparse feature matrix. Weight vectors store the bias as their last element."""

    def __init__(self, features: pa.ListArray):
        self._lengths = features.value_lengths().to_numpy()
        slots, frequencies = features.flatten().flatten()
        self._slots = slots.to_numpy().astype(np.intp)
        self._shares = frequencies.to_numpy()

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return (
            group_sums(weights.take(self._slots) * self._shares, self._lengths)
            + weights[-1]
        )

    def fit(self, labels: np.ndarray, l2_penalty: float) -> np.ndarray:
        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            margins = self.margins(weights)
            errors = sigmoid(margins) - labels
            slot_gradients = np.bincount(
                self._slots,
                np.repeat(errors, self._lengths) * self._shares,
                2**SLOT_BITS,
            )
            loss = np.sum(
                np.logaddexp(0, margins) - labels * margins
            ) + l2_penalty / 2 * dot(weights, weights)
            return loss, np.append(slot_gradients, errors.sum()) + l2_penalty * weights

        return minimise(loss_and_gradient, 2**SLOT_BITS + 1, steps=30)


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept. Smoothed targets prevent overconfidence on small samples."""
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])

    def loss_and_gradient(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = inputs @ coefficients
        return (
            np.sum(np.logaddexp(0, logits) - targets * logits),
            (sigmoid(logits) - targets) @ inputs,
        )

    return minimise(loss_and_gradient, 2)


def fit_regression(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    l2_penalty: float = 1e-3,
) -> NgramRegression:
    """Fit a classifier for `label` (1 = good) on the texts of a `labelled_sample` that pass the heuristic rules.

    Trains one regression per fold of a stratified three-fold split, averages their weights and calibrates the
    result on the out-of-fold margins. With no training examples, every probability is 0.5.
    """

    def featurise(batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        return to_struct_array(
            failed=thresholds.base_failed(_base_counts(texts)),
            features=_extract_features(texts),
        )

    featurised = apply_text_udf(
        docs.sparkSession,
        featurise,
        "failed boolean, features array<struct<slot int, share float>>",
    )
    with labelled_sample(docs, labels, sample_limits) as sample_df:
        train_df = sample_df.select(
            "draw",
            "label",
            when(~featurised["failed"], featurised["features"]).alias("features"),
        )
        table = (
            train_df.toArrow()
            .drop_null()
            .sort_by([("label", "ascending"), ("draw", "ascending")])
        )
    features = table["features"].combine_chunks()
    targets = table["label"].to_numpy()

    mean_weights = np.zeros(2**SLOT_BITS + 1)
    margins = np.zeros(len(targets))
    for fold in range(_FOLDS):
        is_held_out = np.arange(len(targets)) % _FOLDS == fold
        weights = _SparseExamples(features.filter(~is_held_out)).fit(
            targets[~is_held_out], l2_penalty
        )
        margins[is_held_out] = _SparseExamples(features.filter(is_held_out)).margins(
            weights
        )
        mean_weights += weights / _FOLDS
    slope, intercept = _fit_platt_scaling(margins, targets)
    return NgramRegression(
        slope * mean_weights[:-1], slope * mean_weights[-1] + intercept
    )


def apply_rules(
    docs: DataFrame, model: NgramRegression, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Score each row independently, without a shuffle. Adds these columns:

    - `n_words`; `word_chars`, the number of characters in words; `n_symbols`, the number of `#*$%&|<>` characters;
    - `n_dup_lines`, the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`, the number of words in trigrams that occur more than once in the text;
    - `base_failed`, `probability`, `kept`, and `grade`: `high`, `fair` or `rejected`.

    Null and empty texts have zero counts and therefore fail. Probability thresholds are inclusive.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        counts = _base_counts(texts)
        return to_struct_array(
            **counts,
            base_failed=thresholds.base_failed(counts),
            probability=model.probabilities(texts),
        )

    field_types = {
        **dict.fromkeys(COUNT_COLUMNS, "long"),
        "base_failed": "boolean",
        "probability": "double",
    }
    metrics = apply_text_udf(
        docs.sparkSession,
        score_batch,
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items()),
    )
    is_kept = ~col("base_failed") & (col("probability") >= thresholds.keep)
    grade = (
        when(~is_kept, "rejected")
        .when(col("probability") >= thresholds.high, "high")
        .otherwise("fair")
    )
    return docs.withColumns({name: metrics[name] for name in field_types}).withColumns(
        {"kept": is_kept, "grade": grade}
    )
