"""Quality scoring with a linear-chain conditional random field (CRF) that labels each line as good or bad."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from txrisk.llm.arrays import (
    to_list_array,
    to_struct_array,
    group_sums,
    lengths_to_offsets,
    owners,
    concat_ranges,
    is_duplicate_in_group,
    window_hashes,
)
from txrisk.llm.tasks import apply_text_udf
from txrisk.llm.text import CharClass, TextBatch, kind_table
from txrisk.llm.training import SampleLimits, dot, labelled_sample, minimise

DEFAULT_SAMPLE = SampleLimits(rows=4_000, text_bytes=16 * 2**20, line_bytes=128)
QUALITY_THRESHOLD = 0.7

# Punctuation classes, numbered after the CharClass values: sentence-ending, mid-sentence and exclamation marks.
_PUNCTUATION = (".?…。", ",;:'\"()-’“”、，", "!")
_NUM_CLASSES = len(CharClass) + len(_PUNCTUATION)
_NUM_FEATURES = _NUM_CLASSES + 7
# Clip each line's log-odds so that products along the chain stay within floating-point range.
_MAX_LOG_ODDS = 100


@cache
def _build_char_class_table() -> np.ndarray:
    table = kind_table().copy()
    for class_id, characters in enumerate(_PUNCTUATION, len(CharClass)):
        table[list(map(ord, characters))] = class_id
    return table


def _extract_line_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row and the length in characters for each line that contains a word."""
    lines = texts.lines
    start, end = np.searchsorted(texts.character_starts, [lines.starts, lines.ends])
    lengths = end - start
    word_counts = texts.words_in(lines)
    classes = _build_char_class_table().take(texts.code_points)
    flat_idx = owners(lengths) * _NUM_CLASSES + classes[concat_ranges(start, lengths)]
    class_ratios = (
        np.bincount(flat_idx, minlength=len(lengths) * _NUM_CLASSES).reshape(
            -1, _NUM_CLASSES
        )
        / lengths[:, None]
    )

    hashes = texts.word_hashes
    bigram_starts, bigrams = window_hashes(hashes, word_counts, 2)
    bigram_line_idx = owners(word_counts - 1)
    features = [
        np.sqrt(class_ratios),
        np.log(lengths) / 8,
        np.log(lengths / word_counts) / 2,
        np.bincount(
            bigram_line_idx,
            hashes[bigram_starts] == hashes[bigram_starts + 1],
            len(word_counts),
        )
        / word_counts,
        np.bincount(
            bigram_line_idx,
            is_duplicate_in_group(bigrams, bigram_line_idx),
            len(word_counts),
        )
        / word_counts,
        is_duplicate_in_group(texts.hashes(lines), lines.owners) / 4,
        (classes[start] == CharClass.UPPER) / 4,
        (classes[end - 1] == len(CharClass)) / 4,
    ]
    return np.column_stack(features).astype(np.float32), lengths


def _with_neighbour_features(
    features: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Append to each line's features their differences from the previous and next lines, and a bias term."""
    line_idx = np.arange(len(features))
    position = concat_ranges(0, chain_lengths)
    prev_idx = line_idx - (position > 0)
    next_idx = line_idx + (position < np.repeat(chain_lengths, chain_lengths) - 1)
    deltas = [
        (features[neighbour] - features) / 4 for neighbour in (prev_idx, next_idx)
    ]
    return np.column_stack([features, *deltas, np.ones(len(features))])


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=tuple(range(weights.ndim - 1)))


def _forward(
    potentials: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> np.ndarray:
    """Compute the forward message from the preceding lines for each label and line, up to a per-line scale factor.

    Each line is a 2 x 2 matrix and the recursion is their cumulative product. A prefix scan that doubles the
    stride on each pass needs only O(log n) array operations, where n is the length of the longest chain.
    """
    position = concat_ranges(0, chain_lengths)
    products = _normalise(
        np.where(position > 0, transitions[:, :, None], 1) * potentials
    )
    stride = 1
    while len(active_idx := np.flatnonzero(position >= stride)):
        left = products[:, :, active_idx - stride]
        right = products[:, :, active_idx]
        products[:, :, active_idx] = _normalise(
            left[:, :1] * right[0] + left[:, 1:] * right[1]
        )
        stride *= 2
    return np.where(
        position > 0, transitions.T @ np.roll(_normalise(products[0]), 1, axis=1), 1
    )


def forward_backward(
    log_odds: np.ndarray, log_transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each line's marginal probability of being good, expected transition counts and the log partition function.

    `log_odds` is each line's unary score for the good label, and `chain_lengths` is the number of lines per chain.
    """
    potentials = np.stack([np.ones(len(log_odds)), np.exp(log_odds)])
    transitions = np.exp(log_transitions)
    alpha = _forward(potentials, transitions, chain_lengths) * potentials
    beta = _forward(potentials[:, ::-1], transitions.T, chain_lengths[::-1])[:, ::-1]
    successors = np.flatnonzero(concat_ranges(0, chain_lengths) > 0)
    pair_marginals = _normalise(
        alpha[:, None, successors - 1]
        * transitions[:, :, None]
        * (potentials * beta)[:, successors]
    )
    return (
        _normalise(alpha * beta)[1],
        pair_marginals.sum(axis=2),
        np.log(alpha.sum(axis=0)).sum(),
    )


@dataclass(frozen=True)
class LineField:
    """CRF parameters: feature weights for the good label, and transition weights between bad (0) and good (1)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "LineField":
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(
            np.einsum("ij,j->i", inputs, self.weights), -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

    def _judge(self, batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        (features, lengths), chain_lengths = (
            _extract_line_features(texts),
            texts.lines.counts,
        )
        marginals, _, _ = forward_backward(
            self.log_odds(_with_neighbour_features(features, chain_lengths)),
            self.transitions,
            chain_lengths,
        )
        score = group_sums(marginals * lengths, chain_lengths) / np.maximum(
            group_sums(lengths, chain_lengths), 1
        )
        return to_struct_array(
            score=np.minimum(score, 1),
            line_scores=to_list_array(marginals, chain_lengths),
        )

    def verdict(self, spark: SparkSession) -> Column:
        """Return a struct of `score` and `line_scores` for the `text` column (see `score_quality`)."""
        return apply_text_udf(
            spark, self._judge, "score double, line_scores array<double>"
        )


def fit_crf(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE,
    l2_penalty: float = 0.05,
) -> LineField:
    """Fit the CRF by L2-regularised maximum likelihood on a `labelled_sample`. Lines inherit their document's `label`.

    The label is constant within a document, so the model would learn that it never changes. Documents are
    therefore concatenated in pairs to provide transitions between good and bad lines. With no training examples,
    all weights are zero.
    """

    def extract_features(batch: pa.Array) -> pa.Array:
        texts = TextBatch(batch)
        return to_list_array(
            _extract_line_features(texts)[0].ravel(), texts.lines.counts * _NUM_FEATURES
        )

    with labelled_sample(docs, labels, sample_limits) as sample:
        rows = sample.select(
            "draw",
            "label",
            apply_text_udf(docs.sparkSession, extract_features, "array<float>").alias(
                "lines"
            ),
        )
        table = rows.toArrow().sort_by("draw")
    doc_features = table["lines"].combine_chunks()
    line_counts = doc_features.value_lengths().to_numpy() // _NUM_FEATURES
    chain_lengths = np.diff(
        lengths_to_offsets(line_counts)[::2], append=line_counts.sum()
    )
    inputs = _with_neighbour_features(
        doc_features.flatten().to_numpy().reshape(-1, _NUM_FEATURES), chain_lengths
    )
    line_labels = np.repeat(table["label"].to_numpy(), line_counts)
    successors = np.flatnonzero(concat_ranges(0, chain_lengths) > 0)
    observed_counts = np.bincount(
        2 * line_labels[successors - 1] + line_labels[successors], minlength=4
    ).reshape(2, 2)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineField.of(parameters)
        if np.abs(model.transitions).max() > _MAX_LOG_ODDS / 4:
            return np.inf, parameters
        log_odds = model.log_odds(inputs)
        marginals, expected_counts, log_partition = forward_backward(
            log_odds, model.transitions, chain_lengths
        )
        loss = (
            log_partition
            - dot(log_odds, line_labels)
            - np.sum(model.transitions * observed_counts)
        )
        gradient = np.append(
            np.einsum("i,ij", marginals - line_labels, inputs),
            expected_counts - observed_counts,
        )
        return (
            loss + l2_penalty / 2 * (parameters @ parameters),
            gradient + l2_penalty * parameters,
        )

    return LineField.of(minimise(loss_and_gradient, inputs.shape[1] + 4))


def score_quality(docs: DataFrame, model: LineField) -> DataFrame:
    """Score each row independently, without a shuffle.

    Adds `line_scores`, the marginal probability of being good for each line that contains a word, and `score`,
    their mean weighted by line length. Null, empty and blank texts have no lines and score 0.
    """
    prediction = model.verdict(docs.sparkSession)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "line_scores")}
    )


def filter_by_quality(
    docs: DataFrame, model: LineField, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `min_score`, unchanged."""
    return docs.filter(model.verdict(docs.sparkSession)["score"] >= min_score)
