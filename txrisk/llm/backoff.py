"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each n-gram seen in training is an arc, and each history is a state. A state's failure arc leads to its
history without the oldest word, and is taken when no arc matches the next word. See Allauzen, Mohri and Roark,
"Generalized Algorithms for Constructing Statistical Language Models".

The model keeps every n-gram in the corpus, so it is too large for a single task. Each block of documents
receives only the subset reachable from its texts, which gives the same traversal as the full model.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from txrisk.llm.arrays import (
    factorize,
    group_sums,
    lengths_to_offsets,
    owners,
    concat_ranges,
    window_hashes,
)
from txrisk.llm.word_blocks import Block, BlockLayout, WordBlocks, count_distinct_keys

_BEGIN, _END = 1, 2
_ROOT = 0
_LANE_TOKENS = 128
_SCORES_SCHEMA = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """P(word | history) = (count(history, word) + a * P(word | shorter history)) / (count(history) + a).

    The weight a = `strength` * count(history) ** `growth` approximates the number of distinct words that
    follow the history, as in Witten-Bell smoothing. Unigrams use add-one smoothing.
    """

    order: int = 3
    strength: float = 8.0
    growth: float = 0.75

    def backoff_share(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff weight a / (count + a), the probability mass assigned to the shorter history."""
        return 1 / (1 + history_counts ** (1 - self.growth) / self.strength)


def _add_boundary_tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each text in begin and end tokens, and return the tokens and the new lengths."""
    lengths = block.lengths + 2
    offsets = lengths_to_offsets(lengths)
    tokens = np.full(offsets[-1], _END, np.uint64)
    tokens[offsets[:-1]] = _BEGIN
    tokens[concat_ranges(offsets[:-1] + 1, block.lengths)] = block.words
    return tokens, lengths


def _count_training_ngrams(order: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = _add_boundary_tokens(block)
    starts, hashes = window_hashes(tokens, lengths, order)
    keys, codes = factorize(hashes)
    return keys, np.bincount(
        codes[np.repeat(block.counted, lengths)[starts]], minlength=len(keys)
    )


class BackoffAutomaton:
    """States and arcs for the n-grams in `tokens`, built from their corpus `counts` per order.

    N-gram ids start at 1, lowest order first. A state is the id of its history, and a label is the id of its
    word. `mass` is the denominator of the add-one unigram probabilities.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        lengths: np.ndarray,
        counts: list[np.ndarray],
        mass: int,
        rule: Smoothing,
    ):
        self._history = rule.order - 1
        ngram_counts = np.concatenate([[0], *counts])
        order_offsets = lengths_to_offsets([1, *map(len, counts)])
        source, label, self._failure = (
            np.zeros(len(ngram_counts), np.int32) for _ in range(3)
        )
        probability = (ngram_counts + 1) / mass
        id_by_start = np.zeros(len(tokens) + 1, np.int32)
        for order in range(1, rule.order + 1):
            starts, hashes = window_hashes(tokens, lengths, order)
            ngram_ids = (order_offsets[order] + factorize(hashes)[1]).astype(np.int32)
            if order == 1:
                self.labels = ngram_ids
            source[ngram_ids], self._failure[ngram_ids] = (
                id_by_start[starts],
                id_by_start[starts + 1],
            )
            label[ngram_ids] = self.labels[starts + order - 1]
            id_by_start[starts] = ngram_ids
            if order > 1:
                order_slice = slice(order_offsets[order], order_offsets[order + 1])
                history_counts = ngram_counts[source[order_slice]]
                backoff_weight = rule.backoff_share(history_counts)
                mle = ngram_counts[order_slice] / np.maximum(history_counts, 1)
                probability[order_slice] = (
                    1 - backoff_weight
                ) * mle + backoff_weight * probability[self._failure[order_slice]]

        arcs = np.flatnonzero(ngram_counts)
        arcs = arcs[np.argsort(self._key(source[arcs], label[arcs]))]
        self._arc_keys = np.append(
            self._key(source[arcs], label[arcs]), np.iinfo(np.int64).max
        )
        self._arc_weights = np.log10(probability[arcs])
        self._arc_targets = np.where(
            arcs < order_offsets[-2], arcs, self._failure[arcs]
        )
        self._failure_weights = np.log10(
            rule.backoff_share(ngram_counts[: order_offsets[-2]])
        )
        # The root's failure arc is a self-loop that consumes an out-of-vocabulary word.
        self._failure_weights[_ROOT] = -np.log10(mass)

    @staticmethod
    def _key(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) << 32 | labels

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, and return the next states and the total weights of the arcs taken."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            keys = self._key(states[pending], labels[pending])
            arcs = np.searchsorted(self._arc_keys, keys)
            found = self._arc_keys[arcs] == keys
            weights[pending[found]] += self._arc_weights[arcs[found]]
            states[pending[found]] = self._arc_targets[arcs[found]]
            unmatched = pending[~found]
            weights[unmatched] += self._failure_weights[states[unmatched]]
            pending = unmatched[states[unmatched] != _ROOT]
            states[unmatched] = self._failure[states[unmatched]]
        return states, weights

    def traverse(self, lengths: np.ndarray) -> np.ndarray:
        """Return the weight of each text's left-to-right path, excluding its begin token.

        Texts are split into fixed-length lanes that are traversed in lockstep. A state depends on at most
        `order - 1` preceding words, so each lane first consumes those without scoring to reach the state in
        which the previous lane ends.
        """
        lane_counts = -(-(lengths - 1) // _LANE_TOKENS)
        text_offsets = lengths_to_offsets(lengths)
        text_indices = owners(lane_counts)
        text_starts = text_offsets[text_indices]
        text_ends = text_offsets[text_indices + 1]
        lane_starts = text_starts + 1 + concat_ranges(0, lane_counts) * _LANE_TOKENS
        states = np.full(len(lane_starts), _ROOT)
        totals = np.zeros(len(lane_starts))
        for step in range(-self._history, _LANE_TOKENS):
            positions = lane_starts + step
            active = np.flatnonzero(
                (text_starts <= positions) & (positions < text_ends)
            )
            states[active], weights = self.step(
                states[active], self.labels[positions[active]]
            )
            if step >= 0:
                totals[active] += weights
        return group_sums(totals, lane_counts)


def _score_block(
    rule: Smoothing,
    train_tokens: int,
    mass: int,
    block: Block,
    counts: list[np.ndarray],
) -> pa.Table:
    tokens, lengths = _add_boundary_tokens(block)
    automaton = BackoffAutomaton(tokens, lengths, counts, mass, rule)
    token_counts = counts[0][automaton.labels[tokens != _BEGIN] - 1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": block.counted,
            "n_tokens": lengths - 1,
            "n_known": group_sums(np.sign(token_counts), lengths - 1),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": group_sums(np.log10((token_counts + 1) / mass), lengths - 1),
            "score": automaton.traverse(lengths),
        }
    )


def score_texts(
    docs: DataFrame,
    train: Column,
    smoothing: Smoothing = Smoothing(),
    layout: BlockLayout = BlockLayout(),
) -> DataFrame:
    """Train on the rows where `train` is true, and score every row.

    A text's tokens are its ASCII-lowercased words plus an end token. Returns `doc_id`, `trained`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and the log10 probability of the text:
    `base_score` under the unigram model and `score` under the full model. Other columns are not read.

    A null or empty text has only the end token. Rows with a duplicate or null id are trained on and scored like
    any other. If the training set is empty, every token maps to the unknown word and all scores are 0.
    """
    with WordBlocks(docs, train, layout) as blocks:
        ngram_counts = [
            blocks.count(partial(_count_training_ngrams, order))
            for order in range(1, smoothing.order + 1)
        ]
        num_texts, num_words = blocks.counted_totals()
        # The begin token is one of the keys, but is not part of the vocabulary.
        vocab_size = count_distinct_keys(ngram_counts[0]) - (num_texts > 0)
        score_fn = partial(
            _score_block,
            smoothing,
            num_words + num_texts,
            num_words + num_texts + vocab_size + 1,
        )
        return blocks.apply(score_fn, ngram_counts, _SCORES_SCHEMA).rows
