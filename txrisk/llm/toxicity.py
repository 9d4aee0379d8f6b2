"""Toxicity scoring: a lexicon tags each token with a role, and `abuse_grammar` scores the matching clauses."""

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, desc, flatten

from txrisk.llm.abuse_grammar import WORDS_BY_ROLE, Role, clause_weights
from txrisk.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    owners,
    tally,
)
from txrisk.llm.tasks import apply_text_udf, chunk_slices, prepare_session
from txrisk.llm.text import CharClass, Spans, TextBatch, find_runs
from txrisk.llm.training import SampleLimits, labelled_sample
from txrisk.storage import ScratchTable

DEFAULT_SAMPLE = SampleLimits(rows=12_000, text_bytes=48 * 2**20)
STEM_LENGTHS = range(3, 9)

_BUILTIN_STRENGTH = 0.9
_PUNCTUATION_CODE_POINTS = [
    ord(token)
    for words in WORDS_BY_ROLE.values()
    for token in words
    if len(token) == 1 and not token.isalpha()
]
_MIN_GAIN = 2
_MIN_LOG_LIKELIHOOD_RATIO = 8
_MAX_CANDIDATE_TERMS = 50_000


def _isin(code_points: np.ndarray, values: list[int]) -> np.ndarray:
    lookup = np.zeros(max(values) + 2, bool)
    lookup[values] = True
    return lookup.take(code_points, mode="clip")


def _tokenize(batch: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's vocabulary index, and the token count per text.

    Tokens are lowercased words (including inner apostrophes) and the punctuation marks used by the grammar.
    """
    texts = TextBatch(pc.utf8_lower(batch))
    is_word_char = texts.kinds <= CharClass.NUMBER
    is_punctuation = _isin(texts.code_points, _PUNCTUATION_CODE_POINTS)
    apostrophes = np.flatnonzero(
        (texts.code_points == ord("'")) | (texts.code_points == ord("’"))
    )
    inner = np.setdiff1d(
        apostrophes, np.append(texts.character_offsets, texts.character_offsets - 1)
    )
    is_word_char[inner] = is_word_char[inner - 1] & is_word_char[inner + 1]
    char_spans = find_runs(
        is_word_char | is_punctuation, texts.character_offsets, alone=is_punctuation
    )
    byte_spans = Spans(
        texts.character_starts[char_spans.starts],
        texts.character_starts[char_spans.ends],
        char_spans.counts,
    )
    tokens = texts.strings(byte_spans).dictionary_encode()
    return (
        pc.replace_substring(tokens.dictionary, "’", "'"),
        tokens.indices.to_numpy(),
        char_spans.counts,
    )


def _lookup_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield lexicon lookup keys: the full words, then their stems, longest first (null where a word is too short)."""
    yield words
    lengths = pc.utf8_length(words)
    for length in reversed(STEM_LENGTHS):
        long_enough = pc.if_else(pc.greater_equal(lengths, length), words, None)
        yield pc.utf8_replace_slice(long_enough, length, 2**31, "*")


@dataclass(frozen=True)
class Lexicon:
    """Insulting words and stems (e.g. `idio*`), each with a strength from 0 to 1. Lookups use the longest match."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(
            WORDS_BY_ROLE[Role.SLUR], _BUILTIN_STRENGTH
        )
    )

    @cached_property
    def _entries(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        entries = {
            term: (Role.SLUR, strength) for term, strength in self.insults.items()
        }
        entries |= {
            word: (role, 1.0)
            for role, words in WORDS_BY_ROLE.items()
            if role != Role.SLUR
            for word in words
        }
        roles, strengths = zip(*entries.values(), (Role.OTHER, 1.0))
        return (
            pa.array(list(entries), pa.large_string()),
            np.array(roles, np.int8),
            np.array(strengths),
        )

    def judge(self, batch: pa.Array) -> pa.StructArray:
        """Return the toxicity `score` and the number of matched clauses (`n_clauses`) for each text."""
        terms, roles, strengths = self._entries
        vocabulary, token_ids, token_counts = _tokenize(batch)
        matches = pc.coalesce(
            *(
                pc.index_in(lookup_keys, terms)
                for lookup_keys in _lookup_terms(vocabulary)
            )
        )
        entry_ids = pc.fill_null(matches, len(terms)).to_numpy()[token_ids]
        token_roles = roles[entry_ids]
        offsets = lengths_to_offsets(token_counts)

        # The grammar resets at every STOP token and only matches sentences with a SLUR or VIOLENCE token.
        boundaries = np.sort(
            np.concatenate([offsets, np.flatnonzero(token_roles == Role.STOP)])
        )
        trigger_positions = np.flatnonzero(
            (token_roles == Role.SLUR) | (token_roles == Role.VIOLENCE)
        )
        sentence_ids, _ = tally(np.searchsorted(boundaries, trigger_positions, "right"))
        starts = boundaries[sentence_ids - 1]
        ends = boundaries[sentence_ids]
        clean_probs = np.ones(len(batch))
        clause_counts = np.zeros(len(batch), np.int64)
        for text_id, start, end in zip(
            np.searchsorted(offsets, starts, "right") - 1, starts, ends
        ):
            for weight in clause_weights(
                token_roles[start:end].tolist(),
                strengths[entry_ids[start:end]].tolist(),
            ):
                clean_probs[text_id] *= 1 - weight
                clause_counts[text_id] += 1
        return to_struct_array(score=1 - clean_probs, n_clauses=clause_counts)


def _count_terms(examples: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield document frequencies per `term`, along with the `draws` (ID hashes) of the toxic texts containing it.

    `toxic` and `clean` count texts by label; `once` and `toxic_once` count texts with exactly one occurrence.
    """
    vocabulary, token_ids, token_counts = _tokenize(examples["text"])
    labels = examples["label"].to_numpy()
    id_hashes = examples["draw"].to_numpy()
    token_text_ids = owners(token_counts)
    for lookup_keys in _lookup_terms(vocabulary):
        terms = lookup_keys.cast(pa.string()).dictionary_encode("encode")
        pairs, term_freqs = tally(
            terms.indices.to_numpy().astype(np.int64)[token_ids] << 32 | token_text_ids
        )
        term_ids, text_ids = pairs >> 32, pairs & 0xFFFFFFFF
        is_toxic = labels[text_ids] == 1
        occurs_once = term_freqs == 1
        masks = {
            "toxic": is_toxic,
            "clean": ~is_toxic,
            "once": occurs_once,
            "toxic_once": is_toxic & occurs_once,
        }
        doc_freqs = {
            name: np.bincount(term_ids[mask], minlength=len(terms.dictionary))
            for name, mask in masks.items()
        }
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                "draws": to_list_array(
                    id_hashes[text_ids[is_toxic]], doc_freqs["toxic"]
                ),
                **doc_freqs,
            }
        )


def _select_candidate_terms(sample: DataFrame) -> tuple[list[Row], float]:
    """Return the aggregated `_count_terms` rows for candidate terms, and the toxic base rate across all terms.

    Candidates are the built-in insults and the most frequent terms that occur mostly in toxic texts.
    """

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(pc.binary_length(batch["text"]), 2**22):
                yield from _count_terms(batch[chunk])

    prepare_session(sample.sparkSession)
    count_cols = ("toxic", "clean", "once", "toxic_once")
    is_builtin = col("term").isin(WORDS_BY_ROLE[Role.SLUR])
    schema = f"term string, draws array<long>, {', '.join(f'{name} long' for name in count_cols)}"
    with ScratchTable(
        sample.mapInArrow(count_partition_terms, schema).filter(col("term").isNotNull())
    ) as partial_counts:
        totals = partial_counts.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        eligible = totals.filter(
            is_builtin | (col("toxic") >= col("clean") + _MIN_GAIN)
        )
        candidates = broadcast(
            eligible.orderBy(is_builtin.desc(), desc("toxic"), "term").limit(
                _MAX_CANDIDATE_TERMS
            )
        )
        by_term = (
            partial_counts.select("term", "draws")
            .join(candidates, "term")
            .groupBy("term", *count_cols)
        )
        (base_rate,) = partial_counts.agg(
            F.sum("toxic") / F.sum(col("toxic") + col("clean"))
        ).first()
        return (
            by_term.agg(flatten(collect_list("draws")).alias("draws")).collect(),
            base_rate,
        )


def _log_likelihood_ratio(term: Row, base_rate: float) -> float:
    """Return the log-likelihood ratio of the term's observed toxic rate against the base rate."""
    total = term.toxic + term.clean
    outcomes = ((term.toxic, base_rate), (term.clean, 1 - base_rate))
    return sum(
        count * math.log(count / total / expected)
        for count, expected in outcomes
        if count
    )


def _estimate_strength(term: Row) -> float:
    """Estimate the probability that a text with one occurrence is toxic, smoothed towards the term's overall rate."""
    overall_rate = (term.toxic + _BUILTIN_STRENGTH) / (term.toxic + term.clean + 1)
    return (term.toxic_once + 2 * overall_rate) / (term.once + 2)


@dataclass(frozen=True)
class _TermGainScorer:
    """Parameters for greedy term selection.

    A term's gain is the number of its toxic texts with fewer than `insults` known insults, minus `cost` per
    clean text. Terms with a gain below `min_gain` are not selected.
    """

    insults: int
    cost: float
    min_gain: int


# Terms that cover otherwise uncovered toxic texts need less evidence than terms that co-occur with known insults.
_FIRST_INSULT = _TermGainScorer(1, 0.5, _MIN_GAIN)
_FURTHER_INSULT = _TermGainScorer(8, 1.5, 2 * _MIN_GAIN)


def fit_lexicon(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = DEFAULT_SAMPLE
) -> Lexicon:
    """Reweight the built-in insults and learn new ones from a `labelled_sample` (`label` 1 means toxic).

    Terms are selected greedily by the number of toxic texts they cover. Each text supports only a few terms,
    which guards against selecting words that merely co-occur with insults, even across many near-duplicates.
    Returns the default lexicon if there are no examples.
    """
    with labelled_sample(docs, labels, limits) as sample:
        terms, base_rate = _select_candidate_terms(sample)
    insults = dict(Lexicon().insults)
    coverage = Counter()

    def add_term(term: Row) -> None:
        insults[term.term] = _estimate_strength(term)
        if term.toxic > term.clean:
            coverage.update(term.draws)

    def select_greedily(candidates: list[Row], scorer: _TermGainScorer) -> None:
        def marginal_gain(term: Row) -> float:
            return (
                sum(coverage[id_hash] < scorer.insults for id_hash in term.draws)
                - scorer.cost * term.clean
            )

        # Lazy greedy: gains never increase, so a popped term whose gain is unchanged is the best remaining one.
        heap = sorted(
            (-marginal_gain(term), term.toxic_once - term.toxic, -len(term.term), term)
            for term in candidates
        )
        while heap and -heap[0][0] >= scorer.min_gain:
            neg_gain, *tiebreakers, term = heapq.heappop(heap)
            if marginal_gain(term) < -neg_gain:
                heapq.heappush(heap, (-marginal_gain(term), *tiebreakers, term))
            elif term.term not in insults:
                add_term(term)

    for term in terms:
        if term.term in insults:
            add_term(term)
    select_greedily(terms, _FIRST_INSULT)
    significant_words = [
        term
        for term in terms
        if not term.term.endswith("*")
        and _log_likelihood_ratio(term, base_rate) >= _MIN_LOG_LIKELIHOOD_RATIO
    ]
    select_greedily(significant_words, _FURTHER_INSULT)
    return Lexicon(insults)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add `n_clauses`, the number of clauses the grammar matches, and `score`, the probability that any is abusive.

    Rows are scored independently, without a shuffle. Null, empty and non-matching texts score 0.
    """
    result = apply_text_udf(
        docs.sparkSession, lexicon.judge, "score double, n_clauses long", 2**20
    )
    return docs.withColumns({name: result[name] for name in ("score", "n_clauses")})
