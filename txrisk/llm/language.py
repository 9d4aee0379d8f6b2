"""Language identification with hyperdimensional profiles.

Each letter has a fixed random bipolar (+1/-1) vector. An n-gram is encoded by binding (multiplying) its letter
vectors, each rotated by its distance from the end. A text vector bundles (sums) its n-grams, and a language
prototype bundles its texts. See Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing".
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    exists,
    posexplode,
    struct,
)

from txrisk.llm.arrays import (
    GOLDEN_GAMMA,
    to_struct_array,
    factorize,
    group_sums,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    tally,
)
from txrisk.llm.tasks import (
    apply_text_udf,
    chunk_slices,
    prepare_session,
    sanitise_text,
)
from txrisk.llm.text import CharClass, TextBatch

UNDETERMINED = "und"

# Three code points fit into one 64-bit key.
_ORDER, _CODE_POINT_BITS = 3, 21
_TEXTS_AT_ONCE = 128
_BYTES_AT_ONCE = 2**18
_NGRAMS_AT_ONCE = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors of size `dimensions` (a multiple of 64). Letter vectors depend only on `seed`."""

    dimensions: int = 2048
    seed: int = 0

    def letter_bits(self, code_points: np.ndarray) -> np.ndarray:
        """Return each letter's bit-packed vector, with eight signs per byte and a set bit representing -1."""
        counters = (code_points.astype(np.uint64)[:, None] << 32) + np.arange(
            self.dimensions // 64, dtype=np.uint64
        )
        return (
            mix64(mix64(counters + GOLDEN_GAMMA) + np.uint64(self.seed))
            .astype("<u8")
            .view(np.uint8)
        )

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Bind each trigram's letter vectors. On packed bits, multiplication is XOR and a rotation is one byte."""
        bits = np.zeros((len(trigrams), self.dimensions // 8), np.uint8)
        for distance in range(_ORDER):
            letters, letter_idx = factorize(
                (trigrams >> distance * _CODE_POINT_BITS) % 2**_CODE_POINT_BITS
            )
            bits ^= np.roll(self.letter_bits(letters), distance, axis=1)[letter_idx]
        return bits

    def bundle(self, batch: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text vectors for each group id. Texts without letters contribute nothing.

        Each trigram is weighted by the square root of its count in the text, rounded up, so that a heavily
        repeated word cannot dominate. Sums are integer-valued and independent of how texts are batched.
        """
        keys, counts = _extract_trigrams(batch)
        encoded = pa.array(keys).dictionary_encode()
        trigram_bits = self._bind(encoded.dictionary.to_numpy())
        pair_keys, term_freq = tally(
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + owners(counts)
        )
        trigram_idx, text_idx = np.divmod(pair_keys, len(batch))
        weights = np.ceil(np.sqrt(term_freq))
        num_groups = group_ids.max() + 1

        negative_sums = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(trigram_bits), _NGRAMS_AT_ONCE):
            bits = np.unpackbits(
                trigram_bits[start : start + _NGRAMS_AT_ONCE], axis=1
            ).astype(np.float32)
            chunk = slice(*np.searchsorted(trigram_idx, [start, start + len(bits)]))
            flat_idx = (
                group_ids[text_idx[chunk]] * len(bits) + trigram_idx[chunk] - start
            )
            negative_sums += (
                np.bincount(flat_idx, weights[chunk], num_groups * len(bits))
                .reshape(num_groups, -1)
                .astype(np.float32)
                @ bits
            )
        return (
            np.bincount(group_ids[text_idx], weights, num_groups)[:, None]
            - 2 * negative_sums
        )


def _extract_trigrams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase trigram keys and their count per text, with one space around and between runs of letters."""
    space = pa.scalar(" ", batch.type)
    texts = TextBatch(pc.binary_join_element_wise(space, space, pc.utf8_lower(batch)))
    in_word = texts.kinds <= CharClass.MARK
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[texts.character_offsets[:-1]] = True
    letters = np.where(in_word, texts.code_points, ord(" "))[keep_mask].astype(np.int64)

    raw_lengths = np.diff(texts.character_offsets)
    lengths = group_sums(keep_mask.astype(np.int32), raw_lengths)
    counts = np.where(
        group_sums(texts.kinds <= CharClass.UPPER, raw_lengths), lengths - _ORDER + 1, 0
    )
    keys = (
        (letters[:-2] << 2 * _CODE_POINT_BITS)
        | (letters[1:-1] << _CODE_POINT_BITS)
        | letters[2:]
    )
    return keys[concat_ranges(lengths_to_offsets(lengths)[:-1], counts)], counts


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, with `languages` sorted in ascending order."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between unrelated vectors."""
        return 3 / self.encoder.dimensions**0.5

    def nearest(self, batch: pa.Array) -> pa.StructArray:
        """Return the nearest language (`lang_pred`) and its `score` for each text."""
        best_idx = np.full(len(batch), len(self.languages))
        score = np.zeros(len(batch))
        if self.languages:
            vectors = self.encoder.bundle(batch, np.arange(len(batch)))
            norms = np.linalg.norm(vectors, axis=1)
            has_letters = norms > 0
            norm_products = np.outer(
                norms[has_letters], np.linalg.norm(self.prototypes, axis=1)
            )
            cosines = vectors[has_letters] @ self.prototypes.T / norm_products
            best_idx[has_letters], score[has_letters] = cosines.argmax(axis=1), np.clip(
                cosines.max(axis=1), 0, 1
            )
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=score,
        )


def fit_profiles(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 4096
) -> LanguageProfiles:
    """Fit one prototype per language from documents with a non-null `lang` and at least one letter.

    Only partial sums per language are shuffled, never the texts. The prototypes are serialised with every task,
    so a ValueError is raised if there are more than `max_languages`.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[str, np.ndarray] = {}
            for chunk in chunk_slices(
                pc.binary_length(batch["text"]), 4 * _BYTES_AT_ONCE, 8 * _TEXTS_AT_ONCE
            ):
                languages = batch["lang"][chunk].dictionary_encode()
                vectors = encoder.bundle(
                    batch["text"][chunk], languages.indices.to_numpy()
                )
                for language, vector in zip(languages.dictionary.to_pylist(), vectors):
                    sums[language] = sums.get(language, 0) + vector
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})

    prepare_session(docs.sparkSession)
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitise_text().alias("text")
    )
    components = (
        labelled.mapInArrow(compute_partial_sums, "lang string, vector array<double>")
        .select("lang", posexplode("vector").alias("place", "value"))
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
    )
    vector = array_sort(collect_list(struct("place", "value")))["value"]
    prototypes = (
        components.groupBy("lang")
        .agg(vector.alias("vector"))
        .filter(exists("vector", lambda x: x != 0))
    )
    table = prototypes.limit(max_languages + 1).toArrow().sort_by("lang")
    if len(table) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")
    matrix = pc.list_flatten(table["vector"]).to_numpy().reshape(-1, encoder.dimensions)
    return LanguageProfiles(encoder, tuple(table["lang"].to_pylist()), matrix)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the language of the nearest prototype, and `score`, its cosine similarity (0 if negative).

    Rows are scored independently, without a shuffle. Ties resolve to the first language. Texts that are null or
    have no letters get `und` and a score of 0, as do all texts if `profiles` has no languages.
    """
    schema = "lang_pred string, score double"
    prediction = apply_text_udf(
        docs.sparkSession, profiles.nearest, schema, _BYTES_AT_ONCE, _TEXTS_AT_ONCE
    )
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, predicted as one of `languages` (default: all fitted) with a score above chance."""
    allowed_languages = pa.array(
        profiles.languages if languages is None else languages, pa.string()
    )

    def is_accepted(batch: pa.Array) -> pa.Array:
        language, score = profiles.nearest(batch).flatten()
        return pc.and_(
            pc.is_in(language, allowed_languages),
            pc.greater(score, profiles.chance_score),
        )

    return docs.filter(
        apply_text_udf(
            docs.sparkSession, is_accepted, "boolean", _BYTES_AT_ONCE, _TEXTS_AT_ONCE
        )
    )
