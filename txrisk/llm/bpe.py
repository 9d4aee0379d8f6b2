"""Encode texts and decode token ids with a byte-level BPE tokenizer."""

import json
import re
from collections.abc import Mapping
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode

from txrisk.llm.arrays import (
    to_list_array,
    group_sums,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from txrisk.llm.merges import MergeTable
from txrisk.llm.tasks import BATCH_BYTES, apply_text_udf, chunk_slices, prepare_session
from txrisk.llm.text import CharClass, TextBatch, split_at_offsets

# Contraction suffixes that are split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SPLIT_BYTES = 2**18


def _build_byte_decoder() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; the rest use U+0100 onwards."""
    placeholders = count(256)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(placeholders)
        ): byte
        for byte in range(256)
    }


def _find_pretoken_starts(texts: TextBatch, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts over all characters plus the end position. No pre-token crosses `boundaries`.

    A pre-token is a contraction, a run of whitespace, or a run of letters, numbers or other characters with
    at most one leading space. A whitespace run excludes its last character if another pre-token follows.
    """
    code_points = np.append(texts.code_points, np.zeros(3, np.uint32))
    class_map = np.array(
        [
            CharClass.LOWER,
            CharClass.LOWER,
            CharClass.OTHER,
            CharClass.NUMBER,
            CharClass.SPACE,
            CharClass.OTHER,
        ],
        np.uint8,
    )
    char_classes = np.append(class_map.take(texts.kinds), np.uint8(CharClass.SPACE))
    is_space = char_classes == CharClass.SPACE
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[boundaries] = True

    is_start = is_boundary[: len(char_classes)].copy()
    is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        texts.code_points != ord(" ")
    )
    is_start[:-1] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1 : len(char_classes)]
    apostrophes = np.flatnonzero(is_start[:-1] & (texts.code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return is_start


def _common_prefix_lengths(sorted_values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each value's longest common prefix with the previous value."""
    data, lengths = unpack_binary(sorted_values, np.uint8)
    offsets = lengths_to_offsets(lengths)
    min_lengths = np.minimum(lengths[1:], lengths[:-1])
    is_mismatch = (
        data[concat_ranges(offsets[1:-1], min_lengths)]
        != data[concat_ranges(offsets[:-2], min_lengths)]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
    pair_starts = lengths_to_offsets(min_lengths)[:-1]
    return np.append(
        0,
        np.minimum(
            mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts,
            min_lengths,
        ),
    )


class BytePairCodec:
    """A byte-level BPE tokenizer built from a `vocabulary`, ranked `merges` and `added` tokens that match verbatim."""

    def __init__(
        self,
        vocabulary: Mapping[bytes, int],
        merges: list[tuple[bytes, bytes]],
        added: Mapping[bytes, int],
    ):
        self._table = MergeTable(merges)
        self._added = dict(added)
        self._ids = np.array(
            [vocabulary[token] for token in self._table.spellings], np.int32
        )
        self._added_pattern = re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True))) or b"(?!)"
        )
        id_to_token = {
            token_id: token
            for mapping in (vocabulary, added)
            for token, token_id in mapping.items()
        }
        self.spellings = pa.array(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 2)
            ],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str | Path) -> "BytePairCodec":
        """Load a `tokenizer.json`. Raises ValueError if it uses features beyond plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added = config["added_tokens"]
        unsupported_options = [
            config.get("normalizer"),
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported_options)
        ):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        byte_decoder = _build_byte_decoder()

        def token_to_bytes(token: str) -> bytes:
            return bytes(map(byte_decoder.__getitem__, token))

        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
            {token["content"].encode(): token["id"] for token in added},
        )

    def _split(self, batch: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize a batch and return the pre-tokens, including added tokens, and their count per text."""
        texts = TextBatch(batch)
        matches = (
            self._added_pattern.finditer(texts.bytes, *span)
            for span in zip(texts.offsets, texts.offsets[1:])
        )
        byte_spans = [
            match.span() for text_matches in matches for match in text_matches
        ]
        added_spans = np.searchsorted(
            texts.character_starts, np.array(byte_spans, np.int64).reshape(-1, 2)
        )
        is_start = _find_pretoken_starts(
            texts, np.append(texts.character_offsets, added_spans)
        )
        is_start[
            concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        offsets = texts.character_starts[np.flatnonzero(is_start)]
        return split_at_offsets(texts.bytes, offsets).cast(pa.binary()), np.diff(
            np.searchsorted(offsets, texts.offsets)
        )

    def _encode_distinct(
        self, pretokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flat token ids and each pre-token's start and count. Sorting allows reuse of common prefixes."""
        order = pc.sort_indices(pretokens).to_numpy()
        sorted_pretokens = pretokens.take(order)
        tokens, lengths = self._table.encode(
            sorted_pretokens.to_numpy(False),
            _common_prefix_lengths(sorted_pretokens).tolist(),
        )
        starts = np.empty_like(lengths)
        counts = np.empty_like(lengths)
        starts[order], counts[order] = lengths_to_offsets(lengths)[:-1], lengths
        ids = self._ids[tokens]
        for index in pc.indices_nonzero(
            pc.is_in(pretokens, pa.array(self._added, pa.binary()))
        ).to_pylist():
            ids[starts[index]], counts[index] = self._added[pretokens[index].as_py()], 1
        return ids, starts, counts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct pre-token is encoded only once per batch."""
        chunks, pretoken_counts = zip(
            *(
                self._split(texts[rows])
                for rows in chunk_slices(pc.binary_length(texts), _SPLIT_BYTES)
            )
        )
        dict_array = pa.concat_arrays(chunks).dictionary_encode()
        ids, starts, counts = self._encode_distinct(dict_array.dictionary)
        chunk_indices = np.split(
            dict_array.indices.to_numpy(), np.cumsum(list(map(len, chunks)))[:-1]
        )
        return pa.concat_arrays(
            to_list_array(
                ids[concat_ranges(starts[indices], counts[indices])],
                group_sums(counts[indices], pretokens_per_text),
            )
            for indices, pretokens_per_text in zip(chunk_indices, pretoken_counts)
        )


def decode(id_to_token: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each list of ids to text. `id_to_token` is a codec's `spellings`; unknown ids map to its empty last entry."""
    return pa.concat_arrays(
        [
            _decode_chunk(id_to_token, ids[rows])
            for rows in chunk_slices(ids.value_lengths(), _SPLIT_BYTES)
        ]
    )


def _decode_chunk(id_to_token: pa.Array, ids: pa.ListArray) -> pa.Array:
    unknown_id = len(id_to_token) - 1
    flat_ids = pc.fill_null(ids.flatten(), unknown_id).to_numpy()
    data, token_lengths = unpack_binary(
        id_to_token.take(
            np.where((0 <= flat_ids) & (flat_ids < unknown_id), flat_ids, unknown_id)
        ),
        np.uint8,
    )
    texts = pack_binary(
        data, group_sums(token_lengths, pc.fill_null(ids.value_lengths(), 0).to_numpy())
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def token_ids(spark: SparkSession, codec: BytePairCodec) -> Column:
    """Return a single-use expression that tokenizes `text`. Spark runs a UDF chained onto it in the same worker."""
    return apply_text_udf(spark, codec.encode, "array<int>", 2 * BATCH_BYTES)


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids` for the full text, without inserting special tokens, truncating or padding.

    Rows are encoded independently, without a shuffle. Null and empty texts produce an empty list.
    """
    # The explode stops the optimizer from re-evaluating the tokenizer for every downstream UDF that reads the ids.
    return docs.withColumn(
        "token_ids", explode(array(token_ids(docs.sparkSession, codec)))
    )


def decode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `decoded`, the text decoded from `token_ids`, including added tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    id_to_token = codec.spellings

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return decode(id_to_token, ids)

    prepare_session(docs.sparkSession)
    return docs.withColumn("decoded", decode_udf("token_ids"))
