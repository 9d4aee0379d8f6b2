"""Represent a batch of texts as flat arrays of bytes, characters, words and lines."""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txrisk.llm.arrays import (
    GOLDEN_GAMMA,
    group_sums,
    mix64,
    lengths_to_offsets,
    owners,
    concat_ranges,
    unpack_binary,
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class CharClass(IntEnum):
    """Character classes. Uncased letters are treated as lowercase."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    NUMBER = 3
    SPACE = 4
    OTHER = 5


def _character_starts(utf8: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero((utf8 & 0xC0) != 0x80), len(utf8))


def split_at_offsets(utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the strings between consecutive `offsets`."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(utf8)],
    )


@cache
def kind_table() -> np.ndarray:
    """Return a lookup table from code point to `CharClass`."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    utf8 = np.frombuffer(all_chars.encode(), np.uint8)
    characters = split_at_offsets(utf8, _character_starts(utf8))
    is_letter = pc.utf8_is_alpha(characters)
    table = np.full(len(characters), CharClass.OTHER, np.uint8)
    for char_class, mask in (
        (CharClass.MARK, pc.match_substring_regex(characters, r"\p{M}")),
        (CharClass.SPACE, pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]")),
        (CharClass.NUMBER, pc.utf8_is_numeric(characters)),
        (CharClass.LOWER, is_letter),
        (CharClass.UPPER, pc.and_(is_letter, pc.utf8_is_upper(characters))),
    ):
        table[mask.to_numpy(zero_copy_only=False)] = char_class
    return table


@dataclass(frozen=True)
class Spans:
    """Ordered [start, end) ranges within a batch, with the number of ranges in each text."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @cached_property
    def owners(self) -> np.ndarray:
        return owners(self.counts)


def find_runs(
    mask: np.ndarray, offsets: np.ndarray, alone: np.ndarray | None = None
) -> Spans:
    """Return the maximal runs of true values in `mask`, split at the text boundaries in `offsets`.

    Positions flagged in `alone` are never merged with adjacent positions.
    """
    can_merge = mask if alone is None else mask & ~alone
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = can_merge[1:] & can_merge[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.diff(np.searchsorted(starts, offsets)),
    )


class TextBatch:
    """Texts stored in a single UTF-8 buffer, delimited by `offsets`. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        self.bytes, lengths = unpack_binary(pc.fill_null(texts, ""), np.uint8)
        self.offsets = lengths_to_offsets(lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def code_points(self) -> np.ndarray:
        return np.frombuffer(str(self.bytes, "utf-8").encode("utf-32-le"), "<u4")

    @cached_property
    def kinds(self) -> np.ndarray:
        return kind_table().take(self.code_points)

    @cached_property
    def character_starts(self) -> np.ndarray:
        """The byte offset of each character, followed by the end offset of the last one."""
        return _character_starts(self.bytes)

    @cached_property
    def character_offsets(self) -> np.ndarray:
        """`offsets` in characters rather than bytes."""
        return np.searchsorted(self.character_starts, self.offsets)

    @cached_property
    def words(self) -> Spans:
        return find_runs(
            (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D)),
            self.offsets,
        )

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.words)

    @cached_property
    def lines(self) -> Spans:
        """The lines that contain at least one word."""
        lines = find_runs(self.bytes != 0x0A, self.offsets)
        has_words = self.words_in(lines) > 0
        return Spans(
            lines.starts[has_words],
            lines.ends[has_words],
            np.bincount(lines.owners[has_words], minlength=len(self)),
        )

    def words_in(self, spans: Spans) -> np.ndarray:
        return np.searchsorted(self.words.starts, spans.ends) - np.searchsorted(
            self.words.starts, spans.starts
        )

    def strings(self, spans: Spans) -> pa.Array:
        boundaries = np.append(
            np.column_stack([spans.starts, spans.ends]), len(self.bytes)
        )
        return split_at_offsets(self.bytes, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span, computed over eight-byte blocks."""
        padded = np.concatenate([self.bytes, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.bytes) + 1, "<u8", padded, strides=(1,))
        lengths = spans.ends - spans.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = concat_ranges(0, block_counts) << 3
        byte_masks = _LOW_BYTE_MASKS.take(
            np.repeat(lengths, block_counts) - block_offsets, mode="clip"
        )
        blocks = (
            uint64_view[np.repeat(spans.starts, block_counts) + block_offsets]
            & byte_masks
        )
        block_hashes = mix64(
            mix64(blocks) + block_offsets.view(np.uint64) * GOLDEN_GAMMA
        )
        return mix64(
            group_sums(block_hashes, block_counts)
            + lengths.view(np.uint64) * GOLDEN_GAMMA
        )
