"""Tests for the array helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import words
from txrisk.llm.arrays import pack_varints, unpack_varints
from txrisk.llm.tasks import chunk_slices
from txrisk.llm.text import TextBatch

deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@deterministic_settings
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varint_packing_round_trips(groups):
    values = np.array([value for group in groups for value in group], np.int64)
    packed = pack_varints(values, np.array(list(map(len, groups)), np.int64))
    assert [
        unpack_varints(packed[row : row + 1]).tolist() for row in range(len(groups))
    ] == groups


@deterministic_settings
@given(st.lists(st.none() | st.text("ab\x00é😀 \n\x0b\x1c")))
def test_word_hashes_are_equal_iff_words_are_equal(values):
    batch = TextBatch(pa.array(["cut off", *values], pa.string())[1:])
    expected = [word for text in values for word in words(text)]
    assert batch.strings(batch.words).to_pylist() == expected
    assert (
        len(set(expected))
        == len(set(batch.word_hashes))
        == len(set(zip(expected, batch.word_hashes)))
    )


def test_chunks_respect_limits_without_splitting_rows():
    chunks = chunk_slices(
        pa.array([4, 6, 99, None, 0, 0, 0, 7]), max_size=10, max_rows=3
    )
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]
