"""Vectorised operations on ragged arrays: variable-length groups stored contiguously, such as the words of each text."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all groups."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each group in the dtype of `values`. Empty groups sum to zero."""
    sums = np.zeros(len(lengths), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values, so that each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(
    hashes: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of `width` elements within a single group."""
    combined = hashes[: max(len(hashes) - width + 1, 0)]
    for shift in range(1, width):
        combined = mix64(combined) + hashes[shift : shift + len(combined)]
    starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )
    return starts, combined[starts]


def _is_run_start(sorted_values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = np.flatnonzero(_is_run_start(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    order = np.argsort(values)
    sorted_values = values[order]
    is_start = _is_run_start(sorted_values)
    codes = np.empty(len(values), np.int64)
    codes[order] = np.cumsum(is_start) - 1
    return sorted_values[is_start], codes


def is_duplicate_in_group(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their group."""
    _, codes = factorize(hashes + group_ids.astype(np.uint64) * GOLDEN_GAMMA)
    return np.bincount(codes)[codes] > 1


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each group into one binary value, which Spark can transfer without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and per-row lengths of a binary or string column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_varints(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Like `pack_binary`, but varint-encode non-negative integers, which saves space when most are small.

    Each byte holds seven bits, and the high bit marks the last byte of a value.
    """
    byte_counts = 1 + np.searchsorted(128 ** np.arange(1, 9), values, "right")
    encoded = (
        np.repeat(values, byte_counts) >> 7 * concat_ranges(0, byte_counts)
    ).astype(np.uint8) & 127
    encoded[np.cumsum(byte_counts) - 1] |= 128
    return pack_binary(encoded, group_sums(byte_counts, lengths))


def unpack_varints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all rows of a `pack_varints` column into one flat integer array."""
    encoded, _ = unpack_binary(column, np.uint8)
    end_indices = np.flatnonzero(encoded >= 128)
    values = (encoded[end_indices] & 127).astype(np.int64)
    byte_counts = np.diff(end_indices, prepend=-1)
    for offset in range(1, byte_counts.max(initial=0)):
        pending = np.flatnonzero(byte_counts > offset)
        values[pending] = values[pending] << 7 | encoded[end_indices[pending] - offset]
    return values
