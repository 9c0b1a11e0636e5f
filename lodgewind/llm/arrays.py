"""Vectorised array helpers for processing batches of texts.

The elements of all texts are stored in one flat array with one segment per text. `counts` holds
the length of each segment.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lodgewind.runtime import register_module_by_value

register_module_by_value(__name__)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys with the bijective SplitMix64 finaliser."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def segment_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each segment's start offset, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_positions(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    offsets = segment_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each segment. Booleans count as 0 or 1, and 64-bit hashes wrap on overflow."""
    sums = np.zeros(len(counts), values.dtype if values.itemsize == 8 else np.int64)
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, segment_offsets(counts)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def pad_segments(
    values: np.ndarray, counts: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the array with `pad_width` zeros around each segment, and each element's new index."""
    positions = np.arange(len(values)) + pad_width * (segment_ids(counts) + 1)
    padded = np.zeros(len(values) + pad_width * (len(counts) + 1), values.dtype)
    padded[positions] = values
    return padded, positions


def window_hashes(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """For each position, combine the hashes at the given forward offsets into one hash."""
    combined = np.zeros(len(hashes), np.uint64)
    for offset in offsets:
        shifted = hashes[offset:]
        combined *= _GOLDEN_RATIO
        combined[: len(shifted)] += shifted
    return mix64(combined)


def salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add a per-text salt so that equal hashes match only within the same text."""
    return hashes + np.repeat(mix64(~np.arange(len(counts), dtype=np.uint64)), counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, in hash order, and each hash's dense rank.

    `sort` is many times faster than `argsort`, so each hash's index is packed into its low bits
    before sorting. The stable `argsort` that follows is cheap because its input is nearly sorted.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    order = (np.sort(packed) & index_mask).view(np.int64)
    order = order[np.argsort(hashes[order], kind="stable")]
    is_start = run_starts(hashes[order])
    ranks = np.empty(len(hashes), np.int32)
    ranks[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return order[is_start], ranks


def is_first_in_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a mask marking the first occurrence of each hash within its text."""
    is_first = np.zeros(len(hashes), bool)
    is_first[distinct(salt_hashes_by_text(hashes, counts))[0]] = True
    return is_first


def balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices of similar total size, each exceeding `limit` by at most one row."""
    offsets = segment_offsets(sizes)
    slice_ids = offsets[:-1] * (offsets[-1] // limit + 1) // (offsets[-1] + 1)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(slice_ids)).tolist(), len(sizes)]
    ):
        yield slice(start, end)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(counts), pa.int32()), values
    )


def binary_array(values: np.ndarray, byte_counts: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of `values` into Arrow binary values of the given lengths."""
    offsets = pa.array(segment_offsets(byte_counts), pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_counts), buffers)


def binary_rows(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialise each row of a matrix as one binary value."""
    return binary_array(matrix, np.full(len(matrix), matrix.shape[1] * matrix.itemsize))


def concat_to_numpy(values: pa.Array, dtype: type | str = np.uint8) -> np.ndarray:
    """View the concatenated bytes of non-null string or binary values as a `dtype` array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[len(values)]].view(dtype)
