"""Vectorized helpers for processing words and hashes as flat arrays within a task.

The items of many documents are concatenated into one array; the range ``offsets[i]`` to ``offsets[i + 1]``
belongs to document ``i``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value per batch."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
            // max_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert per-document item counts to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the document index of each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def local_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each item's 0-based position within its document."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def count_remaining_items(offsets: np.ndarray) -> np.ndarray:
    """Count the items from each item (inclusive) to the end of its document."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` per document."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Group flat values into one Arrow list per document."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack numeric values into one binary value per document."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def from_binary(
    array: pa.Array, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat ``dtype`` values and their offsets."""
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    array = array.cast(pa.binary())
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(array) + 1, array.offset * 4
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split non-null texts on ASCII whitespace and return the words and their offsets."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values, in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word, in 8-byte chunks."""
    data, byte_offsets = from_binary(words, "u1")
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    lengths = np.diff(byte_offsets)
    chunk_counts = (lengths + 7) >> 3
    chunk_offsets = counts_to_offsets(chunk_counts)
    bytes_left = np.repeat(lengths, chunk_counts) - 8 * local_positions(chunk_offsets)
    values = uint64_view[np.repeat(byte_offsets[1:], chunk_counts) - bytes_left]
    values <<= (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
    values = mix64(values) + bytes_left.view(np.uint64)
    return np.add.reduceat(mix64(values), chunk_offsets[:-1])


def hash_windows(items: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` items starting at each item. Windows cross document boundaries."""
    hashes = np.concatenate(
        [items, np.zeros(length - 1, np.uint64)], dtype=np.uint64
    ) ^ np.uint64(seed)
    hashed_length = 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        hashed_length += step
    return hashes


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, the inverse indices and the count of each distinct key."""
    return np.unique(keys, return_inverse=True, return_counts=True)
