"""Executor-side array helpers that represent texts as flat byte buffers, and words and n-grams as 64-bit hashes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**18
SLICE_ROWS = 4096
# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def flatten_binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and row offsets of a binary array, which must not contain nulls."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    dtype = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary array, with rows delimited by the element ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, pa.py_buffer(values)]
    )


def unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode a column produced by ``pack_binary`` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices that keep intermediate arrays small. A text larger than ``max_bytes`` gets its own slice."""
    _, offsets = flatten_binary(texts)
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + SLICE_ROWS)
        yield slice(start, end)
        start = end


def small_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the size of their ``bytes`` column."""
    for batch in batches:
        for row_slice in slices(batch["bytes"], max_bytes):
            yield batch[row_slice]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash and each text's word count, splitting on ASCII whitespace and ignoring ASCII case."""
    data, offsets = flatten_binary(texts)
    data = np.insert(data, offsets[1:], 32)
    starts, ends = find_true_runs((data != 32) & (data - np.uint8(9) > 4))
    lowercased = data | ((data - np.uint8(65) < 26).view(np.uint8) << 5)

    lengths = ends - starts
    block_counts = (lengths + 7) >> 3
    block_offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    excess_bits = (
        np.maximum(block_offsets + 8 - np.repeat(lengths, block_counts), 0).view(
            np.uint64
        )
        << 3
    )
    blocks = (
        sliding_uint64(lowercased)[np.repeat(starts, block_counts) + block_offsets]
        << excess_bits
    )
    sums = np.add.reduceat(
        mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_GAMMA),
        counts_to_offsets(block_counts)[:-1],
    )
    return mix64(sums + lengths.view(np.uint64)), np.diff(
        np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Hash each text's shingles of ``shingle_size`` words. A shorter text has one shingle, or none without words."""
    word_hashes, word_counts = hash_words(texts)
    text_starts = counts_to_offsets(word_counts + shingle_size)[:-1]
    padded = np.zeros(len(word_hashes) + shingle_size * len(word_counts), np.uint64)
    padded[concat_ranges(text_starts, word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingle_starts = concat_ranges(text_starts, shingle_counts)
    shingles = padded[shingle_starts]
    for offset in range(1, shingle_size):
        shingles = shingles * GOLDEN_GAMMA + padded[shingle_starts + offset]
    return np.split(mix64(shingles), counts_to_offsets(shingle_counts)[1:-1])
