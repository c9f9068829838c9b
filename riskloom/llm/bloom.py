"""A log-frequency Bloom filter (Talbot and Osborne, 2007), range-sharded on its 64-bit keys.

A key with count ``c`` is inserted at levels 1 to ``1 + floor(log2(c))``, and a lookup probes successive levels until
the first miss. It may overestimate the level but never underestimates it. All bits of an entry are in one machine
word, so a probe is a single memory access.

The high 32 bits of a key select its shard. The shard's filter uses only the low 32 bits, called the tag.
"""

import numpy as np

from riskloom.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges

BITS_PER_ENTRY = 12
NUM_HASHES = 5
MAX_LEVEL = 63


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard index. The mapping preserves key order."""
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).view(np.int64)


def compute_tags(keys: np.ndarray) -> np.ndarray:
    """Return each key's 32-bit tag. In a shard of a million keys, fewer than 0.1% have a tag collision."""
    return keys.astype(np.uint32)


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter over distinct keys as a bitset of 64-bit words, sized for a false positive rate of about 1%."""
    levels = np.frexp(counts)[1].astype(np.int64)
    hashes = mix64(
        np.repeat(compute_tags(keys), levels)
        + concat_ranges(np.ones_like(levels), levels).view(np.uint64) * GOLDEN_GAMMA
    )
    bitset = np.zeros(len(hashes) * BITS_PER_ENTRY // 64 + 8, np.uint64)
    np.bitwise_or.at(
        bitset,
        _compute_slots(hashes, np.uint64(len(bitset))),
        _compute_bit_masks(hashes),
    )
    return bitset


def probe_filter(
    bitset: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up the level of each key or tag (0 if absent) in its filter, which spans ``sizes`` words from ``starts``."""
    keys = compute_tags(keys).astype(np.uint64)
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        keys = keys + GOLDEN_GAMMA
        hashes = mix64(keys)
        masks = _compute_bit_masks(hashes)
        hits = np.flatnonzero(
            bitset[starts + _compute_slots(hashes, sizes.view(np.uint64))] & masks
            == masks
        )
        if not hits.size:
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        starts = starts[hits]
        sizes = sizes[hits]
        levels[active_indices] = level
    return levels


def estimate_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate counts as the geometric mean of each level's lower and upper count bounds."""
    lower_bounds = 2.0 ** np.arange(-1, MAX_LEVEL)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def _compute_slots(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return (((hashes >> 32) * sizes) >> 32).view(np.int64)


def _compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    masks = np.zeros_like(hashes)
    for hash_index in range(NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> 6 * hash_index) & 63)
    return masks
