"""Shingle sets and their min-max hash signatures (Ji et al., "Min-max hash", 2013).

The maximum of a set under a random permutation is as good a sample as its minimum. Keeping both
gives an unbiased estimate of Jaccard similarity with half as many permutations. The variance is
also slightly lower, since the minimum and maximum always differ for sets with multiple elements.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts, Words
from tallyflow.llm.fingerprints import mix64, window_hashes

# Permute sets in blocks of about this many elements so that each block fits in the CPU cache.
_BLOCK = 1 << 15
BITMAP_WORDS = 16


class Banding(NamedTuple):
    """LSH banding layout of a signature: an even number of `bands` with `rows` values each."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float) -> "Banding":
        """Choose the banding for a similarity threshold and a target false negative rate.

        Bands are sized so that a pair at the threshold collides in about a quarter of them, with
        enough bands to meet `miss_rate`.
        """
        similarity = min(threshold, 0.95)
        rows = max(int(math.log(0.25, similarity)), 1)
        return cls(2 * math.ceil(math.log(miss_rate, 1 - similarity**rows) / 2), rows)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return the band hashes of each non-empty set. A band holds only minima or only maxima."""
        band_values = signatures(sets, self.bands * self.rows // 2).reshape(
            -1, self.bands, self.rows
        )
        hashes = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            hashes = mix64(hashes + band_values[:, :, row])
        return hashes.view(np.int64)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    words = Words.between_spaces(Texts.of(texts).ascii_lower())
    tokens = words.hashes()
    offsets = words.offsets.tolist()
    shingles = window_hashes(tokens, width)

    def get_distinct_shingles(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return window_hashes(tokens[start:end], max(end - start, 1))
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[arrays.change_mask(sorted_shingles)]

    return list(map(get_distinct_shingles, offsets, offsets[1:]))


def parity_bitmap(members: np.ndarray) -> np.ndarray:
    """Build a bitmap of `BITMAP_WORDS` 64-bit words in which each member toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric
    difference (Sandes et al., 2020).
    """
    n_bits = 64 * BITMAP_WORDS
    toggle_counts = np.bincount(members.view(np.int64) % n_bits, minlength=n_bits)
    return np.packbits(toggle_counts % 2).view(np.int64)


def signatures(sets: list[np.ndarray], permutations: int) -> np.ndarray:
    """Return each non-empty set's signature: its per-permutation minima followed by its maxima."""
    # The members are hashes already, so multiplying by an odd number permutes them well enough.
    multipliers = mix64(
        mix64(np.arange(1, permutations + 1, dtype=np.uint64))
    ) | np.uint64(1)
    extrema = np.empty((2, permutations, len(sets)), np.uint64)
    offsets = arrays.sizes_to_offsets(list(map(len, sets)))[:-1]
    block_starts = np.flatnonzero(arrays.change_mask(offsets // _BLOCK)).tolist()
    for block in map(slice, block_starts, [*block_starts[1:], len(sets)]):
        members = np.concatenate(sets[block])
        set_starts = offsets[block] - offsets[block.start]
        for i, multiplier in enumerate(multipliers):
            permuted = members * multiplier
            extrema[0, i, block] = np.minimum.reduceat(permuted, set_starts)
            extrema[1, i, block] = np.maximum.reduceat(permuted, set_starts)
    return extrema.reshape(2 * permutations, -1).T
