"""Multikey quicksort of suffixes (Bentley and Sedgewick, 1997), vectorized across partitions."""

import numpy as np

_KEY_BYTES = 8


def suffix_ranks(
    data: np.ndarray, starts: np.ndarray, depths: np.ndarray | int, groups: np.ndarray
) -> np.ndarray:
    """Rank suffixes by group, then by their first `depths` bytes.

    A suffix's rank is the number of strictly smaller suffixes. All suffixes in a group must have
    the same depth. Each pass splits every unsorted partition three ways on the next eight bytes of
    a random pivot. Only suffixes equal to the pivot advance to their next eight bytes, so a common
    prefix is never compared twice.
    """
    n = len(starts)
    padded = np.concatenate([data, np.zeros(_KEY_BYTES, np.uint8)])
    keys = np.ndarray(len(data) + 1, ">u8", padded, strides=1)
    # Each partition is identified by its starting rank.
    ranks = np.searchsorted(np.sort(groups), groups)
    pivots = np.zeros(n, np.uint64)

    active = np.random.default_rng(0).permutation(
        np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    )
    rank, offset, end = ranks[active], starts[active], (starts + depths)[active]
    while len(active):
        excess_bits = 8 * np.maximum(offset + _KEY_BYTES - end, 0)
        key = keys[offset] >> excess_bits.astype(np.uint64)
        pivots[rank] = key
        pivot = pivots[rank]
        less, equal, greater = key < pivot, key == pivot, key > pivot
        n_less, n_equal = (
            np.bincount(rank[mask], minlength=n)[rank] for mask in (less, equal)
        )
        rank += n_less * ~less + n_equal * greater
        offset += _KEY_BYTES * equal
        is_active = ~equal | ((n_equal > 1) & (offset < end))
        ranks[active[~is_active]] = rank[~is_active]
        active, rank, offset, end = (
            array[is_active] for array in (active, rank, offset, end)
        )
    return ranks


def equals_predecessor(ranks: np.ndarray) -> np.ndarray:
    """Flag each suffix that equals its predecessor in the suffix array. Ties keep input order."""
    suffix_array = np.argsort(ranks, kind="stable")
    is_duplicate = np.zeros(len(ranks), bool)
    is_duplicate[suffix_array[1:]] = np.diff(ranks[suffix_array]) == 0
    return is_duplicate
