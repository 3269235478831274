"""Token window hashing and winnowing: sparse fingerprints that cover every duplicate window."""

from typing import NamedTuple

import numpy as np

from tallyflow.llm.arrays import group_indices

# Tokens are hashed in blocks that fit in the CPU cache.
_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor. Positions are relative to the text."""

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    return values


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of `width` tokens."""
    hashes = tokens.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step]) + hashes[step:]
    return mix64(hashes)


def winnow(
    tokens: np.ndarray, offsets: np.ndarray, width: int, anchor_width: int
) -> Runs:
    """Select an anchor for each window of `width` tokens: its leftmost minimum-hash n-gram.

    The anchor depends only on the window's content, so identical windows have identical anchors at
    any position. Adjacent windows usually share an anchor, which leaves about two anchors per
    `width - anchor_width` tokens (Schleimer et al., "Winnowing", 2003). No window crosses texts.
    """
    n_windows = max(len(tokens) - width + 1, 0)
    boundaries = np.sort(
        np.concatenate([offsets[:-1], np.maximum(offsets[1:] - width + 1, 0)])
    )
    run_starts, anchors, fingerprints = ([np.zeros(0, np.int64)] for _ in range(3))
    last_anchor = -1
    for block_start in range(0, n_windows, _BLOCK):
        hashes = window_hashes(
            tokens[block_start : block_start + _BLOCK + width - 1], anchor_width
        )
        min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(width - anchor_width + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        min_positions = (min_hashes & _POSITION_MASK).view(np.int64)
        is_run_start = np.diff(min_positions, prepend=last_anchor - block_start) != 0
        last_anchor = block_start + min_positions[-1]
        low, high = np.searchsorted(
            boundaries, [block_start, block_start + len(min_positions)]
        )
        is_run_start[boundaries[low:high] - block_start] = True
        run_start = np.flatnonzero(is_run_start)
        run_starts.append(block_start + run_start)
        anchors.append(block_start + min_positions[run_start])
        fingerprints.append(hashes[min_positions[run_start]].view(np.int64))

    run_start, anchor, fingerprint = map(
        np.concatenate, (run_starts, anchors, fingerprints)
    )
    text_id = group_indices(offsets, run_start)
    run_length = np.diff(run_start, append=n_windows)
    runs = (
        text_id,
        run_start - offsets[text_id],
        run_length,
        anchor - offsets[text_id],
        fingerprint,
    )
    in_bounds = run_start + width <= offsets[text_id + 1]
    return Runs(*(column[in_bounds] for column in runs))


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from 1 to `width` items, at most doubling per step."""
    return [
        min(1 << level, width - (1 << level))
        for level in range((width - 1).bit_length())
    ]
