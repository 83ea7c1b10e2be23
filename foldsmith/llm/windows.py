"""Task-local grouping of fixed-width sliding byte windows into blocks by seed.

A window's seed is its minimizer: the minimum hash of its shorter substrings (winnowing, Schleimer
et al., 2003). Identical windows therefore have the same seed regardless of position. Adjacent
windows usually share a seed, and each such run is a block, so one row covers dozens of positions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foldsmith.llm.texts import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    Texts,
    sliding_uint64,
    counts_to_group_ids,
    positions_within_groups,
    run_offsets,
)

# Number of positions hashed at a time, chosen to keep the working set in the CPU cache.
_CHUNK_SIZE = 1 << 14


class Blocks(NamedTuple):
    """Ordered runs of `n_windows` windows, at byte offsets `starts` in the concatenated texts."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    seeds: np.ndarray

    def take(self, selection: np.ndarray) -> Blocks:
        """Return the selected blocks."""
        return Blocks(*(column[selection] for column in self))


def split_into_blocks(texts: Texts, width: int, seed_bytes: int) -> Blocks:
    """Split texts into blocks that cover every `width`-byte window in each text exactly once.

    A run containing a duplicate window has a second occurrence of its seed, and is split there.
    A block with a unique seed therefore contains no duplicates.
    """
    breaks, seeds = _block_starts(texts, width, seed_bytes)
    ends = np.maximum(texts.offsets[1:] - width + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([breaks, texts.offsets, ends]))
    starts = boundaries[:-1]
    sizes = np.diff(boundaries)
    text_idx = np.minimum(texts.offsets.searchsorted(starts, "right"), len(texts)) - 1
    sizes[starts >= ends[text_idx]] = 0
    # Only periodic text keeps the same seed for more windows than can contain a single substring.
    max_windows = width - seed_bytes + 1
    n_blocks = -(-sizes // max_windows)
    run_idx = counts_to_group_ids(n_blocks)
    offsets = positions_within_groups(n_blocks) * max_windows
    starts = starts[run_idx] + offsets
    n_windows = np.minimum(sizes[run_idx] - offsets, max_windows)
    return Blocks(
        text_idx[run_idx],
        starts,
        n_windows,
        seeds[breaks.searchsorted(starts, "right") - 1],
    )


def flag_duplicate_windows(texts: Texts, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows at `starts` that are byte-identical to one listed earlier."""
    if not len(starts):
        return np.zeros(0, bool)
    windows = pa.py_buffer(sliding_window_view(texts.codes, width)[starts])
    column = pa.Array.from_buffers(pa.binary(width), len(starts), [None, windows])
    # Dictionary indices are assigned in order of first occurrence.
    running_max = np.maximum.accumulate(column.dictionary_encode().indices.to_numpy())
    return np.diff(running_max, prepend=-1) == 0


def _block_starts(
    texts: Texts, width: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and seeds where a text starts, or the seed changes or first repeats."""
    packed = sliding_uint64(texts.data)
    prefix_bytes = min(seed_bytes, 8)
    is_text_start = np.zeros(len(packed) + 1, bool)
    is_text_start[texts.offsets] = True

    def keep_first_two_per_run(
        positions: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        offsets = run_offsets(texts.offsets.searchsorted(positions, "right"), seeds)
        mask = positions_within_groups(np.diff(offsets)) < 2
        return positions[mask], seeds[mask]

    candidates = [(np.empty(0, np.int64),) * 2]
    for start in range(0, len(packed) - width + 1, _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE + width, len(packed)) - prefix_bytes + 1
        hashes = (packed[start:end] & LOW_BYTE_MASKS[prefix_bytes]) * GOLDEN_RATIO_64
        hashes = _widen_by_doubling(hashes, prefix_bytes, seed_bytes, _hash_pair)
        minimizers = _widen_by_doubling(hashes, 1, width - seed_bytes + 1, np.minimum)
        is_start = (hashes[width - seed_bytes :] == minimizers) | is_text_start[start:][
            : len(minimizers)
        ]
        is_start[1:] |= minimizers[1:] != minimizers[:-1]
        # A chunk's first window is also the last window of the previous chunk.
        is_start[0] = start == 0
        indices = np.flatnonzero(is_start)
        candidates.append(
            keep_first_two_per_run(start + indices, minimizers[indices].view(np.int64))
        )
    return keep_first_two_per_run(*map(np.concatenate, zip(*candidates)))


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` to `target_width` positions by doubling."""
    while step := min(width, target_width - width):
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left ^ (left >> 29)) * GOLDEN_RATIO_64 + right
