"""Task-local word shingling, MinHash signatures and clustering by exact Jaccard similarity."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from foldsmith.llm.texts import (
    NOT_SPACE,
    Texts,
    hash_sequences,
    mix64,
    ngrams,
    counts_to_offsets,
    counts_to_group_ids,
    segment_sums,
    salt_hashes_by_text,
)
from foldsmith.operators.components import local_connected_components

_CHUNK_SIZE = 1 << 15
_SHARED_COLUMNS = 1024


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text: `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, n_words: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `n_words` words; a shorter text's words form one."""
        words = texts.lowered().words(NOT_SPACE)
        word_hashes = words.hashes()
        word_text_ids = words.owners
        hashes, starts = ngrams(word_hashes, word_text_ids, n_words)
        for count in np.intersect1d(words.counts, np.arange(1, n_words)):
            short_starts = words.offsets[:-1][words.counts == count]
            insert_at = starts.searchsorted(short_starts)
            short_hashes = hash_sequences(
                [word_hashes[short_starts + offset] for offset in range(count)]
            )
            hashes = np.insert(hashes, insert_at, short_hashes)
            starts = np.insert(starts, insert_at, short_starts)
        text_ids = word_text_ids[starts]
        is_first = (
            ~pd.Series(salt_hashes_by_text(hashes, text_ids)).duplicated().to_numpy()
        )
        return cls(
            hashes[is_first],
            counts_to_offsets(np.bincount(text_ids[is_first], minlength=len(texts))),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def between(self, start: int, end: int) -> ShingleSets:
        """Return the sets with indices in `[start, end)`."""
        offsets = self.offsets[start : end + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit checksums per set that together identify its contents."""
        hash_arrays = self.hashes, mix64(self.hashes)
        return [
            segment_sums(hashes, self.offsets).view(np.int64) for hashes in hash_arrays
        ]

    def signatures(self, n_permutations: int, seed: int) -> np.ndarray:
        """Return MinHash signatures: the low 32 bits of each set's minimum per permutation."""
        multipliers = (
            np.random.default_rng(seed).integers(0, 1 << 64, n_permutations, np.uint64)
            | 1
        )
        min_hashes = np.full(
            (len(self.sizes), n_permutations), np.iinfo(np.uint64).max, np.uint64
        )
        all_set_ids = counts_to_group_ids(self.sizes)
        for start in range(0, len(self.hashes), _CHUNK_SIZE):
            hashes = self.hashes[start : start + _CHUNK_SIZE]
            set_ids, set_starts = np.unique(
                all_set_ids[start : start + _CHUNK_SIZE], return_index=True
            )
            chunk_minima = [
                np.minimum.reduceat(hashes * multiplier, set_starts)
                for multiplier in multipliers
            ]
            min_hashes[set_ids] = np.minimum(
                min_hashes[set_ids], np.transpose(chunk_minima)
            )
        return min_hashes.astype(np.uint32).view(np.int32)

    def first_linked(self, threshold_percent: int) -> np.ndarray:
        """Return the lowest set index in each set's connected component.

        Two sets share an edge if their Jaccard similarity is at least `threshold_percent`.
        """
        sizes, overlaps = self.sizes, self.intersections()
        thresholds = np.add.outer(threshold_percent * sizes, threshold_percent * sizes)
        return local_connected_components(
            len(sizes),
            *np.tril((100 + threshold_percent) * overlaps >= thresholds, -1).nonzero(),
        )

    def intersections(self) -> np.ndarray:
        """Return the matrix of pairwise intersection sizes; only off-diagonal entries are valid."""
        set_ids = counts_to_group_ids(self.sizes)
        shingle_ids = pd.factorize(self.hashes)[0]
        is_shared = np.bincount(shingle_ids) > 1
        shared_indices = np.flatnonzero(is_shared[shingle_ids])
        columns = np.cumsum(is_shared)[shingle_ids[shared_indices]] - 1
        order = columns.argsort()
        set_ids = set_ids[shared_indices[order]]
        columns = columns[order]
        overlaps = np.zeros((len(self.sizes),) * 2, np.int64)
        chunk_bounds = np.arange(0, is_shared.sum() + _SHARED_COLUMNS, _SHARED_COLUMNS)
        for start, end in pairwise(columns.searchsorted(chunk_bounds)):
            chunk_set_ids, rows = np.unique(set_ids[start:end], return_inverse=True)
            incidence = np.zeros((len(chunk_set_ids), _SHARED_COLUMNS), np.float32)
            incidence[rows, columns[start:end] % _SHARED_COLUMNS] = 1
            overlaps[np.ix_(chunk_set_ids, chunk_set_ids)] += (
                incidence @ incidence.T
            ).astype(np.int32)
        return overlaps
