"""Texts packed into a contiguous byte buffer for vectorized tokenization and hashing in a task."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# The odd constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based, 0 if none)."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NOT_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALNUM_OR_PUNCTUATION = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build from an Arrow string or binary array, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    @property
    def codes(self) -> np.ndarray:
        """A `uint8` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        """Return the texts as an Arrow `large_binary` array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> Texts:
        """Extract the given spans of `data`, which may overlap, as separate texts."""
        slices = map(slice, starts.tolist(), (starts + lengths).tolist())
        return Texts(
            b"".join(map(self.data.__getitem__, slices)), counts_to_offsets(lengths)
        )

    def classify(self, class_table: bytes) -> np.ndarray:
        """Look up each byte's class in a table built by `byte_classes`."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes with a nonzero class in each text."""
        return np.diff(
            np.flatnonzero(self.classify(class_table) > 0).searchsorted(self.offsets)
        )

    def words(self, class_table: bytes) -> Words:
        """Tokenize each text into maximal runs of same-class bytes, skipping class 0."""
        class_ids = self.classify(class_table)
        is_boundary = np.ones(len(class_ids) + 1, bool)
        is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
        starts = boundaries[word_runs]
        return Words(
            self.data,
            starts,
            boundaries[word_runs + 1],
            starts.searchsorted(self.offsets),
        )


@dataclass(frozen=True)
class Words:
    """Ordered word spans in `data`; text `i` has the spans at `offsets[i]:offsets[i + 1]`."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return counts_to_group_ids(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        prefixes = windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_word_ids = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_tail_chunks)
        chunk_offsets = 8 * positions_within_groups(n_tail_chunks) + 8
        tail_chunks = windows[self.starts[word_ids] + chunk_offsets]
        tail_chunks &= LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - chunk_offsets, 8)]
        tail_chunks = mix64(
            tail_chunks - chunk_offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_word_ids] = mix64(
            hashes[long_word_ids]
            + segment_sums(tail_chunks, counts_to_offsets(n_tail_chunks))
        )
        return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian `uint64` at each byte offset, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_sequences(columns: list[np.ndarray]) -> np.ndarray:
    """Combine each sequence of hashes into one hash, given one column per sequence position."""
    combined = columns[0].copy()
    for column in columns[1:]:
        combined *= GOLDEN_RATIO_64
        combined += column
    return mix64(combined)


def ngrams(
    hashes: np.ndarray, text_ids: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and starting word index of each word n-gram within a single text."""
    n_windows = max(len(hashes) - n + 1, 0)
    starts = np.flatnonzero(text_ids[:n_windows] == text_ids[n - 1 : n - 1 + n_windows])
    return hash_sequences([hashes[i : i + n_windows] for i in range(n)])[starts], starts


def salt_hashes_by_text(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that equal hashes match only within the same text."""
    return hashes + text_ids.astype(np.uint64) * GOLDEN_RATIO_64


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` delimited by `offsets`; empty segments sum to 0."""
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty_ids])
    sums = np.zeros(len(offsets) - 1, non_empty_sums.dtype)
    sums[non_empty_ids] = non_empty_sums
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of identical rows, followed by the final end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def align_to_char_boundary(
    codes: np.ndarray, positions: np.ndarray, step: int
) -> np.ndarray:
    """Align positions to UTF-8 character boundaries, moving backward (`step` -1) or forward (1)."""
    positions = positions.copy()
    for _ in range(3):
        interior = np.flatnonzero((positions > 0) & (positions < len(codes)))
        positions[interior[codes[positions[interior]] & 0xC0 == 0x80]] += step
    return positions
