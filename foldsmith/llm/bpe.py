"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library.

A short word is stored as a contiguous token array and a parallel array of merge ranks for adjacent
tokens. Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring
ranks. A task encodes each distinct word in a batch once, and vectorizes the merges by stacking
words with the same token count as the rows of a matrix.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from foldsmith.llm.frames import TEXT, add_columns, group_to_list_array
from foldsmith.llm.pretokens import PreTokenizer
from foldsmith.llm.texts import Texts, Words, counts_to_offsets

# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODE_BATCH_BYTES = 4 << 20

# Scanning is quadratic in word length, so longer words keep their merge ranks in a heap.
_SHORT_WORD_BYTES = 128
_NO_MERGE = np.uint32(0xFFFFFFFF)


class ByteBpe:
    """A byte-level BPE tokenizer, serialized to executors in the task closure."""

    def __init__(self, spec: dict):
        _check_supported(spec)
        vocabulary = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self.splitter = PreTokenizer(self._specials)
        self._byte_ids = np.array(
            [vocabulary[character] for character in alphabet], np.int32
        )

        byte_decoder = {ord(character): byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in self._specials.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self.n_ids = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.n_ids + 1)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pair_keys = [
            vocabulary[left] * self.n_ids + vocabulary[right] for left, right in merges
        ]
        self._pairs = pd.Index(pair_keys, np.int64)
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._byte_ranks = self._ranks(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpe:
        """Load a `tokenizers` JSON file, which only needs to exist on the driver."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode_words(self, texts: Texts) -> tuple[Words, pa.ListArray]:
        """Return the pre-tokenized words with their byte offsets, and each word's token ids."""
        words = self.splitter.split(texts)
        word_bytes = Texts(
            texts.data, np.append(words.starts, len(texts.data))
        ).to_arrow()
        dict_encoded = word_bytes.dictionary_encode()
        return words, self._encode_distinct(dict_encoded.dictionary).take(
            dict_encoded.indices
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        words, ids = self.encode_words(texts)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets].astype(
            np.int64
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        flat_ids = ids.flatten().fill_null(self.n_ids).to_numpy()
        safe_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.n_ids), flat_ids, self.n_ids
        )
        tokens = Texts.of(self._spellings.take(safe_ids))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        texts = Texts(tokens.data, tokens.offsets[counts_to_offsets(counts)])
        return [texts[i].decode(errors="replace") for i in range(len(texts))]

    def _encode_distinct(self, distinct_words: pa.Array) -> pa.ListArray:
        words = Texts.of(distinct_words)
        # A word has at most one token per byte, so its ids fit in the buffer at its byte offset.
        id_buffer = np.full(len(words.data), -1, np.int32)
        lengths = words.lengths
        for token_bytes, token_id in self._specials.items():
            if (word_idx := distinct_words.index(token_bytes).as_py()) >= 0:
                id_buffer[words.offsets[word_idx]], lengths[word_idx] = token_id, 0
        for word_idx in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            ids = self._merge_long(words[word_idx])
            id_buffer[words.offsets[word_idx] :][: len(ids)], lengths[word_idx] = ids, 0
        self._merge_short(words, lengths.astype(np.uint8), id_buffer)
        is_filled = id_buffer >= 0
        return group_to_list_array(
            id_buffer[is_filled], counts_to_offsets(is_filled)[words.offsets]
        )

    def _merge_short(
        self, words: Texts, lengths: np.ndarray, id_buffer: np.ndarray
    ) -> None:
        """Encode short words into `id_buffer`, batching merges by descending token count."""
        max_length = int(lengths.max(initial=0))
        starts = np.empty(0, np.int64)
        tokens = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.uint32)
        for n_tokens in range(max_length, 0, -1):
            positions = np.arange(n_tokens)
            new_starts = words.offsets[np.flatnonzero(lengths == n_tokens)]
            codes = words.codes[new_starts[:, None] + positions].astype(np.intp)
            initial_ranks = np.full(codes.shape, _NO_MERGE)
            initial_ranks[:, :-1] = self._byte_ranks[codes[:, :-1] * 256 + codes[:, 1:]]
            starts = np.concatenate([starts, new_starts])
            tokens = np.concatenate([tokens, self._byte_ids[codes]])
            ranks = np.concatenate([ranks, initial_ranks])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = np.flatnonzero(min_ranks == _NO_MERGE)
            active = np.flatnonzero(min_ranks != _NO_MERGE)
            id_buffer[starts[done, None] + positions] = tokens[done]
            starts = starts[active]
            tokens, ranks = self._merge_at(
                tokens.take(active, 0), ranks.take(active, 0), merge_pos[active]
            )

    def _merge_at(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's token pair at `merge_pos` and recompute the adjacent ranks."""
        n_words = len(tokens)
        n_remaining = tokens.shape[1] - 1
        merged_idx = np.arange(n_words) * (n_remaining + 1) + merge_pos
        tokens, ranks = tokens.ravel(), ranks.ravel()
        tokens[merged_idx] = self._merged_ids[ranks[merged_idx]]
        tokens = np.delete(tokens, merged_idx + 1)
        ranks = np.delete(ranks, merged_idx)
        merged_idx -= np.arange(n_words)
        stale_idx = np.concatenate(
            [merged_idx[merge_pos > 0] - 1, merged_idx[merge_pos < n_remaining - 1]]
        )
        ranks[stale_idx] = self._ranks(tokens[stale_idx], tokens[stale_idx + 1])
        return tokens.reshape(n_words, n_remaining), ranks.reshape(n_words, n_remaining)

    def _merge_long(self, word: bytes) -> list[int]:
        """Apply merges in the same order as `_merge_short`, using a rank heap and a linked list."""
        codes = np.frombuffer(word, np.uint8).astype(np.intp)
        tokens = self._byte_ids[codes].tolist()
        ranks = [*self._byte_ranks[codes[:-1] * 256 + codes[1:]].tolist(), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(ranks[:-1])
            if rank < len(self._pairs)
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            tokens[pos], tokens[removed_pos] = int(self._merged_ids[rank]), None
            ranks[pos] = ranks[removed_pos] = None
            next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < len(word):
                    pair_key = tokens[left] * self.n_ids + tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair_key)
                        if pair_key in self._pairs
                        else None
                    )
                    if ranks[left] is not None:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # A pair missing from the merge table gets -1, which wraps to `_NO_MERGE` as uint32.
        return self._pairs.get_indexer(
            left.astype(np.int64) * self.n_ids + right
        ).astype(np.uint32)


def encode(
    docs: DataFrame, bpe: ByteBpe, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `ids`, the token ids of each full `text`, without adding special tokens or shuffling.

    Special tokens already in the text are mapped to their ids. A null or empty text has no ids, and
    invalid UTF-8 is treated as U+FFFD. Rows are encoded independently, regardless of id or length,
    so duplicates are preserved and empty input produces empty output. The columns in `keep` (all by
    default) pass through, except that an existing `ids` column is replaced.
    """

    def encode_batch(column: pa.Array) -> list[pa.Array]:
        return [group_to_list_array(*bpe.encode(Texts.of(column)))]

    return add_columns(
        replace_invalid_utf8(docs),
        [TEXT],
        "ids array<int>",
        encode_batch,
        keep,
        ENCODE_BATCH_BYTES,
    )


def decode(df: DataFrame, bpe: ByteBpe, keep: Sequence[str] | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are handled as in `encode`.
    """
    return add_columns(
        df, ["ids"], "decoded string", lambda ids: [bpe.decode(ids)], keep
    )


def replace_invalid_utf8(docs: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 bytes in `text` with U+FFFD."""
    return docs.withColumn(TEXT, make_valid_utf8(col(TEXT).cast("string")))


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if printable, else the next code point from U+0100."""
    placeholders = map(chr, range(0x100, 0x200))
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return [
        chr(byte) if byte in printable else next(placeholders) for byte in range(256)
    ]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in spec["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, affixes or dropout"
        )
