r"""Vectorized pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes.

Pre-tokens are the special tokens and, between those, the matches of the standard GPT-2 pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a position depends only on a few neighbouring characters, so all
boundaries are computed at once, many times faster than with a regular expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import pre_tokenizers

from foldsmith.llm.texts import (
    Texts,
    Words,
    byte_classes,
    positions_within_groups,
    align_to_char_boundary,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_ASCII_CLASSES = byte_classes(rb"[A-Za-z]", rb"[0-9]", rb"[\x20\x09-\x0D]")
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MAX_CHAR_BYTES = 4


class PreTokenizer:
    """Splits texts into pre-tokens, keeping the given special tokens intact."""

    def __init__(self, special_tokens: Iterable[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(
            b"|".join(map(re.escape, longest_first)) or rb"(?!)"
        )
        self._known_kinds: dict[int, int] = {}
        # Number of bytes after a pre-token's start that can affect earlier boundaries.
        self.lookahead = 2 * _MAX_CHAR_BYTES + max(map(len, longest_first), default=0)

    def split(self, texts: Texts) -> Words:
        """Split each text into pre-tokens that cover all of its bytes."""
        codes = texts.codes
        char_classes = self._kinds(texts)
        special_starts, special_ends = self._find_specials(texts)
        # Matches and lookaheads never cross a text or special-token boundary.
        is_hard_boundary = np.zeros(len(codes) + 1, bool)
        is_hard_boundary[texts.offsets] = is_hard_boundary[special_starts] = (
            is_hard_boundary[special_ends]
        ) = True
        is_token_start = is_hard_boundary.copy()
        is_token_start[1:-1] |= char_classes[1:] != char_classes[:-1]

        # Split off the last character of a whitespace run: a space is prepended to the next
        # pre-token, and any other whitespace character becomes its own pre-token.
        is_whitespace = char_classes == _SPACE
        is_last_whitespace = (
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
        )
        is_prefix_space = is_last_whitespace & (codes[:-1] == ord(" "))
        is_token_start[:-2] |= is_prefix_space
        is_token_start[1:-1] &= ~is_prefix_space
        is_token_start[
            align_to_char_boundary(
                codes, np.flatnonzero(is_last_whitespace ^ is_prefix_space), -1
            )
        ] = True

        apostrophes = np.flatnonzero((codes == ord("'")) & is_token_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + offset]]
                matches = matches[codes[matches + offset] == letter]
            is_token_start[matches + 1] = False
            is_token_start[matches + 1 + len(suffix)] = True

        special_lengths = special_ends - special_starts
        is_token_start[
            np.repeat(special_starts, special_lengths)
            + positions_within_groups(special_lengths)
        ] = False
        boundaries = np.flatnonzero(is_token_start | is_hard_boundary)
        return Words(
            texts.data,
            boundaries[:-1],
            boundaries[1:],
            boundaries.searchsorted(texts.offsets),
        )

    def _find_specials(self, texts: Texts) -> np.ndarray:
        text_bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self._specials.finditer(texts.data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _kinds(self, texts: Texts) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        char_classes = texts.classify(_ASCII_CLASSES).copy()
        non_ascii_positions = np.flatnonzero(texts.codes >= 0x80)
        non_ascii_bytes = texts.codes[non_ascii_positions]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        unique_code_points, inverse = np.unique(code_points, return_inverse=True)
        code_point_classes = np.array(
            [self._kind_of(code_point) for code_point in unique_code_points.tolist()],
            np.uint8,
        )
        char_classes[non_ascii_positions] = code_point_classes[inverse][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return char_classes

    def _kind_of(self, code_point: int) -> int:
        # What counts as a letter varies by Unicode version, so probe the tokenizer library itself.
        if code_point not in self._known_kinds:
            pre_tokenize = pre_tokenizers.ByteLevel(
                add_prefix_space=False
            ).pre_tokenize_str
            probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
            matches = (
                char_class
                for char_class, probe in probes.items()
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._known_kinds[code_point] = next(matches, _SPACE)
        return self._known_kinds[code_point]
