"""Detect license notices using ordered signature rules.

Text is normalised to lowercase words, so rules can ignore punctuation, comment markers and line
breaks. A single Aho-Corasick pass prefilters by keyword, and only rules with a matching keyword
run. When detections overlap, the one with higher precedence is retained and the other is marked as
suppressed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.llm.frames import TEXT, add_columns
from foldsmith.llm.license_rules import RULES, Rule
from foldsmith.llm.texts import Texts, byte_classes

_WORD_BYTES = byte_classes(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_SCHEMA = (
    "n_words long, detections array<struct<first_word: long, end_word: long, rule_no: int, "
    "label: string, confidence: double, suppressed: boolean>>, licenses array<string>, "
    "confidence double"
)


class Detection(NamedTuple):
    """A rule match spanning the word range `[first_word, end_word)`."""

    first_word: int
    end_word: int
    rule_no: int
    label: str | None
    confidence: float
    suppressed: bool = False


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add `n_words`, all `detections`, the unsuppressed `licenses` and their maximum `confidence`.

    Words are runs of digits, letters and non-ASCII characters, indexed from 0. No shuffle is
    needed. Null or empty text has no words, no detections and confidence 0. Each row is scanned
    independently and in full, regardless of id or length, so duplicates are preserved and empty
    input gives empty output. The `keep` columns (default: all) pass through unless replaced by an
    added column of the same name. See `suppress_detections` for overlaps and tie-breaking.
    """
    scanner = LicenseScanner(rules)

    def scan_batch(column: pa.Array) -> list:
        n_words, texts = normalise(Texts.of(column))
        detections = [
            suppress_detections(scanner.detect(text), rules) for text in texts
        ]
        unsuppressed = [
            [hit for hit in hits if hit.label and not hit.suppressed]
            for hits in detections
        ]
        return [
            n_words,
            detections,
            [sorted({hit.label for hit in hits}) for hits in unsuppressed],
            [
                max((hit.confidence for hit in hits), default=0.0)
                for hits in unsuppressed
            ],
        ]

    return add_columns(docs, [TEXT], _SCHEMA, scan_batch, keep)


class LicenseScanner:
    """Rule matcher with a keyword prefilter. Each task compiles a rule lazily, on a keyword hit."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules, self._compiled = rules, {}
        self._gated = defaultdict(list)
        for rule_no, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated[keyword].append(rule_no)
        self._keywords = ahocorasick.Automaton()
        for keyword in self._gated:
            self._keywords.add_word(f" {keyword}", keyword)
        self._keywords.make_automaton()

    def detect(self, text: str) -> list[Detection]:
        """Return all rule matches in a text produced by `normalise`."""
        keywords = (
            {keyword for _, keyword in self._keywords.iter(text)} if self._gated else ()
        )
        candidate_rules = {
            rule_no for keyword in keywords for rule_no in self._gated[keyword]
        }
        hits = sorted(
            (*hit.span(), i) for i in candidate_rules for hit in self._matches(i, text)
        )
        detections, first_word, prev_start = [], 0, 0
        for start, end, rule_no in hits:
            first_word = first_word + text.count(" ", prev_start, start)
            prev_start = start
            rule = self._rules[rule_no]
            end_word = first_word + text.count(" ", start, end)
            detections.append(
                Detection(first_word, end_word, rule_no, rule.label, rule.confidence)
            )
        return detections

    def _matches(self, rule_no: int, text: str) -> Iterator[re.Match]:
        if rule_no not in self._compiled:
            self._compiled[rule_no] = re.compile(
                f" (?:{self._rules[rule_no].pattern})(?= )"
            )
        return self._compiled[rule_no].finditer(text)


def normalise(texts: Texts) -> tuple[np.ndarray, list[str]]:
    """Return each text's word count and its lowercase words, joined and padded by single spaces."""
    texts = texts.lowered()
    words = texts.words(_WORD_BYTES)
    word_mask = texts.classify(_WORD_BYTES) > 0
    cleaned_bytes = np.where(word_mask, texts.codes, ord(" "))
    word_mask[words.ends[words.ends < len(word_mask)]] = True
    normalised = []
    for start, end in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        joined = cleaned_bytes[start:end][word_mask[start:end]].tobytes().strip(b" ")
        normalised.append(f" {joined.decode(errors='replace')} ")
    return words.counts, normalised


def suppress_detections(
    detections: Sequence[Detection], rules: Sequence[Rule]
) -> list[Detection]:
    """Resolve overlaps by setting `suppressed`, and return the detections sorted by position.

    Detections are processed by descending priority, then descending length, then rule order. One is
    suppressed if it overlaps a retained detection of higher priority, or is contained in one of
    equal priority.
    """
    n_words = max((hit.end_word for hit in detections), default=0)
    # Per word: the maximum priority and end position of the retained detections covering it.
    max_priority = np.full(n_words, -np.inf)
    max_end = np.zeros(n_words, np.int64)

    def precedence_key(hit: Detection) -> tuple[int, int, int]:
        return -rules[hit.rule_no].priority, hit.first_word - hit.end_word, hit.rule_no

    resolved = []
    for hit in sorted(detections, key=precedence_key):
        priority = rules[hit.rule_no].priority
        span = slice(hit.first_word, hit.end_word)
        is_suppressed = (
            max_priority[span].max() > priority
            or max_end[hit.first_word] >= hit.end_word
        )
        if not is_suppressed:
            max_priority[span], max_end[span] = priority, np.maximum(
                max_end[span], hit.end_word
            )
        resolved.append(hit._replace(suppressed=bool(is_suppressed)))
    return sorted(resolved)
