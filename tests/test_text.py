"""Tests for TF-IDF weights on every execution path, and their shuffle behaviour."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from foldsmith.operators.text import tfidf
from foldsmith.session import BROADCAST_BYTES, create_local_df
from tests.helpers import get_physical_plan, settings_of

TEXTS = [
    (1, "bb aa BB cc bb"),
    (2, "aa dd"),
    (3, None),
    (4, "x"),
    (5, "aa bb ee ee"),
    (None, "aa"),
]


@pytest.mark.parametrize("broadcast_bytes", [120, 1 << 20])
@pytest.mark.parametrize("rows", [TEXTS, [*TEXTS, (1, "aa ff"), (None, "aa gg")]])
def test_tfidf_weights_match_reference_formula(spark, rows, broadcast_bytes):
    counts_by_doc, expected = defaultdict(Counter), {}
    for doc, text in rows:
        counts_by_doc[doc].update(re.findall(r"\w\w+", (text or "").lower()))
    doc_freq = Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )
    idf = {
        term: math.log((1 + len(rows)) / (1 + n)) + 1 for term, n in doc_freq.items()
    }
    for doc, term_counts in counts_by_doc.items():
        norm = math.hypot(*(n * idf[term] for term, n in term_counts.items()))
        expected |= {
            (doc, term, n, doc_freq[term]): n * idf[term] / norm
            for term, n in term_counts.items()
        }
    with settings_of(spark, {BROADCAST_BYTES: broadcast_bytes}):
        documents_df = create_local_df(spark, rows, "doc int, text string")
        actual = tfidf(documents_df, "doc", "text").weights.collect()
    assert len(actual) == len(expected)
    assert {row[:4]: row.weight for row in actual} == pytest.approx(expected)


def test_tfidf_weights_are_computed_without_shuffle(spark):
    weights_df, _ = tfidf(
        create_local_df(spark, TEXTS, "doc int, text string"), "doc", "text"
    )
    assert not re.search(r"\bExchange", get_physical_plan(weights_df))
