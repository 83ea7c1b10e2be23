"""Tests that substring deduplication exactly matches a brute-force sliding-window scan."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.doubling import find_duplicate_suffixes
from foldsmith.llm.suffix_dedup import remove_duplicate_substrings
from foldsmith.llm.windows import split_into_blocks
from foldsmith.storage import CheckpointStore
from tests.helpers import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_texts,
    replace_random_words,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
)


def scan(texts, width: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Deduplicate by brute force, returning each text's removed spans and remaining bytes."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        removed = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removed[start : start + width] = b"\1" * width
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", removed)]
        results.append(
            (
                spans,
                bytes(
                    byte for byte, is_removed in zip(data, removed) if not is_removed
                ),
            )
        )
    return results


def outcome(row: dict) -> tuple[list[tuple[int, int]], bytes]:
    return [(span["start"], span["end"]) for span in row["removed"]], row["kept_bytes"]


def make_corpus_with_duplicates() -> list[str]:
    """Build exact and near duplicates, a shared passage, periodic texts and borderline repeats."""
    base, passage = prose(300, 1), prose(70, 2)
    ascii_text = prose(60, 3).encode("ascii", "ignore").decode()
    texts = [
        base,
        base,
        replace_random_words(base, 4, 1),
        replace_random_words(base, 25, 2),
        "ab" * 700,
        "b" + "ab" * 90,
    ]
    texts += [
        f"{prose(i % 9, 10 + i)} {passage[i % 5 :]} {prose(i % 7, 90 + i)}"
        for i in range(60)
    ]
    texts += [
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"<{ascii_text[5:105]}>",
        ascii_text[110:170],
        ascii_text[170:230],
        "x" * 101,
    ]
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("abc", max_size=80), min_size=1),
    st.integers(1, 20),
    st.integers(0, 12),
)
def test_blocks_cover_each_window_once_and_equal_windows_share_seed(
    texts, seed_bytes, extra_bytes
):
    width = seed_bytes + extra_bytes
    batch = as_texts(texts)
    blocks = split_into_blocks(batch, width, seed_bytes)
    actual = [
        (doc_idx, batch.data[pos : pos + width].decode(), seed)
        for doc_idx, start, n_windows, seed in zip(*blocks)
        for pos in range(start, start + n_windows)
    ]
    assert [(doc_idx, window) for doc_idx, window, _ in actual] == [
        (i, text[pos : pos + width])
        for i, text in enumerate(texts)
        for pos in range(len(text) - width + 1)
    ]
    assert len({entry[1:] for entry in actual}) == len(
        {window for _, window, _ in actual}
    )


def test_blocks_average_over_30_windows():
    for text in (prose(20_000, 0), "a" * 100_000):
        assert np.mean(split_into_blocks(as_texts([text]), 100, 34).n_windows) > 30


def test_prefix_doubling_on_all_positions_finds_exactly_the_duplicates(spark):
    text = "".join(random.Random(0).choices("ab", k=400))
    prefix_len = 8
    rows = [
        (0, 0, pos, pos, prefix_len, 0, char.encode()) for pos, char in enumerate(text)
    ]
    schema = "_key long, origin int, block_no int, start int, goal int, seed long, head binary"
    with CheckpointStore(spark) as checkpoints:
        duplicates = find_duplicate_suffixes(
            spark.createDataFrame(rows, schema), checkpoints
        ).collect()
    expected = [
        pos
        for pos in range(len(text) - prefix_len + 1)
        if text.find(text[pos : pos + prefix_len]) < pos
    ]
    assert sorted(row.block_no for row in duplicates) == expected


def test_overlapping_duplicates_match_brute_force(spark, either_route):
    texts = make_corpus_with_duplicates()
    assert list(
        map(
            outcome,
            collect_sorted_rows(
                remove_duplicate_substrings(make_documents(spark, texts))
            ),
        )
    ) == scan(texts, 100)


def test_short_duplicates_over_binary_alphabet_match_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 300))) for _ in range(40)]
    rows = collect_sorted_rows(
        remove_duplicate_substrings(make_documents(spark, texts), 16)
    )
    assert list(map(outcome, rows)) == scan(texts, 16)


def test_treats_edge_case_rows_as_separate_documents(spark):
    rows = collect_sorted_rows(
        remove_duplicate_substrings(
            table(spark, EDGE_CASE_ROWS, "n_bytes", "origin", "_repeats", "a.b")
        )
    )
    assert sorted(map(outcome, rows)) == sorted(
        scan([text for _, text in EDGE_CASE_ROWS], 100)
    )
    assert [row["doc_id"] for row in rows if row["removed"]] == [4]
    assert list(rows[0]) == [
        "doc_id",
        "text",
        "origin",
        "a.b",
        "n_bytes",
        "removed",
        "kept_bytes",
    ]
    assert remove_duplicate_substrings(table(spark, [])).collect() == []


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    # The differing characters at each end of the duplicate share one of their two UTF-8 bytes.
    shared = prose(40, 0)
    docs = make_documents(spark, [f"é{shared}é", f"ĩ{shared}è"])
    assert (
        collect_sorted_rows(remove_duplicate_substrings(docs, whole_characters=True))[
            1
        ]["kept_bytes"].decode()
        == "ĩè"
    )


def test_job_matches_brute_force(spark, small_dir):
    texts = read_table(small_dir, "documents").sort_values("doc_id").text
    expected = [
        (
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, scan(texts, 100))
    ]
    rows = collect_sorted_rows(jobs.suffix_dedup(spark, small_dir))
    assert [
        (row["n_removed"], row["n_spans"], row["kept_sha256"]) for row in rows
    ] == expected
