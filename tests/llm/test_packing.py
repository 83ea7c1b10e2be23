"""Tests that sequence packing preserves every token and matches sequential bin packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_to_sequences,
    plan_sequences,
)
from tests.helpers import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
)


def reference_packed_lengths(lengths: list[int], capacity: int) -> list[int]:
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    seq_lengths = []
    while large_lengths:
        seq_lengths.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if seq_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            seq_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if feasible_bins := [
            seq_len for seq_len in seq_lengths if seq_len + length <= capacity
        ]:
            seq_lengths[seq_lengths.index(max(feasible_bins))] += length
        else:
            seq_lengths.append(length)
    return sorted(seq_lengths)


def validate_packed_lengths(placements, capacity: int) -> list[int]:
    """Check `(sequence, offset, length)` placements for gaps and return sorted sequence lengths."""
    seq_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == seq_lengths[sequence]
        seq_lengths[sequence] += length
    assert (
        list(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values(), default=0) <= capacity
    )
    return sorted(seq_lengths.values())


def get_placements(rows: list[dict]) -> list[tuple]:
    return [(row["sequence_id"], row["offset"], row["length"]) for row in rows]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)), st.integers(30, 33))
def test_plan_matches_sequential_packing(counts, capacity):
    placements = [
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run in plan_sequences(counts, capacity)
        for sequence in range(run.n_sequences)
        for slot in range(run.per_sequence)
    ]
    assert Counter(length for _, _, length in placements) == counts
    lengths = list(Counter(counts).elements())
    assert validate_packed_lengths(placements, capacity) == reference_packed_lengths(
        lengths, capacity
    )


def test_plan_stays_small_for_trillions_of_pieces():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(1, 10**10, 2048).tolist(), 1)
    )
    assert len(plan_sequences(counts, 2048)) < 10_000


def test_packing_skewed_lengths_matches_reference(spark, either_route):
    pieces = spark.range(900).selectExpr(
        "id div 2 as doc_id",
        "0 as piece",
        "if(id % 3 = 0, 7, 1 + id % 50) as length",
        "1 as offset",
    )
    rows = collect_sorted_rows(assign_to_sequences(pieces, 50))
    lengths = [row["length"] for row in rows]
    assert len(rows) == 900 and validate_packed_lengths(
        get_placements(rows), 50
    ) == reference_packed_lengths(lengths, 50)
    with pytest.raises(ValueError, match="length"):
        assign_to_sequences(pieces, 49)


def test_sequences_preserve_all_document_tokens(spark, bpe, standard):
    texts = [prose(n_words, n_words) for n_words in range(40)] + [
        " a" * 63,
        " a" * 64,
        " a" * 127,
    ]
    packed = pack_documents(make_documents(spark, texts), bpe, capacity=64)
    sequences = collect_sorted_rows(assemble_sequences(packed), "sequence_id")
    tokens_by_doc = defaultdict(list)
    for row in collect_sorted_rows(packed, "doc_id", "piece"):
        assert row["start"] == len(tokens_by_doc[row["doc_id"]])
        assert row["length"] == 64 or not row["piece"]
        ids = np.frombuffer(sequences[row["sequence_id"]]["ids"], "<u4")
        tokens_by_doc[row["doc_id"]] += ids[row["offset"] :][: row["length"]].tolist()
    assert list(tokens_by_doc.values()) == [
        [*standard.encode(text).ids, 0] for text in texts
    ]


def test_packs_all_edge_case_rows(spark, bpe, standard):
    rows = collect_sorted_rows(
        pack_documents(table(spark, EDGE_CASE_ROWS, "length", "piece", "row"), bpe)
    )
    n_tokens = sum(len(standard.encode(text or "")) + 1 for _, text in EDGE_CASE_ROWS)
    assert sum(validate_packed_lengths(get_placements(rows), 2048)) == n_tokens
    assert [row["doc_id"] for row in rows if row["piece"] == 0] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert pack_documents(table(spark, []), bpe).collect() == []


def test_job_wastes_under_one_percent_of_capacity(spark, small_dir, standard):
    texts = read_table(small_dir, "documents").set_index("doc_id").text
    rows = collect_sorted_rows(jobs.sequence_packing(spark, small_dir))
    seq_lengths = validate_packed_lengths(get_placements(rows), 2048)
    assert sum(seq_lengths) > 0.99 * 2048 * len(seq_lengths)
    for row in rows:
        ids = np.array([*standard.encode(texts[row["doc_id"]]).ids, 0], "<u4")
        assert row["ids_crc32"] == zlib.crc32(ids[row["start"] :][: row["length"]])
