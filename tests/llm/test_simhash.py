"""Tests for weighted SimHash fingerprints and the block-table Hamming distance search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from foldsmith.llm.simhash import (
    block_masks,
    fingerprint_documents,
    find_near_fingerprints,
    with_near_count,
)
from tests.helpers import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    bit_sums = [0] * 64
    for term, count in Counter(
        (text or "").replace("\0", " ").lower().encode().split()
    ).items():
        term_hash, weight = (
            xxhash.xxh64_intdigest(term, 42),
            count * min(len(term), 12) ** 2,
        )
        bit_sums = [
            total + weight * (2 * (term_hash >> bit & 1) - 1)
            for bit, total in enumerate(bit_sums)
        ]
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_fingerprints_match_reference_on_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (20, "Tied VOTE"), (21, "an extraordinarilylongword")]
    actual = fingerprint_documents(table(spark, rows, "fingerprint", "_term")).collect()
    assert Counter(actual) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in rows
    )


def test_edited_texts_have_closer_fingerprints_than_unrelated_text(spark):
    base = prose(400, 0)
    texts = [
        base,
        replace_random_words(base, 4, 1),
        replace_random_words(base, 60, 2),
        prose(400, 3),
    ]
    base_fingerprint, *others = (
        row["fingerprint"]
        for row in collect_sorted_rows(
            fingerprint_documents(make_documents(spark, texts))
        )
    )
    light_dist, heavy_dist, unrelated_dist = (
        hamming_distance(base_fingerprint, other) for other in others
    )
    assert light_dist <= 8 and light_dist < heavy_dist < unrelated_dist


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (2, 4), (3, 6)])
def test_fingerprints_within_radius_collide_in_at_least_one_table(radius, n_blocks):
    masks = block_masks(radius, n_blocks)
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_search_matches_brute_force_on_dense_clusters(spark, either_route):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(40)] + [2**64 - 1] * 25
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), i % 5)) for i in range(500)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    df = spark.createDataFrame(
        enumerate([*fingerprints, None]), "doc_id long, fingerprint long"
    )
    matches = find_near_fingerprints(df, part_size=16).collect()
    pairs = sorted(
        (row.fingerprint, other.fingerprint) for row in matches for other in row.near
    )
    assert pairs == sorted(
        {
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if 0 < hamming_distance(a, b) <= 3
        }
    )
    counts = [
        sum(hamming_distance(a, b) <= 3 for b in fingerprints) - 1 for a in fingerprints
    ]
    assert [row["n_near"] for row in collect_sorted_rows(with_near_count(df))] == [
        *counts,
        None,
    ]


def test_empty_input_returns_no_fingerprints(spark):
    assert with_near_count(fingerprint_documents(table(spark, []))).collect() == []


def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir):
    fingerprints = fingerprint_documents(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    plan = get_physical_plan(fingerprints) + get_physical_plan(
        find_near_fingerprints(fingerprints)
    )
    assert not any(
        operator in plan
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
