"""Tests that the chosen-path join finds the same duplicate groups as an all-pairs comparison."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.chosen_path import JoinSettings
from foldsmith.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from foldsmith.llm.shingles import ShingleSets
from foldsmith.llm.sql import load_corpus_sql
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_texts,
    replace_random_words,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def brute_force_duplicate_groups(texts: list[str], threshold_pct: int) -> list[int]:
    shingle_sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted((groups[a], groups[b]))
            groups = [low if group == high else group for group in groups]
    return groups


def collect_duplicate_groups(spark, texts: list[str], *options) -> list[int]:
    components = find_near_duplicates(make_documents(spark, texts), *options)
    return [row["component_id"] for row in collect_sorted_rows(components)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé  \n", max_size=40), min_size=1, max_size=6))
def test_shingle_set_sizes_intersections_and_digests_match_reference(texts):
    actual = ShingleSets.of(as_texts(texts), 5)
    expected = list(map(shingles, texts))
    assert actual.sizes.tolist() == list(map(len, expected))
    intersections = actual.intersections()
    digests = list(zip(*actual.digests()))
    for a, b in combinations(range(len(texts)), 2):
        assert intersections[a, b] == len(expected[a] & expected[b])
        assert (digests[a] == digests[b]) == (expected[a] == expected[b])


def test_signature_matches_are_binomial_in_jaccard_similarity():
    word_lists = [words(104, seed) for seed in range(400)]
    texts = [" ".join(tokens[:length]) for tokens in word_lists for length in (104, 84)]
    signatures = ShingleSets.of(as_texts(texts), 5).signatures(128, seed=0)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(128 * 0.8, abs=0.7)
    assert match_counts.std() == pytest.approx(np.sqrt(128 * 0.8 * 0.2), rel=0.12)


def test_higher_recall_or_lower_threshold_requires_more_trees():
    baseline_trees = JoinSettings(90).n_trees
    assert (
        JoinSettings(90, recall=0.9).n_trees < baseline_trees < JoinSettings(80).n_trees
    )
    assert JoinSettings(100).n_trees == 1 and JoinSettings(100).min_agreement == 128


def test_links_pairs_at_threshold_but_not_below(spark):
    lengths = [(104, 89 - i % 2) for i in range(300)]
    texts = [prose(length, i) for i, pair in enumerate(lengths) for length in pair]
    expected = [i - (i % 4 == 1) for i in range(len(texts))]
    assert collect_duplicate_groups(spark, texts, JoinSettings(85)) == expected


def test_dense_clusters_outliers_and_shared_passages_match_brute_force(
    spark, either_route
):
    base, passage = prose(200, 0), prose(60, 1)
    variants = [replace_random_words(base, i % 6, i) for i in range(150)]
    shared_passage_texts = [
        f"{passage} {prose(50, 500 + i // 2)} {i}" for i in range(80)
    ]
    join_settings = JoinSettings(85, small_node=8, max_depth=3)
    texts = variants + shared_passage_texts
    assert collect_duplicate_groups(
        spark, texts, join_settings, 20
    ) == brute_force_duplicate_groups(texts, 85)


def test_long_chain_forms_one_connected_component(spark):
    tokens = words(3000, 7)
    chain = [" ".join(tokens[start : start + 200]) for start in range(0, 2800, 14)]
    assert set(brute_force_duplicate_groups(chain[::2], 85)) == set(range(100))
    assert set(collect_duplicate_groups(spark, chain, JoinSettings(85), 5)) == {0}


def test_treats_edge_case_rows_as_separate_documents(spark):
    docs = table(spark, EDGE_CASE_ROWS, "kept", "node", "group", "_key")
    rows = collect_sorted_rows(find_near_duplicates(docs))
    assert [row["component_id"] for row in rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert [row["doc_id"] for row in rows if not row["kept"]] == [4]
    assert sorted(row["n_shingles"] for row in rows) == sorted(
        len(shingles(text)) for _, text in EDGE_CASE_ROWS
    )
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_job_matches_sql(spark, small_dir):
    expected = run_sql(small_dir, load_corpus_sql("near_duplicate_groups"))
    assert_same_rows(jobs.near_dedup(spark, small_dir).toArrow(), expected)
