"""Tests that quality rules match brute force, and that rules and classifier reject junk text."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from foldsmith.llm import jobs
from foldsmith.llm.classifier import (
    ClassifierSettings,
    fit_classifier,
    fit_word_vectors,
    pool_word_vectors,
)
from foldsmith.llm.network import fit_network, fit_temperature
from foldsmith.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    fit_log_ratios,
)
from foldsmith.llm.sql import load_corpus_sql
from tests.helpers import assert_same_rows, pairwise_auc, read_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_texts,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
    words,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SMALL_MODEL = ClassifierSettings(n_buckets=1024, n_steps=200)


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    tokens = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def junk(n_words: int, seed: int) -> str:
    return "$$$ ".join(words(n_words, seed))


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n \nx\n \nx\r\nx",
        "<é>\xa0#\x0b|\x1c",
        f"{prose(9, 1)} " * 2,
    ]
    docs = table(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 10)], "kept", "N_WORDS", "trusted"
    )
    rows = collect_sorted_rows(apply_quality_rules(docs, fit_log_ratios(docs, docs)))
    assert len(rows) == len(EDGE_CASE_ROWS) + len(texts)
    for row in rows:
        assert tuple(row[name] for name in MEASURES) == measure(row["text"])
        assert row["kept"] == (row["n_words"] >= 20) and row["trusted"] == "old"


def test_thresholds_are_inclusive(spark):
    repeated = f"{prose(15, 1)} {prose(15, 1)}"
    texts = [
        prose(19, 0),
        prose(20, 0),
        f"{repeated} {prose(70, 2)}",
        f"{repeated} {prose(69, 2)}",
    ]
    result = apply_quality_rules(
        make_documents(spark, texts), np.zeros(8), QualityRules(min_log_ratio=0)
    )
    assert [row["kept"] for row in collect_sorted_rows(result)] == [
        False,
        True,
        True,
        False,
    ]


def test_log_ratio_is_mean_of_smoothed_ngram_log_ratios(spark, either_route):
    texts = ["a b a", "a c !!", "c c"]
    doc_ngrams = [
        text.split() + list(zip(text.split(), text.split()[1:])) for text in texts
    ]
    target_counts = Counter(doc_ngrams[0])
    raw_counts = Counter(sum(doc_ngrams, []))
    scale = target_counts.total() / raw_counts.total()
    ratios = {
        ngram: math.log((target_counts[ngram] + 0.5) / (n * scale + 0.5))
        for ngram, n in raw_counts.items()
    }
    docs = make_documents(spark, texts)
    log_ratios = fit_log_ratios(
        docs, table(spark, [(0, ""), (0, ""), (None, "")]), prior=0.5
    )
    actual = [
        row["log_ratio"]
        for row in collect_sorted_rows(apply_quality_rules(docs, log_ratios))
    ]
    assert actual == pytest.approx(
        [np.mean([ratios[ngram] for ngram in ngrams]) for ngrams in doc_ngrams]
    )


def test_log_ratio_rejects_nothing_without_trusted_documents(spark):
    empty_df = table(spark, [])
    assert not fit_log_ratios(make_documents(spark, ["a b", "c"]), empty_df).any()
    assert (
        apply_quality_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect()
        == []
    )


def test_rules_job_matches_sql_and_labels(spark, small_dir):
    actual = jobs.quality_rules(spark, small_dir).toArrow()
    expected = run_sql(small_dir, load_corpus_sql("base_quality_measures"))
    assert_same_rows(actual.select(expected.column_names), expected)
    labelled = (
        actual.to_pandas()
        .merge(read_table(small_dir, "labels"))
        .query("not base_failed")
    )
    assert (labelled.kept == (labelled.quality == 1)).mean() > 0.99


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(
        points[:1500], labels[:1500], n_hidden=16, n_steps=1000, seed=0
    )
    assert ((network.probabilities(points[1500:]) > 0.5) == labels[1500:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_words_in_same_context_get_similar_vectors(spark):
    templates = {"the {} purrs": ("cat", "kitten"), "a {} rusts": ("nail", "hinge")}
    docs = make_documents(
        spark,
        [
            template.format(noun)
            for template, nouns in templates.items()
            for noun in nouns
        ]
        * 9,
    )
    vectors = fit_word_vectors(docs, SMALL_MODEL)
    cat, kitten, nail = pool_word_vectors(as_texts(["cat", "kitten", "nail"]), vectors)[
        :, :64
    ]
    assert cat @ kitten > cat @ nail + 0.25
    np.testing.assert_array_equal(
        vectors, fit_word_vectors(docs.coalesce(1), SMALL_MODEL)
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    synthetic_rows = [(100 + i, (junk, prose)[i % 2](40, i)) for i in range(120)]
    docs = table(spark, EDGE_CASE_ROWS + synthetic_rows, "score", "label", "features")
    label_rows = [(doc_id, doc_id % 2) for doc_id, _ in synthetic_rows[:80]]
    label_rows += [(None, 1), (3, None), (4, 1), (5, 0), (5, 1)]
    labels = spark.createDataFrame(label_rows * 2, "doc_id long, label int")
    rows = collect_sorted_rows(
        fit_classifier(docs, labels, replace(SMALL_MODEL, max_training_rows=60)).score(
            docs
        )
    )
    assert len(rows) == docs.count() and all(0 <= row["score"] <= 1 for row in rows)
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert scores[1] == pytest.approx(scores[2]) == pytest.approx(scores[3])
    assert all(
        (scores[doc_id] > 0.5) == doc_id % 2 for doc_id, _ in synthetic_rows[80:]
    )


def test_single_class_or_empty_corpus_gives_constant_score(spark):
    docs = make_documents(spark, [prose(30, 1), junk(30, 2)])
    empty_df = table(spark, [])
    labels = docs.selectExpr("doc_id", "1 as label")
    for corpus, expected in ((docs, 0.75), (empty_df, 0.5)):
        model = fit_classifier(corpus, labels, SMALL_MODEL)
        assert [
            row["score"] for row in collect_sorted_rows(model.score(docs))
        ] == pytest.approx([expected] * 2)
    assert model.score(empty_df).collect() == []


def test_classifier_job_is_accurate_on_held_out_labels(spark, small_dir):
    scored = jobs.quality_classifier(spark, small_dir).toPandas()
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored.merge(read_table(small_dir, "labels")).query("held_out")
    assert pairwise_auc(holdout.quality, holdout.score) > 0.98
    assert (holdout.predicted == holdout.quality).mean() > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    before = (
        jobs.quality_classifier(spark, tiny_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = read_table(tiny_dir, "labels")
    labels["quality"] ^= before.held_out[labels.doc_id].to_numpy()
    labels.to_parquet(tmp_path / "labels.parquet")
    read_table(tiny_dir, "documents").to_parquet(tmp_path / "documents.parquet")
    after = [
        row["score"]
        for row in collect_sorted_rows(jobs.quality_classifier(spark, str(tmp_path)))
    ]
    np.testing.assert_allclose(after, before.score, atol=1e-9)
