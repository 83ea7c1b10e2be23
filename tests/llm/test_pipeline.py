"""Tests that each corpus pipeline stage handles its target cases and preserves clean documents."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from foldsmith.storage import store
from tests.helpers import read_table
from tests.llm.corpora import EDGE_CASE_ROWS, replace_random_words, table

SHORT, JUNK, COPY, NEAR_COPY, QUOTING = range(10_000, 10_005)
CONFLICTING_COLUMNS = ("kept", "score", "n_bytes", "length", "_key", "a.b")


@pytest.fixture(scope="module")
def clean(small_dir: str) -> pd.Series:
    """Return the texts of long documents labelled as high quality."""
    docs = read_table(small_dir, "documents").merge(read_table(small_dir, "labels"))
    return docs.query("quality == 1 and n_chars > 2500").set_index("doc_id").text


@pytest.fixture(scope="module")
def stages(spark, small_dir: str, clean: pd.Series) -> list[pd.DataFrame]:
    """Return the input documents with injected test cases, followed by each stage's output."""
    first, second, third, base_text = clean.iloc[:4]
    injected_docs = {
        SHORT: "too short",
        JUNK: "$$$ ".join(first.split()),
        COPY: first,
        NEAR_COPY: replace_random_words(second, 3, 0),
        QUOTING: f"{base_text}\n{third[300:1000]}",
    }
    texts = read_table(small_dir, "documents").set_index("doc_id").text
    docs = table(
        spark,
        [*texts[texts != base_text].items(), *injected_docs.items()],
        *CONFLICTING_COLUMNS,
    )
    results = [docs.selectExpr("*", "bigint(length(text)) as n_chars")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], small_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    return [result.toPandas().set_index("doc_id") for result in results]


def test_injected_cases_are_removed_at_expected_stage(stages, clean):
    _, rule_filtered, classified, near_deduped, substring_deduped, _ = stages
    assert {SHORT, JUNK}.isdisjoint(rule_filtered.index) and {COPY, NEAR_COPY} <= set(
        classified.index
    )
    assert {COPY, NEAR_COPY}.isdisjoint(near_deduped.index)
    passage = clean.iloc[2][400:900]
    assert (
        passage in near_deduped.text[QUOTING]
        and passage not in substring_deduped.text[QUOTING]
    )
    assert substring_deduped.text.str.contains(passage, regex=False).sum() == 1


def test_filters_keep_high_quality_and_drop_low_quality_documents(stages, small_dir):
    labels = read_table(small_dir, "labels")
    retention_rate = labels.doc_id.isin(stages[2].index).groupby(labels.quality).mean()
    assert retention_rate[1] > 0.95 and retention_rate[0] < 0.02


def test_preserves_extra_columns_and_updates_n_chars(stages):
    deduped = stages[4]
    assert (deduped[list(CONFLICTING_COLUMNS)] == "old").all(axis=None)
    assert (deduped.n_chars == deduped.text.str.len()).all()


def test_packed_ids_decode_to_deduplicated_text(stages, standard):
    ids_by_doc = stages[5].sort_values("piece").groupby("doc_id").ids.agg(b"".join)
    decoded = ids_by_doc.map(
        lambda ids: standard.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
    )
    assert decoded.to_dict() == stages[4].text.to_dict()


@pytest.mark.parametrize(
    ("stage_no", "n_rows"),
    [(0, [7]), (1, range(13)), (2, [11]), (3, [11]), (4, range(100, 999))],
)
def test_every_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_dir, stage_no, n_rows
):
    _, stage = corpus_pipeline.STAGES[stage_no]
    assert (
        len(
            stage(
                spark, table(spark, EDGE_CASE_ROWS, *CONFLICTING_COLUMNS), tiny_dir
            ).collect()
        )
        in n_rows
    )
    assert stage(spark, table(spark, []), tiny_dir).collect() == []


def test_end_to_end_run_packs_most_documents(spark, tiny_dir):
    packed = corpus_pipeline.run(spark, tiny_dir).toPandas()
    assert 0.6 < packed.doc_id.nunique() / len(read_table(tiny_dir, "documents")) < 0.9
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
