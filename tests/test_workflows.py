"""End-to-end tests for jobs that read the output files of upstream jobs."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from foldsmith.layout import ID
from foldsmith.models.selection import shuffled_labels
from foldsmith.plans import load_equivalent_sql, loading, training
from foldsmith.sources.tables import Tables
from tests.helpers import assert_same_rows, read_table, run_sql


def test_corrected_lines_are_all_staged_but_deduplicated_for_training_and_scoring(
    spark, small_dir, workspace
):
    n_valid_lines = (
        loading.load_dataset(spark, small_dir, workspace.root)
        .where("status = 'ok'")
        .count()
    )
    latest_records = run_sql(small_dir, load_equivalent_sql("stream_csv_upsert"))
    keys = ["is_train", ID, "file_name", "line_no", "target"]
    assert n_valid_lines > latest_records.num_rows
    assert_same_rows(
        Tables(spark, workspace.path("raw")).stack.select(keys).toArrow(),
        latest_records.select(keys),
    )
    scored_df = training.train_and_export(spark, workspace.path("raw"), workspace.root)
    assert_same_rows(
        scored_df.select(keys[:2]).toArrow(), latest_records.select(keys[:2])
    )

    end_to_end_df = training.train_from_deliveries(spark, small_dir)
    assert_same_rows(end_to_end_df.select(keys).toArrow(), latest_records.select(keys))
    assert_same_rows(
        end_to_end_df.select(scored_df.columns).toArrow(), scored_df.toArrow()
    )


def test_shuffled_labels_are_uncorrelated_permutations(spark, small_dir, either_route):
    train_df = Tables(spark, small_dir).labels
    rows = train_df.select(
        "target", shuffled_labels(train_df, 3).alias("shuffled")
    ).toPandas()
    labels = pd.DataFrame(np.column_stack([rows.target, np.stack(rows.shuffled)]))
    assert labels.sum().nunique() == 1
    np.testing.assert_allclose(labels.corr(), np.eye(4), atol=0.1)
