"""Tests for executor shuffle file cleanup and join materialisation when staging tables."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow as pa
import pytest

from foldsmith.layout import ID, IS_TRAIN, LABEL, PREDICTION
from foldsmith.models import crossval
from foldsmith.operators.recipes import FeatureTable
from foldsmith.plans import study, training
from foldsmith.storage import ScratchTable
from tests.helpers import get_physical_plan


def test_staging_removes_upstream_shuffle_files(spark, workspace):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = list(map(Path, disk_manager.localDirsString()))

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    df = spark.range(1000).selectExpr(
        f"id as {ID}", f"id % 2 as {IS_TRAIN}", f"1 as {LABEL}"
    )
    files_before = list_shuffle_files()
    staged = workspace.stage_stack(df.repartition(4, ID), "built")
    assert not list_shuffle_files() - files_before
    assert (staged.train.count(), staged.test.count()) == (500, 500)


def test_scratch_table_uses_small_arrow_batches_and_removes_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = disk_manager.localDirsString()
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    wide_df = spark.range(9000).repartition(1).selectExpr("array_repeat(id, 300)")
    files_before = list_shuffle_files()
    original_limit = spark.conf.get(limit_key)
    with ScratchTable(wide_df.mapInArrow(get_batch_sizes, "size long")) as scratch_df:
        assert not list_shuffle_files() - files_before
        assert max(row.size for row in scratch_df.collect()) < 5 << 20
    assert spark.conf.get(limit_key) == original_limit


@pytest.mark.parametrize(
    ("job", "n_rows"),
    [
        (training.train_with_pinned_rows, 100),
        (training.hard_row_classifier, 80),
        (training.retrain_without_hard_rows, 40),
    ],
)
def test_error_based_training_jobs_read_materialised_join(
    spark, workspace, job, n_rows
):
    train_df = spark.range(100).selectExpr(
        f"string(id) {ID}", f"int(id % 2) {LABEL}", "id / 3 var_0"
    )
    scores_df = spark.range(80).selectExpr(
        f"string(id) {ID}", "'base' run_name", f"0.1d {PREDICTION}"
    )
    workspace.stage_table(train_df, "train_rows")
    workspace.stage_table(scores_df.union(scores_df), "oof_scores")
    with patch.object(
        crossval, "CrossValidator", side_effect=InterruptedError
    ) as mock_validator:
        with pytest.raises(InterruptedError):
            job(spark, workspace.root)
    input_df = mock_validator.call_args.args[0]
    assert "Join" not in get_physical_plan(input_df)
    assert input_df.count() == n_rows


def test_study_steps_share_materialised_join_of_rows_and_scores(
    spark, workspace, monkeypatch
):
    train_df = spark.range(100).selectExpr(
        f"string(id) {ID}", f"int(id % 2) {LABEL}", "id / 3 var_0"
    )
    workspace.stage_table(train_df, "train_rows")
    workspace.stage_table(train_df.drop(LABEL), "test_rows")
    mock_run = Mock(oof=train_df.selectExpr(ID, f"0.1d {PREDICTION}"))
    mock_concurrently = Mock(return_value=[])
    monkeypatch.setattr(
        study.recipes, "group_features", lambda df, _: FeatureTable(df, {})
    )
    monkeypatch.setattr(study, "cross_validate", lambda *_: mock_run)
    monkeypatch.setattr(study, "concurrently", mock_concurrently)
    study.full_model_study(spark, workspace.root)
    _, *steps = mock_concurrently.call_args.args
    (scored_df,) = (
        step.args[1] for step in steps if step.func is study._analyze_errors
    )
    assert "Join" not in get_physical_plan(scored_df)
    assert scored_df.filter("high_error = 1").count() == 50
