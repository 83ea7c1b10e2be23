"""Tests for the data shuffled when analysing a trained run."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from foldsmith.plans import study
from tests.helpers import collect_sorted_by_id, make_wide_table


def test_only_top_shap_value_per_row_is_joined(spark, workspace):
    matrix = np.random.default_rng(0).normal(size=(600, 3))
    train_df = make_wide_table(spark, matrix, target=np.int32(matrix.sum(axis=1) > 0))
    workspace.stage_table(train_df, "train_rows")
    result_df = study.study_trained_run(
        spark, workspace.root, workspace.root, max_rounds=6
    )
    plan_node = result_df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "Join":
        plan_node = plan_node.child()
    assert "array" not in plan_node.schema().catalogString()
    (shap_path,) = Path(workspace.root).glob("study_*/shap_values.parquet")
    shap = np.stack(collect_sorted_by_id(spark.read.parquet(str(shap_path)))["shap"])
    rows = collect_sorted_by_id(result_df)
    top_indices = abs(shap).argmax(axis=1)
    assert rows["top_feature"].tolist() == [f"var_{i}" for i in top_indices]
    np.testing.assert_array_equal(rows["top_shap"], shap[np.arange(600), top_indices])
