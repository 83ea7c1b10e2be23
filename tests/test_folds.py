"""Tests that fold assignment is balanced, pseudorandom, and depends only on IDs and the seed."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from foldsmith.layout import ID
from foldsmith.operators.folds import assign_folds
from foldsmith.plans import load_equivalent_sql, validation
from tests.helpers import assert_balanced, collect_sorted_by_id, run_sql


@pytest.fixture(scope="module")
def residuals(awkward_dir) -> pd.DataFrame:
    return (
        run_sql(awkward_dir, load_equivalent_sql("residuals")).sort_by(ID).to_pandas()
    )


def test_repeats_are_balanced_and_independent(spark, awkward_dir):
    assignments = collect_sorted_by_id(validation.kfold_assign(spark, awkward_dir))
    assert_balanced(assignments, ["repeat_no"], 5)
    folds = assignments.pivot(index=ID, columns="repeat_no", values="fold")
    assert (
        abs(pd.crosstab(folds[0], folds[1], normalize="index") - 0.2).max(axis=None)
        < 0.1
    )
    assert abs(np.corrcoef(folds[0], np.arange(len(folds)))[0, 1]) < 0.1


def test_folds_for_edge_case_strata_are_independent_of_partitioning(
    spark, either_route
):
    stratum_expr = "if(id < 2, -1, if(id < 9, null, if(id % 3 = 0, -2, id % 7)))"
    df = spark.range(300).selectExpr(f"string(id) as {ID}", f"{stratum_expr} as s")
    assignments = collect_sorted_by_id(assign_folds(df, 4, stratum="s"))
    assert_balanced(assignments, ["s"], 4)
    pd.testing.assert_frame_equal(
        collect_sorted_by_id(assign_folds(df.repartition(5), 4, stratum="s")),
        assignments,
    )


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError):
        assign_folds(spark.range(3).toDF(ID), 1)
