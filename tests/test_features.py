"""Tests for feature operators on wide tables, against hand-computed values and pandas."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from foldsmith.layout import ID, TOP_FEATURES
from foldsmith.operators import downcast
from foldsmith.operators.errors import postprocess_scores
from foldsmith.operators.text import tfidf
from foldsmith.plans import load_equivalent_sql, error_study, features
from foldsmith.session import create_local_df
from tests.helpers import (
    assert_same_rows,
    collect_sorted_by_id,
    get_physical_plan,
    read_features,
    run_sql,
)

NAN = np.nan


def test_group_feature_table_is_fully_staged(spark, tiny_dir, workspace):
    actual = collect_sorted_by_id(
        features.group_feature_table(spark, tiny_dir, workspace.root)
    ).set_index(ID)
    raw = read_features(tiny_dir, "train_rows", "test_rows")
    scaled = (raw - raw.mean()) / (3 * raw.std(ddof=0).where(raw.nunique() > 1, np.inf))
    medians = (
        scaled.groupby("var_68").var_6.transform("median").fillna(0) + 0 * scaled.var_68
    )
    assert actual.shape == (len(raw), 2 + 200 + 8 + 6 * len(TOP_FEATURES) ** 2)
    np.testing.assert_allclose(actual[raw.columns], scaled, atol=1e-9)
    np.testing.assert_allclose(actual.std_col, scaled.std(axis=1), atol=1e-9)
    np.testing.assert_allclose(actual.var_6_var_68_median, medians, atol=1e-9)
    assert workspace.has_dataset(features.GROUP_STAGE)


def test_count_spline_table_contains_densities_and_residuals(
    spark, awkward_dir, workspace
):
    actual = features.count_spline_feature_table(spark, awkward_dir, workspace.root)
    expected = run_sql(awkward_dir, load_equivalent_sql("count_density_feature"))
    assert_same_rows(actual.drop("residual").toArrow(), expected)
    residuals = features.row_spline_features(spark, awkward_dir).select(ID, "residual")
    assert_same_rows(
        actual.select(ID, "residual").distinct().toArrow(), residuals.toArrow()
    )
    train, _, test = workspace.dataset(features.COUNT_SPLINE_STAGE)
    assert (len(train.columns), len(test.columns)) == (2 + 261, 1 + 261)


def test_downcasts_only_when_values_are_strictly_within_type_range(spark):
    rows = [(-127, 0, 0, 0.5, 0.5, None, "x"), (126, 127, 32767, 1e39, NAN, None, "y")]
    df = create_local_df(
        spark, rows, "a long, b long, c int, d double, e double, f long, g string"
    )
    type_choices = downcast.choose_types(df)
    dtypes = [dtype for _, dtype in downcast.downcast_numeric(df, type_choices).dtypes]
    assert dtypes == [
        "tinyint",
        "smallint",
        "int",
        "double",
        "float",
        "bigint",
        "string",
    ]
    assert downcast.percent_saved(type_choices) == pytest.approx(100 * 17 / 44)


@pytest.mark.parametrize(
    ("variant", "expected"),
    [("clip", [0, 0.5, 1, None]), ("round", [0, 0, 2, None]), ("cut", [0, 0, 1, None])],
)
def test_postprocessing_preserves_nulls(spark, variant, expected):
    scores = create_local_df(
        spark, [(-0.2,), (0.5,), (1.5,), (None,)], "prediction double"
    )
    assert [
        row.score for row in postprocess_scores(scores, [variant]).collect()
    ] == expected


def test_tfidf_writes_vocabulary_and_does_not_retokenize(spark, tiny_dir, workspace):
    weights = features.tfidf(spark, tiny_dir, workspace.root)
    assert "regexp_extract_all" not in get_physical_plan(weights)
    vocabulary = workspace.table("vocabulary").select("term", "doc_count")
    assert dict(vocabulary.collect()) == Counter(weights.toPandas().term)


def test_jobs_write_expected_side_outputs(spark, tiny_dir, workspace):
    features.quantile_bin(spark, tiny_dir, workspace.root)
    assert "var_150" in workspace.load_json("refused_features")
    error_study.class_density(spark, tiny_dir, workspace.root)
    scored = error_study.residuals(spark, tiny_dir).toPandas().dropna()
    histograms = workspace.table("class_histograms").toPandas()
    assert histograms.groupby("target").n_rows.sum().to_dict() == Counter(scored.target)
    error_study.postprocess_scores(spark, tiny_dir, workspace.root)
    clipped = (
        workspace.table("processed_scores")
        .where("variant = 'clip'")
        .toPandas()
        .dropna()
    )
    assert len(clipped) and clipped.score.equals(clipped.prediction.clip(0, 1))


def test_tfidf_rejects_non_string_column(spark):
    with pytest.raises(TypeError):
        tfidf(create_local_df(spark, [(1, 0.5)], "doc int, x double"), "doc", "x")
