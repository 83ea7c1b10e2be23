"""Joins, ranks and group statistics return the same complete results with or without key skew."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldsmith.layout import ID
from foldsmith.operators import ranks, skew
from foldsmith.operators.impute import imputation_report, impute_from_key
from foldsmith.session import create_local_df
from tests.helpers import collect_sorted_by_id, get_physical_plan


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    """Return skewed data where a third of the rows share one key and a sixth have a null key."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 200 + [None] * 100 + [f"k{n}" for n in rng.integers(60, size=300)]
    ids = [f"row_{i:03d}" for i in range(600)]
    return pd.DataFrame({ID: ids, "key": keys, "x": rng.integers(80, size=600) / 4})


@pytest.fixture(scope="module")
def rows(spark, frame):
    return spark.createDataFrame(frame).repartition(3, ID)


def test_find_hot_groups_includes_null_key(rows, as_if_large):
    assert {row.key for row in skew.find_hot_groups(rows, ["key"]).table.collect()} == {
        "hot",
        None,
    }


def test_large_lookup_uses_sort_merge_join_and_preserves_all_rows(
    spark, rows, frame, as_if_large
):
    entries = {"hot": 1.0, None: 2.0, "k3": 3.0, "unused": 4.0}
    lookup_df = create_local_df(
        spark, list(entries.items()), "key string, found double"
    )
    joined_df = skew.join_lookup(rows, lookup_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    expected = [entries.get(key, np.nan) for key in frame.key]
    np.testing.assert_array_equal(collect_sorted_by_id(joined_df).found, expected)


def test_group_totals_match_pandas_for_hot_and_regular_keys(rows, frame, as_if_large):
    actual = collect_sorted_by_id(
        skew.with_group_totals(rows, ["key"], {"total": F.sum("x")})
    )
    expected = frame.groupby("key", dropna=False).x.transform("sum")
    np.testing.assert_array_equal(actual.total, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_are_consecutive_across_slices_of_hot_group(
    rows, frame, keys, as_if_large
):
    actual = collect_sorted_by_id(ranks.with_rank(rows, keys, ["x", ID]))
    grouped = frame.groupby(keys or np.zeros(len(frame)), dropna=False).x
    np.testing.assert_array_equal(actual.place, grouped.rank(method="first"))
    np.testing.assert_array_equal(actual.group_size, grouped.transform("size"))


def test_imputation_fills_only_keys_with_one_value_and_is_idempotent(
    spark, as_if_large
):
    pairs = [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", None), ("c", None)]
    pairs += [(None, 5), (None, None)]
    df = create_local_df(spark, pairs + [("a", None)] * 50, "key string, value int")
    imputed_df = impute_from_key(df, "value", ["key"])
    report = imputation_report(imputed_df, "value")
    assert report == {"nulls_before": 53, "nulls_after": 3, "filled": 50}
    assert imputed_df.where("imputed").distinct().collect() == [("a", 1, True)]
    assert (
        impute_from_key(imputed_df.drop("imputed"), "value", ["key"])
        .where("imputed")
        .isEmpty()
    )
