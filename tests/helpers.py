"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from foldsmith.layout import RAW_FEATURES, ID
from foldsmith.models.store import FoldModel


def make_feature_names(matrix: np.ndarray) -> list[str]:
    """Return a feature name for each column of the matrix."""
    return [f"var_{i}" for i in range(matrix.shape[1])]


def make_wide_table(
    spark: SparkSession, matrix: np.ndarray, **extra_cols: Sequence
) -> DataFrame:
    """Convert a matrix to a multi-partition DataFrame with ids that sort in row order."""
    ids = pa.array([f"row_{i:06d}" for i in range(len(matrix))], pa.string())
    table = pa.table(
        {ID: ids, **extra_cols, **dict(zip(make_feature_names(matrix), matrix.T))}
    )
    return spark.createDataFrame(table).repartition(3, ID)


def collect_sorted_by_id(df: DataFrame, *secondary_keys: str) -> pd.DataFrame:
    """Collect the rows to pandas, sorted by id and then by `secondary_keys`."""
    return (
        df.toArrow().to_pandas().sort_values([ID, *secondary_keys], ignore_index=True)
    )


def read_table(folder: str, name: str) -> pd.DataFrame:
    """Read a Parquet input table into pandas."""
    return pd.read_parquet(Path(folder) / f"{name}.parquet")


def read_features(folder: str, *names: str) -> pd.DataFrame:
    """Read the named tables' features, sorted by id, with non-finite values replaced by NaN."""
    pdf = (
        pd.concat([read_table(folder, name) for name in names])
        .set_index(ID)
        .sort_index()
    )
    return pdf[list(RAW_FEATURES)].replace([np.inf, -np.inf], np.nan)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), err_msg=field.name
        )
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=field.name
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=field.name)


def assert_balanced(pdf: pd.DataFrame, group_cols: Sequence[str], n_folds: int) -> None:
    """Assert that the sizes of folds 0 to `n_folds` - 1 differ by at most one in every group."""
    for _, group in pdf.groupby(list(group_cols), dropna=False):
        sizes = np.bincount(group.fold.astype(int), minlength=n_folds)
        assert len(sizes) == n_folds and np.ptp(sizes) <= 1


def reference_margins(model: FoldModel, matrix: np.ndarray) -> np.ndarray:
    """Compute each row's margin by traversing every tree and summing the leaf values."""

    def get_leaf_value(nodes: list[tuple], row: np.ndarray, node_idx: int = 0) -> float:
        left, right, feature, threshold, missing_left, value, _ = nodes[node_idx]
        if left < 0:
            return value
        goes_left = (
            missing_left if np.isnan(row[feature]) else row[feature] <= threshold
        )
        return get_leaf_value(nodes, row, left if goes_left else right)

    trees = [tree.tolist() for tree in model.trees]
    return np.array(
        [sum(get_leaf_value(nodes, row) for nodes in trees) for row in matrix]
    )


def pairwise_auc(labels: Sequence, scores: Sequence) -> float:
    """Compute the AUC by comparing every positive with every negative."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (
        float(np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings_of(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily override session settings, resetting them to their defaults on exit."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


@contextmanager
def started(actions: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    """Run slow actions concurrently; small Spark jobs mostly wait, so they overlap well."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(action) for name, action in actions.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def counting_sent_bytes(df: DataFrame) -> Iterator[Accumulator]:
    """Accumulate the output bytes of `mapInArrow` transformations defined within the block."""
    sent_bytes = df.sparkSession.sparkContext.accumulator(0)
    original_map = type(df).mapInArrow

    def map_with_byte_count(input_df, func, schema):
        def count_bytes(batches):
            for batch in func(batches):
                sent_bytes.add(batch.nbytes)
                yield batch

        return original_map(input_df, count_bytes, schema)

    with patch.object(type(df), "mapInArrow", map_with_byte_count):
        yield sent_bytes
