"""Union, split and reshape feature tables.

A *wide* table has one column per feature. Unpivoting it to long format gives one row, or *cell*,
per input row and feature, where `feature_no` is the feature's index in the feature list. In long
format, the number of shuffles and the query plan stay small regardless of the number of features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode_outer

from foldsmith.functions.columns import (
    feature_array,
    feature_name,
    finite_or_null,
    quote,
)
from foldsmith.layout import ID, IS_TRAIN, LABEL, NON_FEATURE_COLUMNS

# Keys identifying a distinct feature value. Spark sorts fastest with the most selective key first.
CELL_KEYS = ("value", "feature_no")

# Derives a value from a cell's `value` and `feature_no`. Works in both wide and long format.
CellFunction = Callable[[Column, Column], Column]


def feature_columns(
    df: DataFrame, exclude: Iterable[str] = NON_FEATURE_COLUMNS
) -> list[str]:
    """Return the column names not in `exclude`, in schema order."""
    excluded = set(exclude)
    return [name for name in df.columns if name not in excluded]


def select_features(
    df: DataFrame, exclude: Iterable[str] = NON_FEATURE_COLUMNS
) -> DataFrame:
    """Select all columns not in `exclude`; excluded names missing from the schema are ignored."""
    return df.selectExpr(*map(quote, feature_columns(df, exclude)))


def union_train_test(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test by column name with an `is_train` flag; missing columns become null."""
    return train_df.withColumn(IS_TRAIN, lit(1)).unionByName(
        test_df.withColumn(IS_TRAIN, lit(0)), allowMissingColumns=True
    )


def split_train_test(stacked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Undo `union_train_test`, dropping `is_train` from both splits and the null label from test."""
    return (
        stacked_df.filter(col(IS_TRAIN) == 1).drop(IS_TRAIN),
        stacked_df.filter(col(IS_TRAIN) == 0).drop(IS_TRAIN, LABEL),
    )


def attach_columns(df: DataFrame, other_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join the columns of `other_df` on id, replacing existing columns of the same name."""
    return df.drop(*(set(other_df.columns) - {ID})).join(other_df, ID, how)


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to `keep_cols`, `feature_no` and `value`; non-finite values become null."""
    return (
        df.select(*keep_cols, feature_array(features).alias("_values"))
        .select(*keep_cols, posexplode_outer("_values").alias("feature_no", "value"))
        .withColumn("value", finite_or_null("value"))
    )


def unpivot_finite_features(
    df: DataFrame, features: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the features, keeping only finite values."""
    return unpivot_features(df, features, keep_cols).filter(isnotnull("value"))


def derive_cells(
    df: DataFrame,
    features: Sequence[str],
    transforms: Mapping[str, CellFunction],
    keep_cols: Sequence[str] = (ID,),
) -> DataFrame:
    """Return one row per input row and feature, with `keep_cols`, `feature` and derived values."""
    value = col("value")
    feature_no = col("feature_no")
    return unpivot_features(df, features, keep_cols).select(
        *keep_cols,
        feature_name(features),
        *[
            transform(value, feature_no).alias(name)
            for name, transform in transforms.items()
        ],
    )


def derive_columns(
    df: DataFrame, features: Sequence[str], transforms: Mapping[str, CellFunction]
) -> DataFrame:
    """Add a column per feature and name pattern, e.g. `binned_{}`; `{}` overwrites the feature."""
    values = F.transform(feature_array(features), lambda value: finite_or_null(value))
    array_specs = [
        (F.transform(values, transform), [pattern.format(name) for name in features])
        for pattern, transform in transforms.items()
    ]
    return with_array_columns(df, array_specs)


def with_array_columns(
    df: DataFrame,
    array_specs: Sequence[tuple[Column, Sequence[str]]],
    keep_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Unpack arrays into named columns in a single projection.

    New columns follow `keep_cols` (all columns by default). Replaced columns keep their position.
    """
    column_exprs = {
        name: quote(name) for name in (df.columns if keep_cols is None else keep_cols)
    }
    for array_no, (_, names) in enumerate(array_specs):
        column_exprs.update(
            {name: f"get(_block_{array_no}, {i})" for i, name in enumerate(names)}
        )
    arrays = [
        array.alias(f"_block_{array_no}")
        for array_no, (array, _) in enumerate(array_specs)
    ]
    return df.select("*", *arrays).selectExpr(
        *[f"{expr} as {quote(name)}" for name, expr in column_exprs.items()]
    )


def make_null_filler(fill_value: float = 0.0) -> CellFunction:
    """Return a cell function that fills nulls; non-finite values are nulled out upstream."""
    return lambda value, feature_no: coalesce(value, lit(float(fill_value)))


def fill_nulls(
    df: DataFrame, features: Sequence[str], fill_value: float = 0.0
) -> DataFrame:
    """Replace null and non-finite feature values with `fill_value`."""
    return derive_columns(df, features, {"{}": make_null_filler(fill_value)})
