"""Downcast numeric columns to the smallest type that holds their range."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from foldsmith.functions.columns import quote
from foldsmith.operators.profile import FLOAT_TYPES, profile_by_type

# Spark's numeric types, narrowest first within each family, with their limits.
_INTEGERS = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
    "bigint": np.iinfo(np.int64),
}
_FLOATS = {"float": np.finfo(np.float32), "double": np.finfo(np.float64)}
_NUMBERS = _INTEGERS | _FLOATS


class TypeChoice(NamedTuple):
    """The target type for one column, with its value range, original size and bytes saved."""

    column_name: str
    old_type: str
    new_type: str
    min_value: float | None
    max_value: float | None
    old_bytes: int
    bytes_saved: int


def choose_types(df: DataFrame) -> list[TypeChoice]:
    """Choose the narrowest type in each numeric column's family that strictly contains its range.

    Nulls and NaN are ignored. Only the range is checked, so a double can lose precision as a float.
    """
    dtypes = {name: dtype for name, dtype in df.dtypes if dtype in _NUMBERS}
    if not dtypes:
        return []
    ranges = {
        name: stats
        for name, *stats in profile_by_type(df, _column_ranges, _NUMBERS).collect()
    }
    empty_stats = (0, None, None)
    return [
        _choose_type(name, dtype, *ranges.get(name, empty_stats))
        for name, dtype in dtypes.items()
    ]


def downcast_numeric(
    df: DataFrame, choices: Sequence[TypeChoice] | None = None
) -> DataFrame:
    """Cast numeric columns to their chosen types, leaving other columns unchanged."""
    choices = choose_types(df) if choices is None else choices
    new_types = {choice.column_name: choice.new_type for choice in choices}
    return df.selectExpr(
        *[
            (
                f"cast({quote(name)} as {new_types[name]})"
                if name in new_types
                else quote(name)
            )
            for name in df.columns
        ]
    )


def percent_saved(choices: Sequence[TypeChoice]) -> float:
    """Return the bytes saved as a percentage of the numeric columns' uncompressed size."""
    old_bytes = sum(choice.old_bytes for choice in choices)
    return (
        100 * sum(choice.bytes_saved for choice in choices) / old_bytes
        if old_bytes
        else 0.0
    )


def _column_ranges(cells: DataFrame, kind: str) -> DataFrame:
    # Cast min and max to string, the only type that holds both a bigint and a double exactly.
    value = expr("nanvl(double(value), null)" if kind in FLOAT_TYPES else "value")
    return cells.groupBy("column_no").agg(
        count("*").alias("n_rows"),
        F.min(value).cast("string").alias("low"),
        F.max(value).cast("string").alias("high"),
    )


def _choose_type(
    name: str, kind: str, n_rows: int, low: str | None, high: str | None
) -> TypeChoice:
    def size_in_bytes(type_name: str) -> int:
        return n_rows * _NUMBERS[type_name].bits // 8

    if low is None:
        return TypeChoice(name, kind, kind, None, None, size_in_bytes(kind), 0)
    family, py_type = (_FLOATS, float) if kind in FLOAT_TYPES else (_INTEGERS, int)
    candidates = (
        candidate
        for candidate, limits in family.items()
        if py_type(limits.min) < py_type(low) and py_type(high) < py_type(limits.max)
    )
    new_type = next(candidates, kind)
    bytes_saved = size_in_bytes(kind) - size_in_bytes(new_type)
    return TypeChoice(
        name, kind, new_type, float(low), float(high), size_in_bytes(kind), bytes_saved
    )
