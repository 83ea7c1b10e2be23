"""Column expressions shared by the operators."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    unix_seconds,
    when,
    xxhash64,
)


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and special characters are literal."""
    return "`" + name.replace("`", "``") + "`"


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null and normalizing -0.0 to 0.0."""
    number = (col(value) if isinstance(value, str) else value).cast("double")
    return when(is_finite(number), number + 0.0)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def feature_array(features: Sequence[str]) -> Column:
    """Combine the given columns into one array of doubles.

    Parsing a single SQL expression is much cheaper than building a Column object per feature.
    """
    return expr(f"cast(array({', '.join(map(quote, features))}) as array<double>)")


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def feature_name(features: Sequence[str], index: Column | str = "feature_no") -> Column:
    """Look up the name at `index` in `features`, aliased as `feature`."""
    return get(literal_array(features, "string"), index).alias("feature")


def unit_hash(value: Column | str, seed: int | str) -> Column:
    """Hash the value and seed to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), value), 11) / float(1 << 53)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
