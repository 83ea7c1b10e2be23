"""Imputation of missing values from other rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, isnan, isnotnull, isnull, lit

from foldsmith.operators.profile import FLOAT_TYPES
from foldsmith.operators.skew import join_lookup


def impute_from_key(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill missing values in `column` where the key maps to exactly one distinct value.

    Filled rows are flagged in `imputed`. Keys with a missing component are never used for
    imputation. Only rows with a missing value are joined.
    """
    is_missing = isnull(column)
    if dict(df.dtypes)[column] in FLOAT_TYPES:
        is_missing |= isnan(column)
    non_missing_df = df.filter(~is_missing)
    lookup_df = (
        non_missing_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(column).alias("_implied"), F.max(column).alias("_greatest"))
        .filter("_implied = _greatest")
        .drop("_greatest")
    )
    imputed_df = (
        join_lookup(df.filter(is_missing), lookup_df, keys)
        .withColumns(
            {column: coalesce("_implied", column), "imputed": isnotnull("_implied")}
        )
        .drop("_implied")
    )
    return non_missing_df.withColumn("imputed", lit(False)).unionByName(imputed_df)


def imputation_report(imputed_df: DataFrame, column: str) -> dict[str, int]:
    """Return the null counts before and after `impute_from_key` and the number of values filled."""
    n_nulls, n_filled = imputed_df.agg(
        count_if(isnull(column)), count_if("imputed")
    ).first()
    return {
        "nulls_before": n_nulls + n_filled,
        "nulls_after": n_nulls,
        "filled": n_filled,
    }
