"""Data profiling and train/test drift detection jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_position, col, isnotnull, lit, row_number

from foldsmith.functions.columns import literal_array, feature_name
from foldsmith.layout import IS_TRAIN, LABEL, TOP_FEATURES
from foldsmith.operators import correlation, drift, groups, profile
from foldsmith.operators.frequency import value_counts
from foldsmith.session import concurrently, create_local_df
from foldsmith.sources.tables import Tables
from foldsmith.sources.workspace import Workspace
from foldsmith.storage import materialize


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and missing values in every column of the train, test and score tables."""
    tables = Tables(spark, data_dir)
    count_dfs = [
        profile.null_counts(tables.read(name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("train_rows", "test_rows", "oof_scores")
    ]
    return reduce(DataFrame.union, count_dfs)


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each feature in train and in test."""
    tables = Tables(spark, data_dir)

    def describe_split(df: DataFrame, is_train: int) -> DataFrame:
        summary_df = profile.describe_columns(df, tables.features)
        return summary_df.select(lit(is_train).alias(IS_TRAIN), "*")

    train_summary_df, test_summary_df = concurrently(
        spark,
        lambda: describe_split(tables.train, 1),
        lambda: describe_split(tables.test, 0),
    )
    return train_summary_df.union(test_summary_df)


def column_cardinality(spark: SparkSession, data_dir: str, k: int = 28) -> DataFrame:
    """Compute column cardinality over train and test; flag the `k` lowest-cardinality features."""
    tables = Tables(spark, data_dir)
    position = array_position(
        literal_array(tables.features, "string"), col("column_name")
    )
    rank = row_number().over(
        Window.partitionBy(position > 0).orderBy("n_distinct", position)
    )
    counts_df = profile.column_cardinality(tables.stack)
    return counts_df.withColumn("is_low", (position > 0) & (rank <= k))


def lowest_cardinality_columns(
    spark: SparkSession, data_dir: str, k: int = 28
) -> DataFrame:
    """Return the `k` lowest-cardinality features, skipping exact counts for near-unique ones."""
    tables = Tables(spark, data_dir)
    cardinalities = profile.lowest_cardinality(tables.stack, tables.features, k)
    rows = [
        (name, rank, count)
        for rank, (name, count) in enumerate(cardinalities.items(), 1)
    ]
    return create_local_df(spark, rows, "feature string, place int, n_distinct bigint")


def distinct_values(spark: SparkSession, data_dir: str, k: int = 28) -> DataFrame:
    """List the distinct values of the `k` lowest-cardinality features, with their counts."""
    tables = Tables(spark, data_dir)
    low_card_cols = list(profile.lowest_cardinality(tables.stack, tables.features, k))
    return value_counts(tables.stack, low_card_cols).select(
        feature_name(low_card_cols), col("value").alias("feature_value"), "value_count"
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's distinct count in one scan."""
    tables = Tables(spark, data_dir)
    return profile.approx_cardinality(tables.stack, tables.features)


def approx_quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's decile edges in one scan."""
    tables = Tables(spark, data_dir)
    return profile.approx_quantile_edges(tables.stack, tables.features)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the label and features."""
    tables = Tables(spark, data_dir)
    return correlation.corr_matrix(tables.train, [LABEL, *tables.features])


def group_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute six summary statistics of amount and instalments per merchant."""
    agg_spec = dict.fromkeys(["amount", "instalments"], groups.GROUP_STATISTICS)
    return groups.group_aggregate(
        _load_payments(spark, data_dir, *agg_spec), ["merchant_id"], agg_spec
    )


def group_aggregate_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median absolute deviation (a UDAF) of amount per merchant."""
    payments_df = _load_payments(spark, data_dir, "amount")
    return groups.group_aggregate(
        payments_df, ["merchant_id"], {"amount": ["mean", groups.mad]}
    )


def approx_group_median(
    spark: SparkSession, data_dir: str, key: str = "var_68"
) -> DataFrame:
    """Estimate the top features' medians grouped by `key`. Supports groups of any size."""
    return groups.approx_group_median(Tables(spark, data_dir).stack, key, TOP_FEATURES)


def ks_drift_filter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a Kolmogorov-Smirnov (KS) test for train/test drift and report the features to drop."""
    tables = Tables(spark, data_dir)
    drift_df = drift.ks_drift_filter(tables.train, tables.test, tables.features)
    Workspace(spark, out_dir).report(
        "discarded_features", drift.discarded_features(drift_df)
    )
    return drift_df


def approx_ks_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.004
) -> DataFrame:
    """Estimate each feature's train/test KS distance within `tolerance`, usually without a sort."""
    tables = Tables(spark, data_dir)
    return drift.ks_distance(tables.train, tables.test, tables.features, tolerance)


def _load_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return `merchant_id` and `columns` for deduplicated payments with a non-null merchant."""
    payments_df = (
        Tables(spark, data_dir).read("card_payments").filter(isnotnull("merchant_id"))
    )
    return materialize(
        payments_df.dropDuplicates(["payment_id"]).select("merchant_id", *columns)
    )
