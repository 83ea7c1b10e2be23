"""Feature importance as the number of splits on each feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    expr,
    lit,
    posexplode,
    stddev_samp,
)

from foldsmith.functions.columns import literal_array
from foldsmith.models.store import MODEL_KEYS


def split_importance(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count `splits` per fold model and `feature` in a node table, including unused features.

    `mean_splits` is the average over the folds and repeats of each `model_name`. `place` ranks a
    model's features from 1 by descending `mean_splits`, breaking ties by order in `features`.
    """
    split_counts_df = (
        nodes_df.filter("left_no >= 0").groupBy(*MODEL_KEYS, "feature").count()
    )
    exploded_features = posexplode(literal_array(features, "string")).alias(
        "feature_no", "feature"
    )
    rank_window = Window.partitionBy("model_name").orderBy(
        desc("mean_splits"), "feature_no"
    )
    return (
        nodes_df.select(*MODEL_KEYS)
        .distinct()
        .select("*", exploded_features)
        .join(split_counts_df, [*MODEL_KEYS, "feature"], "left")
        .withColumn("splits", coalesce("count", lit(0)))
        .withColumn(
            "mean_splits", expr("avg(splits) over (partition by model_name, feature)")
        )
        .withColumn("place", dense_rank().over(rank_window))
        .select(*MODEL_KEYS, "feature", "splits", "mean_splits", "place")
    )


def mean_importance(importance_df: DataFrame) -> DataFrame:
    """Aggregate `split_importance` output to the mean, stddev, min and max per model and feature."""
    return importance_df.groupBy("model_name", "feature", "place", "mean_splits").agg(
        stddev_samp("splits").alias("std_splits"),
        F.min("splits").alias("min_splits"),
        F.max("splits").alias("max_splits"),
    )


def top_features(importance_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` features per model from `split_importance` output."""
    top_k_df = importance_df.filter(col("place") <= k)
    return top_k_df.select("model_name", "feature", "place", "mean_splits").distinct()
