"""Streaming monitoring statistics. Late data is always included, so state never expires."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    lit,
    stddev_samp,
    try_divide,
    unix_date,
    var_samp,
)
from pyspark.sql.types import StructType

from foldsmith.functions.columns import (
    feature_array,
    feature_name,
    finite_or_null,
    utc_date,
)
from foldsmith.layout import ID, LABEL, PREDICTION
from foldsmith.operators.errors import HIGH_ERROR_THRESHOLD, join_scores_with_labels
from foldsmith.operators.frequency import value_counts
from foldsmith.operators.profile import lowest_cardinality
from foldsmith.operators.quantiles import exact_quantiles
from foldsmith.operators.skew import fits_broadcast
from foldsmith.operators.slices import count_upto
from foldsmith.session import shuffle_partitions
from foldsmith.sources.workspace import Workspace
from foldsmith.streaming.sink import (
    LiveTable,
    MergedTable,
    hash_partition,
    start,
    merge_counts,
    upsert_groups,
)

_SIDES = ("train", "test")


def track_value_counts(
    train_df: DataFrame,
    stream_df: DataFrame,
    features: Sequence[str],
    folder: Workspace,
    k: int = 28,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Track value counts for the `k` features with the lowest cardinality in the training data.

    The table holds `n_train`, `n_test` and their sum for each feature value.
    """
    selected_features = folder.remember(
        "features", lambda: list(lowest_cardinality(train_df, features, k))
    )

    def count_values(df: DataFrame, split: str) -> DataFrame:
        return value_counts(df, selected_features).select(
            feature_name(selected_features),
            col("value").alias("feature_value"),
            *[
                (col("value_count") * int(split == name)).alias(f"n_{name}")
                for name in _SIDES
            ],
        )

    initial_df = count_values(train_df, "train")
    merge = merge_counts(["feature", "feature_value"], ["n_train", "n_test"])
    counts_table = MergedTable(
        folder,
        "counts",
        initial_df.schema,
        merge,
        hash_partition(folder, ["feature_value"]),
    )
    counts_table.start_from(lambda: initial_df)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: counts_table.add(
            count_values(batch_df, "test"), batch_id
        )
    )
    return LiveTable(
        start(writer, folder, trigger_interval),
        lambda: counts_table.read().withColumn(
            "value_count", col("n_train") + col("n_test")
        ),
    )


def track_drift(
    train_df: DataFrame,
    stream_df: DataFrame,
    features: Sequence[str],
    folder: Workspace,
    n_bins: int = 10,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Track each feature's `gap`, the largest difference between its train and stream CDFs.

    The CDFs are compared at the quantiles that split the training data into `n_bins` bins. Only
    counts per bin edge are stored, so state does not grow with the number of rows processed.
    """
    spark = train_df.sparkSession

    def compute_bin_edges() -> list[list[float]]:
        return np.nan_to_num(exact_quantiles(train_df, features, n_bins).lower).tolist()

    bin_edges = np.array(folder.remember("cuts", compute_bin_edges))

    def compute_cumulative_counts(df: DataFrame, split: str) -> DataFrame:
        cumulative_counts = count_upto(df, feature_array(features), bin_edges)[0]
        feature_idx, edge_idx = np.indices(cumulative_counts.shape, np.int32).reshape(
            2, -1
        )
        counts = {name: cumulative_counts.ravel() * (split == name) for name in _SIDES}
        arrow_table = pa.table(
            {"feature_no": feature_idx, "cut_no": edge_idx, **counts}
        )
        return spark.createDataFrame(arrow_table).coalesce(1)

    schema = StructType.fromDDL("feature_no int, cut_no int, train long, test long")
    merge = merge_counts(["feature_no", "cut_no"], _SIDES)
    counts_table = MergedTable(folder, "tallies", schema, merge, lit(0))
    counts_table.start_from(lambda: compute_cumulative_counts(train_df, "train"))

    def compute_drift() -> DataFrame:
        # The last bin edge is infinite, so a split's maximum cumulative count is its total count.
        feature_window = Window.partitionBy("feature_no")
        train_cdf, test_cdf = (
            try_divide(split, F.max(split).over(feature_window)) for split in _SIDES
        )
        return (
            counts_table.read()
            .withColumn("gap", F.abs(train_cdf - test_cdf))
            .groupBy(feature_name(features))
            .agg(
                *[F.max(split).alias(f"n_{split}") for split in _SIDES],
                F.max("gap").alias("gap"),
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.add(compute_cumulative_counts(batch_df, "test"), batch_id)
        folder.stage_table(compute_drift(), "drift")

    return LiveTable(
        start(
            stream_df.writeStream.foreachBatch(process_batch), folder, trigger_interval
        ),
        compute_drift,
    )


def track_errors(
    train_df: DataFrame,
    scores_df: DataFrame,
    folder: Workspace,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Track error metrics per run and class, deduplicating scores by id and run.

    Labels are staged when the stream starts. If too large to broadcast, they are partitioned and
    sorted by id and then cached, so the join only shuffles each micro-batch's scores.
    """
    labels_df = folder.stage_table(train_df.select(ID, LABEL), "labels")
    if fits_broadcast(labels_df):
        labels_df = broadcast(labels_df)
    else:
        labels_df = labels_df.repartition(
            shuffle_partitions(folder.spark), ID
        ).sortWithinPartitions(ID)
        labels_df = labels_df.persist().hint("merge")
    deduplicated_df = scores_df.select(ID, "run_name", PREDICTION).dropDuplicates(
        [ID, "run_name"]
    )
    error = col(LABEL) - col(PREDICTION)
    group_keys = ["run_name", LABEL]
    metrics_df = (
        join_scores_with_labels(labels_df, deduplicated_df)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_rows"),
            count_if(error > HIGH_ERROR_THRESHOLD).alias("n_hard"),
            avg(error).alias("mean_error"),
            avg(error * error).alias("mse"),
            F.max(F.abs(error)).alias("max_abs_error"),
        )
    )
    return upsert_groups(metrics_df, group_keys, lit(0), folder, trigger_interval)


def track_daily_groups(
    events_df: DataFrame,
    folder: Workspace,
    *,
    event_id: str,
    key: str,
    moment: str,
    value: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Track `n_rows` and statistics of `value` per key and UTC `day`, deduplicating by `event_id`.

    Events with a null key or timestamp (`moment`) are dropped. Variance and standard deviation are
    sample statistics. The table is partitioned by week, so a batch only rewrites affected weeks.
    """
    aggregations = dict(min=F.min, max=F.max, mean=avg, var=var_samp, std=stddev_samp)
    daily_stats_df = (
        events_df.select(
            event_id,
            key,
            utc_date(moment).alias("day"),
            finite_or_null(value).alias(value),
        )
        .dropna(subset=[key, "day"])
        .dropDuplicates([event_id])
        .groupBy(key, "day")
        .agg(
            count("*").alias("n_rows"),
            *[
                agg_fn(value).alias(f"{value}_{name}")
                for name, agg_fn in aggregations.items()
            ],
        )
    )
    return upsert_groups(
        daily_stats_df,
        [key, "day"],
        floor(unix_date("day") / 7),
        folder,
        trigger_interval,
    )
