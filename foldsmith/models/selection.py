"""Feature selection by split importance, using adversarial validation or label permutation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, when

from foldsmith.functions.columns import unit_hash
from foldsmith.layout import ID, IS_TRAIN, LABEL
from foldsmith.models.crossval import FOUR_FOLDS, cross_validate, fit_each_label
from foldsmith.models.importance import split_importance
from foldsmith.models.params import BoostParams
from foldsmith.models.store import to_node_table
from foldsmith.operators.quantiles import values_at_ranks
from foldsmith.session import create_local_df


def adversarial_selection(
    combined_df: DataFrame,
    features: Sequence[str],
    params: BoostParams,
    max_split_fraction: float = 0.01,
) -> DataFrame:
    """Run adversarial validation and return `splits` and a `discard` flag for each `feature`.

    A feature is flagged if it accounts for more than `max_split_fraction` of all splits in the
    train-vs-test classifiers. `auc_before` and `auc_after` measure how separable the two tables
    are using all features and only the selected features, respectively.
    """
    cv_plan = replace(FOUR_FOLDS, stratum=IS_TRAIN)
    cv_before = cross_validate(
        combined_df, features, params, cv_plan, IS_TRAIN, "adversarial"
    )
    split_counts = dict(
        cv_before.importances().groupBy("feature").sum("splits").collect()
    )
    max_splits = max_split_fraction * sum(split_counts.values())
    selected_features = [name for name in features if split_counts[name] <= max_splits]
    cv_after = cross_validate(
        combined_df, selected_features, params, cv_plan, IS_TRAIN, "adversarial"
    )
    aucs = cv_before.scores[0].cv, cv_after.scores[0].cv
    return create_local_df(
        combined_df.sparkSession,
        [
            (name, split_counts[name], split_counts[name] > max_splits, *aucs)
            for name in features
        ],
        "feature string, splits long, discard boolean, auc_before double, auc_after double",
    )


def null_importances(
    train_df: DataFrame,
    features: Sequence[str],
    params: BoostParams,
    n_shuffles: int = 20,
) -> DataFrame:
    """Return `splits` per `feature` and `run_no`. Run 0 uses the true label; the rest permute it.

    `excess` is the split count in run 0 minus the mean of the other runs. `keep` is true if the
    count in run 0 exceeds that of every other run (Altmann et al., 2010). All runs share scans.
    """
    labels = concat(
        array(col(LABEL)), shuffled_labels(train_df, n_shuffles, params.seed)
    )
    models = fit_each_label(train_df, features, params, labels, n_shuffles + 1)
    importance_df = split_importance(
        to_node_table(train_df.sparkSession, models), features
    )
    feature_window = Window.partitionBy("feature")
    is_actual_run = col("repeat_no") == 0
    actual_splits = F.max(when(is_actual_run, col("splits"))).over(feature_window)
    null_splits = when(~is_actual_run, col("splits"))
    return importance_df.select(
        col("repeat_no").alias("run_no"),
        "feature",
        "splits",
        (actual_splits - avg(null_splits).over(feature_window)).alias("excess"),
        (actual_splits > F.max(null_splits).over(feature_window)).alias("keep"),
    )


def shuffled_labels(train_df: DataFrame, n_shuffles: int, seed: int = 0) -> Column:
    """Return an array column with each row's 0/1 label in `n_shuffles` table-wide permutations.

    The rows with the smallest hashes get the positive labels, so only one hash threshold per
    permutation is computed and no rows have to move between partitions.
    """
    hashes = [unit_hash(ID, f"shuffle {seed} {i}") for i in range(n_shuffles)]
    n_positives = train_df.filter(col(LABEL) == 1).count()
    _, cutoff_hashes = values_at_ranks(
        train_df, array(*hashes), n_shuffles, lambda _: np.array([n_positives - 1])
    )
    thresholds = np.nan_to_num(cutoff_hashes[:, 0], nan=-1).tolist()
    return array(
        *[
            (row_hash <= threshold).cast("int")
            for row_hash, threshold in zip(hashes, thresholds)
        ]
    )
