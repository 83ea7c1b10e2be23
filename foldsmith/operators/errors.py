"""Error analysis of a run's out-of-fold predictions. Error is defined as label minus prediction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    forall,
    inline,
    isnotnull,
    isnull,
    lit,
    rint,
    row_number,
    struct,
    when,
)

from foldsmith.functions.columns import clip, feature_array, finite_or_null, is_finite
from foldsmith.layout import ID, LABEL, PREDICTION
from foldsmith.operators.correlation import correlate_with
from foldsmith.operators.interactions import (
    OPERATORS,
    list_interactions,
    with_interactions,
)
from foldsmith.operators.metrics import roc_auc, squared_error
from foldsmith.operators.ranks import top_k_per_group
from foldsmith.operators.reshape import attach_columns
from foldsmith.operators.skew import join_lookup, join_null_safe
from foldsmith.session import create_local_df
from foldsmith.storage import materialize

# Positives with an error above this threshold are flagged as hard rows.
HIGH_ERROR_THRESHOLD = 0.7
# Rows with an absolute error above this threshold go in the same stratum as the positives.
STRATUM_ERROR_THRESHOLD = 0.6
# Rows with an absolute error above this threshold are included in every training set.
PINNED_ERROR_THRESHOLD = 0.99

# Score post-processing variants. Both `round` and `cut` map 0.5 to 0.
SCORE_VARIANTS: dict[str, Callable[[Column], Column]] = {
    "raw": lambda score: score,
    "clip": lambda score: clip(score, 0.0, 1.0),
    "round": lambda score: rint(score) + 0.0,
    "cut": lambda score: (score > 0.5).cast("double"),
}


def with_residuals(
    train_df: DataFrame, scores_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a run's finite `prediction` on id and add `error`, `abs_error` and `high_error`.

    Rows without a finite prediction are dropped, or kept with nulls if `how` is "left".
    """
    valid_scores_df = scores_df.filter(is_finite(PREDICTION)).select(ID, PREDICTION)
    error = col(LABEL) - col(PREDICTION)
    scored_df = attach_columns(train_df, valid_scores_df, how)
    return flag_hard_rows(
        scored_df.withColumns({"error": error, "abs_error": F.abs(error)})
    )


def flag_hard_rows(
    scored_df: DataFrame, threshold: float = HIGH_ERROR_THRESHOLD
) -> DataFrame:
    """Set `high_error` to 1 where the signed error exceeds the threshold (false negatives)."""
    return scored_df.withColumn("high_error", _exceeds("error", threshold).cast("int"))


def with_error_stratum(
    scored_df: DataFrame, threshold: float = STRATUM_ERROR_THRESHOLD
) -> DataFrame:
    """Add `stratum`: 1 for positives and for rows whose absolute error exceeds the threshold."""
    in_positive_stratum = (col(LABEL) == 1) | _exceeds("abs_error", threshold)
    return scored_df.withColumn("stratum", in_positive_stratum.cast("int"))


def with_pinned(
    scored_df: DataFrame, threshold: float = PINNED_ERROR_THRESHOLD
) -> DataFrame:
    """Add `pinned`, which is true where the absolute error exceeds the threshold."""
    return scored_df.withColumn("pinned", _exceeds("abs_error", threshold))


def worst_errors(scored_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` rows per class by absolute error, with their rank in `place`."""
    return top_k_per_group(scored_df, [LABEL], [desc("abs_error"), col(ID)], k)


def select_best_and_worst_rows(
    train_df: DataFrame, scores_df: DataFrame, features: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the `k` worst and `k` best predicted rows per class, deduplicated.

    Only rows whose features are all finite are considered.
    """
    all_finite = forall(feature_array(features), is_finite)
    scored_df = with_residuals(train_df.filter(all_finite).select(ID, LABEL), scores_df)
    best_df = top_k_per_group(scored_df, [LABEL], [col("abs_error"), col(ID)], k)
    selected_ids_df = worst_errors(scored_df, k).union(best_df).select(ID).distinct()
    return join_lookup(train_df, selected_ids_df, [ID], "left_semi")


def trimmed_auc(
    scored_df: DataFrame,
    threshold: float = HIGH_ERROR_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `roc_auc` on rows with a signed error below the threshold, excluding hard rows."""
    return roc_auc(scored_df.filter(col(LABEL) - col(PREDICTION) < threshold), by)


def error_report(
    train_df: DataFrame, scores_df: DataFrame, threshold: float = HIGH_ERROR_THRESHOLD
) -> DataFrame:
    """Return a one-row summary of a run: coverage, AUC, MSE, hard rows and trimmed AUC.

    `n_far` and `far_positive_share` describe the rows whose absolute error exceeds the threshold.
    """
    residuals_df = materialize(
        with_residuals(train_df.select(ID, LABEL), scores_df, "left").drop(ID)
    )
    is_hard = col("error") > threshold
    is_outlier = col("abs_error") > threshold
    return residuals_df.agg(
        count(PREDICTION).alias("n_scored"),
        count_if(isnull(PREDICTION)).alias("n_unscored"),
        avg(squared_error()).alias("mse"),
        count_if(is_hard).alias("n_hard"),
        avg(is_hard.cast("int")).alias("hard_share"),
        count_if(is_outlier).alias("n_far"),
        avg(when(is_outlier, col(LABEL))).alias("far_positive_share"),
    ).select(
        "n_scored",
        "n_unscored",
        roc_auc(residuals_df).select("auc").scalar().alias("auc"),
        "mse",
        "n_hard",
        "hard_share",
        trimmed_auc(residuals_df, threshold)
        .select("auc")
        .scalar()
        .alias("trimmed_auc"),
        "n_far",
        "far_positive_share",
    )


def join_scores_with_labels(train_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Inner join the finite scores from any number of runs to the training labels on id."""
    return scores_df.filter(is_finite(PREDICTION)).join(train_df.select(ID, LABEL), ID)


def compare_runs(labelled_df: DataFrame, base_run: str) -> DataFrame:
    """Compute the AUC, MSE and AUC gain over a baseline run for each `run_name`.

    Expects the output of `join_scores_with_labels`. `auc_gain` uses only the `n_shared` rows
    scored by both runs.
    """
    is_base = col("run_name") == base_run
    base_df = labelled_df.filter(is_base).select(ID, col(PREDICTION).alias("base"))
    joined_df = labelled_df.join(base_df, ID, "left")
    paired_df = materialize(joined_df.select("run_name", LABEL, PREDICTION, "base"))
    long_df = paired_df.withColumn(
        "shared", when(isnotnull("base"), col(PREDICTION))
    ).unpivot(["run_name", LABEL], [PREDICTION, "shared", "base"], "view", "score")

    def get_auc(view: str) -> Column:
        return F.max(when(col("view") == view, col("auc")))

    auc_df = (
        roc_auc(long_df, ["run_name", "view"], score="score")
        .groupBy("run_name")
        .agg(
            get_auc(PREDICTION).alias("auc"),
            (get_auc("shared") - get_auc("base")).alias("auc_gain"),
        )
    )
    stats_df = paired_df.groupBy("run_name").agg(
        count("*").alias("n_rows"),
        count_if(col(LABEL) == 1).alias("n_positive"),
        avg(squared_error()).alias("mse"),
        count("base").alias("n_shared"),
    )
    return stats_df.join(auc_df, "run_name").select(
        "run_name", "n_rows", "n_positive", "auc", "mse", "n_shared", "auc_gain"
    )


def postprocess_scores(
    scores_df: DataFrame, variants: Sequence[str] = tuple(SCORE_VARIANTS)
) -> DataFrame:
    """Return the processed `score` per row and `variant`, null if the prediction is not finite."""
    prediction = finite_or_null(PREDICTION)
    variant_structs = [
        struct(
            lit(name).alias("variant"), SCORE_VARIANTS[name](prediction).alias("score")
        )
        for name in variants
    ]
    return scores_df.select("*", inline(array(*variant_structs)))


def compare_variants(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `n_changed`, `mean_score` and `auc` per group and post-processing `variant`."""
    keys = [*by, "variant"]
    processed_df = postprocess_scores(
        materialize(labelled_df.select(*by, LABEL, PREDICTION))
    )
    stats_df = processed_df.groupBy(*keys).agg(
        count_if(col("score") != col(PREDICTION)).alias("n_changed"),
        avg("score").alias("mean_score"),
    )
    return join_null_safe(
        stats_df, roc_auc(processed_df, keys, score="score").select(*keys, "auc"), keys
    )


def top_correlations(
    scored_df: DataFrame, features: Sequence[str], k: int = 20
) -> DataFrame:
    """Return the `k` columns most positively correlated with the error, ranked in `place`.

    The label and the columns added by `with_residuals` are ranked along with the features.
    """
    candidates = [LABEL, *features, PREDICTION, "abs_error", "error", "high_error"]
    # Round so that correlations differing only by floating-point error are treated as ties.
    sort_cols = [F.round("corr_error", 12).desc(), "column_no"]
    return (
        correlate_with(scored_df, candidates, [LABEL, PREDICTION, "error"])
        .filter(isnotnull("corr_error"))
        .orderBy(*sort_cols)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*sort_cols)))
        .select(
            "column_name", "place", f"corr_{LABEL}", f"corr_{PREDICTION}", "corr_error"
        )
    )


def screen_interactions(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute correlations with the label and error per feature pair and interaction `kind`."""
    interactions = list_interactions(features, list(OPERATORS))
    metadata_df = create_local_df(
        scored_df.sparkSession,
        [(name, *interaction) for name, interaction in interactions.items()],
        "column_name string, feature_a string, feature_b string, kind string",
    )
    interactions_df = with_interactions(scored_df, interactions)
    correlations_df = correlate_with(
        interactions_df, list(interactions), [LABEL, "error"]
    )
    return metadata_df.join(correlations_df, "column_name").drop(
        "column_name", "column_no"
    )


def _exceeds(column: str, threshold: float) -> Column:
    return coalesce(col(column) > threshold, lit(False))
