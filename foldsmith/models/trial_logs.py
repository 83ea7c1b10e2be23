"""Rank logged hyperparameter search trials and parse their parameters."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    schema_of_variant,
    struct,
    when,
)

from foldsmith.functions.columns import finite_or_null
from foldsmith.models.params import SEARCH_BASE, BoostParams
from foldsmith.models.tuning import OVERFIT_PENALTY, SEARCH_SPACE
from foldsmith.operators.ranks import with_rank


def tuning_loss(cv_auc: str = "cv_auc", train_auc: str = "train_auc") -> Column:
    """Return `(1 - cv) + 2 * |cv - train|`, penalising overfitting; null unless both are finite."""
    cv = finite_or_null(cv_auc)
    train = finite_or_null(train_auc)
    return (1 - cv) + OVERFIT_PENALTY * F.abs(cv - train)


def rank_trials(trials: DataFrame) -> DataFrame:
    """Add `loss` and `place` (rank within the search, null without a loss) to distinct trials."""
    scored = trials.withColumn("loss", tuning_loss()).withColumn(
        "_failed", isnull("loss")
    )
    return (
        with_rank(scored, ["search_id"], ["_failed", "loss", "trial_no", "trial_id"])
        .withColumn("place", when(~col("_failed"), col("place")))
        .drop("_failed", "group_size")
    )


def best_params(trials: DataFrame, base: BoostParams = SEARCH_BASE) -> DataFrame:
    """Return the lowest-loss trial per `search_id`, with its parameters as typed columns.

    Only trials whose `params_json` is a JSON object are considered. Missing or non-numeric
    parameters are null, except the learning rate, which falls back to `base`.
    """
    names = [*SEARCH_SPACE, "learning_rate"]
    best_trial = F.min(struct("loss", "trial_no", "trial_id", "params_json")).alias(
        "winner"
    )
    best_df = (
        trials.withColumn("loss", tuning_loss())
        .filter(
            isnotnull("loss") & isnotnull(_parse_json_object("params_json", names[:1]))
        )
        .groupBy("search_id")
        .agg(best_trial)
        .select("search_id", "winner.*")
        .withColumn("logged", _parse_json_object("params_json", names))
    )
    param_cols = [
        _parse_json_number(f"logged.{name}").try_cast(param_range.sql_type).alias(name)
        for name, param_range in SEARCH_SPACE.items()
    ]
    rate = coalesce(_parse_json_number("logged.learning_rate"), lit(base.learning_rate))
    return best_df.select(
        "search_id", "trial_id", "loss", *param_cols, rate.alias("learning_rate")
    )


def within_search_space(
    values: Mapping[str, float | None], fallback: BoostParams
) -> dict:
    """Return the searched parameters, using `fallback` for any that are missing or out of range."""

    def resolve_param(name: str) -> float:
        value = values.get(name)
        param_range = SEARCH_SPACE[name]
        low = math.nextafter(0, 1) if name.endswith("_fraction") else param_range.low
        is_valid = value is not None and low <= value <= param_range.high
        return value if is_valid else getattr(fallback, name)

    return {name: resolve_param(name) for name in SEARCH_SPACE}


def _parse_json_object(json_col: str, field_names: Sequence[str]) -> Column:
    """Parse the given fields from JSON; return null unless the whole string is one valid object.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is
    wrapped in an array whose second element holds its checksum, which the input cannot forge.
    """
    checksum = md5(json_col)
    wrapped_json = concat(lit("["), json_col, lit(',{"seal":"'), checksum, lit('"}]'))
    fields_ddl = ", ".join(f"{name}: variant" for name in [*field_names, "seal"])
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(wrapped_json, f"array<struct<{fields_ddl}>>", strict_options)
    return when(get(parsed, 1)["seal"].try_cast("string") == checksum, get(parsed, 0))


def _parse_json_number(variant_col: str) -> Column:
    is_number = schema_of_variant(variant_col).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, col(variant_col).try_cast("double"))
