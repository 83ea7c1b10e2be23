"""Jobs that load, stage, clean and export tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldsmith.layout import RAW_FEATURES, ID, IS_TRAIN, LABEL
from foldsmith.operators import downcast, impute, reshape
from foldsmith.operators.curves import with_row_checksum
from foldsmith.session import concurrently, create_local_df
from foldsmith.sources import exports, headers, runs
from foldsmith.sources.deliveries import LINE_KEYS, OK, infer_columns, load_delivery
from foldsmith.sources.tables import BASE_RUN, Tables
from foldsmith.sources.workspace import Workspace
from foldsmith.storage import materialize


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    narrow_types: bool = False,
) -> DataFrame:
    """Stage raw CSV lines as train, target and test tables, and return each line's load status."""
    lines_df = Tables(spark, data_dir).csv_lines()
    dataset, quarantine_df = load_delivery(
        lines_df, Workspace(spark, out_dir), downcast=narrow_types
    )
    first_feature, *_, last_feature = RAW_FEATURES
    staged_df = reshape.union_train_test(dataset.train, dataset.test)
    valid_df = with_row_checksum(staged_df, RAW_FEATURES).select(
        *LINE_KEYS,
        IS_TRAIN,
        lit(OK).alias("status"),
        ID,
        LABEL,
        first_feature,
        last_feature,
        "n_missing",
        "feature_sum",
    )
    return valid_df.unionByName(
        quarantine_df.drop("line_text"), allowMissingColumns=True
    )


def load_by_header(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage arbitrary CSVs as typed tables using their headers; return values in long format."""
    staged_tables = headers.load_by_header(
        Tables(spark, data_dir).csv_lines(), Workspace(spark, out_dir)
    )
    value_cols = "bigint_value", "double_value", "string_value"
    cells_df = reshape.union_train_test(*(table.cells() for table in staged_tables))
    return cells_df.select(
        *LINE_KEYS, "column_name", IS_TRAIN, "column_type", *value_cols
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types to identify schema mismatches."""
    return infer_columns(Tables(spark, data_dir).csv_lines())


def stage_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the train and test tables for downstream jobs and return the staged labels."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    workspace.stage_dataset(tables.train, tables.test)
    return workspace.dataset().target


def union_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union train and test by column name so that features can be fitted on both."""
    return Tables(spark, data_dir).stack


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test rows of the train/test union, dropping the split flag and null label."""
    return reshape.split_train_test(Tables(spark, data_dir).stack)[1]


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train table's features, excluding IDs, labels and columns derived from them."""
    return reshape.select_features(Tables(spark, data_dir).train)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feature values in the train table with 0."""
    tables = Tables(spark, data_dir)
    return reshape.fill_nulls(tables.train, tables.features)


def downcast_numeric(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Downcast and stage the train, test and payment tables; return the chosen column types."""
    tables = Tables(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    table_names = ["train_rows", "test_rows", "card_payments"]

    def downcast_table(name: str) -> list[downcast.TypeChoice]:
        df = tables.read(name)
        choices = downcast.choose_types(df)
        workspace.stage_table(downcast.downcast_numeric(df, choices), name)
        return choices

    choices_by_table = dict(
        zip(
            table_names,
            concurrently(
                spark, *[partial(downcast_table, name) for name in table_names]
            ),
        )
    )
    savings = {
        name: downcast.percent_saved(choices)
        for name, choices in choices_by_table.items()
    }
    workspace.report("percent_saved", savings)
    return create_local_df(
        spark,
        [(name, *choice) for name in table_names for choice in choices_by_table[name]],
        "table_name string, column_name string, old_type string, new_type string,"
        " min_value double, max_value double, old_bytes bigint, bytes_saved bigint",
    ).drop("old_bytes")


def impute_from_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing merchant IDs where the terminal and category map to exactly one merchant."""
    keys = ["terminal_id", "category_code"]
    columns = ["payment_id", *keys, "merchant_id"]
    payments_df = Tables(spark, data_dir).read("card_payments").select(*columns)
    imputed_df = impute.impute_from_key(payments_df, "merchant_id", keys)
    Workspace(spark, out_dir).report(
        "imputation", impute.imputation_report(imputed_df, "merchant_id")
    )
    return imputed_df


def run_artifacts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each previous run's scores and settings under a name that includes its two AUCs."""
    tables = Tables(spark, data_dir)

    def load_deduplicated_scores(table_name: str) -> DataFrame:
        return materialize(tables.read(table_name).dropDuplicates([ID, "run_name"]))

    oof_df, test_df = concurrently(
        spark,
        lambda: load_deduplicated_scores("oof_scores"),
        lambda: load_deduplicated_scores("test_scores"),
    )
    catalogue_df = materialize(
        runs.catalogue_runs(tables.read("saved_runs"), oof_df, test_df, tables.train)
    )
    runs.save_catalogued(Workspace(spark, out_dir), catalogue_df, oof_df, test_df)
    return catalogue_df


def export_scores_by_id(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = BASE_RUN
) -> DataFrame:
    """Write a saved run's test scores as a two-column CSV."""
    tables = Tables(spark, data_dir)
    return exports.export_scores_by_id(
        Workspace(spark, out_dir), run, tables.test_scores(run), tables.test
    )


def export_scores_by_template(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run: str = BASE_RUN
) -> DataFrame:
    """Populate the consumer's template with a saved run's scores and write it as a CSV."""
    tables = Tables(spark, data_dir)
    return exports.export_scores_by_template(
        Workspace(spark, out_dir), run, tables.test_scores(run), tables.score_template()
    )
