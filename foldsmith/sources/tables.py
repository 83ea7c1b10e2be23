"""Read input tables stored as `<name>.parquet` or `<name>.orc` files or directories."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foldsmith import storage
from foldsmith.functions.columns import quote
from foldsmith.layout import CSV_ID, ID, LABEL, PREDICTION
from foldsmith.models.store import FoldModel, load_models
from foldsmith.operators.reshape import feature_columns, union_train_test
from foldsmith.sources import runs
from foldsmith.sources.deliveries import (
    LINE_KEYS,
    get_latest_rows,
    read_csv,
    read_lines,
)
from foldsmith.sources.formats import find_table, get_table_format, read_table
from foldsmith.sources.workspace import Workspace

# Default saved run for error analysis and exports.
BASE_RUN = "base"


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small, unsplittable scan across all cores before expensive processing.

    A table with enough bytes or row groups for adequate parallelism is returned unchanged.
    """
    spark = df.sparkSession
    partition_key = quote(df.columns[0])
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = df.select(partition_key).rdd.getNumPartitions()
    if (
        n_cores <= 2 * n_tasks <= 4 * n_cores
        and len(files := df.inputFiles()) < n_tasks
    ):
        n_tasks = sum(
            storage.count_row_groups(spark, file) if file.endswith(".parquet") else 1
            for file in files
        )
    return df if 2 * n_tasks >= n_cores else df.repartition(n_cores, partition_key)


class Tables:
    """Lazily loaded input tables for the jobs.

    Runs and models are identified by their name in the input tables, or by `<out_dir>/<name>` if
    they were saved by a training job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return read_table(self.spark, f"{self.folder}/{name}")

    def stream(self, name: str, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Read the named table as a file stream that also picks up new files."""
        reader = self.spark.readStream.schema(self.read(name).schema)
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        file_format = get_table_format(find_table(self.spark, f"{self.folder}/{name}"))
        # The file source requires a directory or a glob; the braces also let it match a single file.
        return reader.load(f"{self.folder}/{{{name}}}.{file_format}", file_format)

    @cached_property
    def train(self) -> DataFrame:
        """The labelled training rows, deduplicated by id."""
        return get_latest_rows(self.read("train_rows"))

    @cached_property
    def test(self) -> DataFrame:
        """The test rows to score, deduplicated by id."""
        return get_latest_rows(self.read("test_rows"))

    @property
    def labels(self) -> DataFrame:
        """The id and label columns of the training rows."""
        return self.train.select(ID, LABEL)

    @cached_property
    def stack(self) -> DataFrame:
        """The union of the train and test rows, with an `is_train` flag."""
        return union_train_test(self.train, self.test)

    @cached_property
    def features(self) -> list[str]:
        """The feature column names of the train table."""
        return feature_columns(self.train)

    def csv_lines(self) -> DataFrame:
        """Read deduplicated raw lines from the `csv_lines` table, falling back to the CSV files."""
        if find_table(self.spark, f"{self.folder}/csv_lines"):
            return self.read("csv_lines").dropDuplicates(LINE_KEYS)
        return read_lines(self.spark, self.folder, "{train,test}*.csv")

    def score_template(self) -> DataFrame:
        """Read the ids expected downstream from a table or CSV file, defaulting to all test ids."""
        if find_table(self.spark, f"{self.folder}/score_template"):
            return self.read("score_template")
        if storage.exists(self.spark, path := f"{self.folder}/score_template.csv"):
            return read_csv(self.spark, path, f"{CSV_ID} string, {LABEL} double")
        return self.test.select(ID)

    def oof_scores(self, run_name: str | None = None) -> DataFrame:
        """Return deduplicated out-of-fold predictions for one saved run, or for all runs."""
        if saved_run := self._saved(run_name):
            return runs.load_oof_scores(*saved_run).select(ID, PREDICTION)
        return self._scores("oof_scores", run_name)

    def test_scores(self, run_name: str | None = None) -> DataFrame:
        """Return deduplicated test predictions for one saved run, or for all runs."""
        if saved_run := self._saved(run_name):
            return runs.load_test_scores(*saved_run)
        return self._scores("test_scores", run_name)

    def nodes(self, name: str | None = None) -> DataFrame:
        """Return the tree nodes of the fold models with the given name, or of all stored models."""
        if saved_run := self._saved(name):
            return runs.load_nodes(*saved_run)
        nodes_df = self.read("tree_nodes")
        return nodes_df if name is None else nodes_df.filter(col("model_name") == name)

    def models(self, name: str | None = None) -> list[FoldModel]:
        """Load the fold models with the given name, or all stored models."""
        saved_run = self._saved(name)
        return (
            runs.saved_models(*saved_run)
            if saved_run
            else load_models(self.nodes(name))
        )

    def fold_model(self, name: str, fold: int) -> FoldModel:
        """Load one fold of a stored model's first repeat, without reading the other folds."""
        if fold_models := load_models(self.nodes(name).filter(col("fold") == fold)):
            return fold_models[0]
        raise LookupError(f"no stored model {name!r} has a fold {fold}")

    def _saved(self, name: str | None) -> tuple[Workspace, str] | None:
        """Resolve a path to a workspace and run name, or return None if it is not a saved run."""
        folder, _, run_name = (name or "").rpartition("/")
        is_saved = folder and storage.exists(self.spark, f"{name}_params.json")
        return (Workspace(self.spark, folder), run_name) if is_saved else None

    def _scores(self, table_name: str, run_name: str | None) -> DataFrame:
        scores_df = self.read(table_name).select(ID, "run_name", PREDICTION)
        if run_name is not None:
            scores_df = scores_df.filter(col("run_name") == run_name).drop("run_name")
        return scores_df.dropDuplicates(scores_df.columns[:-1])
