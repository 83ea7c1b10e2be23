"""The output directory for a job's tables and reports."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from foldsmith import storage
from foldsmith.layout import ID, LABEL
from foldsmith.operators.downcast import downcast_numeric
from foldsmith.operators.reshape import split_train_test
from foldsmith.session import concurrently
from foldsmith.sources.formats import find_table, read_table, write_table

logger = logging.getLogger(__name__)

RAW_STAGE = "raw"

_NAME_PATTERN = re.compile(r"\w[\w.+-]*")
_DATASET_TABLES = ("train_rows", "target", "test_rows")


class Dataset(NamedTuple):
    """A stage's train, target (ids and labels only) and test tables."""

    train: DataFrame
    target: DataFrame
    test: DataFrame


class Workspace:
    """Named outputs under `root`, which defaults to a new directory in shared storage.

    Saving overwrites only the output with the same name.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else storage.new_scratch_path(spark, "job")
        )

    def path(self, name: str) -> str:
        """Return an output's path. `name` must be a single component, to prevent path traversal."""
        if not _NAME_PATTERN.fullmatch(name):
            raise ValueError(f"{name!r} is not a plain output name")
        return f"{self.root}/{name}"

    def section(self, name: str) -> Workspace:
        """Return a nested workspace in the named subdirectory."""
        return Workspace(self.spark, self.path(name))

    def has_table(self, name: str) -> bool:
        """Return whether the named table exists and has a `_SUCCESS` marker."""
        path = find_table(self.spark, self.path(name))
        return path is not None and storage.exists(self.spark, f"{path}/_SUCCESS")

    def stage_table(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back, so that downstream steps don't recompute it."""
        logger.info("writing the table %s", self.path(name))
        return write_table(df, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table written by `stage_table`."""
        return read_table(self.spark, self.path(name))

    def save_json(self, name: str, content: Any) -> None:
        """Write settings, fitted statistics or a short list as `<name>.json`."""
        storage.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(content, indent=2)
        )

    def load_json(self, name: str) -> Any:
        """Load a value written by `save_json`."""
        return json.loads(storage.read_text(self.spark, self.path(f"{name}.json")))

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Load the JSON cached under `name`, computing and saving it first if it is missing."""
        if not storage.exists(self.spark, self.path(f"{name}.json")):
            self.save_json(name, compute())
        return self.load_json(name)

    def report(self, name: str, metrics: Any) -> None:
        """Log a job's metrics and save them as `<name>.json`."""
        logger.info("%s: %s", name, metrics)
        self.save_json(name, metrics)

    def stage_dataset(
        self,
        train_df: DataFrame,
        test_df: DataFrame,
        stage: str = RAW_STAGE,
        downcast: bool = False,
    ) -> Dataset:
        """Write a stage's train, target and test tables, optionally downcasting numeric columns.

        The stage uses the input directory layout, so any job can read it as input. Shuffle files
        from building the tables are deleted so that they don't accumulate across steps.
        """
        if downcast:
            train_df, test_df = downcast_numeric(train_df), downcast_numeric(test_df)
        workspace = self.section(stage)
        train_name, target_name, test_name = _DATASET_TABLES
        with storage.shuffle_cleanup_enabled(self.spark):
            train_df, test_df = concurrently(
                self.spark,
                lambda: workspace.stage_table(train_df, train_name),
                lambda: workspace.stage_table(test_df, test_name),
            )
        return Dataset(
            train_df,
            workspace.stage_table(train_df.select(ID, LABEL), target_name),
            test_df,
        )

    def stage_stack(self, combined_df: DataFrame, stage: str) -> Dataset:
        """Split combined train and test rows and write them with `stage_dataset`."""
        return self.stage_dataset(*split_train_test(combined_df), stage)

    def has_dataset(self, stage: str) -> bool:
        """Return whether all of a stage's tables were written successfully."""
        return all(map(self.section(stage).has_table, _DATASET_TABLES))

    def dataset(self, stage: str = RAW_STAGE, downcast: bool = False) -> Dataset:
        """Load a stage written by `stage_dataset`, optionally downcasting numeric columns."""
        tables = map(self.section(stage).table, _DATASET_TABLES)
        return Dataset(*(map(downcast_numeric, tables) if downcast else tables))
