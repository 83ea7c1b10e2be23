"""Tests for the cost of joining a lookup table too large to broadcast and staging the result."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
from foldsmith.operators.reshape import union_train_test

N_ROWS = 20_000


def test_staging_dictionary_encodes_only_low_cardinality_columns(spark, workspace):
    df = spark.range(0, N_ROWS, 1, 1).selectExpr(
        "sin(id % 500) as few", "sin(id) as many"
    )
    (file,) = workspace.stage_table(df, "rows").inputFiles()
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in range(2)] == [True, False]
