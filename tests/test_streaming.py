"""Streaming results match batch results regardless of batching, order, replays or restarts."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from foldsmith.plans import load_equivalent_sql, streams
from foldsmith.session import TABLE_FORMAT, create_local_df
from foldsmith.sources.tables import Tables
from foldsmith.streaming.rows import upsert_lines
from foldsmith.streaming.sink import MergedTable, merge_counts
from tests.helpers import assert_same_rows, run_sql, settings_of, started

STREAM_SOURCE_TABLES = {
    "stream_csv_upsert": "csv_lines",
    "stream_score_rows": "test_rows",
    "stream_value_counts": "test_rows",
    "stream_drift_monitor": "test_rows",
    "stream_error_monitor": "oof_scores",
    "stream_group_aggregate": "card_payments",
}


def run_in_two_sittings(spark, job: str, source: Path, folder: Path):
    """Write the rows in random order to two files, running the job to completion after each."""
    input_dir = folder / f"{STREAM_SOURCE_TABLES[job]}.parquet"
    input_dir.mkdir()
    for path in source.iterdir():
        if path.name != input_dir.name:
            (folder / path.name).symlink_to(path)
    source_table = pq.read_table(source / input_dir.name)
    shuffled_indices = np.random.default_rng(0).permutation(len(source_table))
    for i, indices in enumerate(np.array_split(shuffled_indices, 2)):
        pq.write_table(source_table.take(indices), input_dir / f"{i}.parquet")
        result = getattr(streams, job)(spark, str(folder), str(folder / "out"))
    return result.toArrow()


@pytest.fixture(scope="module")
def resumed(spark, awkward_dir, tmp_path_factory):
    run = partial(run_in_two_sittings, spark, source=Path(awkward_dir))
    actions = {
        job: partial(run, job, folder=tmp_path_factory.mktemp(job))
        for job in STREAM_SOURCE_TABLES
    }
    with started(actions) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAM_SOURCE_TABLES)
def test_resumed_stream_matches_batch_result(job, resumed, awkward_dir):
    assert_same_rows(
        resumed[job].result(), run_sql(awkward_dir, load_equivalent_sql(job))
    )


def test_batch_replay_after_crash_is_idempotent(
    spark, tiny_dir, workspace, monkeypatch
):
    original_add = MergedTable.add

    def add_then_crash(table, changes, batch_no):
        original_add(table, changes, batch_no)
        raise ConnectionError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(MergedTable, "add", add_then_crash)
        streams.stream_value_counts(spark, tiny_dir, workspace.root)
    actual = streams.stream_value_counts(spark, tiny_dir, workspace.root).toArrow()
    assert_same_rows(
        actual, run_sql(tiny_dir, load_equivalent_sql("stream_value_counts"))
    )


def test_invalid_lines_are_quarantined_once(spark, awkward_dir, workspace):
    _, quarantine = upsert_lines(
        Tables(spark, awkward_dir).stream("csv_lines"), workspace
    )
    sql = f"select file_name, line_no, status from ({load_equivalent_sql('load_dataset')})"
    actual_df = quarantine.final().select("file_name", "line_no", "status")
    assert_same_rows(
        actual_df.toArrow(), run_sql(awkward_dir, f"{sql} where status <> 'ok'")
    )


def test_upsert_keeps_keys_unique_and_rewrites_only_affected_partitions(
    spark, workspace
):
    counts_df = create_local_df(spark, [(0, 1), (1, 1)], "key int, n long")
    table_path = Path(workspace.path("tally.parquet"))

    def open_table() -> MergedTable:
        table = MergedTable(
            workspace,
            "tally",
            counts_df.schema,
            merge_counts(["key"], ["n"]),
            col("key"),
        )
        table.start_from(lambda: counts_df)
        return table

    open_table().add(counts_df, 0)
    files_before = set(table_path.glob("part=0/*"))
    for batch_no in (1, 1, 2):
        open_table().add(counts_df.filter("key = 1"), batch_no)
    open_table().add(counts_df.limit(0), 3)
    assert sorted(open_table().read().collect()) == [(0, 2), (1, 4)]
    assert pq.read_table(table_path)["n"].to_pylist() == [2, 4]
    assert set(table_path.glob("part=0/*")) == files_before


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_stream_scores_all_rows_of_very_wide_staged_table(
    spark, tiny_dir, workspace, table_format
):
    tables = Tables(spark, tiny_dir)
    wide_df = tables.test.selectExpr("*", *[f"0.5D as more_{i}" for i in range(320)])
    with settings_of(spark, {TABLE_FORMAT: table_format}):
        workspace.stage_table(wide_df, "test_rows")
        workspace.stage_table(tables.nodes(), "tree_nodes")
    assert Path(workspace.path(f"test_rows.{table_format}")).exists()
    assert (
        streams.stream_score_rows(spark, workspace.root).count() == tables.test.count()
    )


def test_error_monitor_handles_label_table_too_large_to_broadcast(
    spark, tiny_dir, as_if_large
):
    actual = streams.stream_error_monitor(spark, tiny_dir).toArrow()
    assert_same_rows(
        actual, run_sql(tiny_dir, load_equivalent_sql("stream_error_monitor"))
    )
