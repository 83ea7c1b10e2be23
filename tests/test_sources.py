"""Tests for CSV ingestion, table staging, and saving and exporting runs."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from foldsmith import storage
from foldsmith.__main__ import build_parser, find_jobs, main
from foldsmith.plans import loading
from foldsmith.sources import deliveries, headers, runs
from foldsmith.sources.tables import Tables
from tests.helpers import read_table, settings_of


def test_csv_files_are_staged_and_invalid_lines_quarantined_with_line_numbers(
    spark, workspace, tmp_path
):
    # The corrupt lines are synthetic test data.
    lines = [
        "ID_code,target,a,b",
        "r1,1,0.5,NA\r",
        "",
        "r2,2,1,1",
        "r3,0, 1e2 ,",
        "r4,0,x,1",
    ]
    (tmp_path / "train_1.csv").write_text("\n".join(lines))
    (tmp_path / "test_1.csv").write_text("ID_code,a,b\ns1,3,4\ns2,5\n")
    (tmp_path / "score_template.csv").write_text("ID_code,target\n007,0\n")
    source_tables = Tables(spark, tmp_path)
    _, quarantine_df = deliveries.load_delivery(
        source_tables.csv_lines(), workspace, ["a", "b"]
    )

    assert sorted(quarantine_df.select("file_name", "line_no", "status").collect()) == [
        ("test_1.csv", 3, "field_count"),
        ("train_1.csv", 4, "bad_target"),
        ("train_1.csv", 6, "bad_number"),
    ]
    train_df, target_df, test_df = workspace.dataset(downcast=True)
    assert sorted(train_df.select("a", "b").collect()) == [(0.5, None), (100, None)]
    assert sorted(target_df.collect()) == [("r1", 1), ("r3", 0)]
    assert dict(test_df.dtypes)["a"] == "float" and "target" not in test_df.columns
    staged_tables = Tables(spark, workspace.path("raw"))
    assert staged_tables.features == ["a", "b"]
    assert [
        tables.score_template().first()[0] for tables in (source_tables, staged_tables)
    ] == ["007", "s1"]


def test_files_with_different_schemas_are_loaded_by_header(spark, workspace, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "train_1.csv").write_text(
        "ID_code,target,a.b,A.B,,target\nr1,1,2,x,9,0\nr2,0\n"
    )
    (tmp_path / "train_2.csv").write_text(
        "a.b, ID_code ,target\n3.5,r3,0\na.b,ID_code,target\n"
    )
    (tmp_path / "test_1.csv").write_text("\ns1,1\n")
    train, test = headers.load_by_header(Tables(spark, tmp_path).csv_lines(), workspace)
    assert test.cells().count() == 0 and train.cells().count() == 8
    staged_df = Tables(spark, workspace.path("raw")).train.drop(
        "written_at", "file_name", "line_no"
    )
    assert staged_df.dtypes == [
        ("id_code", "string"),
        ("a.b", "double"),
        ("target", "bigint"),
        ("A.B_", "string"),
    ]
    assert sorted(staged_df.collect()) == [("r1", 2.0, 1, "x"), ("r3", 3.5, 0, None)]
    assert sorted(
        workspace.table("quarantine").select("file_name", "line_no", "status").collect()
    ) == [
        ("test_1.csv", 2, "no_header"),
        ("train_1.csv", 3, "field_count"),
    ]


def test_line_numbers_follow_file_order_across_partitions(spark, tmp_path, as_if_large):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 601))))
    with settings_of(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        lines = deliveries.read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 600 and all(row.line_text == str(row.line_no) for row in lines)


def test_read_csv_infers_schema_of_valid_file(spark, tmp_path):
    (tmp_path / "train.csv").write_text("ID_code,target,a\nr1,1,0.5\nr2,0,NA\n")
    df = deliveries.read_csv(spark, str(tmp_path / "train.csv"))
    assert df.dtypes == [("id_code", "string"), ("target", "int"), ("a", "double")]


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "*"])
def test_workspace_rejects_path_traversal_and_invalid_names(workspace, name):
    with pytest.raises(ValueError):
        workspace.path(name)


def test_stage_table_overwrites_previous_version_regardless_of_column_count(
    spark, workspace
):
    assert not workspace.has_table("rows")
    workspace.stage_table(
        spark.range(1).selectExpr(*[f"id as c{n}" for n in range(501)]), "rows"
    )
    workspace.stage_table(spark.range(7, 8), "rows")
    assert workspace.table("rows").collect() == [(7,)]
    assert storage.list_names(spark, workspace.root) == ["rows.parquet"]


def test_saved_runs_are_read_back_by_name(spark, tiny_dir, workspace):
    catalogue_df = loading.run_artifacts(spark, tiny_dir, workspace.root)
    base_run = catalogue_df.filter("run_name = 'base'").first()
    expected = read_table(tiny_dir, "test_scores").query("run_name == 'base'").dropna()
    saved_df = runs.load_test_scores(workspace, base_run.artifact_name).dropna()
    assert dict(saved_df.collect()) == dict(zip(expected.id_code, expected.prediction))
    assert (
        runs.load_oof_scores(workspace, base_run.artifact_name).count()
        == base_run.n_oof
    )
    assert workspace.load_json(f"{base_run.artifact_name}_params") == json.loads(
        base_run.params_json
    )


def test_runs_with_unsafe_names_or_no_test_scores_are_saved_separately(
    spark, workspace
):
    names = ["", "a/b", "n" * 300]
    oof_df = spark.createDataFrame(enumerate(names), "prediction long, run_name string")
    catalogue_df = oof_df.selectExpr(
        "run_name", "'tie' as artifact_name", "'{}' as params_json"
    )
    runs.save_catalogued(workspace, catalogue_df, oof_df, oof_df.limit(0))
    for i, name in enumerate(["tie", "tie_2", "tie_3"]):
        assert runs.load_oof_scores(workspace, name).collect() == [(i,)]
        assert runs.load_test_scores(workspace, name).collect() == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_table_removes_only_its_own_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "shared_folder", lambda _: str(tmp_path))
    (tmp_path / "other").touch()
    with storage.ScratchTable(spark.range(5)) as scratch_df:
        assert scratch_df.count() == 5
        assert len(list(tmp_path.iterdir())) == 2
    assert list(tmp_path.iterdir()) == [tmp_path / "other"]


def test_command_line_runs_a_job_with_options(spark, tiny_dir, tmp_path):
    main(["worst_errors", tiny_dir, "--k", "2", "--result", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 4


def test_command_line_lists_every_job():
    jobs = find_jobs()
    assert set(jobs) <= set(build_parser(jobs).format_help().split())
