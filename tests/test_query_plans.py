"""Query plans read only the required data and avoid cross joins and single-partition shuffles."""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from foldsmith.models.scoring import ensemble_predict, used_features
from foldsmith.plans import error_study, features
from foldsmith.sources.tables import Tables, repartition_small_scan
from tests.helpers import get_physical_plan, settings_of


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"Scan parquet \nOutput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", scan)) for scan in scans]


def test_error_study_prunes_feature_columns_and_pushes_down_run_filter(spark, tiny_dir):
    plan = get_physical_plan(error_study.worst_errors(spark, tiny_dir))
    assert get_scanned_columns(plan) == [
        {"id_code", "target"},
        {"id_code", "run_name", "prediction"},
    ]
    assert "EqualTo(run_name,base)" in plan
    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


def test_scoring_reads_only_used_features_without_shuffle(spark, tiny_dir):
    tables = Tables(spark, tiny_dir)
    models = tables.models("stumps")
    plan = get_physical_plan(ensemble_predict(tables.test, models))
    assert get_scanned_columns(plan) == [{"id_code", *used_features(models)}]
    assert "Exchange" not in plan


@pytest.mark.parametrize(("row_groups", "is_shuffled"), [(1, True), (200, False)])
def test_only_unsplittable_scans_are_repartitioned(
    spark, tmp_path, row_groups, is_shuffled
):
    path = tmp_path / "rows.parquet"
    pq.write_table(
        pa.table({"id": range(2000)}), path, row_group_size=2000 // row_groups
    )
    with settings_of(spark, {"spark.sql.files.openCostInBytes": 1}):
        plan = get_physical_plan(repartition_small_scan(spark.read.parquet(str(path))))
    assert ("Exchange" in plan) == (
        is_shuffled and spark.sparkContext.defaultParallelism > 2
    )
