"""Tests that the skew-aware join matches a regular join and spreads hot keys across tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from foldsmith.llm.frames import KEY, SIZE, group_size, skew_aware_join
from foldsmith.storage import store
from tests.helpers import get_physical_plan, settings_of


@pytest.fixture(scope="module")
def rows(spark: SparkSession) -> DataFrame:
    """Build skewed rows: a third in group 0, a few with a null group, the rest in small groups."""
    group_expr = (
        "case when id % 3 = 0 then 0 when id % 101 <> 0 then 1 + id div 6 end as group"
    )
    return spark.range(3000).selectExpr(f"id as {KEY}", group_expr)


@pytest.fixture(scope="module")
def lookup(rows: DataFrame) -> DataFrame:
    groups = rows.groupBy("group").agg(F.max(KEY).alias("last"), group_size())
    return store(groups.filter("group is null or group < 400"))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_both_strategies_match_regular_join(rows, lookup, how, either_route):
    actual = skew_aware_join(rows, lookup, ["group"], how)
    expected = rows.join(lookup.drop(SIZE), "group", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_spreads_hot_key_across_partitions_without_python_udfs(
    spark, rows, lookup, as_if_large
):
    joined = skew_aware_join(rows, lookup, ["group"]).withColumn(
        "task", spark_partition_id()
    )
    with settings_of(spark, {"spark.sql.adaptive.enabled": False}):
        rows_per_partition = Counter(
            row.task for row in joined.collect() if row.group == 0
        )
    assert rows_per_partition.total() == 1000 and max(rows_per_partition.values()) < 333
    assert "Python" not in get_physical_plan(
        joined
    ) and "Arrow" not in get_physical_plan(joined)
