"""Tests for the text array helpers and the shared batching, row key, salting and grouping steps."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from foldsmith.llm.frames import KEY, map_groups, split_batches, with_row_key, with_salt
from foldsmith.llm.texts import NOT_SPACE, Texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_texts,
    make_documents,
    collect_sorted_rows,
    table,
)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aaab\0é \n", max_size=60), max_size=8))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    actual = as_texts(texts).words(NOT_SPACE)
    expected = [re.findall(r"[^ \n]+", text or "") for text in texts]
    assert actual.counts.tolist() == list(map(len, expected))
    all_words = sum(expected, [])
    hashes = actual.hashes().tolist()
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_split_batches_preserves_rows_and_stays_near_target_size():
    texts = ["x" * size for size in (0, 30, 30, 500, 1, 1, 99, 0)] + [None]
    chunks = [
        batch[0]
        for batch in split_batches(
            iter([pa.record_batch({"text": texts})]), "text", 100
        )
    ]
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert all(len(Texts.of(chunk[1:]).data) < 100 for chunk in chunks)


def test_row_keys_are_unique_and_ordered_by_doc_id(spark):
    assert [
        row[KEY]
        for row in collect_sorted_rows(with_row_key(make_documents(spark, "abc")))
    ] == [0, 1, 2]
    rows = collect_sorted_rows(with_row_key(table(spark, EDGE_CASE_ROWS, KEY)), KEY)
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert len({row[KEY] for row in rows}) == len(EDGE_CASE_ROWS)


def test_only_hot_keys_are_salted(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    buckets = (
        with_salt(df, "key", xxhash64("id"), 50)
        .groupBy("key", "salt")
        .count()
        .toPandas()
    )
    assert buckets["count"].sum() == 3000 and buckets["count"].max() <= 60
    assert ((buckets.salt >= 0) == (buckets.key == -1)).all()


def test_map_groups_keeps_groups_intact_across_batches(spark):
    def get_group_sizes(batch: pa.RecordBatch, offsets: np.ndarray) -> list:
        return [batch["key"].take(offsets[:-1]), np.diff(offsets)]

    df = spark.range(30_000).selectExpr("id % 7 as key", "repeat('x', 200) as text")
    actual = map_groups(df, ["key"], "text", "key long, count long", get_group_sizes)
    assert sorted(actual.collect()) == sorted(df.groupBy("key").count().collect())
