"""Tests that encoding, decoding and token counting match the `tokenizers` library."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.llm import jobs
from foldsmith.llm.bpe import ByteBpe, decode, encode
from foldsmith.llm.frames import group_to_list_array
from foldsmith.llm.token_counts import count_tokens
from tests.helpers import get_physical_plan, read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    as_texts,
    make_documents,
    prose,
    collect_sorted_rows,
    table,
)

# Special cases of the pre-tokenization regex, concatenated in arbitrary order to build inputs.
TEXT_FRAGMENTS = [
    *"'strevmld  \n\t!?aB1",
    *("ll", "'re", "   ", "\xa0", "\u3000", "\x85", "\x1c", "\0"),
    *"٣²é中😀\u0301",
    *("<|endoftext|>", "<|", "|>", "endoftext"),
]


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=6
    )
)
def test_encode_matches_reference_and_round_trips(bpe, standard, texts):
    ids = group_to_list_array(*bpe.encode(as_texts(texts)))
    assert ids.to_pylist() == [reference_token_ids(standard, text) for text in texts]
    assert bpe.decode(ids) == texts


@pytest.mark.parametrize("length", [127, 128, 129, 20_000])
def test_encode_matches_reference_across_short_word_threshold(bpe, standard, length):
    rng = random.Random(length)
    texts = [
        "a" * length,
        "=" * length,
        " " * length,
        "".join(rng.choices("abeinst", k=length)),
    ]
    actual = group_to_list_array(*bpe.encode(as_texts(texts)))
    assert actual.to_pylist() == [reference_token_ids(standard, text) for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(90, 300) | st.integers(0, 51_000)))
def test_decode_matches_reference(bpe, standard, ids):
    column = pa.array([ids], pa.list_(pa.int32()))
    assert bpe.decode(column) == [standard.decode(ids, skip_special_tokens=False)]


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_file.with_name("word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, bpe, standard):
    docs = table(spark, EDGE_CASE_ROWS, "IDS", "decoded", "a.b", "_0")
    rows = collect_sorted_rows(decode(encode(docs, bpe), bpe))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        EDGE_CASE_ROWS
    )
    assert list(rows[0]) == ["doc_id", "text", "a.b", "_0", "ids", "decoded"]
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            reference_token_ids(standard, row["text"]),
            row["text"] or "",
        )


def test_handles_invalid_utf8_and_null_ids(spark, bpe):
    # The bytes are intentionally invalid UTF-8.
    invalid_utf8_df = spark.sql("select 0 as doc_id, cast(x'61ff62' as string) as text")
    assert decode(encode(invalid_utf8_df, bpe), bpe).first().decoded == "a�b"
    ids_df = spark.sql("select explode(array(null, array(64, null, -1, 65))) as ids")
    assert [row.decoded for row in decode(ids_df, bpe).collect()] == ["", "ab"]


def test_encode_does_not_shuffle(spark, small_dir, bpe):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = get_physical_plan(encode(docs, bpe, keep=["doc_id"]))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )


def test_token_counts_are_exact_across_chunk_boundaries(spark, bpe, standard):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 400))) for _ in range(300)
    ]
    rows = collect_sorted_rows(
        count_tokens(
            make_documents(spark, texts), bpe, chunk_bytes=37, overlap_bytes=32
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(reference_token_ids(standard, text)) for text in texts
    ]
    assert [row["n_bytes"] for row in rows] == [len(text.encode()) for text in texts]
    assert max(row["n_chunks"] for row in rows) > 15


def test_overlaps_widen_until_chunks_align(spark, bpe, standard):
    padding = prose(300, 1)
    texts = [f"{padding} {'ab' * size} {padding}" for size in (1, 120)] + ["ab" * 3000]
    rows = collect_sorted_rows(
        count_tokens(
            make_documents(spark, texts), bpe, chunk_bytes=64, overlap_bytes=48
        )
    )
    assert [row["n_tokens"] for row in rows] == [
        len(reference_token_ids(standard, text)) for text in texts
    ]
    plain_chunks, long_word_chunks, single_word_chunks = (
        row["n_chunks"] for row in rows
    )
    assert plain_chunks > 3 * long_word_chunks > 3 * single_word_chunks == 3


def test_counts_tokens_for_each_edge_case_row(spark, bpe, standard):
    counts_df = count_tokens(
        table(spark, EDGE_CASE_ROWS, "n_tokens", "origin"), bpe, 128, 64
    )
    actual = counts_df.select("doc_id", "n_tokens").collect()
    assert Counter(actual) == Counter(
        (doc_id, len(reference_token_ids(standard, text)))
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark, bpe):
    assert decode(encode(table(spark, []), bpe), bpe).collect() == []
    assert count_tokens(table(spark, []), bpe).collect() == []


def test_jobs_match_reference_tokenizer(spark, small_dir, standard):
    texts = read_table(small_dir, "documents").sort_values("doc_id").text
    round_trip_rows, count_rows = (
        collect_sorted_rows(job(spark, small_dir))
        for job in (jobs.bpe_round_trip, jobs.token_counts)
    )
    for text, round_trip_row, count_row in zip(
        texts, round_trip_rows, count_rows, strict=True
    ):
        ids = reference_token_ids(standard, text)
        assert round_trip_row["n_tokens"] == count_row["n_tokens"] == len(ids)
        assert count_row["over_limit"] == (len(ids) > 512)
        assert (
            round_trip_row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            round_trip_row["decoded_sha256"]
            == hashlib.sha256(text.encode()).hexdigest()
        )
