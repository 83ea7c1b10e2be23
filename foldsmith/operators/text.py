"""TF-IDF weights of a text column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    sqrt,
)

from foldsmith.operators.skew import join_lookup, join_skewed, estimate_row_bytes
from foldsmith.session import BROADCAST_BYTES, HOT_GROUP_ROWS, setting
from foldsmith.storage import materialize, store

# A term is a sequence of two or more Unicode letters, numbers or underscores. Java matches this
# form several times faster than one with `{2,}`.
_TERM_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_]+"


class Tfidf(NamedTuple):
    """`weights` per document and term, and a `vocabulary` with `term`, `doc_count` and `idf`."""

    weights: DataFrame
    vocabulary: DataFrame


def tfidf(documents_df: DataFrame, id_col: str, text_col: str) -> Tfidf:
    """Compute TF-IDF weights with smoothed IDF, L2-normalized per document.

    Documents without terms produce no rows but are included in the document count. The text is
    tokenized once, without being shuffled, and later steps read the stored term counts. Common
    terms are joined to the vocabulary by broadcast; only the remaining rare terms are shuffled.
    """
    if dict(documents_df.dtypes)[text_col] != "string":
        raise TypeError(f"{text_col} must be a text column")
    idf = log((1 + documents_df.count()) / (1 + col("doc_count"))) + 1
    counts_df = store(_count_terms(documents_df, id_col, text_col))
    vocab_df = counts_df.select(explode("term").alias("term")).groupBy("term")
    vocab_df = materialize(
        vocab_df.agg(count("*").alias("doc_count")).withColumn("idf", idf)
    )
    min_doc_count = _min_broadcast_doc_count(vocab_df)
    common_vocab_df = broadcast(vocab_df.filter(col("doc_count") >= min_doc_count))
    rare_counts_df = _join_rare_terms(counts_df, vocab_df, min_doc_count)
    raw_weight = col("term_count") * col("idf")
    by_document = (
        _explode_term_counts(counts_df)
        .join(common_vocab_df, "term")
        .unionByName(rare_counts_df)
        .groupBy(id_col)
    )
    norms_df = materialize(
        by_document.agg(sqrt(F.sum(raw_weight * raw_weight)).alias("_length"))
    )
    weights_df = (
        _explode_term_counts(join_lookup(counts_df, norms_df, [id_col]))
        .join(common_vocab_df, "term")
        .unionByName(join_lookup(rare_counts_df, norms_df, [id_col]))
        .select(
            id_col,
            "term",
            "term_count",
            "doc_count",
            (raw_weight / col("_length")).alias("weight"),
        )
    )
    return Tfidf(weights_df, vocab_df)


def _count_terms(documents_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return parallel `term` and `term_count` arrays.

    The result has one row per id, or one row per id and term if the input has duplicate ids.
    """
    if (
        not documents_df.groupBy(id_col)
        .agg(count("*").alias("_n"))
        .filter("_n > 1")
        .isEmpty()
    ):
        terms_df = documents_df.select(
            id_col, explode_outer(_tokenize(text_col)).alias("term")
        )
        grouped_terms = terms_df.dropna(subset="term").groupBy(id_col, "term")
        counts_df = grouped_terms.agg(array(count("*")).alias("term_count"))
        return counts_df.withColumn("term", array("term"))
    run_ends_sql = (
        "transform(_sorted, (term, at) -> if(term <=> get(_sorted, at + 1), 0, at + 1))"
    )
    return (
        documents_df.select(id_col, sort_array(_tokenize(text_col)).alias("_sorted"))
        .withColumn("_ends", array_remove(expr(run_ends_sql), 0))
        .select(
            id_col,
            expr("transform(_ends, upto -> _sorted[upto - 1]) as term"),
            expr(
                "transform(_ends, (n, at) -> n - nvl(get(_ends, at - 1), 0L)) as term_count"
            ),
        )
    )


def _min_broadcast_doc_count(vocab_df: DataFrame) -> int:
    """Return the lowest power-of-two `doc_count` cutoff at which the vocabulary can be broadcast."""
    bit_length = length(F.bin("doc_count"))
    remaining_bytes = setting(vocab_df.sparkSession, BROADCAST_BYTES)
    bucket_sizes = (
        vocab_df.groupBy(bit_length).agg(F.sum(estimate_row_bytes(vocab_df))).collect()
    )
    for n_bits, n_bytes in sorted(bucket_sizes, reverse=True):
        if (remaining_bytes := remaining_bytes - n_bytes) < 0:
            return 1 << n_bits
    return 1


def _join_rare_terms(
    counts_df: DataFrame, vocab_df: DataFrame, min_doc_count: int
) -> DataFrame:
    """Join exploded counts to the vocabulary for terms in fewer than `min_doc_count` documents."""
    if min_doc_count == 1:
        return _explode_term_counts(counts_df).join(vocab_df, "term").limit(0)
    is_rare = col("doc_count") < min_doc_count
    common_vocab_df = vocab_df.filter(~is_rare).select("term")
    rare_vocab_df = vocab_df.filter(is_rare)
    rare_counts_df = _explode_term_counts(counts_df).join(
        broadcast(common_vocab_df), "term", "left_anti"
    )
    if min_doc_count > setting(counts_df.sparkSession, HOT_GROUP_ROWS):
        return store(join_skewed(rare_counts_df, rare_vocab_df, ["term"]))
    return store(rare_counts_df.join(rare_vocab_df.hint("merge"), "term"))


def _explode_term_counts(counts_df: DataFrame) -> DataFrame:
    """Explode the term count arrays into one row per document and term."""
    other_cols = counts_df.drop("term", "term_count").columns
    return counts_df.select(*other_cols, inline(arrays_zip("term", "term_count")))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0)
