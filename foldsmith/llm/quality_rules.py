"""Quality filtering: word, symbol and repetition counts, and a hashed n-gram likelihood ratio.

Two multinomials over hashed unigrams and bigrams are fitted, one on trusted documents and one on
the whole raw corpus (Xie et al., 2023). A text's score is its mean log-likelihood ratio per n-gram.
Filtering uses a fixed threshold with no resampling, so reruns keep the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foldsmith.functions.arrays import Batches
from foldsmith.llm.frames import (
    DOC_ID,
    TEXT,
    add_columns,
    limit_arrow_batch_size,
    split_batches,
)
from foldsmith.llm.texts import (
    ALNUM_OR_PUNCTUATION,
    NOT_SPACE,
    Texts,
    Words,
    byte_classes,
    ngrams,
    segment_sums,
    salt_hashes_by_text,
)
from foldsmith.operators.partials import Summaries, aggregate_summaries, narrowed
from foldsmith.operators.skew import join_lookup

_SYMBOLS = byte_classes(rb"[#*$%&|<>]")
_NOT_NEWLINE = byte_classes(rb"[^\n]")
_CONTINUATION_BYTES = byte_classes(rb"[\x80-\xBF]")

_MERGE_PARTITIONS = 16
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "log_ratio double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    `min_log_ratio` is in nats per n-gram. At 0, a text is equally likely under the trusted and raw
    corpus models, so the default rejects only on clear evidence.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 15,
    prior: float = 4.0,
) -> np.ndarray:
    """Return each hash bucket's log probability ratio of trusted documents to all of `docs`.

    All n-grams are counted in a single scan. Trusted counts are smoothed towards the raw
    distribution with `prior` pseudocounts per bucket, so rare n-grams carry little weight.
    Trusted ids are deduplicated and null ids are never trusted. If there are no trusted n-grams,
    every log ratio is 0.
    """
    trusted_flags = (
        trusted_ids.select(DOC_ID).dropna().distinct().withColumn("trusted", lit(1))
    )
    flagged_docs = join_lookup(docs.select(DOC_ID, TEXT), trusted_flags, [DOC_ID])

    def count_ngrams(batches: Batches) -> Summaries:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in split_batches(batches, 0):
            buckets, text_ids = _ngram_buckets(Texts.of(batch[0]), n_buckets)
            buckets += n_buckets * batch[1].fill_null(0).to_numpy()[text_ids]
            counts += np.bincount(buckets, minlength=len(counts))
        return enumerate(map(narrowed, np.array_split(counts, _MERGE_PARTITIONS)))

    texts = limit_arrow_batch_size(flagged_docs.select(TEXT, "trusted"))
    if not (shards := aggregate_summaries(texts, _MERGE_PARTITIONS, count_ngrams)):
        return np.zeros(n_buckets)
    untrusted_counts, trusted_counts = np.concatenate(
        [shards[shard_id] for shard_id in sorted(shards)]
    ).reshape(2, -1)
    raw_counts = untrusted_counts + trusted_counts
    expected_counts = raw_counts * (trusted_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((trusted_counts + prior) / (expected_counts + prior))


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add quality metrics for each full `text`, plus `base_failed` and `kept`, without a shuffle.

    Words are delimited by ASCII whitespace. The metrics are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (non-blank lines that duplicate an earlier line), `n_repeat_words` (words in a
    window that occurs more than once in the text) and `log_ratio`. `base_failed` flags too few
    words or too many repeated ones; `kept` additionally requires `log_ratio >= min_log_ratio`.

    A null or empty text gets 0 for every metric and fails. Rows are evaluated independently,
    regardless of id or length, so duplicate rows are preserved and empty input gives empty output.
    Columns in `keep` (default: all) pass through, unless an added column has the same name.
    """

    def compute_metrics(column: pa.Array) -> list[np.ndarray]:
        texts = Texts.of(column)
        words = texts.words(NOT_SPACE)
        buckets, text_ids = _ngram_buckets(texts, len(log_ratios))
        n_ngrams = np.bincount(text_ids, minlength=len(texts))
        return [
            words.counts,
            segment_sums(words.ends - words.starts, words.offsets)
            - texts.count(_CONTINUATION_BYTES),
            texts.count(_SYMBOLS),
            _count_duplicate_lines(texts, words),
            _count_repeated_words(words, rules.repeat_window),
            np.bincount(text_ids, log_ratios[buckets], len(texts))
            / np.maximum(n_ngrams, 1),
        ]

    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return (
        add_columns(docs, [TEXT], _METRICS_SCHEMA, compute_metrics, keep)
        .withColumn("base_failed", too_short | too_repetitive)
        .withColumn(
            "kept", ~col("base_failed") & (col("log_ratio") >= rules.min_log_ratio)
        )
    )


def _ngram_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of each unigram and bigram; punctuation runs are tokens."""
    tokens = texts.words(ALNUM_OR_PUNCTUATION)
    unigram_hashes = tokens.hashes()
    text_ids = tokens.owners
    bigram_hashes, bigram_starts = ngrams(unigram_hashes, text_ids, 2)
    buckets = np.concatenate([unigram_hashes, bigram_hashes]) % np.uint64(n_buckets)
    return buckets.astype(np.int64), np.concatenate([text_ids, text_ids[bigram_starts]])


def _count_duplicate_lines(texts: Texts, words: Words) -> np.ndarray:
    lines = texts.words(_NOT_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate = pd.Index(
        salt_hashes_by_text(lines.hashes(), lines.owners)
    ).duplicated()
    return segment_sums(has_word & is_duplicate, lines.offsets)


def _count_repeated_words(words: Words, window_size: int) -> np.ndarray:
    text_ids = words.owners
    hashes, starts = ngrams(words.hashes(), text_ids, window_size)
    repeated_starts = starts[
        pd.Series(salt_hashes_by_text(hashes, text_ids[starts]))
        .duplicated(keep=False)
        .values
    ]
    is_repeated = np.zeros(len(text_ids), bool)
    for offset in range(window_size):
        is_repeated[repeated_starts + offset] = True
    return segment_sums(is_repeated, words.offsets)
