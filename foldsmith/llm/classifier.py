"""A quality classifier on random-indexing word vectors (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed sparse random index vector. Its context vector is the sum of its neighbours'
index vectors over the whole corpus, so words used in similar contexts have similar vectors. Each
document's word vectors are pooled, and a two-layer network scores the result.
Words are hashed into a fixed number of buckets, so the model size is independent of the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit, xxhash64

from foldsmith.functions.arrays import Batches, matrix_to_list_array, to_matrix
from foldsmith.llm.frames import (
    DOC_ID,
    TEXT,
    add_columns,
    limit_arrow_batch_size,
    split_batches,
)
from foldsmith.llm.network import Network, fit_network
from foldsmith.llm.texts import ALNUM_OR_PUNCTUATION, Texts
from foldsmith.operators.partials import Summaries, aggregate_summaries

# Minimum passing score. Below 0.5 because dropping a good document is worse than keeping a bad one.
MIN_QUALITY_SCORE = 0.3

_INDEX_SIGNS = (1, 1, -1, -1)
_MERGE_PARTITIONS = 16
_NUM_SIZE_FEATURES = 4


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters. The network is trained on at most `max_training_rows` labelled documents."""

    n_buckets: int = 1 << 14
    n_dimensions: int = 64
    n_hidden: int = 32
    n_steps: int = 2000
    max_training_rows: int = 50_000
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: one vector per word bucket, and a network that scores the pooled vectors."""

    word_vectors: np.ndarray
    network: Network

    def score(
        self, docs: DataFrame, keep_columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Add `score`, the probability of label 1 given only the full `text`, without a shuffle.

        Null texts, empty texts and texts without words all get the score of the zero vector. Rows
        are scored independently, regardless of id or length, so duplicates are preserved and empty
        input produces empty output. The columns in `keep_columns` (all by default) pass through,
        except that an existing `score` column is replaced.
        """

        def score_batch(column: pa.Array) -> list[np.ndarray]:
            return [
                self.network.probabilities(
                    pool_word_vectors(Texts.of(column), self.word_vectors)
                )
            ]

        return add_columns(docs, [TEXT], "score double", score_batch, keep_columns)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityClassifier:
    """Fit word vectors on all of `docs`, and train the network on `labels` `(doc_id, label)`.

    Labels other than 0 and 1, null ids and ids with conflicting labels are excluded. If more than
    `max_training_rows` ids remain, those with the lowest hashes are sampled. With a single class or
    no documents, every text gets the same score.
    """
    vectors = fit_word_vectors(docs, settings)
    sample_hash = xxhash64(DOC_ID, lit(settings.seed))
    limit = settings.max_training_rows
    sampled_labels_df = (
        labels.select(DOC_ID, col("label").cast("double"))
        .filter(isnotnull(DOC_ID) & col("label").isin(0, 1))
        .groupBy(DOC_ID)
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select(DOC_ID).distinct(), DOC_ID)
        .orderBy(sample_hash, DOC_ID)
        .limit(limit)
    )
    features_df = add_columns(
        docs.select(DOC_ID, TEXT).join(broadcast(sampled_labels_df), DOC_ID),
        [TEXT],
        "features array<float>",
        lambda column: [
            matrix_to_list_array(pool_word_vectors(Texts.of(column), vectors))
        ],
        [DOC_ID, "label"],
    )
    # Deduplicate to one example per id so the sample stays within `max_training_rows`.
    examples_df = features_df.groupBy(DOC_ID, "label").agg(
        F.min("features").alias("features")
    )
    sample = examples_df.withColumn("lot", sample_hash).toArrow().sort_by("lot")
    n_features = settings.n_dimensions + _NUM_SIZE_FEATURES
    features = to_matrix(sample["features"]).reshape(len(sample), n_features)
    network = fit_network(
        features,
        sample["label"].to_numpy(),
        settings.n_hidden,
        settings.n_steps,
        settings.seed,
    )
    return QualityClassifier(vectors, network)


def fit_word_vectors(docs: DataFrame, settings: ClassifierSettings) -> np.ndarray:
    """Fit one vector per word bucket: its deviation from the mean context plus its index vector.

    The vectors are centred on the corpus mean. Sums use integer arithmetic, so the result does not
    depend on partitioning.
    """
    n_buckets = settings.n_buckets
    n_dims = settings.n_dimensions
    index_positions = np.random.default_rng(settings.seed).integers(
        0, n_dims, (len(_INDEX_SIGNS), n_buckets)
    )

    def sum_context_vectors(batches: Batches) -> Summaries:
        # One row per bucket: the sum of its neighbours' index vectors, then the neighbour count.
        sums = np.zeros((n_buckets, n_dims + 1), np.int64)
        for batch in split_batches(batches, 0):
            buckets, text_idx = _word_buckets(Texts.of(batch[0]), n_buckets)
            left = np.flatnonzero(text_idx[:-1] == text_idx[1:])
            for words, neighbours in (
                buckets[[left, left + 1]],
                buckets[[left + 1, left]],
            ):
                sums[:, n_dims] += np.bincount(words, minlength=n_buckets)
                for sign, positions in zip(_INDEX_SIGNS, index_positions):
                    np.add.at(
                        sums.ravel(), words * (n_dims + 1) + positions[neighbours], sign
                    )
        for shard_no, shard in enumerate(np.array_split(sums, _MERGE_PARTITIONS)):
            yield shard_no, shard.astype(
                np.min_scalar_type(-np.abs(shard).max(initial=0) - 1)
            )

    shards = aggregate_summaries(
        limit_arrow_batch_size(docs.select(TEXT)),
        _MERGE_PARTITIONS,
        sum_context_vectors,
    )
    sums = np.zeros((n_buckets, n_dims + 1))
    if shards:
        sums += np.concatenate(
            [shards[shard_no] for shard_no in range(_MERGE_PARTITIONS)]
        )
    contexts = sums[:, :n_dims]
    counts = sums[:, n_dims:]
    mean_context = contexts.sum(axis=0) / max(counts.sum(), 1)
    index_vectors = np.zeros((n_buckets, n_dims))
    for sign, positions in zip(_INDEX_SIGNS, index_positions):
        index_vectors[np.arange(n_buckets), positions] += sign
    vectors = _normalize_rows(contexts - counts * mean_context) + _normalize_rows(
        index_vectors
    )
    return (vectors - (counts * vectors).sum(axis=0) / max(counts.sum(), 1)).astype(
        np.float32
    )


def pool_word_vectors(texts: Texts, word_vectors: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalized mean word vector, followed by four size features.

    The size features are the logs of the mean vector's norm, the word count, the distinct bucket
    count and the ratio of the two counts. They capture repetition regardless of which words repeat.
    """
    n_buckets, n_dims = word_vectors.shape
    buckets, text_idx = _word_buckets(texts, n_buckets)
    distinct_keys, counts = np.unique(
        text_idx * n_buckets + buckets, return_counts=True
    )
    n_words = np.bincount(text_idx, minlength=len(texts))
    term_freqs = (counts / n_words[distinct_keys // n_buckets]).astype(np.float32)
    offsets = distinct_keys.searchsorted(np.arange(len(texts) + 1) * n_buckets)
    means = np.zeros((len(texts), n_dims), np.float32)
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        vectors = word_vectors.take(distinct_keys[start:end] - i * n_buckets, axis=0)
        means[i] = term_freqs[start:end] @ vectors
    log_norm = np.log(np.linalg.norm(means, axis=1) + 0.01)
    log_n_words = np.log1p(n_words)
    log_n_distinct = np.log1p(np.diff(offsets))
    pooled = np.column_stack(
        [
            _normalize_rows(means),
            log_norm,
            log_n_words,
            log_n_distinct,
            log_n_words - log_n_distinct,
        ]
    )
    return pooled.astype(np.float32)


def _word_buckets(texts: Texts, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's case-sensitive hash bucket and text index; punctuation runs are words."""
    words = texts.words(ALNUM_OR_PUNCTUATION)
    return (words.hashes() % np.uint64(n_buckets)).astype(np.int64), words.owners


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
