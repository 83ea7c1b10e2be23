"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory containing the `documents` and `labels` tables. Every stage but the last preserves
the columns of `docs`, including extra columns of any name. See each stage's operator for how null
ids, duplicate rows and texts of any length are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, char_length, col, when

from foldsmith.llm import inputs
from foldsmith.llm.classifier import MIN_QUALITY_SCORE
from foldsmith.llm.frames import DOC_ID, TEXT
from foldsmith.llm.near_dedup import drop_near_duplicates
from foldsmith.llm.packing import pack_documents
from foldsmith.llm.quality_rules import apply_quality_rules, fit_log_ratios
from foldsmith.llm.suffix_dedup import remove_duplicate_substrings
from foldsmith.sources.tables import Tables, repartition_small_scan
from foldsmith.storage import CheckpointStore


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or dissimilar to the trusted set."""
    log_ratios = fit_log_ratios(docs, inputs.load_trusted_ids(spark, sf_dir))
    return _restore_column_names(
        apply_quality_rules(_alias_passthrough_columns(docs), log_ratios).filter(
            "kept"
        ),
        docs,
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at or above the quality threshold; null text is scored as empty.

    The model is trained on the raw documents in `sf_dir`, because few negative examples remain
    after rule-based filtering.
    """
    scored_df = inputs.fit_quality_model(spark, sf_dir).score(
        _alias_passthrough_columns(docs)
    )
    return _restore_column_names(
        scored_df.filter(col("score") >= MIN_QUALITY_SCORE), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle similarity).

    Null and empty texts never match and are kept. Duplicate rows that contain words are
    deduplicated.
    """
    return _restore_column_names(
        drop_near_duplicates(_alias_passthrough_columns(docs)), docs
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of 100-byte substrings, and drop documents that become empty.

    Only whole characters are removed, and `n_chars` is recomputed for modified documents. Texts
    that were already null or empty are kept.
    """
    deduped_df = remove_duplicate_substrings(
        _alias_passthrough_columns(docs), whole_characters=True
    )
    is_unchanged = array_size("removed") == 0
    text = col("kept_bytes").cast("string")
    updates = {TEXT: when(is_unchanged, col(TEXT)).otherwise(text)}
    if "n_chars" in docs.columns:
        length = char_length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(is_unchanged, col("n_chars")).otherwise(length)
    return _restore_column_names(
        deduped_df.filter(is_unchanged | (text != "")).withColumns(updates), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2,048 tokens.

    Returns one row per document segment, with its token ids and position. A null or empty text
    produces only the separator token. Duplicate rows are all packed.
    """
    return pack_documents(docs, inputs.load_tokenizer())


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each to the shared directory."""
    docs = repartition_small_scan(Tables(spark, sf_dir).read("documents"))
    with CheckpointStore(spark) as checkpoints:
        for stage_no, (_, stage) in enumerate(STAGES, 1):
            docs = checkpoints.store(
                stage(spark, docs, sf_dir), lasting=stage_no == len(STAGES)
            )
    return docs


def _safe_column_names(docs: DataFrame) -> list[str]:
    core_columns = (DOC_ID, TEXT, "n_chars")
    return [
        name if name in core_columns else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so they cannot collide with columns added by an operator."""
    return docs.toDF(*_safe_column_names(docs))


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Select the columns of `docs` from `df`, undoing `_alias_passthrough_columns`."""
    return df.select(_safe_column_names(docs)).toDF(*docs.columns)
