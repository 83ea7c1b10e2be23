"""Built-in corpus jobs. Each takes `(spark, data_dir)` and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from foldsmith import storage
from foldsmith.llm import bpe, packing, warc
from foldsmith.llm.chosen_path import JoinSettings
from foldsmith.llm.classifier import MIN_QUALITY_SCORE
from foldsmith.llm.frames import DOC_ID
from foldsmith.llm.inputs import (
    documents,
    fit_quality_model,
    is_held_out,
    load_tokenizer,
    load_trusted_ids,
)
from foldsmith.llm.license_rules import BASE_RULES
from foldsmith.llm.licenses import scan_licenses
from foldsmith.llm.near_dedup import find_near_duplicates
from foldsmith.llm.quality_rules import apply_quality_rules, fit_log_ratios
from foldsmith.llm.suffix_dedup import remove_duplicate_substrings
from foldsmith.llm.token_counts import count_tokens
from foldsmith.sources.tables import Tables


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with 20% of the labels held out of training."""
    scored = fit_quality_model(spark, data_dir).score(
        documents(spark, data_dir), [DOC_ID]
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select(DOC_ID, is_held_out().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    counts = count_tokens(documents(spark, data_dir), load_tokenizer(tokenizer))
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts.select(DOC_ID, "n_bytes", "n_tokens", over_limit, "n_chunks")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its detected licenses, and locate the base rule matches."""
    scanned = scan_licenses(documents(spark, data_dir), keep=[DOC_ID])
    base_detections = F.filter(
        "detections", lambda hit: hit["rule_no"] < len(BASE_RULES)
    )
    return scanned.withColumn("base", base_detections).selectExpr(
        DOC_ID,
        "n_words",
        "cast(array_size(base) as long) as n_base",
        "array_min(base.first_word) as first_word",
        "array_max(base.first_word) as last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') as base_labels",
        "array_join(array_sort(array_union(base.label, licenses)), ',') as labels",
        "greatest(confidence, array_max(base.confidence)) as score",
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and evaluate it against the trusted documents."""
    docs = documents(spark, data_dir)
    log_ratios = fit_log_ratios(docs, load_trusted_ids(spark, data_dir))
    evaluated = apply_quality_rules(docs, log_ratios, keep=[DOC_ID])
    return evaluated.select(*evaluated.drop("log_ratio").columns, "log_ratio")


def suffix_dedup(spark: SparkSession, data_dir: str, min_bytes: int = 100) -> DataFrame:
    """Remove long substrings seen earlier in the corpus, and report removal stats per document."""
    return remove_duplicate_substrings(
        documents(spark, data_dir), min_bytes, keep=[DOC_ID]
    ).selectExpr(
        DOC_ID,
        "n_bytes",
        "n_bytes - octet_length(kept_bytes) as n_removed",
        "cast(array_size(removed) as long) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def near_dedup(
    spark: SparkSession, data_dir: str, similarity_percent: int = 85
) -> DataFrame:
    """Cluster near-duplicate documents, and flag the one to keep in each cluster."""
    return find_near_duplicates(
        documents(spark, data_dir), JoinSettings(similarity_percent)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded text."""
    bpe_tokenizer = load_tokenizer(tokenizer)
    encoded = bpe.encode(documents(spark, data_dir), bpe_tokenizer, [DOC_ID])
    return bpe.decode(encoded, bpe_tokenizer).selectExpr(
        DOC_ID,
        "cast(array_size(ids) as long) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ','), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC with revisit records for duplicate payloads, then read back and index."""
    archive_dir = out_dir or storage.new_scratch_path(spark, "archives")
    chunks = warc.pages_to_chunks(Tables(spark, data_dir).read("pages"))
    warc.write_archives(chunks, archive_dir, in_order=True)
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def sequence_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack documents into training sequences, and report each piece's placement and checksum."""
    pieces = packing.split_into_pieces(
        documents(spark, data_dir), load_tokenizer(tokenizer), capacity
    )
    return packing.assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
