"""Load the input tables, quality model and tokenizer for the corpus jobs and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from foldsmith.llm import bpe
from foldsmith.llm.classifier import QualityClassifier, fit_classifier
from foldsmith.llm.frames import DOC_ID
from foldsmith.sources.tables import Tables, repartition_small_scan

_TOKENIZER_FILE = "byte_bpe_50k.json"


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the documents in `data_dir`, excluding held-out labels."""
    labels = Tables(spark, data_dir).read("labels").filter(~is_held_out())
    return fit_classifier(
        documents(spark, data_dir), labels.selectExpr(DOC_ID, "quality as label")
    )


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the documents labelled as high quality."""
    return Tables(spark, data_dir).read("labels").filter("quality = 1").select(DOC_ID)


def load_tokenizer(path: str | None = None) -> bpe.ByteBpe:
    """Load the tokenizer at `path`, defaulting to the byte-level BPE file in `TOKENIZER_DIR`."""
    return bpe.ByteBpe.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_small_scan(Tables(spark, data_dir).read("documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, including null ids as they can't be labelled."""
    return coalesce(crc32(col(DOC_ID).cast("string")) % 5 == 0, lit(True))
