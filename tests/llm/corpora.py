"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foldsmith.llm.texts import Texts

_SYLLABLES = "an ber co dé el fi gu ha in jo ka lu me nö or pa qui ra se tu ul ve wa xi yo ze".split()


def words(n_words: int, seed: int) -> list[str]:
    """Generate synthetic words; outputs for different seeds share almost no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def prose(n_words: int, seed: int) -> str:
    """Generate a text of space-separated synthetic words."""
    return " ".join(words(n_words, seed))


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    tokens = text.split(" ")
    for position in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}x{position}"
    return " ".join(tokens)


# Covers null and duplicate ids, a duplicate row, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (-5, prose(40, 901)),
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, prose(60, 902)),
    (4, prose(60, 902)),
    (5, prose(30, 903)),
    (5, prose(35, 904)),
    (6, prose(150_000, 905)),
    (2**62, "汉字 😀 naïve\x00text"),
    (None, prose(50, 906)),
    (None, None),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], *conflicting_cols: str
) -> DataFrame:
    """Build a multi-partition `(doc_id, text)` DataFrame with `conflicting_cols` set to "old"."""
    columns = [
        pa.array([row[0] for row in rows], "int64"),
        pa.array([row[1] for row in rows], "str"),
    ]
    docs = spark.createDataFrame(pa.table(columns, ["doc_id", "text"])).repartition(
        3, "text"
    )
    return docs.select("*", *(lit("old").alias(name) for name in conflicting_cols))


def make_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Build a documents DataFrame from the texts, with sequential ids starting at 0."""
    return table(spark, list(enumerate(texts)))


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts, sorted by `sort_cols` (default `doc_id`) with nulls last."""
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_cols or ["doc_id"]])
        .to_pylist()
    )


def as_texts(texts: Sequence[str | None]) -> Texts:
    """Convert strings to the `Texts` representation used inside Spark tasks."""
    return Texts.of(pa.array(texts, pa.string()))
