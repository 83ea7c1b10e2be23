"""Ingest delivered CSV files, which are comma-separated, unquoted and possibly malformed.

Parsing operates on *lines*, a table of `file_name`, 1-based `line_no`, `line_text` and
`written_at`, so that an invalid line can be quarantined with its location and rejection reason.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    btrim,
    col,
    concat,
    count,
    expr,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from foldsmith.functions.columns import is_finite
from foldsmith.layout import CSV_ID, RAW_FEATURES, ID, IS_TRAIN, LABEL, LINE_ORDER
from foldsmith.operators.ranks import running_totals
from foldsmith.operators.reshape import split_train_test, with_array_columns
from foldsmith.operators.skew import join_lookup
from foldsmith.session import concurrently
from foldsmith.sources.workspace import Dataset, Workspace
from foldsmith.storage import materialize

LINE_KEYS = ["file_name", "line_no"]
OK = "ok"

# Tokens that represent a missing value, and the whitespace that may pad a field.
MISSING_TOKENS = ("", "NA", "NaN")
_PADDING = " \t\r"
_INTEGER_PATTERN = r"[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Aggregate expression that infers a column's type from the `kind` of each of its fields.
INFERRED_TYPE = (
    "if(every(kind = 'bigint'), 'bigint', if(any(kind = 'string'), 'string', 'double'))"
)

# Match each field together with its leading comma, so a line is scanned in a single pass.
_PADDING_PATTERN = f"[{_PADDING}]*+"
_VALID_FIELDS_PATTERN = (
    rf"\A(?:,{_PADDING_PATTERN}(?:{_DECIMAL_PATTERN}|NaN|NA)?+{_PADDING_PATTERN})*+\z"
)
_EMPTY_OR_NA_FIELD_PATTERN = rf",{_PADDING_PATTERN}(?:NA{_PADDING_PATTERN})?+(?![^,])"


class LoadedDelivery(NamedTuple):
    """The staged tables and the quarantined lines, with the rejection reason in `status`."""

    dataset: Dataset
    quarantine: DataFrame


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file with a header, failing on malformed lines. Infer `schema` if omitted."""
    reader = spark.read.options(header=True, nullValue="NA", mode="FAILFAST")
    df = reader.csv(path, schema=schema, inferSchema=schema is None)
    return df.withColumnRenamed(CSV_ID, ID)


def read_lines(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read a folder's matching text files, deriving line numbers from per-split row counts."""
    # Within a split, ids increase in read order. Materialize them so they stay stable.
    lines = materialize(
        spark.read.text(folder, lineSep="\n", pathGlobFilter=pattern).select(
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("read_no"),
            col("value").alias("line_text"),
            col("_metadata.file_modification_time").alias("written_at"),
        )
    )
    split_keys = ["file_name", "file_block_start"]
    split_sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("n"), F.max("read_no").alias("last_read")
    )
    split_ends = running_totals(split_sizes, ["file_name"], "file_block_start", ["n"])
    return join_lookup(lines, split_ends, split_keys).selectExpr(
        "file_name",
        "n_upto - (last_read - read_no) as line_no",
        "line_text",
        "written_at",
    )


def parse_lines(lines: DataFrame, n_features: int = len(RAW_FEATURES)) -> DataFrame:
    """Validate batch or streaming lines against their file's schema, skipping blanks and headers.

    Files named `train*` contain id, label and features; all others have no label. Adds
    `is_train`, `status` (`ok`, or the first of `field_count`, `no_id`, `bad_target` and
    `bad_number` that applies), and the parsed id, label and array of feature `values`.
    """
    line = col("line_text")
    is_train = col(IS_TRAIN)
    first_field, second_field = (_trim(get(split(line, ",", 3), pos)) for pos in (0, 1))
    label_text = when(is_train == 1, second_field)
    n_commas = octet_length(line) - octet_length(replace(line, lit(",")))
    feature_text = concat(lit(","), substring_index(line, ",", -n_features))
    fields = split(
        substr(
            regexp_replace(feature_text, _EMPTY_OR_NA_FIELD_PATTERN, ",NaN"), lit(2)
        ),
        ",",
    )
    has_overflow = array_contains("_numbers", math.inf) | array_contains(
        "_numbers", -math.inf
    )
    status = (
        when(n_commas != is_train + n_features, "field_count")
        .when(col(ID) == "", "no_id")
        .when(~label_text.isin("0", "1"), "bad_target")
        .when(isnull("_numbers") | has_overflow, "bad_number")
        .otherwise(OK)
    )
    return (
        lines.filter(_is_non_blank(line) & (first_field != CSV_ID))
        .withColumns(
            {
                IS_TRAIN: col("file_name").startswith("train").cast("int"),
                ID: first_field,
                "_numbers": when(
                    feature_text.rlike(_VALID_FIELDS_PATTERN),
                    fields.cast("array<double>"),
                ),
            }
        )
        .withColumns(
            {
                LABEL: label_text.try_cast("int"),
                "status": status,
                "values": transform("_numbers", lambda x: nanvl(x, lit(None))),
            }
        )
        .drop("_numbers")
    )


def select_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid lines from `parse_lines`, with their typed values and source metadata."""
    valid = parsed.filter(col("status") == OK)
    return valid.select(ID, LABEL, IS_TRAIN, *LINE_KEYS, "written_at", "values")


def select_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines from `parse_lines`, with location, rejection reason and raw text."""
    return parsed.filter(col("status") != OK).select(
        *LINE_KEYS, IS_TRAIN, "status", "line_text"
    )


def load_delivery(
    lines: DataFrame,
    workspace: Workspace,
    features: Sequence[str] = RAW_FEATURES,
    downcast: bool = False,
) -> LoadedDelivery:
    """Stage the valid lines as the raw dataset and quarantine the rest."""
    parsed = parse_lines(lines, len(features))
    invalid_line_text = when(col("status") != OK, col("line_text"))
    parsed = materialize(parsed.withColumn("line_text", invalid_line_text))
    wide_df = with_array_columns(
        select_valid_lines(parsed), [(col("values"), features)]
    )
    train, test = split_train_test(wide_df.drop("values"))
    dataset, quarantine = concurrently(
        workspace.spark,
        lambda: workspace.stage_dataset(train, test, downcast=downcast),
        lambda: workspace.stage_table(select_invalid_lines(parsed), "quarantine"),
    )
    return LoadedDelivery(dataset, quarantine)


def get_latest_rows(df: DataFrame) -> DataFrame:
    """Deduplicate staged lines, keeping the latest per id. Return any other table unchanged.

    Duplicates are detected from ids and source metadata only, to avoid shuffling the wide rows.
    """
    if not {ID, *LINE_ORDER} <= set(df.columns):
        return df
    version = struct(*LINE_ORDER)
    versions = df.groupBy(ID).agg(
        F.max(version).alias("_newest"), count("*").alias("_n")
    )
    joined = join_lookup(df, versions.filter("_n > 1").drop("_n"), [ID])
    return joined.filter(isnull("_newest") | (version == col("_newest"))).drop(
        "_newest"
    )


def infer_columns(lines: DataFrame) -> DataFrame:
    """Return the column name, `inferred_type` and value counts per file and header position `pos`.

    Uses every line that has the header's field count and isn't a copy of the header. A column is
    `bigint` if it has only integers, `double` if only numbers and missing values, else `string`.
    """
    n_fields = array_size("_fields")
    digest = sha2(array_join("_fields", ","), 256)
    headers = with_fields(lines.filter("line_no = 1"))
    header_signatures = headers.select(
        "file_name", n_fields.alias("width"), digest.alias("digest")
    )
    data_fields = when(
        (n_fields == col("width")) & (digest != col("digest")), col("_fields")
    )
    column_stats = (
        join_lookup(with_fields(lines), header_signatures, ["file_name"], "inner")
        .select("file_name", posexplode(data_fields).alias("pos", "text"))
        .withColumn("kind", infer_field_type(col("text")))
        .groupBy("file_name", "pos")
        .agg(
            expr(f"{INFERRED_TYPE} as inferred_type"),
            expr("count_if(kind <> 'missing') as n_values"),
            expr("count_if(kind = 'missing') as n_missing"),
        )
    )
    return (
        headers.select(
            "file_name", posexplode_outer("_fields").alias("pos", "column_name")
        )
        .join(column_stats.hint("merge"), ["file_name", "pos"], "left")
        .fillna({"inferred_type": "double", "n_values": 0, "n_missing": 0})
    )


def infer_field_type(text: Column) -> Column:
    """Classify a trimmed field as `missing`, `bigint`, `double` or `string`."""
    return (
        when(text.isin(*MISSING_TOKENS), "missing")
        .when(~text.rlike(rf"\A{_DECIMAL_PATTERN}\z"), "string")
        .when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), "bigint")
        .when(is_finite(text.cast("double")), "double")
        .otherwise("string")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Drop null and blank lines, and split the rest into an array of trimmed `_fields`."""
    non_blank_lines = lines.filter(_is_non_blank(col("line_text")))
    return non_blank_lines.withColumn(
        "_fields", transform(split("line_text", ","), _trim)
    )


def _is_non_blank(line: Column) -> Column:
    return line.rlike(f"[^{_PADDING}]")


def _trim(text: Column) -> Column:
    return btrim(text, lit(_PADDING))
