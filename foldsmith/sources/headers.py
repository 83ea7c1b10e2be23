"""Load delivered CSV lines with arbitrary schemas, using each file's header."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_zip,
    col,
    expr,
    inline,
    isnull,
    posexplode,
    transform,
    when,
)

from foldsmith.functions.columns import literal_array, quote
from foldsmith.layout import CSV_ID, ID, IS_TRAIN, LABEL, LINE_ORDER
from foldsmith.operators.skew import join_lookup
from foldsmith.session import concurrently
from foldsmith.sources.deliveries import (
    INFERRED_TYPE,
    LINE_KEYS,
    MISSING_TOKENS,
    OK,
    infer_field_type,
    select_invalid_lines,
    with_fields,
)
from foldsmith.sources.workspace import RAW_STAGE, Workspace
from foldsmith.storage import materialize


class HeaderColumn(NamedTuple):
    """A column's name in a file header, its inferred type, and its name in the staged table."""

    column_name: str
    column_type: str
    staged_name: str


class LoadedTable(NamedTuple):
    """A staged table and metadata for the columns that came from file headers."""

    rows: DataFrame
    columns: list[HeaderColumn]

    def cells(self) -> DataFrame:
        """Unpivot to one row per line and column, filling only the matching `<type>_value`."""
        metadata = [column._asdict() for column in self.columns]
        metadata_array = literal_array(
            metadata, "struct<column_name: string, column_type: string>"
        )
        value_exprs = []
        for dtype in ("bigint", "double", "string"):
            items = [
                quote(c.staged_name) if c.column_type == dtype else "null"
                for c in self.columns
            ]
            value_exprs.append(
                f"cast(array({', '.join(items)}) as array<{dtype}>) as {dtype}_value"
            )
        arrays = self.rows.selectExpr(*LINE_KEYS, *value_exprs).withColumn(
            "column", metadata_array
        )
        cells = arrays.select(
            *LINE_KEYS, inline(arrays_zip(*arrays.drop(*LINE_KEYS).columns))
        )
        return cells.select("*", "column.*").drop("column")


def load_by_header(
    lines: DataFrame, workspace: Workspace
) -> tuple[LoadedTable, LoadedTable]:
    """Stage `train*` files as one table and the rest as another, and quarantine invalid lines.

    Each table has the union of its files' header columns, with types inferred from all values. A
    line is quarantined as `no_header` if its file has none, or `field_count` on a header mismatch.
    The id column is renamed to `ID`, and names that collide in Spark get a trailing underscore.
    """
    headers = materialize(
        with_fields(lines.filter("line_no = 1")).select("file_name", "_fields")
    )
    headers = headers.toDF("file_name", "_header")
    is_train = col("file_name").startswith("train")
    status = (
        when(isnull("_header"), "no_header")
        .when(array_size("_fields") != array_size("_header"), "field_count")
        .otherwise(OK)
    )
    parsed = materialize(
        join_lookup(with_fields(lines), headers, ["file_name"])
        .filter("not _fields <=> _header")
        .withColumns({IS_TRAIN: is_train.cast("int"), "status": status})
        .withColumn("line_text", when(col("status") != OK, col("line_text")))
        .drop("_header")
    )
    stage = workspace.section(RAW_STAGE)
    valid = parsed.filter(col("status") == OK)
    train, test, _ = concurrently(
        workspace.spark,
        lambda: _stage_table(
            valid.filter(is_train), headers.filter(is_train), stage, "train_rows"
        ),
        lambda: _stage_table(
            valid.filter(~is_train), headers.filter(~is_train), stage, "test_rows"
        ),
        lambda: workspace.stage_table(select_invalid_lines(parsed), "quarantine"),
    )
    if LABEL in train.rows.columns:
        keys = [ID] if ID in train.rows.columns else LINE_KEYS
        stage.stage_table(train.rows.select(*keys, LABEL), "target")
    return train, test


def _stage_table(
    lines: DataFrame, headers: DataFrame, stage: Workspace, name: str
) -> LoadedTable:
    header_columns = (
        headers.select(posexplode("_header").alias("pos", "name"))
        .filter("name <> ''")
        .groupBy("name")
        .agg(F.min("pos").alias("pos"))
    )
    names = [
        col_name
        for _, col_name in sorted(header_columns.select("pos", "name").collect())
    ]
    positions = transform(
        literal_array(names, "string"),
        lambda col_name: array_position("_header", col_name).cast("int") - 1,
    )
    joined = join_lookup(
        lines, headers.select("file_name", positions.alias("places")), ["file_name"]
    )
    aligned_fields = expr(
        "transform(places, place -> coalesce(get(_fields, place), ''))"
    )
    aligned = joined.select(*LINE_ORDER, aligned_fields.alias("texts"))

    field_types = aligned.select(posexplode("texts")).withColumn(
        "kind", infer_field_type(col("col"))
    )
    column_types = dict(field_types.groupBy("pos").agg(expr(INFERRED_TYPE)).collect())
    columns = [
        HeaderColumn(col_name, column_types.get(pos, "double"), staged_name)
        for pos, (col_name, staged_name) in enumerate(
            zip(names, _make_staged_column_names(names))
        )
    ]
    nullable_fields = transform(
        "texts", lambda text: when(~text.isin(*MISSING_TOKENS), text)
    )
    cast_exprs = [
        f"cast(texts[{pos}] as {column.column_type}) as {quote(column.staged_name)}"
        for pos, column in enumerate(columns)
    ]
    typed_df = aligned.withColumn("texts", nullable_fields).selectExpr(
        *cast_exprs, *LINE_ORDER
    )
    stage.save_json(f"{name}_columns", [column._asdict() for column in columns])
    return LoadedTable(stage.stage_table(typed_df, name), columns)


def _make_staged_column_names(names: Sequence[str]) -> list[str]:
    used_names, staged_names = set(LINE_ORDER), []
    for name in (ID if name == CSV_ID else name for name in names):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        staged_names.append(name)
    return staged_names
