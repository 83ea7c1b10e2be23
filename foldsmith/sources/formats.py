"""Read and write tables stored as a file or directory named `<name>.parquet` or `<name>.orc`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith import storage
from foldsmith.session import TABLE_FORMAT

_WRITE_OPTIONS = {
    # Dictionary-encoding high-cardinality numbers doubles feature table read and write times.
    # Parquet keeps a dictionary only if it saves space on the first page, so small pages limit it
    # to low-cardinality columns. They also let wide tables' row groups hold more rows per dictionary.
    "parquet": {"compression": "zstd", "parquet.page.row.count.limit": "4096"},
    "orc": {"compression": "zstd"},
}


def find_table(spark: SparkSession, base_path: str) -> str | None:
    """Return the path of the table at `base_path` plus a format suffix, or None if not found."""
    paths = (f"{base_path}.{suffix}" for suffix in _WRITE_OPTIONS)
    return next((path for path in paths if storage.exists(spark, path)), None)


def read_table(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the table located by `find_table`."""
    if (path := find_table(spark, base_path)) is None:
        raise FileNotFoundError(
            f"there is no table {base_path}.parquet or {base_path}.orc"
        )
    return spark.read.load(path, get_table_format(path))


def write_table(df: DataFrame, base_path: str) -> DataFrame:
    """Write a table, overwriting any existing one, and read it back.

    A new table is Parquet, unless the session's `TABLE_FORMAT` setting is "orc".
    """
    spark = df.sparkSession
    suffix = spark.conf.get(TABLE_FORMAT, "parquet")
    path = find_table(spark, base_path) or f"{base_path}.{suffix}"
    file_format = get_table_format(path)
    df.write.save(path, file_format, "overwrite", **_WRITE_OPTIONS[file_format])
    return spark.read.load(path, file_format, df.schema)


def get_table_format(path: str) -> str:
    """Return a table's file format from its path suffix."""
    return path.rpartition(".")[2]
