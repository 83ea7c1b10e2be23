"""Shared cluster storage, reliable checkpoints, and small-file I/O on any Hadoop file system."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, closing, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

# Flush row groups at the usual in-memory size, even if only a few rows are enough to reach it.
_LARGE_ROW_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}
# Small row groups limit the writer's buffer size and increase read parallelism.
_STEP_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_READER_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_MAX_RECORDS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
_RESULTS_PER_BATCH = 1 << 21
_MAX_BATCH_ROWS = 10_000
# Stack of values to restore for each (session, config key), with one entry per active override.
_conf_stacks: dict[tuple[SparkSession, str], list[str]] = {}
_conf_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session falls back to a temporary folder when none is named.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="foldsmith-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class ScratchTable:
    """Context manager for a cached table of a few large rows, dropped on exit.

    The table is backed by shared storage, so losing an executor only requires re-reading its
    partitions.
    """

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._folder = new_scratch_path(self._spark, "scratch")
        with shuffle_cleanup_enabled(self._spark), in_small_batches(self._spark):
            df.write.options(**_LARGE_ROW_OPTIONS).parquet(self._folder)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder).persist()

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_: object) -> None:
        self.drop()

    def drop(self) -> None:
        """Unpersist the table and delete its directory."""
        self.rows.unpersist()
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup at query completion instead of garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def in_small_batches(spark: SparkSession, n_results: int = 0) -> Iterator[None]:
    """Limit Parquet reader and Arrow batch sizes so that wide-table batches fit in the CPU cache.

    If Python returns `n_results` values per row, the output batch size is limited as well.
    """
    max_rows = max(_RESULTS_PER_BATCH // max(n_results, 1), 1)
    row_limit = (
        _override_conf(spark, _ARROW_MAX_RECORDS_CONF, str(max_rows))
        if max_rows < _MAX_BATCH_ROWS
        else nullcontext()
    )
    with _override_conf(spark, _READER_BATCH_SIZE_CONF, "256"), _override_conf(
        spark, _ARROW_MAX_BYTES_CONF, "4m"
    ), row_limit:
        yield


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _conf_lock:
        _conf_stacks.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(name, _conf_stacks[spark, name].pop())


class CheckpointStore:
    """Parquet checkpoints in shared storage for the intermediate tables of a multi-step job.

    Checkpoints survive executor loss, so their upstream shuffle files are deleted immediately.
    Exiting the `with` block deletes all tables except those stored with `lasting=True`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "steps")

    def __enter__(self) -> CheckpointStore:
        return self

    def __exit__(self, *_: object) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def store(
        self, df: DataFrame, lasting: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` to Parquet, partitioned by the columns in `by`, and read it back."""
        spark = self._spark
        path = (
            new_scratch_path(spark, "result")
            if lasting
            else f"{self._folder}/{uuid.uuid4().hex}"
        )
        with shuffle_cleanup_enabled(spark):
            df.write.options(**_STEP_OPTIONS).parquet(
                path, partitionBy=list(by) or None
            )
        return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use compressed Parquet, which suits large tables or partial reads."""
    return CheckpointStore(df.sparkSession).store(df, lasting=True)


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if needed and return its fully qualified path, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file, which limit its read parallelism."""
    parquet, (fs, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, _get_fs_and_path(
        spark, path
    )
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return reader.getRowGroups().size()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
