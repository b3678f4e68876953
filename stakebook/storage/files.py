"""Helpers for managing directories and materializing intermediate results on the cluster's shared file system."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKET_KEY = "_bucket_key"

# Per-session stack of previous `_SHUFFLE_CLEANUP_CONF` values, one for each write in progress.
_SAVED_CONF_VALUES: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_CONF_LOCK = Lock()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in `path` from a single listing, or an empty list if the directory does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string to avoid several Py4J calls per entry.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    return [entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry]


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether Spark has finished writing `path`, based on its `_SUCCESS` marker."""
    file_system, marker = _get_fs_and_path(spark, f"{path}/_SUCCESS")
    return file_system.exists(marker)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names or, where that is unset, one in Spark's warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (
        checkpoint_dir
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/stakebook-checkpoints"
    )


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    path = qualify_path(
        spark, f"{get_shared_dir(spark)}/stakebook-scratch-{uuid.uuid4().hex}"
    )
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. If contexts overlap, the last to exit restores the session's setting."""
    with _CONF_LOCK:
        saved_values = _SAVED_CONF_VALUES.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, saved_values.pop())


def write_and_reread(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet to the new directory `path`, clean up the shuffle files and read the result back."""
    with shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to a new scratch directory and read them back.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    """
    return write_and_reread(
        rows, f"{create_scratch_dir(rows.sparkSession)}/rows", compression
    )


def materialize_bucketed(
    rows: DataFrame,
    key: str,
    num_buckets: int,
    sort_cols: Sequence[str],
    compression: str,
) -> DataFrame:
    """Materialize `rows` bucketed by `key`, so that aggregations and joins on that key avoid a shuffle.

    Each task writes one file per bucket it has rows for, so the input should already be partitioned the same way.
    """
    spark = rows.sparkSession
    table_name = f"stakebook_scratch_{uuid.uuid4().hex}"
    # The key is renamed on read because an unaliased table column would lose its partitioning in a union.
    writer = (
        rows.withColumnRenamed(key, _BUCKET_KEY)
        .write.bucketBy(num_buckets, _BUCKET_KEY)
        .sortBy(*sort_cols)
    )
    with shuffle_cleanup_enabled(spark):
        writer.saveAsTable(
            table_name,
            "parquet",
            path=f"{create_scratch_dir(spark)}/rows",
            compression=compression,
        )
    try:
        return spark.table(table_name).withColumnRenamed(_BUCKET_KEY, key)
    finally:
        # Spark only reads bucketing metadata from the catalog. Dropping the table is safe: the DataFrame retains
        # that metadata, and an external table's files are not deleted.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete any intermediate scratch directories it created."""
    output_dir = create_scratch_dir(spark)
    with scratch_scope():
        return write_and_reread(build(), f"{output_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within this context on exit."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within this context for reuse across multiple writes. Lost cache blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
