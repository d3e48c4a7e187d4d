"""File system operations missing from the PySpark API, for any Hadoop-compatible storage."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class ParquetFooter(NamedTuple):
    """Schema and row count from a Parquet file's footer."""

    schema: str
    rows: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the sorted paths of ``statuses``, joining them in the JVM to avoid a Py4J call per item."""
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(paths)
        .mkString("\0")
    )
    return sorted(filter(None, joined_paths.split("\0")))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local or network mount, as opposed to HDFS or an object store."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        child.rpartition("/")[2]
        for child in _extract_paths(spark, fs.listStatus(hadoop_path))
    )
    return [name for name in names if not name.startswith((".", "_"))]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. The path must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging directory under ``parent``, hidden from readers and deleted recursively on exit."""
    path = f"{parent.rstrip('/')}/_draft-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, source_path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        source_path, _get_fs_and_path(spark, target)[1]
    ):
        raise OSError(f"Could not move {source} to {target}")


def move_file_atomically(spark: SparkSession, source: str, target: str) -> None:
    """Atomically move a file to ``target``, so that readers see either the old file or the complete new one."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not is_mounted(spark, target):
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        rename_options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            source_path, target_path, rename_options
        )
    elif not fs.getRawFileSystem().rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into driver memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes()
    finally:
        stream.close()


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write ``content`` to ``path``, replacing any existing file."""
    with draft_folder(spark, path.rpartition("/")[0]) as staging_dir:
        getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").write(
            *_get_fs_and_path(spark, f"{staging_dir}/file"), content
        )
        move_file_atomically(spark, f"{staging_dir}/file", path)


def read_parquet_footer(spark: SparkSession, path: str) -> ParquetFooter:
    """Read a Parquet file's footer without triggering a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(hadoop_path, fs.getConf())
    read_options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(fs.getConf())
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, read_options
    )
    try:
        return ParquetFooter(
            reader.getFileMetaData().getSchema().toString(), reader.getRecordCount()
        )
    finally:
        reader.close()
