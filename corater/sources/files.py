"""File and directory utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Magic bytes at the start and end of every Parquet file.
PARQUET_MARK = b"PAR1"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory or glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first data file at ``path`` (a file, directory or glob) is Parquet."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)

    def find_first_file(statuses: Iterable[JavaObject]) -> JavaObject | None:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                status = find_first_file(
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "._"
                )
            if status is not None and status.getLen():
                return status
        return None

    data_file = find_first_file(fs.globStatus(hadoop_path) or [])
    magic_len = len(PARQUET_MARK)
    if data_file is None or data_file.getLen() < 3 * magic_len:
        return False
    with closing(fs.open(data_file.getPath())) as stream:
        header = stream.readNBytes(magic_len)
        stream.seek(data_file.getLen() - magic_len)
        return header == stream.readNBytes(magic_len) == PARQUET_MARK


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
