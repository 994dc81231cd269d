"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Our readers depend on the success marker, so writers enable it even if the cluster config disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Matches the names of Spark data files and partition directories.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|\w+=")


class IncompleteInputError(RuntimeError):
    """Raised when an input is missing or the upstream job that writes it did not finish."""


def join_path(root: str, *parts: str) -> str:
    """Join path components onto ``root``."""
    return "/".join([str(root).rstrip("/"), *parts])


def literal(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the absolute path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, excluding hidden entries that Spark ignores."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def parquet_layout(spark: SparkSession, folder: str) -> str | None:
    """Return the physical schema of one Parquet file under ``folder``, or None if it has none. Runs no Spark job."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if _is_hidden(name):
            continue
        if entry.isFile():
            reader = _get_java_class(
                spark, "org.apache.parquet.hadoop.ParquetFileReader"
            )
            return (
                reader.readFooter(fs.getConf(), entry)
                .getFileMetaData()
                .getSchema()
                .toString()
            )
        if physical_schema := parquet_layout(spark, join_path(folder, name)):
            return physical_schema
    return None


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 marker file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text, "utf-8"))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small marker file, or None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def require_committed(spark: SparkSession, folder: str) -> None:
    """Raise :class:`IncompleteInputError` if a directory is missing or only partially written."""
    if not is_committed(spark, folder):
        raise IncompleteInputError(f"{folder} is missing or was not written to the end")


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise if an uncommitted directory has non-table entries, so a mistyped path does not delete unrelated files."""
    if exists(spark, folder) and not is_committed(spark, folder):
        if unexpected_names := [
            name
            for name in list_names(spark, folder)
            if not _TABLE_ENTRY_PATTERN.match(name)
        ]:
            raise FileExistsError(
                f"{folder} is not a table and will not be replaced: it holds {unexpected_names[0]}"
            )
