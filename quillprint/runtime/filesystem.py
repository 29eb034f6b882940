"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import re
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Success markers and checksum files that Spark and Hadoop write alongside data files.
_METADATA_FILE_PATTERN = re.compile(r".*/(_SUCCESS|\.[^/]*\.crc)")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_files(spark: SparkSession, root: str) -> Iterator[str]:
    """Recursively yield data file URIs under a path or glob, including empty and hidden files."""
    fs, path = resolve_path(spark, root)
    stack = list(fs.globStatus(path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        elif not _METADATA_FILE_PATTERN.fullmatch(
            uri := status.getPath().toUri().toString()
        ):
            yield uri


def folder_depth(spark: SparkSession, root: str) -> int:
    """Return the depth of the nearest existing directory at or above a path or glob."""
    fs, path = resolve_path(spark, root)
    folder = fs.makeQualified(path)
    while not folder.isRoot() and not fs.isDirectory(folder):
        folder = folder.getParent()
    return folder.depth()


def contains_only(spark: SparkSession, folder: str, patterns: Sequence[str]) -> bool:
    """Return whether ``folder`` is missing or every entry matches one of the glob ``patterns``."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return True
    _, glob_path = resolve_path(
        spark, f"{escape_glob(folder)}/{{{','.join(patterns)}}}"
    )
    return len(fs.listStatus(path)) == len(fs.globStatus(glob_path) or [])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve_path(spark, location)
    fs.create(path, False).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, path = resolve_path(spark, source)
    if not (fs.exists(path) and fs.rename(path, resolve_path(spark, target)[1])):
        raise OSError(f"Could not rename {source} to {target}.")


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
