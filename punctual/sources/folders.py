"""File and folder utilities for any file system accessible to the Spark session."""

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

LISTING_PAGE_SIZE = 10_000

# Matches the output of Hadoop's FileStatus.toString(). Folders have no length field.
_FILE_STATUS_PATTERN = re.compile(
    r".*?\{path=(?:file:)?(.*); isDirectory=\w+(?:; length=(\d+))?.*?; modification_time=(-?\d+)",
    re.DOTALL,
)


class ListedFile(NamedTuple):
    path: str
    size: int
    modified_at: datetime


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a JVM class. PySpark has no file system API, so Hadoop's is called through Py4J."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _without_checksums(file_system: JavaObject) -> JavaObject:
    """Return the raw file system, since local checksum paths fail on file names with a colon."""
    is_wrapper = "getRawFileSystem" in dir(file_system)
    return file_system.getRawFileSystem() if is_wrapper else file_system


def _iter_string_pages(spark: SparkSession, array: JavaObject) -> Iterator[list[str]]:
    """Yield pages of elements as strings, joined in the JVM to avoid a Py4J call per element."""
    pages = (
        _java_class(spark, "scala.Predef")
        .genericWrapArray(array)
        .grouped(LISTING_PAGE_SIZE)
    )
    while pages.hasNext():
        yield pages.next().mkString("\0").split("\0")


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_files(spark: SparkSession, path: str) -> Iterator[list[ListedFile]]:
    """Yield pages of the files in a folder (non-recursive), or the single file at `path`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    for page in _iter_string_pages(spark, file_system.listStatus(hadoop_path)):
        fields = (_FILE_STATUS_PATTERN.match(entry).groups() for entry in page)
        yield [
            ListedFile(
                name, int(size), datetime.fromtimestamp(int(mtime_ms) / 1000, UTC)
            )
            for name, size, mtime_ms in fields
            if size is not None
        ]


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, allowing special characters in its name. The target must not already exist."""
    source_fs, source_path = _resolve_hadoop_path(spark, source)
    target_fs, target_path = _resolve_hadoop_path(spark, target)
    _java_class(spark, "org.apache.hadoop.io.IOUtils").copyBytes(
        _without_checksums(source_fs).open(source_path),
        _without_checksums(target_fs).create(target_path, False),
        spark._jsc.hadoopConfiguration(),
    )


@dataclass(frozen=True)
class Folder:
    """A folder that may or may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        return file_system.exists(hadoop_path)

    def mounted_path(self) -> str | None:
        """Return the folder's OS path, or None if it isn't on the local file system."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        uri = file_system.makeQualified(hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if not file_system.mkdirs(hadoop_path):
            raise OSError(f"can't create {self.path}")

    def create_temporary(self) -> None:
        """Create the folder and delete it on application exit. It must not already exist."""
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        if file_system.exists(hadoop_path):
            raise FileExistsError(self.path)
        self.create()
        file_system.deleteOnExit(hadoop_path)

    def glob(self, *patterns: str) -> list[tuple[str, ...]]:
        """Return the entries matching one glob pattern per level, as sorted tuples of names."""
        pattern = "/".join([literal_path(self.path), *patterns])
        file_system, hadoop_path = _resolve_hadoop_path(self.spark, pattern)
        matches = file_system.globStatus(hadoop_path)
        if not matches:
            return []
        paths = _java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            matches
        )
        path_strings = chain.from_iterable(_iter_string_pages(self.spark, paths))
        return sorted(tuple(path.split("/")[-len(patterns) :]) for path in path_strings)
