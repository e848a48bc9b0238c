"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_scoped_temp_folders: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "made_in_scope"
)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so any session can resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path is on a remote file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        fs.makeQualified(hadoop_path).toUri().getPath()
        if fs.getScheme() == "file"
        else None
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid the overhead of a Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def iterate_folder(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Lazily yield `(name, is_folder)` for each entry in a folder of any size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        yield status.getPath().getName(), status.isDirectory()


def to_pyarrow_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that tasks can open with PyArrow."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    scheme = "s3" if uri.getScheme() in ("s3a", "s3n") else uri.getScheme()
    return f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its PyArrow URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return to_pyarrow_uri(spark, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder under `parent`.

    The folder, but not `parent`, is deleted when the application or enclosing `temporary_scope` ends.
    """
    folder = f"{parent}/temporary-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_temp_folders.get([]).append((fs, hadoop_path))
    return folder


def register_for_cleanup(spark: SparkSession, folder: str) -> None:
    """Register a new scratch folder for deletion by the enclosing `temporary_scope`, if any."""
    _scoped_temp_folders.get([]).append(_resolve_hadoop_path(spark, folder))


@contextmanager
def temporary_scope() -> Iterator[None]:
    """Delete this scope's temporary folders on exit, invalidating DataFrames that read them."""
    temp_folders: list[tuple[JavaObject, JavaObject]] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for fs, hadoop_path in temp_folders:
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file; fail if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small temporary file and rename it, so readers never see a partial write."""
    write_text(spark, f"{path}.draft", text)
    rename(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
