"""Distributed listing and reading of large numbers of small files.

Spark's built-in file sources collect all paths on the driver, and skip empty files and names that
start with `_` or `.`. This module includes every file and keeps the listing in a DataFrame.

A file that cannot be ingested yields a row with a `problem` and null content, and blocks no others:

- 'bad_name': the path is not valid UTF-8. It is listed percent-encoded, with a leading slash.
- 'too_large': the file exceeds the caller's size limit for a single value.
- 'unreadable': access is denied, or it is a subfolder without list permission.

Other errors may be transient or affect the whole store, so they fail the task and Spark retries it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from math import ceil
from typing import NamedTuple, TypeVar
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabseries.frames import union_by_name, literal_frame
from tabseries.session import ship_module_to_executors
from tabseries.sources import filesystem
from tabseries.workspace import materialize, get_scratch_root

Item = TypeVar("Item")

PAGE_NAMES = 10_000
FILES_PER_TASK = 2000
MAX_FILE_BYTES = 128 << 20
FILE_CONTENTS = (
    "path string, modified long, size_bytes long, problem string, content binary"
)
UNREADABLE = "unreadable"

_ENTRIES = "path string, is_folder boolean"
_FILE_TYPES = pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
_ENCODED = "/"
_BATCH_BYTES = 16 << 20
_OPEN_REQUESTS = 16
_TASKS_PER_CORE = 8

ship_module_to_executors(__name__)


class _FileRecord(NamedTuple):
    path: str
    modified: int = 0
    size_bytes: int | None = None
    problem: str | None = None
    content: bytes | None = None


def list_files(
    spark: SparkSession, folder: str, page_names: int = PAGE_NAMES
) -> DataFrame:
    """Recursively list files as a materialized DataFrame with `path` relative to `folder`.

    Each level's folders are distributed across tasks. Local listings are paginated and do not
    follow symlinks to folders. PyArrow cannot paginate remote listings, so a remote root folder,
    which may contain all the files, is paginated through the Hadoop client instead.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    local_root = filesystem.local_path(spark, folder)
    uri = filesystem.to_pyarrow_uri(spark, folder)

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folders = (path for batch in batches for path in batch["path"].to_pylist())
        entries = (
            _list_local_entries(local_root, folders)
            if local_root
            else _list_remote_entries(uri, folders)
        )
        for page in _paginate(entries, page_names):
            yield pa.record_batch(list(zip(*page)), ["path", "is_folder"])

    def list_entries(folders: DataFrame, n_folders: int) -> DataFrame:
        n_partitions = min(
            n_folders, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return materialize(
            folders.repartition(n_partitions).mapInArrow(list_partition, _ENTRIES),
            "listing",
        )

    root_df = literal_frame(spark, [("", True)], _ENTRIES)
    levels = [
        (
            list_entries(root_df, 1)
            if local_root
            else _list_entries_paginated(spark, folder, page_names)
        )
    ]
    while n_folders := levels[-1].filter("is_folder").count():
        levels.append(list_entries(levels[-1].filter("is_folder"), n_folders))
    return union_by_name(levels).filter(~col("is_folder")).select("path")


def read_files(
    paths_df: DataFrame, folder: str, max_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Read the files returned by `list_files` in parallel, using the `FILE_CONTENTS` schema."""
    uri = filesystem.to_pyarrow_uri(paths_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        return read_file_batches(uri, paths, max_bytes)

    n_partitions = max(ceil(paths_df.count() / FILES_PER_TASK), 1)
    return paths_df.repartition(n_partitions, "path").mapInArrow(
        read_partition, FILE_CONTENTS
    )


def read_file_batches(
    folder_uri: str, paths: Iterable[str], max_bytes: int = MAX_FILE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield `FILE_CONTENTS` batches with `modified` in microseconds, skipping deleted files.

    Small-file reads are latency-bound, so requests run concurrently. Sizes are fetched
    first to limit read-ahead to one batch.
    """
    file_system, root = fs.FileSystem.from_uri(folder_uri)
    with ThreadPoolExecutor(_OPEN_REQUESTS) as pool:
        for page in _paginate(iter(paths), FILES_PER_TASK):
            file_records = pool.map(
                lambda path: _stat_file(file_system, root, path, max_bytes), page
            )
            for batch in _batch_by_size(filter(None, file_records)):
                if rows := [
                    *filter(
                        None,
                        pool.map(
                            lambda file: _fetch_content(file_system, root, file), batch
                        ),
                    )
                ]:
                    columns = map(pa.array, zip(*rows), _FILE_TYPES)
                    yield pa.record_batch(list(columns), list(_FileRecord._fields))


def _stat_file(
    files: fs.FileSystem, root: str, path: str, max_bytes: int
) -> _FileRecord | None:
    if path.startswith(_ENCODED):
        return _FileRecord(path, problem="bad_name")
    try:
        info = files.get_file_info(f"{root}/{path}")
    except PermissionError:
        return _FileRecord(path, problem=UNREADABLE)
    if info.type == fs.FileType.NotFound:
        return None
    if not info.is_file:
        return _FileRecord(path, problem=UNREADABLE)
    problem = "too_large" if info.size > max_bytes else None
    return _FileRecord(path, (info.mtime_ns or 0) // 1000, info.size, problem)


def _fetch_content(
    files: fs.FileSystem, root: str, file: _FileRecord
) -> _FileRecord | None:
    if file.problem:
        return file
    try:
        with files.open_input_file(f"{root}/{file.path}") as stream:
            content = stream.read()
    except FileNotFoundError:
        return None
    except PermissionError:
        return file._replace(problem=UNREADABLE)
    return file._replace(size_bytes=len(content), content=content)


def _batch_by_size(file_records: Iterable[_FileRecord]) -> Iterator[list[_FileRecord]]:
    """Yield batches whose total content size, excluding the last file, is below `_BATCH_BYTES`."""
    batch, batch_bytes = [], 0
    for file in file_records:
        batch.append(file)
        batch_bytes += 0 if file.problem else file.size_bytes
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    yield batch


def _list_local_entries(
    root: str, folders: Iterable[str]
) -> Iterator[tuple[str, bool]]:
    """Yield `(path, is_folder)` pairs, using `os.scandir` to avoid a stat call per file.

    Deleted subfolders are skipped, and those without list permission are reported as files.
    """
    for folder in folders:
        raw_path = (
            unquote_to_bytes(folder[1:])
            if folder.startswith(_ENCODED)
            else folder.encode()
        )
        try:
            scan = os.scandir(os.path.join(os.fsencode(root), raw_path))
        except (FileNotFoundError, PermissionError) as error:
            if not folder:
                raise
            if isinstance(error, PermissionError):
                yield folder, False
            continue
        with scan as entries:
            for entry in entries:
                is_folder = entry.is_dir(follow_symlinks=False)
                if is_folder or (
                    os.path.isfile(entry) if entry.is_symlink() else entry.is_file()
                ):
                    yield _decode_path(os.path.join(raw_path, entry.name)), is_folder


def _decode_path(path: bytes) -> str:
    try:
        return path.decode()
    except UnicodeDecodeError:
        return _ENCODED + quote(path)


def _list_remote_entries(
    uri: str, folders: Iterable[str]
) -> Iterator[tuple[str, bool]]:
    file_system, root = fs.FileSystem.from_uri(uri)
    for folder in folders:
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{root}/{folder}", allow_not_found=True)
        ):
            yield f"{folder}/{entry.base_name}", entry.type == fs.FileType.Directory


def _paginate(items: Iterator[Item], size: int) -> Iterator[list[Item]]:
    while page := list(islice(items, size)):
        yield page


def _list_entries_paginated(
    spark: SparkSession, folder: str, page_names: int
) -> DataFrame:
    """List a folder as `_ENTRIES` rows, staging each page in shared storage before the next fetch."""
    staging_folder = filesystem.make_temporary_folder(spark, get_scratch_root(spark))
    for page_number, page in enumerate(
        _paginate(filesystem.iterate_folder(spark, folder), page_names)
    ):
        lines = (
            json.dumps({"path": name, "is_folder": is_folder})
            for name, is_folder in page
        )
        filesystem.write_text(
            spark, f"{staging_folder}/page-{page_number}.json", "\n".join(lines)
        )
    return spark.read.json(staging_folder, _ENTRIES)
