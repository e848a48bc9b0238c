"""Shared utilities for operators with Python tasks: code distribution, partitioning and Arrow."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tabseries.llm.expressions import or_empty
from tabseries.operators.joins import lookup_join
from tabseries.sources import filesystem
from tabseries.workspace import (
    SMALL_TABLE_PARTITIONS,
    estimate_size_bytes,
    materialize,
    get_scratch_root,
)

SEGMENT_BYTES = 8 << 20
SPREAD_BYTES = 128 << 20
NARROW_TASK_BYTES = 32 << 20
CELLS = "cell long, value double"

_ROW_BYTES = 64
_SEGMENTS_PER_TASK = 8
_MAX_TASKS = 1 << 24
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: WeakSet = WeakSet()
_cleanup_users: dict[SparkSession, tuple[int, str]] = {}
_cleanup_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    context = spark.sparkContext
    if context in _contexts_with_library:
        return
    package = Path(__file__).resolve().parents[1]
    # If imported from an archive, the library was already distributed via `--py-files`.
    if package.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package.parent)), source.read_bytes()
                )
        path = f"{filesystem.make_temporary_folder(spark, get_scratch_root(spark))}/{package.name}.zip"
        filesystem.write_bytes(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
    _contexts_with_library.add(context)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(docs: DataFrame) -> DataFrame:
    """Repartition a table of a few small files to parallelize expensive per-document work.

    Each row group is read by a single task, which limits parallelism. Tables with many files or
    larger than `SPREAD_BYTES` are returned unchanged.
    """
    n_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism, SMALL_TABLE_PARTITIONS
    )
    needs_repartition = (
        estimate_size_bytes(docs) <= SPREAD_BYTES
        and len(docs.inputFiles()) < n_partitions
    )
    return docs.repartition(n_partitions) if needs_repartition else docs


def materialize_and_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` and delete its shuffle files without waiting for garbage collection."""
    with _eager_shuffle_cleanup(df.sparkSession):
        return materialize(df, label)


def materialize_coalesced(df: DataFrame, label: str) -> DataFrame:
    """Coalesce by core count and input size, then `materialize_and_cleanup`. Use for cheap steps."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
    )
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_bytes // NARROW_TASK_BYTES
    )
    return materialize_and_cleanup(df.coalesce(min(n_partitions, _MAX_TASKS)), label)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager shuffle file cleanup.

    The setting is session-wide, so it is reference-counted and the last thread to exit restores it.
    """
    with _cleanup_lock:
        ref_count, original_value = _cleanup_users.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP),
        )
        _cleanup_users[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, original_value = _cleanup_users.pop(spark)
            if ref_count > 1:
                _cleanup_users[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP, original_value)


def salt_skewed_keys(records: DataFrame, max_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Salt skewed values of the hash key `lot` so that records can be safely partitioned by it.

    Duplicate rows share a key. If their `bytes` sum to more than `max_bytes`, each gets its own.
    Returns the records and per-key statistics (`rows` and `bytes`).
    """

    def compute_key_stats(df: DataFrame) -> DataFrame:
        stats = df.groupBy("lot").agg(
            F.count("*").alias("rows"), F.sum("bytes").alias("bytes")
        )
        return materialize_coalesced(stats, "lots")

    key_stats = compute_key_stats(records)
    is_skewed = (col("rows") > 1) & (col("bytes") > max_bytes)
    skewed_keys = key_stats.filter(is_skewed).select("lot")
    if skewed_keys.isEmpty():
        return records, key_stats
    # Duplicates differ only by position, so the salt is nondeterministic and must be materialized.
    salted_key = xxhash64("lot", monotonically_increasing_id())
    skewed_rows = lookup_join(records, skewed_keys, ["lot"], "left_semi")
    salted_rows = materialize_and_cleanup(
        skewed_rows.withColumn("lot", salted_key), "repeats"
    )
    unsalted_rows = lookup_join(records, skewed_keys, ["lot"], "left_anti")
    return unsalted_rows.unionByName(salted_rows), key_stats.filter(
        ~is_skewed
    ).unionByName(compute_key_stats(salted_rows))


@dataclass(frozen=True)
class Segments:
    """Documents hash-partitioned into `count` numbered segments, each small enough for one task.

    Duplicate texts are distributed by document ID, and heavily duplicated rows by position.
    """

    rows: DataFrame
    count: int
    tasks: int

    @classmethod
    def of(cls, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> Segments:
        """Split `docs` into segments of up to about `segment_bytes`, the same number per task."""
        hash_key = xxhash64("doc_id", "text")
        n_bytes = octet_length(or_empty("text")) + _ROW_BYTES
        rows, key_stats = salt_skewed_keys(
            docs.withColumns({"lot": hash_key, "bytes": n_bytes}), segment_bytes
        )
        total_bytes = key_stats.agg(F.sum("bytes")).first()[0]
        spark = docs.sparkSession
        min_segments = math.ceil((total_bytes or 1) / segment_bytes)
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            min(min_segments, get_shuffle_partitions(spark)),
            2 * n_cores,
            min_segments // _SEGMENTS_PER_TASK,
        )
        n_segments = n_tasks * math.ceil(min_segments / n_tasks)
        segment = pmod("lot", lit(n_segments)).cast("int").alias("segment")
        return cls(rows.select(*docs.columns, segment), n_segments, n_tasks)

    def grouped(self, df: DataFrame, id_column: str) -> GroupedData:
        """Group by `id_column`, assigning groups to tasks round-robin to avoid hash skew."""
        return df.repartitionById(self.tasks, id_column).groupBy(id_column)


def sum_cells(cells: DataFrame, size: int) -> np.ndarray:
    """Sum partial `CELLS` rows in Spark and collect at most `size` totals into a dense array."""
    sums = cells.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    dense = np.zeros(size)
    dense[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return dense


def byte_strings(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a string or binary column to Python bytes, treating nulls as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a binary column into one flat array of `dtype`, in row order."""
    return np.frombuffer(b"".join(byte_strings(column)), dtype)


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each slice of `values` between consecutive `bounds` as one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the boundaries of their runs."""
    values, counts = np.unique(sorted_values, return_counts=True)
    return values.astype(np.int64), np.concatenate(([0], np.cumsum(counts)))


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Return consecutive slices that each total at most `max_weight`, excluding the last element."""
    _, bounds = find_runs((np.cumsum(weights) - weights) // max_weight)
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())
