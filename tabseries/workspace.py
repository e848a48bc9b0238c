"""Manage intermediate tables and side outputs on the cluster's shared storage.

Everything is written to new directories under `spark.checkpoint.dir`, so results survive executor
loss. Returned DataFrames read them lazily, so intermediate tables are retained until the
application ends. Side outputs are never deleted, nor are checkpoints outside a `temporary_scope`.
"""

from __future__ import annotations

import logging
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tabseries.concurrency import map_concurrently
from tabseries.session import is_single_process
from tabseries.sources import filesystem

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SMALL_TABLE_PARTITIONS = 16

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory, which must be configured unless Spark runs in one process."""
    sc = spark.sparkContext
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabseries-"))
    return sc.getCheckpointDir()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the library's scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/tabseries"


def materialize(df: DataFrame, label: str = "table") -> DataFrame:
    """Write `df` to Parquet and read it back to truncate its lineage and get size statistics."""
    spark = df.sparkSession
    path = f"{filesystem.make_temporary_folder(spark, get_scratch_root(spark))}/{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Unlike `materialize`, this preserves partitioning and row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(df.sparkSession))
    checkpointed_df = df.checkpoint()
    checkpoint_path = (
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    filesystem.register_for_cleanup(df.sparkSession, checkpoint_path)
    return checkpointed_df


def get_cache_capacity(spark: SparkSession) -> int:
    """Return the total storage and execution memory of the current executors, in bytes."""
    statuses = (
        spark.sparkContext._jsc.sc().env().blockManager().master().getStorageStatus()
    )
    is_local = is_single_process(spark)
    return sum(
        status.maxMem()
        for status in statuses
        if is_local or not status.blockManagerId().isDriver()
    )


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so that Spark cleans up the files of finished shuffles."""
    spark._jvm.System.gc()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its input file sizes.

    The estimate ignores filters and aggregations, so a small result of a large input is reported
    as large until it has been materialized.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast_threshold(df: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether `df` fits within the given `fraction` of the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= fraction * threshold


def reuse(df: DataFrame, label: str = "table") -> DataFrame:
    """Materialize `df` to avoid recomputation, unless it is small enough to broadcast."""
    return df if fits_broadcast_threshold(df) else materialize(df, label)


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work.

    A small file is read by one task, and Spark sizes shuffles by bytes rather than compute cost.
    A large table already has many partitions and is returned unchanged.
    """
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, SMALL_TABLE_PARTITIONS
    )
    return df.repartition(num_partitions, *keys) if fits_broadcast_threshold(df) else df


class RunFolder:
    """The output directory of one job run: `output_dir`, or a new scratch directory by default."""

    def __init__(self, spark: SparkSession, label: str, output_dir: str | None = None):
        self._spark = spark
        self.root = str(
            output_dir or f"{get_scratch_root(spark)}/{label}-{uuid4().hex}"
        ).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, **tables: DataFrame) -> None:
        """Write each table as Parquet under its name. Existing output is never overwritten."""
        map_concurrently(
            self._spark,
            lambda name: tables[name].write.parquet(self.path(name)),
            tables,
        )
        log.info("wrote %s to %s", ", ".join(tables), self.root)

    def save_and_reload(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` and read it back for use in downstream steps."""
        self.save(**{name: df})
        return self._spark.read.schema(df.schema).parquet(self.path(name))
