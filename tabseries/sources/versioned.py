"""Versioned tables backed by immutable folders.

Overwriting a partition in place deletes it first, so an interrupted job loses data. Instead, each
write goes to a new numbered folder, which is committed only once its manifest file exists:

    000001-full/month_start=2020-03-01/                   overwrites the whole table
    000002-patch/month_start=2020-03-01/                  overwrites the partitions it contains
    000003-append/month_start=2020-04-01/                 appends rows
    000004-upsert/is_update=false/month_start=2020-04-01/ inserts rows
    000004-upsert/is_update=true/month_start=2020-03-01/  updates rows by the table's key

The manifest lists all live folders as of its version, so readers open only the latest manifest.
Previously read DataFrames remain valid. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tabseries.frames import literal_frame
from tabseries.operators.ordering import keep_last
from tabseries.operators.upsert import IS_UPDATE
from tabseries.sources import filesystem
from tabseries.workspace import fits_broadcast_threshold, repartition_if_small

WriteKind = Literal["full", "patch", "append", "upsert"]
Folders = dict[str, list[str]]

DESCRIPTION_FILE = "_table.json"
MAX_FOLDERS_PER_PARTITION = 32
CORRECTION_VERSION = (
    "bigint(regexp_extract(_metadata.file_path, '.*/([0-9]+)-upsert/', 1))"
)

# Parquet stores min/max statistics per row group and page, so small ones improve data skipping.
CLUSTERED_FILE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": 2000,
}

_VERSION_NAME = re.compile(r"(\d+)-(full|patch|append|upsert)")
_ADDITIONS = f"{IS_UPDATE}=false"
_CORRECTIONS = f"{IS_UPDATE}=true"


@dataclass(frozen=True)
class Partitioning:
    """A partition column's name and the expression for its calendar value, such as the month.

    With many partitions, `rebalance` shuffles rows by partition first to avoid small files.
    """

    name: str
    value: Callable[[], Column]
    rebalance: bool = False


UNPARTITIONED = Partitioning("part", lambda: lit("all"))


@dataclass(frozen=True)
class TableLayout:
    """A table's comment, fixed DDL schema, partitioning, file format and optional `key`.

    A `clustered` table is sorted by key on write, so a filter on the first key column skips most
    files, row groups and pages.
    """

    comment: str
    columns: str
    partitioning: Partitioning = UNPARTITIONED
    file_format: str = "parquet"
    key: tuple[str, ...] = ()
    clustered: bool = False


class VersionedTable:
    """A versioned table stored at `path` with the given layout."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout

    def exists(self) -> bool:
        return self._newest_version() is not None

    def partitions(self) -> list[str]:
        return sorted(self.live_folders())

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of `rows`. Date partitioning bounds their count."""
        values = rows.select(self.layout.partitioning.value().cast("string")).distinct()
        return sorted(row[0] for row in values.collect())

    def live_folders(self) -> Folders:
        """Return each partition's live folders, relative to the table path, oldest first."""
        if (version := self._newest_version()) is None:
            return {}
        manifest = filesystem.read_text(
            self.spark, f"{self.path}/{version}/{DESCRIPTION_FILE}"
        )
        return json.loads(manifest)["folders"]

    def folders_by_role(
        self, partitions: Iterable[str] | None = None
    ) -> tuple[list[str], list[str], list[str]]:
        """Split live folders into clean (no merge needed), base (to merge) and update folders."""
        live = self.live_folders()
        clean_folders = []
        base_folders = []
        update_folders = []
        for name in sorted(live if partitions is None else live.keys() & partitions):
            updates = [folder for folder in live[name] if _CORRECTIONS in folder]
            update_folders += updates
            (base_folders if updates else clean_folders).extend(
                f for f in live[name] if f not in updates
            )
        return clean_folders, base_folders, update_folders

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `partitions`.

        The result is empty if nothing has been written. Only partitions with updates need a join.
        """
        clean_folders, base_folders, update_folders = self.folders_by_role(partitions)
        if not update_folders:
            return self._load(clean_folders)
        key = list(self.layout.key)
        updates = self._load(update_folders)
        unchanged = self._load(base_folders).join(updates.select(key), key, "left_anti")
        if len(set(map(_version_number, update_folders))) > 1:
            version = expr(CORRECTION_VERSION)
            updates = keep_last(
                updates.withColumn("_version", version), key, ["_version"]
            )
        return (
            self._load(clean_folders)
            .unionByName(unchanged)
            .unionByName(updates.drop("_version"))
        )

    def write(self, rows: DataFrame, kind: WriteKind) -> None:
        self.commit(self.stage(rows, kind))
        self.compact(MAX_FOLDERS_PER_PARTITION)

    def append_new(self, rows: DataFrame, key: str) -> None:
        """Idempotently append the rows whose `key` is not already in the table.

        In a partitioned table the key must determine the partition.
        """
        if self.partitions():
            is_unpartitioned = self.layout.partitioning is UNPARTITIONED
            existing = self.read(None if is_unpartitioned else self.partitions_of(rows))
            rows = rows.join(existing.select(key), key, "left_anti")
        self.write(rows, "append")

    def stage(self, rows: DataFrame, kind: WriteKind) -> str:
        """Write an uncommitted version, invisible to readers, and return its name.

        For an upsert, the `is_update` column must flag rows whose key is already in the table.
        """
        version = (
            f"{max(map(_version_number, self._versions()), default=0) + 1:06d}-{kind}"
        )
        schema = StructType.fromDDL(self.layout.columns)
        partitioning = self.layout.partitioning
        flag_columns = [IS_UPDATE] if kind == "upsert" else []
        rows = rows.to(schema.add(IS_UPDATE, "boolean") if flag_columns else schema)
        rows = rows.withColumn(partitioning.name, partitioning.value())
        if partitioning.rebalance and fits_broadcast_threshold(rows):
            rows = repartition_if_small(rows, partitioning.name)
        elif partitioning.rebalance:
            rows = rows.hint("rebalance", partitioning.name)
        if self.layout.clustered:
            sort_columns = [*flag_columns, partitioning.name, *self.layout.key]
            partitioned = (
                rows
                if fits_broadcast_threshold(rows)
                else rows.repartitionByRange(*sort_columns)
            )
            rows = partitioned.sortWithinPartitions(*sort_columns)
        options = CLUSTERED_FILE_OPTIONS if self.layout.clustered else {}
        writer = rows.write.options(**options).partitionBy(
            *flag_columns, partitioning.name
        )
        writer.save(f"{self.path}/{version}", self.layout.file_format)
        return version

    def commit(self, version: str) -> None:
        """Commit a staged version by writing its manifest: comment, schema and live folders."""
        kind = _VERSION_NAME.fullmatch(version)[2]
        live = {} if kind == "full" else self.live_folders()
        for partition, folders in self._folders_in(version).items():
            live[partition] = (
                folders if kind == "patch" else [*live.get(partition, []), *folders]
            )
        schema = StructType.fromDDL(self.layout.columns).jsonValue()
        manifest = {"comment": self.layout.comment, "schema": schema, "folders": live}
        path = f"{self.path}/{version}/{DESCRIPTION_FILE}"
        filesystem.write_text_atomically(
            self.spark, path, json.dumps(manifest, indent=2)
        )

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition with more than `max_folders` folders into a single folder."""
        live = self.live_folders()
        if fragmented := [name for name in live if len(live[name]) > max_folders]:
            self.commit(self.stage(self.read(fragmented), "patch"))

    def superseded_folders(self) -> list[str]:
        """Return the folders that new readers no longer need, for a retention job to delete."""
        live = {
            folder for folders in self.live_folders().values() for folder in folders
        }
        latest_version = _version_number(self._newest_version() or "0-full")
        superseded = []
        for version in self._versions():
            if _version_number(version) < latest_version:
                version_folders = {
                    f for folders in self._folders_in(version).values() for f in folders
                }
                superseded += (
                    sorted(version_folders - live)
                    if version_folders & live
                    else [version]
                )
        return [f"{self.path}/{folder}" for folder in superseded]

    def _load(self, folders: list[str]) -> DataFrame:
        if not folders:
            return literal_frame(self.spark, [], self.layout.columns)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(paths, self.layout.file_format, self.layout.columns)

    def _versions(self) -> list[str]:
        names = filter(
            _VERSION_NAME.fullmatch, filesystem.list_names(self.spark, self.path)
        )
        return sorted(names, key=_version_number)

    def _newest_version(self) -> str | None:
        for version in reversed(self._versions()):
            if filesystem.exists(
                self.spark, f"{self.path}/{version}/{DESCRIPTION_FILE}"
            ):
                return version
        return None

    def _folders_in(self, version: str) -> Folders:
        """List a version's folders by partition. Empty writes have none and add no read cost."""
        prefix = f"{self.layout.partitioning.name}="
        folders = {}
        upsert_folders = [
            f"{version}/{subfolder}" for subfolder in (_ADDITIONS, _CORRECTIONS)
        ]
        for parent in upsert_folders if version.endswith("upsert") else [version]:
            for name in filesystem.list_names(self.spark, f"{self.path}/{parent}"):
                if name.startswith(prefix):
                    folders.setdefault(name.removeprefix(prefix), []).append(
                        f"{parent}/{name}"
                    )
        return folders


def _version_number(folder: str) -> int:
    return int(_VERSION_NAME.match(folder)[1])
