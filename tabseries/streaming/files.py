"""Stream a growing directory of small files, with one row per file.

Spark's built-in file source tracks every file name on the driver, skips empty and hidden files, and
expires entries by age. Here a Spark job discovers new files and records them in a numbered
manifest, called a claim. Offsets are claim numbers, so a replayed batch reads the same files.

    claims/000001/part-....parquet    the paths that one task reads
    claims/000001/_claim.json         commit marker, written last; claims without it are ignored
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tabseries.frames import literal_frame
from tabseries.operators.joins import with_group_aggregates
from tabseries.operators.ordering import number_rows
from tabseries.session import register_format, ship_module_to_executors
from tabseries.sources import filesystem
from tabseries.sources.listing import (
    FILE_CONTENTS,
    FILES_PER_TASK,
    MAX_FILE_BYTES,
    read_file_batches,
    list_files,
)
from tabseries.workspace import materialize

CLAIM_FILE = "_claim.json"

_PATHS = "path string"

ship_module_to_executors(__name__)


@dataclass(frozen=True)
class FileStream:
    """Stream the files under `folder` without modifying it. Claims are stored in `claims_path`."""

    spark: SparkSession
    folder: str
    claims_path: str
    max_bytes: int = MAX_FILE_BYTES

    def read(self) -> DataFrame:
        """Return a stream of `FILE_CONTENTS` rows, each with the `run_number` of its claim."""
        return (
            self.spark.readStream.format(
                register_format(self.spark, ClaimedFilesDataSource)
            )
            .option("folder", filesystem.to_pyarrow_uri(self.spark, self.folder))
            .option("claims", filesystem.to_pyarrow_uri(self.spark, self.claims_path))
            .option("max_bytes", self.max_bytes)
            .load()
        )

    def new_files(self, processed_df: DataFrame) -> DataFrame:
        """Return a materialized table with the `path` of every file not in `processed_df`."""
        files_df = list_files(self.spark, self.folder)
        return materialize(
            files_df.join(processed_df.select("path"), "path", "left_anti"), "new-files"
        )

    def claim(self, paths_df: DataFrame, run_number: int) -> str:
        """Commit a claim that adds these files to the stream, and return its directory."""
        claim_number = (
            max(
                map(int, filesystem.list_names(self.spark, self.claims_path)), default=0
            )
            + 1
        )
        claim_dir = f"{self.claims_path}/{claim_number:06d}"
        paths_df.write.option("maxRecordsPerFile", FILES_PER_TASK).parquet(claim_dir)
        metadata_json = json.dumps({"run_number": run_number})
        filesystem.write_text_atomically(
            self.spark, f"{claim_dir}/{CLAIM_FILE}", metadata_json
        )
        return claim_dir

    def paths_in(self, claim_dirs: Sequence[str]) -> DataFrame:
        if not claim_dirs:
            return literal_frame(self.spark, [], _PATHS)
        return self.spark.read.schema(_PATHS).parquet(*claim_dirs)


def split_into_batches(
    paths_df: DataFrame, group: Column, size: int | None
) -> Iterator[DataFrame]:
    """Split a materialized table of paths into batches of about `size` rows, ordered by `group`.

    `group` must not be null. Groups are never split, so a batch can exceed `size` by its last group.
    Yields a single batch if `size` is None, and no batches if the input is empty.
    """
    if paths_df.isEmpty():
        return
    if size is None or paths_df.count() <= size:
        yield paths_df
        return
    numbered_df, _ = number_rows(
        paths_df.withColumn("group", group), ["group", "path"], "place", start=0
    )
    batched_df = with_group_aggregates(
        numbered_df, ["group"], batch=expr(f"min(place) div {size}")
    )
    # Sort before writing so that each batch's filter can skip the row groups of other batches.
    batched_df = materialize(
        batched_df.sort("place").select("path", "batch"), "batches"
    )
    for (batch_id,) in sorted(batched_df.select("batch").distinct().collect()):
        yield batched_df.filter(col("batch") == batch_id).select("path")


class ClaimedFilesDataSource(DataSource):
    """The streaming source behind `FileStream`; the options `folder` and `claims` are URIs."""

    @classmethod
    def name(cls) -> str:
        return "claimed_files"

    def schema(self) -> str:
        return f"{FILE_CONTENTS}, run_number int"

    def streamReader(self, schema: StructType) -> ClaimReader:
        max_bytes = int(self.options.get("max_bytes", MAX_FILE_BYTES))
        return ClaimReader(self.options["folder"], self.options["claims"], max_bytes)


@dataclass
class ClaimPage(InputPartition):
    path: str
    run_number: int


@dataclass
class ClaimReader(DataSourceStreamReader):
    folder_uri: str
    claims_uri: str
    max_bytes: int = MAX_FILE_BYTES

    def initialOffset(self) -> dict[str, int]:
        return {"claim": 0}

    def latestOffset(self) -> dict[str, int]:
        claims_fs, root = fs.FileSystem.from_uri(self.claims_uri)
        entries = claims_fs.get_file_info(fs.FileSelector(root, allow_not_found=True))
        claim_numbers = sorted(
            (int(entry.base_name) for entry in entries), reverse=True
        )
        return {
            "claim": next((number for number, _ in self._finished(claim_numbers)), 0)
        }

    def partitions(self, start: dict[str, int], end: dict[str, int]) -> list[ClaimPage]:
        claims_fs = fs.FileSystem.from_uri(self.claims_uri)[0]
        partitions = []
        for _, claim_dir in self._finished(range(start["claim"] + 1, end["claim"] + 1)):
            with claims_fs.open_input_stream(f"{claim_dir}/{CLAIM_FILE}") as stream:
                run_number = json.loads(stream.read())["run_number"]
            entries = claims_fs.get_file_info(fs.FileSelector(claim_dir))
            partitions += [
                ClaimPage(f.path, run_number)
                for f in entries
                if f.extension == "parquet"
            ]
        return partitions

    def read(self, partition: ClaimPage) -> Iterator[pa.RecordBatch]:
        with fs.FileSystem.from_uri(self.claims_uri)[0].open_input_file(
            partition.path
        ) as part_file:
            paths = pq.ParquetFile(part_file).read()["path"].to_pylist()
        run_number = pa.scalar(partition.run_number, pa.int32())
        for batch in read_file_batches(self.folder_uri, paths, self.max_bytes):
            yield batch.append_column(
                "run_number", pa.repeat(run_number, batch.num_rows)
            )

    def _finished(self, claim_numbers: range | list[int]) -> Iterator[tuple[int, str]]:
        """Yield the number and directory of each given claim that has a commit marker."""
        claims_fs, root = fs.FileSystem.from_uri(self.claims_uri)
        for number in claim_numbers:
            if claims_fs.get_file_info(f"{root}/{number:06d}/{CLAIM_FILE}").is_file:
                yield number, f"{root}/{number:06d}"
