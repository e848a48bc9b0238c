"""A JSON Lines sink for pre-serialized JSON strings.

Spark's JSON writer would quote these strings, and its text writer uses a `.txt` extension. Here
each task commits its own file, named only by partition ID. Retries are therefore idempotent: they
overwrite the file without duplicating records. No files are moved after the tasks finish.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from tabseries.session import register_format, ship_module_to_executors
from tabseries.sources import filesystem

MANIFEST_FILE = "_SUCCESS"

ship_module_to_executors(__name__)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write a table of one text column, without nulls, as a new folder of `.json` files.

    Last comes `MANIFEST_FILE`, which lists each file with its numbers of records and bytes.
    """
    spark = df.sparkSession
    if [dtype for _, dtype in df.dtypes] != ["string"]:
        raise ValueError(f"expected one text column, not {df.dtypes}")
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    writer = df.write.format(register_format(spark, JsonLinesSink)).mode("append")
    writer.option("uri", filesystem.make_folder(spark, path)).save()


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a completed `write_json_lines` export, validating it against its manifest.

    Fails on malformed records and on files added, removed or resized since the export.
    """
    if not filesystem.exists(spark, f"{path}/{MANIFEST_FILE}"):
        raise FileNotFoundError(f"there is no finished export in {path}")
    manifest_entries = json.loads(
        filesystem.read_text(spark, f"{path}/{MANIFEST_FILE}")
    )["files"]
    _validate_files(
        filesystem.to_pyarrow_uri(spark, path),
        (WrittenFile(**entry) for entry in manifest_entries),
    )
    return spark.read.json(path, schema, mode="FAILFAST")


class JsonLinesSink(DataSource):
    """Sink that writes to the existing, empty folder specified by the `uri` option."""

    @classmethod
    def name(cls) -> str:
        return "json_lines"

    def writer(self, schema: StructType, overwrite: bool) -> JsonLinesWriter:
        return JsonLinesWriter(self.options["uri"])


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    records: int = 0
    size_bytes: int = 0


@dataclass
class JsonLinesWriter(DataSourceArrowWriter):
    uri: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> WrittenFile:
        """Write a hidden staging file, then move it into place. Empty partitions write no file."""
        task_context, (file_system, root) = TaskContext.get(), fs.FileSystem.from_uri(
            self.uri
        )
        part_file = WrittenFile(f"part-{task_context.partitionId():05d}.json")
        non_empty_batches = (batch for batch in batches if batch.num_rows)
        if (first_batch := next(non_empty_batches, None)) is None:
            return part_file
        staging_path = f"{root}/.draft-{task_context.taskAttemptId()}"
        stream = file_system.open_output_stream(staging_path, compression=None)
        try:
            with stream:
                for batch in chain([first_batch], non_empty_batches):
                    lines = pa.ListArray.from_arrays(
                        [0, len(batch)], batch[0].cast(pa.binary())
                    )
                    stream.write(pc.binary_join(lines, b"\n")[0].as_buffer())
                    stream.write(b"\n")
                    part_file.records += batch.num_rows
                part_file.size_bytes = stream.tell()
        except Exception:
            file_system.delete_file(staging_path)
            raise
        # Keep the larger file: a failed task's worker sees only an early EOF and may outlive the retry.
        if (
            file_system.get_file_info(f"{root}/{part_file.name}").size or 0
        ) > part_file.size_bytes:
            file_system.delete_file(staging_path)
        else:
            file_system.move(staging_path, f"{root}/{part_file.name}")
        return part_file

    def commit(self, messages: list[WrittenFile]) -> None:
        """Validate the output files against the tasks' commit messages, then write the manifest."""
        file_system, root = fs.FileSystem.from_uri(self.uri)
        part_files = [message for message in messages if message.records]
        _validate_files(self.uri, part_files)
        with file_system.open_output_stream(f"{root}/{MANIFEST_FILE}") as stream:
            stream.write(
                json.dumps({"files": list(map(asdict, part_files))}, indent=2).encode()
            )


def _validate_files(uri: str, expected_files: Iterable[WrittenFile]) -> None:
    """Raise OSError unless the files visible to Spark match the expected names and sizes."""
    file_system, root = fs.FileSystem.from_uri(uri)
    file_infos = file_system.get_file_info(fs.FileSelector(root))
    visible_files = {
        (file.base_name, file.size)
        for file in file_infos
        if file.base_name[0] not in "._"
    }
    differences = visible_files ^ {
        (file.name, file.size_bytes) for file in expected_files
    }
    if mismatched_names := sorted({name for name, _ in differences}):
        raise OSError(
            f"not as the export's tasks wrote them: {', '.join(mismatched_names)}"
        )
