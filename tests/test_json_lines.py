import json
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark import TaskContext

from tabseries.sources import filesystem
from tabseries.sources.json_lines import (
    MANIFEST_FILE,
    JsonLinesWriter,
    read_json_lines,
    write_json_lines,
)
from tests.support import assert_rows


@pytest.fixture
def attempt(monkeypatch, tmp_path):
    """Return a function that runs a write task attempt for partition 7 in-process, without Spark."""

    def run_attempt(attempt_id, batches):
        task_context = SimpleNamespace(
            partitionId=lambda: 7, taskAttemptId=lambda: attempt_id
        )
        monkeypatch.setattr(TaskContext, "get", lambda: task_context)
        return JsonLinesWriter(tmp_path.as_uri()).write(iter(batches))

    return run_attempt


def lines(*records):
    return pa.record_batch({"record": list(records)})


def test_export_writes_part_files_and_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(filesystem, "rename")
    path = tmp_path / "new export é"
    records_df = spark.range(0, 8, numPartitions=4).filter("id < 5")
    write_json_lines(
        records_df.selectExpr("to_json(struct(id, '😀' AS text))"), str(path)
    )
    names = [f"part-0000{i}.json" for i in range(3)]
    assert sorted(file.name for file in path.iterdir()) == [MANIFEST_FILE, *names]
    assert json.loads((path / MANIFEST_FILE).read_text())["files"] == [
        {"name": name, "records": n, "size_bytes": (path / name).stat().st_size}
        for name, n in zip(names, [2, 2, 1])
    ]
    result_df = read_json_lines(spark, str(path), "id long, text string")
    assert_rows(result_df, [(i, "😀") for i in range(5)])


def test_empty_export_is_committed_and_cannot_be_overwritten(spark, table, tmp_path):
    path = str(tmp_path / "records")
    empty_df = table("record string", [])
    write_json_lines(empty_df, path)
    assert read_json_lines(spark, path, "id long").isEmpty()
    with pytest.raises(FileExistsError):
        write_json_lines(empty_df, path)
    with pytest.raises(FileNotFoundError, match="no finished export"):
        read_json_lines(spark, str(tmp_path), "id long")
    with pytest.raises(ValueError, match="one text column"):
        write_json_lines(spark.range(1), path)


def test_task_retry_does_not_duplicate_records(attempt, tmp_path):
    attempt(1, [lines("1", "2"), lines("3")])
    attempt(2, [lines("1"), lines("2", "3")])
    (file,) = tmp_path.iterdir()
    assert (file.name, file.read_text()) == ("part-00007.json", "1\n2\n3\n")


def test_failed_task_leaves_no_partial_output(attempt, tmp_path):
    def yield_batch_then_fail():
        yield lines("1")
        raise OSError("lost on purpose")

    with pytest.raises(OSError, match="on purpose"):
        attempt(1, yield_batch_then_fail())
    assert not list(tmp_path.iterdir())


def test_stale_attempt_does_not_overwrite_output(attempt, tmp_path):
    attempt(2, [lines("1", "2")])
    attempt(1, [lines("1")])
    assert [file.read_text() for file in tmp_path.iterdir()] == ["1\n2\n"]


def test_commit_fails_on_truncated_file(attempt, tmp_path):
    commit_message = attempt(1, [lines("1", "2")])
    (tmp_path / commit_message.name).write_text("1\n")
    with pytest.raises(OSError, match="part-00007.json"):
        JsonLinesWriter(tmp_path.as_uri()).commit([commit_message])
    assert not (tmp_path / MANIFEST_FILE).exists()


def test_commit_fails_on_file_from_uncommitted_attempt(attempt, tmp_path):
    attempt(1, [lines("1")])
    empty_commit_message = attempt(2, [])
    with pytest.raises(OSError, match="part-00007.json"):
        JsonLinesWriter(tmp_path.as_uri()).commit([empty_commit_message])


@pytest.mark.parametrize(
    "damage",
    [
        lambda file: file.unlink(),
        lambda file: file.write_text('{"id":1}\n'),
        lambda file: file.with_suffix(".copy.json").write_text(file.read_text()),
    ],
    ids=["gone", "cut", "doubled"],
)
def test_read_rejects_export_corrupted_after_commit(spark, attempt, tmp_path, damage):
    commit_message = attempt(1, [lines('{"id":1}', '{"id":2}')])
    JsonLinesWriter(tmp_path.as_uri()).commit([commit_message])
    (tmp_path / ".draft-2").write_text("left by a lost executor")
    assert_rows(read_json_lines(spark, str(tmp_path), "id long"), [(1,), (2,)])
    damage(tmp_path / commit_message.name)
    with pytest.raises(OSError, match="part-00007"):
        read_json_lines(spark, str(tmp_path), "id long")
