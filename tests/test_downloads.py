"""Tests for file listing, streaming and folder ingestion. All coins and payloads are synthetic."""

import os
from datetime import date
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, left, lit

from tabseries.sources import filesystem, listing
from tabseries.sources.listing import read_file_batches, list_files, read_files
from tabseries.store.prices import PriceStore
from tabseries.streaming import files
from tabseries.streaming.downloads import ScheduledLoad
from tabseries.streaming.files import ClaimReader, FileStream, split_into_batches
from tests.awkward_tables import payload
from tests.small_store import collect_store_tables, fail_once
from tests.support import assert_rows, collect_sorted_rows

EDGE_CASE_PATHS = [
    "a.json",
    "_b.json",
    ".c",
    "d e%é*[1].tmp",
    "sub/a.json",
    "sub/_deeper/.f",
    "x=1/g",
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "down loads").mkdir()
    return tmp_path / "down loads"


def write_download_file(folder, path, text=""):
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_text(text)


@pytest.fixture
def before_opening(monkeypatch, folder):
    """Install a hook that `read_file_batches` calls with each file's name before opening it."""

    def install_hook(hook):
        local_fs = fs.LocalFileSystem()

        def open_file(path):
            hook(Path(path).name)
            return local_fs.open_input_file(path)

        mock_fs = SimpleNamespace(
            get_file_info=local_fs.get_file_info, open_input_file=open_file
        )
        fs_factory = SimpleNamespace(from_uri=lambda _: (mock_fs, str(folder)))
        monkeypatch.setattr(
            listing, "fs", SimpleNamespace(FileSystem=fs_factory, FileType=fs.FileType)
        )

    return install_hook


def capture_file_state(*folders):
    paths = (
        path for folder in folders for path in Path(folder).rglob("*") if path.is_file()
    )
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in paths}


@pytest.mark.parametrize("mounted", [True, False])
def test_list_files_includes_hidden_and_empty_files(
    spark, folder, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(filesystem, "local_path", lambda *_: None)
    (folder / "no files").mkdir()
    assert list_files(spark, str(folder)).isEmpty()
    for path in EDGE_CASE_PATHS:
        write_download_file(folder, path)
    assert_rows(list_files(spark, str(folder), page_names=2), zip(EDGE_CASE_PATHS))


def test_list_files_does_not_follow_symlink_loops(spark, folder):
    write_download_file(folder, "sub/a")
    (folder / "sub/loop").symlink_to(folder)
    (folder / "itself").symlink_to(folder / "itself")
    assert_rows(list_files(spark, str(folder)), [("sub/a",)])


def test_listing_is_paginated_lazily(folder, monkeypatch):
    for i in range(100):
        write_download_file(folder, str(i))
    fetched, original_scandir = [], os.scandir

    class CountingScandir:
        def __init__(self, path):
            self.entries = original_scandir(path)

        def __enter__(self):
            return (fetched.append(entry) or entry for entry in self.entries)

        def __exit__(self, *_):
            self.entries.close()

    monkeypatch.setattr(os, "scandir", CountingScandir)
    pages = listing._paginate(listing._list_local_entries(str(folder), [""]), 30)
    assert [len(fetched) for _ in pages] == [30, 60, 90, 100]


def test_read_files_uses_multiple_partitions_and_skips_deleted_files(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(listing, "FILES_PER_TASK", 2)
    for path in EDGE_CASE_PATHS:
        write_download_file(folder, path, path)
    paths_df = list_files(spark, str(folder))
    (folder / EDGE_CASE_PATHS[0]).unlink()
    contents_df = read_files(paths_df, str(folder))
    assert_rows(
        contents_df.select("path", "content"),
        [(path, path.encode()) for path in EDGE_CASE_PATHS[1:]],
    )
    assert contents_df.rdd.getNumPartitions() == 4


def test_files_are_read_concurrently_one_batch_at_a_time(
    folder, before_opening, monkeypatch
):
    names = [str(i) for i in range(12)]
    for name in names:
        write_download_file(folder, name, "x" * 10)
    opened, barrier = [], Barrier(4, timeout=30)
    before_opening(lambda name: (opened.append(name), barrier.wait()))
    monkeypatch.setattr(listing, "_BATCH_BYTES", 40)
    batches = read_file_batches(folder.as_uri(), names)
    progress = [(batch["path"].to_pylist(), len(opened)) for batch in batches]
    assert progress == [(names[:4], 4), (names[4:8], 8), (names[8:], 12)]


def test_read_flags_permission_errors_and_raises_storage_errors(folder, before_opening):
    errors = {
        "denied": PermissionError(),
        "gone": FileNotFoundError(),
        "down": OSError("offline"),
    }

    def inject_error(name):
        if name in errors:
            raise errors[name]

    for name in ("fine", *errors):
        write_download_file(folder, name, "x")
    before_opening(inject_error)
    (batch,) = read_file_batches(folder.as_uri(), ["denied", "gone", "fine"])
    assert batch.drop_columns("modified").to_pydict() == {
        "path": ["denied", "fine"],
        "size_bytes": [1, 1],
        "problem": ["unreadable", None],
        "content": [None, b"x"],
    }
    with pytest.raises(OSError, match="offline"):
        list(read_file_batches(folder.as_uri(), ["fine", "down"]))


def test_unreadable_subfolder_is_flagged_and_unreadable_root_raises(
    folder, monkeypatch
):
    def mock_scandir(path, original_scandir=os.scandir):
        if b"lost+found" in path:
            raise PermissionError(path)
        return original_scandir(path)

    write_download_file(folder, "lost+found/a")
    write_download_file(folder, "open/b")
    monkeypatch.setattr(os, "scandir", mock_scandir)
    entries = listing._list_local_entries(str(folder), ["lost+found", "gone", "open"])
    assert list(entries) == [("lost+found", False), ("open/b", False)]
    (batch,) = read_file_batches(folder.as_uri(), ["lost+found"])
    assert batch["problem"].to_pylist() == ["unreadable"]
    with pytest.raises(PermissionError):
        list(listing._list_local_entries(str(folder / "lost+found"), [""]))


@pytest.mark.parametrize("scheduled", [True, False])
def test_oversized_files_and_non_utf8_names_are_quarantined(store, folder, scheduled):
    text = payload("1")
    for path in (
        b"c_2020-02-01.json",
        b"caf\xe9_2020-02-01.json",
        b"\xff/sub/d_2020-02-01.json",
    ):
        write_download_file(folder, os.fsdecode(path), text)
    write_download_file(folder, "caf%E9_2020-02-01.json", text)
    write_download_file(folder, "a_2020-02-01.json", text + " ")
    if scheduled:
        outcomes_df = ScheduledLoad(
            store, str(folder), max_file_bytes=len(text.encode())
        ).run()
    else:
        outcomes_df = store.load_folder(str(folder), max_file_bytes=len(text.encode()))
    rejected = [
        ("a_2020-02-01.json", "too_large"),
        ("caf%E9_2020-02-01.json", "bad_name"),
        ("d_2020-02-01.json", "bad_name"),
    ]
    loaded = [("c_2020-02-01.json", "inserted"), ("caf%E9_2020-02-01.json", "inserted")]
    assert_rows(outcomes_df.select("file_name", "status"), rejected + loaded)
    assert_rows(store.quarantine.read().select("file_name", "reason"), rejected)
    february_df = store.days(start=date(2020, 2, 1)).select("coin_id", "price_usd")
    assert_rows(february_df, [("a", 4), ("b", 6), ("c", 1), ("caf%E9", 1)])


def test_unreadable_file_is_retried_without_blocking_others(store, folder, monkeypatch):
    unreadable_path = "c_2020-02-01.json"
    readable_path = "c_2020-02-02.json"
    write_download_file(folder, unreadable_path)
    write_download_file(folder, readable_path, payload("2"))

    def list_then_make_unreadable(*args):
        paths_df = list_files(*args)
        # Replace the file with a directory, since privileged users can bypass permissions.
        (folder / unreadable_path).unlink()
        (folder / unreadable_path).mkdir()
        return paths_df

    loader = ScheduledLoad(store, str(folder))
    with monkeypatch.context() as patch:
        patch.setattr(files, "list_files", list_then_make_unreadable)
        first_run_df = loader.run().select("path", "run_number", "status")
    assert_rows(
        first_run_df, [(unreadable_path, 1, "deferred"), (readable_path, 1, "inserted")]
    )
    assert store.quarantine.read().isEmpty()

    (folder / unreadable_path).rmdir()
    write_download_file(folder, unreadable_path, payload("1"))
    assert_rows(
        loader.run().select("path", "run_number", "status"),
        [(unreadable_path, 2, "inserted")],
    )


def test_offset_ranges_are_stable_as_new_files_arrive(
    spark, table, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "FILES_PER_TASK", 2)
    claims_dir = tmp_path / "claims"
    stream = FileStream(spark, str(folder), str(claims_dir))
    reader = ClaimReader(folder.as_uri(), claims_dir.as_uri())

    def write_and_claim_files(paths, processed_paths):
        for path in paths:
            write_download_file(folder, path)
        new_files_df = stream.new_files(table("path string", zip(processed_paths)))
        for batch_df in split_into_batches(new_files_df, col("path"), None):
            stream.claim(batch_df, run_number=1)
        return reader.latestOffset()

    def read_paths_between(start, end):
        batches = [
            batch
            for partition in reader.partitions(start, end)
            for batch in reader.read(partition)
        ]
        assert max(map(len, batches)) <= 2
        return sorted(path for batch in batches for path in batch["path"].to_pylist())

    assert reader.latestOffset() == reader.initialOffset()
    first_offset = write_and_claim_files(EDGE_CASE_PATHS[:5], [])
    (claims_dir / "000002").mkdir()
    assert write_and_claim_files([], EDGE_CASE_PATHS[:5]) == first_offset
    second_offset = write_and_claim_files(EDGE_CASE_PATHS[5:], EDGE_CASE_PATHS[:5])
    assert read_paths_between(reader.initialOffset(), first_offset) == sorted(
        EDGE_CASE_PATHS[:5]
    )
    assert read_paths_between(first_offset, second_offset) == sorted(
        EDGE_CASE_PATHS[5:]
    )


def test_incremental_load_skips_processed_files(store, history, folder):
    def run_load():
        outcomes_df = ScheduledLoad(store, str(folder)).run()
        return collect_sorted_rows(
            outcomes_df.select("path", "run_number", "status", "month_records")
        )

    write_download_file(folder, "a_2020-02-01.json", payload("null"))
    write_download_file(folder, "_c_2020-02-01.json", payload("1"))
    write_download_file(folder, ".empty_2020-02-01.json")
    first_run_rows = run_load()
    assert first_run_rows == [
        (".empty_2020-02-01.json", 1, "bad_payload", None),
        ("_c_2020-02-01.json", 1, "inserted", 1),
        ("a_2020-02-01.json", 1, "updated", 0),
    ]

    state_before = capture_file_state(store.root, folder)
    assert run_load() == []
    assert capture_file_state(store.root, folder) == state_before

    for path, *_ in first_run_rows:
        write_download_file(folder, path, payload("666"))
    write_download_file(folder, "a_2020-02-02.json", payload("2"))
    os.utime(folder / "a_2020-02-02.json", (0, 0))
    write_download_file(folder, "again/_c_2020-02-01.json", payload("3"))
    source_state = capture_file_state(folder)
    assert run_load() == [
        ("a_2020-02-02.json", 2, "inserted", 1),
        ("again/_c_2020-02-01.json", 2, "updated", 1),
    ]
    assert capture_file_state(folder) == source_state
    february_df = store.days(["a", "_c"], start=date(2020, 2, 1)).select(
        "coin_id", "price_usd"
    )
    assert_rows(february_df, [("a", None), ("a", 2), ("_c", 3)])
    assert store.quarantine.read().count() == 1

    store.bootstrap(history)
    assert len(run_load()) == 5


@pytest.mark.parametrize("step", ["daily", "before the log", "after the log"])
def test_interrupted_load_resumes_on_next_run(
    spark, store, history, folder, tmp_path, monkeypatch, step
):
    write_download_file(folder, "c_2020-02-01.json", payload("1"))
    write_download_file(folder, "c_today.json")
    loader = ScheduledLoad(store, str(folder))
    failing_table = store.daily if step == "daily" else loader.log
    fail_once(monkeypatch, failing_table, "commit", after=step == "after the log")
    with pytest.raises(StreamingQueryException, match="stopped midway"):
        loader.run()

    write_download_file(folder, "c_2020-02-02.json", payload("2"))
    ScheduledLoad(store, str(folder)).run()
    assert_rows(
        loader.log.read().select("file_name", "run_number", "status", "month_records"),
        [
            ("c_2020-02-01.json", 1, "inserted", 1),
            ("c_today.json", 1, "bad_name", None),
            ("c_2020-02-02.json", 2, "inserted", 2),
        ],
    )
    reference_store = PriceStore(spark, str(tmp_path / "undisturbed"))
    reference_store.bootstrap(history)
    reference_store.load_folder(str(folder))
    assert collect_store_tables(store) == collect_store_tables(reference_store)


def test_batches_are_ordered_and_do_not_split_groups(table, at_both_sizes):
    paths_df = table(
        "path string", zip("e1 a1 b1 b2 b3 b4 b5 b6 b7 b8 c1 c2 d1".split())
    )
    batches = split_into_batches(paths_df, left("path", lit(1)), 3)
    groups = [
        "".join(path[0] for (path,) in collect_sorted_rows(batch_df))
        for batch_df in batches
    ]
    assert groups == ["abbbbbbbb", "ccd", "e"]


def test_resumed_backlog_keeps_committed_batches_and_matches_single_batch_load(
    spark, store, history, folder, tmp_path, monkeypatch
):
    january_paths = [
        "again/c_2020-01-05.json",
        "c_2020-01-05.json",
        "c_2020-01-06.json",
    ]
    for price, path in enumerate([*january_paths, "a_2020-02-01.json", "c_today.json"]):
        write_download_file(folder, path, payload(str(price)))
    reference_store = PriceStore(spark, str(tmp_path / "whole"))
    reference_store.bootstrap(history)
    expected = (
        ScheduledLoad(reference_store, str(folder)).run().drop("run_number").collect()
    )

    loader = ScheduledLoad(store, str(folder), files_per_batch=2)
    original_load_files = store.load_files

    def fail_on_second_batch(batch_df):
        if loader.log.exists():
            raise OSError("stopped midway")
        return original_load_files(batch_df)

    with monkeypatch.context() as patch:
        patch.setattr(store, "load_files", fail_on_second_batch)
        with pytest.raises(StreamingQueryException, match="stopped midway"):
            loader.run()
    assert_rows(loader.log.read().select("path"), zip(january_paths))
    assert store.days(["c"]).count() == 2

    resumed_df = loader.run().select("path", "run_number")
    assert_rows(resumed_df, [("a_2020-02-01.json", 1), ("c_today.json", 2)])
    assert_rows(loader.log.read().drop("run_number"), expected)
    assert loader.log.partitions() == ["2020-01-01", "2020-02-01", "undated"]
    assert collect_store_tables(store) == collect_store_tables(reference_store)


def test_missing_folder_raises_and_leaves_no_active_stream(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="no folder"):
        ScheduledLoad(store, str(tmp_path / "nowhere")).run()
    assert not spark.streams.active
