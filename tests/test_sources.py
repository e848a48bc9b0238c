import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructType

from tabseries.frames import union_by_name
from tabseries.sources import csv_files
from tabseries.sources.snapshots import (
    read_snapshot_files,
    get_rejected_snapshots,
    filter_valid_snapshots,
)
from tabseries.sources.tables import CSV_MULTILINE_CONFIG_KEY, read_table
from tabseries.sources.versioned import Partitioning, TableLayout, VersionedTable
from tests.support import assert_rows, session_settings

_TEXT_STRATEGY = st.none() | st.text(',"\\\r\n\t #aN\0é😀\ufeff', max_size=4)


@pytest.mark.parametrize("header", [True, False])
@given(
    rows=st.lists(
        st.tuples(st.none() | st.floats(), _TEXT_STRATEGY, _TEXT_STRATEGY), max_size=30
    )
)
@example(rows=[(None, None, None), (1.0, "", "x" * 2_000_000), (None, "a", '"\0')])
def test_csv_round_trip_preserves_values(table, tmp_path_factory, header, rows):
    path = str(tmp_path_factory.mktemp("csv") / "table")
    source_df = table("x double, a string, b string", rows)
    assert_rows(csv_files.through_csv(source_df, path, header), rows)


def test_read_csv_handles_crlf_and_infers_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        'name,year\r\n"Ké, ""Old"" Inn",803\r\nMill,\r\n'.encode()
    )
    df = csv_files.read_csv(spark, str(tmp_path / "t.csv"))
    assert df.dtypes == [("name", "string"), ("year", "int")]
    assert_rows(df, [('Ké, "Old" Inn', 803), ("Mill", None)])


def test_csv_exports_are_unioned_by_column_name(spark, tmp_path):
    schema = StructType().add("pid", "long").add("author", "string")
    files = {
        "a": "pid,author\n1,x\n",
        "b": "author,pid\ny,2\n",
        "c": "pid\n3\n",
        "d": "other\n4\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    dfs = [
        csv_files.read_csv_by_name(spark, str(tmp_path / name), schema)
        for name in "abc"
    ]
    assert_rows(union_by_name(dfs), [(1, "x"), (2, "y"), (3, None)])
    with pytest.raises(ValueError, match="other"):
        csv_files.read_csv_by_name(spark, str(tmp_path / "d"), schema)


def test_read_table_supports_csv(spark, tmp_path):
    (tmp_path / "pull_files.csv").write_text("pid,file_path\n1,a\nnot a number,b\n")
    assert_rows(read_table(spark, tmp_path, "pull_files"), [(1, "a"), (None, "b")])
    with pytest.raises(AnalysisException, match="pulls.parquet"):
        read_table(spark, tmp_path, "pulls")


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "pull_files.csv").write_text("pid,file_path\n" + "1,a\n" * 1000)
    settings = {
        "spark.sql.files.maxPartitionBytes": "1000",
        CSV_MULTILINE_CONFIG_KEY: "false",
    }
    with session_settings(spark, settings):
        df = read_table(spark, tmp_path, "pull_files")
        assert (df.rdd.getNumPartitions(), df.count()) == (5, 1000)


def test_reads_snapshots_from_download_directory(spark, tmp_path):
    # Synthetic downloads; the second payload is intentionally truncated.
    files = {
        "a b+é%_2020-01-02.json": '{\n "x": 1\n}\n',
        "b_2020-01-02.json": "{",
        "c.tmp": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (0, 86400))
    snapshots_df = read_snapshot_files(spark, str(tmp_path))
    valid_df = filter_valid_snapshots(snapshots_df).select(
        "coin_id", "price_date", "fetched_at", "payload"
    )
    assert_rows(
        valid_df,
        [("a b+é%", date(2020, 1, 2), datetime(1970, 1, 2), '{\n "x": 1\n}\n')],
    )
    assert_rows(
        get_rejected_snapshots(snapshots_df).select("reason"),
        [("bad_payload",), ("bad_name",)],
    )


@pytest.fixture
def numbers(spark, tmp_path):
    partitioning = Partitioning("tens", lambda: floor(col("id") / 10))
    return VersionedTable(
        spark, tmp_path, TableLayout("Numbers.", "id bigint COMMENT 'n'", partitioning)
    )


def test_versioned_table_supports_overwrite_patch_and_append(spark, numbers):
    assert not numbers.exists()
    assert_rows(numbers.read(), [])
    numbers.write(spark.range(8, 12), "full")
    first_version_df = numbers.read()
    numbers.write(spark.range(19, 21), "patch")
    numbers.append_new(spark.range(20, 22), "id")
    assert_rows(numbers.read(), zip([8, 9, 19, 20, 21]))
    assert_rows(numbers.read(["0", "7"]), zip([8, 9]))
    assert numbers.superseded_folders() == [f"{numbers.path}/000001-full/tens=1"]
    numbers.write(spark.range(1), "full")
    assert_rows(numbers.read(), [(0,)])
    assert len(numbers.superseded_folders()) == 3
    assert_rows(first_version_df, zip(range(8, 12)))


def test_upserts_merge_by_key_before_and_after_compaction(spark, table, tmp_path):
    layout = TableLayout("Pairs.", "k int, v string", key=("k",))
    target = VersionedTable(spark, tmp_path, layout)
    schema = "k int, v string, is_update boolean"
    target.write(table(schema, [(1, "a", False), (2, "b", False)]), "upsert")
    target.write(table(schema, [(1, "z", True), (3, "c", False)]), "upsert")
    target.write(table(schema, [(1, None, True), (3, "d", True)]), "upsert")
    target.write(table(schema, []), "upsert")
    for n_folders in (4, 1):
        assert len(target.live_folders()["all"]) == n_folders
        assert_rows(target.read(), [(1, None), (2, "b"), (3, "d")])
        target.compact()


def test_uncommitted_write_is_not_visible(spark, numbers):
    numbers.write(spark.range(2), "full")
    numbers.stage(spark.range(5, 7), "full")
    assert_rows(numbers.read(), zip(range(2)))
    numbers.write(spark.range(10, 11), "patch")
    assert_rows(numbers.read(), zip([0, 1, 10]))


def test_comments_are_stored_in_table_metadata(spark, numbers):
    numbers.write(spark.range(2), "full")
    version_dir = Path(numbers.path) / "000001-full"
    assert (
        json.loads((version_dir / "_table.json").read_text())["comment"] == "Numbers."
    )
    assert spark.read.parquet(str(version_dir)).schema["id"].metadata["comment"] == "n"
