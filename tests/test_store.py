"""Tests for the price store, snapshot archive and streams. All coins and payloads are synthetic."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from tabseries.operators.constraints import ConstraintError
from tabseries.plans.coins import features, loading, loading_sql, reports, series
from tabseries.sources import filesystem, versioned
from tabseries.sources.json_lines import read_json_lines, write_json_lines
from tabseries.sources.tables import read_table
from tabseries.sources.versioned import VersionedTable
from tabseries.store import export
from tabseries.store.archive import SnapshotArchive
from tabseries.store.layouts import LATEST_QUOTES, SEEN_FILES
from tabseries.store.prices import MONTHLY_AGGREGATE_COLUMNS, MONTH_KEY, PriceStore
from tabseries.streaming.snapshots import SnapshotStream
from tabseries.workspace import get_scratch_root
from tests.awkward_tables import payload
from tests.small_store import STORED_AT, collect_store_tables, fail_once
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


def test_repeated_bootstrap_resets_tables(store, history, snapshots):
    tables_before = collect_store_tables(store)
    store.ingest(snapshots((1, "c_2021-01-01", "1")))
    store.bootstrap(history)
    assert collect_store_tables(store) == tables_before


def test_bootstrap_rejects_duplicate_keys_without_modifying_store(store, history):
    tables_before = collect_store_tables(store)
    with pytest.raises(ConstraintError, match="coin_id, price_date is unique"):
        store.bootstrap(history.withColumn("coin_id", lit("a")))
    assert collect_store_tables(store) == tables_before


def test_null_price_overwrites_value_and_updates_only_affected_month(store, snapshots):
    affected_months_df = store.ingest(snapshots((5, "a_2020-02-01", "null")))
    assert_rows(affected_months_df, [("a", 2020, 2)])
    assert_rows(
        store.months().drop("year", "max_price", "min_price"),
        [
            ("a", 1, 2, 1, STORED_AT, STORED_AT),
            ("a", 2, None, 0, STORED_AT, datetime(2020, 3, 5)),
            ("b", 2, 6, 1, STORED_AT, STORED_AT),
        ],
    )
    written_partitions = Path(store.daily.path).glob("000002-*/**/month_start=*")
    assert [partition.name for partition in written_partitions] == [
        "month_start=2020-02-01"
    ]


def test_single_update_writes_one_daily_and_one_monthly_row(
    spark, medium_dir, snapshots, tmp_path
):
    store = loading.open_store(spark, medium_dir, str(tmp_path))
    row_count = store.days().count()
    files_before = set(tmp_path.rglob("*.parquet"))
    store.ingest(snapshots((1, "zorvatt_2020-02-01", "7")))
    new_files = set(tmp_path.rglob("*.parquet")) - files_before
    assert [pq.ParquetFile(file).metadata.num_rows for file in new_files] == [1, 1]
    assert store.days().count() == row_count


def test_analysis_jobs_read_ingested_data(spark, store, snapshots):
    store.ingest(snapshots((1, "a_2020-02-01", "3")))
    report_df = reports.coin_monthly_report(spark, store.root).filter("coin_id = 'a'")
    assert_rows(report_df.select("avg_price"), [(2.0,), (3.0,)])
    features_df = features.coin_feature_table(spark, store.root).filter("coin_id = 'a'")
    assert_rows(features_df.select("daily_return"), [(None,), (0.5,)])
    jan_df = series.coin_series_range(spark, store.root, coins=None, end="2020-01-31")
    assert {Path(file).parent.name for file in jan_df.inputFiles()} == {
        "month_start=2020-01-01"
    }


def test_summarize_store_does_not_modify_store(spark, store, snapshots, tmp_path):
    prices = zip(range(2, 6), "3219")
    store.ingest(
        snapshots(*((day, f"a_2020-02-0{day}", price) for day, price in prices))
    )
    files_before = set(Path(store.root).rglob("*"))
    out = str(tmp_path / "out")
    df = reports.summarize_store(
        spark, store.root, ["a"], start="2020-02-01", output_dir=out
    )
    actual_df = df.select(
        "avg_price", "num_days", "last_date", "risk_type", "num_recovery_events"
    )
    assert_rows(actual_df, [(3.8, 5, date(2020, 2, 5), "High Risk", 1)])
    assert_rows(spark.read.parquet(f"{out}/monthly_report").select("max_price"), [(9,)])
    assert_rows(
        spark.read.parquet(f"{out}/rebound_report").select("avg_increase_pct"), [(800,)]
    )
    assert spark.read.parquet(f"{out}/features").count() == 5
    assert set(Path(store.root).rglob("*")) == files_before


def test_insert_only_batch_does_not_rewrite_files(store, snapshots):
    files_before = set(store.days().inputFiles())
    store.ingest(snapshots((1, "a_2020-02-02", "8")))
    assert files_before < set(store.days().inputFiles())
    assert_rows(
        store.months(["a"], (2020, 2)).select("avg_price", "num_records"), [(6, 2)]
    )
    store.ingest(snapshots((2, "a_2020-02-02", "2")))
    assert_rows(store.days(["a"], "2020-02-01").select("price_usd"), [(4,), (2,)])


def test_stale_snapshot_does_not_modify_store(store, snapshots):
    store.ingest(snapshots((9, "a_2020-02-01", "9")))
    tables_before = collect_store_tables(store)
    late_df = snapshots((8, "a_2020-02-01", "8"))
    assert store.ingest(late_df).count() == 0
    assert collect_store_tables(store) == tables_before
    assert_rows(
        store.months_named_by(late_df).select(*MONTH_KEY, "avg_price"),
        [("a", 2020, 2, 9)],
    )


def test_late_snapshot_advances_monthly_updated_at_once(store, snapshots, monkeypatch):
    store.ingest(snapshots((9, "a_2020-02-01", "3")))
    late_df = snapshots((4, "a_2020-02-02", "41"))
    fail_once(monkeypatch, store.daily, "commit")
    with pytest.raises(OSError):
        store.ingest(late_df)
    for _ in range(2):
        store.ingest(late_df)
        feb_df = store.months(["a"], (2020, 2)).select(
            "avg_price", "created_at", "updated_at"
        )
        assert_rows(feb_df, [(22, STORED_AT, datetime(2020, 3, 9, microsecond=1))])


@pytest.mark.parametrize(
    "batches", [[(4, 6, 9)], [(9,), (6,), (4,)], [(6,), (4, 9)]], ids=str
)
def test_daily_table_is_independent_of_batch_order(store, snapshots, batches):
    for days in batches:
        store.ingest(snapshots(*((day, "c_2020-02-01", str(day)) for day in days)))
    timestamps = datetime(2020, 3, 4), datetime(2020, 3, 9)
    assert_rows(
        store.days(["c"]),
        [(None, "c", date(2020, 2, 1), 9, payload("9"), *timestamps, 9)],
    )


def test_load_folder_reports_status_for_every_file(store, tmp_path):
    valid_payload = payload("5").encode()
    files = {
        "a_2020-02-01.json": (valid_payload, "updated"),
        "old/a_2020-02-01.json": (payload("1").encode(), "superseded"),
        "_c_2020-01-01.json": (valid_payload, "inserted"),
        ".d_2020-01-01.json": (valid_payload, "inserted"),
        "empty_2020-01-01.json": (b"", "bad_payload"),
        "latin_2020-01-01.json": (b'{"caf\xe9": 1}', "bad_payload"),
        "a_2020-01-01.JSON": (valid_payload, "bad_name"),
        "a_2020-01-01.json.tmp": (valid_payload, "bad_name"),
        ".a.crc": (valid_payload, "bad_name"),
        "a_2020-02-30.json": (valid_payload, "bad_date"),
    }
    download_dir = tmp_path / "down loads%"
    (download_dir / "old").mkdir(parents=True)
    for name, (content, _) in files.items():
        (download_dir / name).write_bytes(content)
    os.utime(download_dir / "old/a_2020-02-01.json", (0, 0))
    report_df = store.load_folder(str(download_dir)).select(
        "file_name", "size_bytes", "status"
    )
    assert_rows(
        report_df,
        [(Path(n).name, len(text), status) for n, (text, status) in files.items()],
    )
    loaded_tables = collect_store_tables(store)
    assert (
        store.days().filter("price_usd = 5").count() == 3 and len(loaded_tables[2]) == 6
    )
    store.load_folder(str(download_dir))
    assert collect_store_tables(store) == loaded_tables


@pytest.mark.parametrize("stopped", ["daily", "monthly", "quarantine"])
def test_retry_completes_interrupted_ingest(
    spark, store, history, snapshots, tmp_path, monkeypatch, stopped
):
    batch = snapshots(
        (1, "a_2020-02-01", "1"), (2, "c_2020-05-05", "2"), (3, "a_today", "3")
    )
    reference_store = PriceStore(spark, str(tmp_path / "undisturbed"))
    reference_store.bootstrap(history)
    reference_store.ingest(batch)
    fail_once(monkeypatch, getattr(store, stopped), "commit")
    with pytest.raises(OSError):
        store.ingest(batch)
    store.ingest(batch)
    assert collect_store_tables(store) == collect_store_tables(reference_store)


def test_backfill_skips_existing_rows_and_resumes_after_failure(
    store, snapshots, monkeypatch
):
    batch = snapshots(
        (1, "a_2020-02-01", "9"), (2, "a_2020-02-02", "8"), (3, "b_2020-02-02", "7")
    )

    def run_backfill():
        report_df = store.backfill(batch, ["a"], "2020-02-01", "2020-02-03")
        return [
            (row["status"], row["price_usd"])
            for row in report_df.sort("price_date").collect()
        ]

    fail_once(monkeypatch, store.daily, "commit")
    with pytest.raises(OSError):
        run_backfill()
    assert run_backfill() == [("skipped", 4), ("loaded", 8), ("failed", None)]
    assert run_backfill() == [("skipped", 4), ("skipped", 8), ("failed", None)]
    feb_df = store.months(period=(2020, 2)).select(
        "coin_id", "avg_price", "num_records"
    )
    assert_rows(feb_df, [("a", 6, 2), ("b", 6, 1)])


def test_lookups_prune_month_partitions(store):
    daily_df = store.days(["a"], start="2020-02-01", end=date(2020, 2, 1))
    assert_rows(daily_df.select("coin_id", "price_usd"), [("a", 4)])
    assert all("2020-02-01" in path for path in daily_df.inputFiles())
    assert_rows(store.months(["b"]).select(*MONTH_KEY), [("b", 2020, 2)])


def test_ingest_works_without_bootstrap(spark, tmp_path, snapshots):
    store = PriceStore(spark, str(tmp_path))
    store.ingest(snapshots((1, "a_2020-02-01", "1.5")))
    assert_rows(store.months().select(*MONTH_KEY, "avg_price"), [("a", 2020, 2, 1.5)])


def test_export_preserves_nulls_zeros_and_nested_payloads(
    spark, store, snapshots, tmp_path
):
    store.ingest(snapshots((1, "c_2020-02-01", "0")))
    write_json_lines(
        export.serialize_daily_records(store.days(["c"])), str(tmp_path / "daily")
    )
    (line,) = [line for file in tmp_path.glob("daily/*.json") for line in file.open()]
    assert json.loads(line) == {
        "id": None,
        "coin_id": "c",
        "date": "2020-02-01",
        "price_usd": 0.0,
        "raw_json": json.loads(payload("0")),
        "created_at": "2020-03-01T00:00:00",
        "updated_at": "2020-03-01T00:00:00",
    }
    path = str(tmp_path / "monthly")
    write_json_lines(export.monthly_records(store.months(["b"])), path)
    timestamps = [STORED_AT.isoformat()] * 2
    records_df = read_json_lines(spark, path, export.MONTHLY_RECORD_SCHEMA)
    assert_rows(records_df, [("b", 2020, 2, 6.0, 6.0, 6.0, 1, *timestamps)])


def test_export_does_not_reserialize_payloads(spark, history, tmp_path):
    cases = {
        '{"k":1,\r\n "k":2}': '{"k":1, "k":2}',
        '{"k":1e999}': '{"k":1e999}',
        "{} {}": "null",
    }
    payload_col = lit(list(cases))[col("id").cast("int")]
    path = tmp_path / "records"
    write_json_lines(
        export.serialize_daily_records(history.withColumn("raw_json", payload_col)),
        str(path),
    )
    lines = sorted(line for file in path.glob("*.json") for line in file.open())
    for line, expected in zip(lines, cases.values(), strict=True):
        assert f'"raw_json":{expected},"created_at"' in line
    assert (
        len(read_json_lines(spark, str(path), export.DAILY_RECORD_SCHEMA).collect())
        == 3
    )


def test_stream_compacts_partitions_and_cleans_up_scratch_files(
    spark, store, snapshots, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS_PER_PARTITION", 3)
    landing_dir = str(tmp_path / "landing")
    for n in range(1, 8):
        batch = (
            (n, f"c{n}_2020-02-01", "1"),
            (10 + n, "a_2020-02-01", str(n)),
            (20 + n, "x", "1"),
        )
        snapshots(*batch).coalesce(1).write.parquet(landing_dir, mode="append")
    scratch_before = filesystem.list_names(spark, get_scratch_root(spark))
    SnapshotStream(spark, landing_dir, files_per_batch=1).load_into(
        store
    ).awaitTermination()
    assert filesystem.list_names(spark, get_scratch_root(spark)) == scratch_before
    for table in (store.daily, store.monthly, store.quarantine):
        assert max(map(len, table.live_folders().values())) <= 3
    assert list(map(len, collect_store_tables(store))) == [10, 10, 7]
    assert_rows(store.months(["a"], (2020, 2)).select("avg_price"), [(7,)])


@pytest.fixture
def batches(spark, awkward_dir):
    """Split the edge-case snapshots into three interleaved batches and replay the first."""
    snapshots_df = read_table(spark, awkward_dir, "coin_snapshots")
    return [
        snapshots_df.filter(col("snapshot_id") % 3 == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_archive_is_independent_of_batching(spark, batches, awkward_dir, tmp_path):
    archive = SnapshotArchive(spark, str(tmp_path))
    for batch in batches:
        archive.land(batch)
    archived_df = archive.read().drop("fetched_at")
    assert_matches_sql(archived_df, loading_sql.COIN_SNAPSHOT_ARCHIVE, awkward_dir)
    assert archive.payload("single", "2019-12-28") == "{}"
    assert archive.payload("single", "2000-01-01") is None


def test_streams_are_independent_of_batching_and_restarts(
    spark, batches, awkward_dir, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    store = PriceStore(spark, str(tmp_path / "store"))
    store.bootstrap(read_table(spark, awkward_dir, "coin_data"))
    quotes = VersionedTable(spark, tmp_path / "quotes", LATEST_QUOTES)
    seen_files = VersionedTable(spark, tmp_path / "seen", SEEN_FILES)
    stream = SnapshotStream(spark, landing_dir, files_per_batch=1)
    jobs = [
        (store.daily, lambda: stream.load_into(store)),
        (quotes, lambda: stream.keep_latest_quotes(quotes)),
        (seen_files, lambda: stream.record_new_files(seen_files)),
    ]

    batches[0].coalesce(1).write.parquet(landing_dir)
    for target, start_query in jobs:
        fail_once(monkeypatch, target, "commit", after=True)
        with pytest.raises(StreamingQueryException, match="stopped midway"):
            start_query().awaitTermination()
    first_run_rows = set(collect_sorted_rows(seen_files.read()))

    for batch in batches[1:]:
        batch.coalesce(1).write.parquet(landing_dir, mode="append")
    for _, start_query in jobs:
        start_query().awaitTermination()

    monthly_df = store.months().select(*MONTH_KEY, *MONTHLY_AGGREGATE_COLUMNS)
    assert_matches_sql(monthly_df, loading_sql.COIN_STREAM_INGEST, awkward_dir)
    rejected_df = store.quarantine.read().select("snapshot_id", "file_name", "reason")
    assert_matches_sql(rejected_df, loading_sql.COIN_SNAPSHOT_REJECTS, awkward_dir)
    latest_df = quotes.read().drop("fetched_at")
    assert_matches_sql(latest_df, loading_sql.COIN_STREAM_LATEST_QUOTE, awkward_dir)
    file_names_df = (
        read_table(spark, awkward_dir, "coin_snapshots").select("file_name").distinct()
    )
    assert_rows(seen_files.read().select("file_name"), file_names_df.collect())
    assert first_run_rows and first_run_rows <= set(
        collect_sorted_rows(seen_files.read())
    )


def test_running_stream_ingests_new_files(spark, store, snapshots, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = SnapshotStream(spark, str(landing_dir), interval="1 second").load_into(
        store
    )
    try:
        snapshots((1, "c_2020-02-01", "1")).write.parquet(
            str(landing_dir), mode="append"
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert store.days(["c"]).count() == 1


def test_stream_reprocesses_files_after_bootstrap(
    spark, store, history, snapshots, tmp_path
):
    snapshots((1, "c_2020-02-01", "1")).write.parquet(str(tmp_path / "landing"))
    stream = SnapshotStream(spark, str(tmp_path / "landing"))
    stream.load_into(store).awaitTermination()
    store.bootstrap(history)
    stream.load_into(store).awaitTermination()
    assert store.days(["c"]).count() == 1


def test_jobs_resume_from_existing_store(spark, small_dir, tmp_path):
    def run_job(job):
        return job(spark, small_dir, output_dir=str(tmp_path))

    assert run_job(loading.coin_bulk_backfill).filter("status = 'loaded'").count() > 0
    assert run_job(loading.coin_bulk_backfill).filter("status = 'loaded'").count() == 0
    for _ in range(2):
        refreshed_df = run_job(loading.coin_monthly_refresh)
        assert_matches_sql(refreshed_df, loading_sql.COIN_MONTHLY_REFRESH, small_dir)
    bootstrapped_df = run_job(loading.coin_store_bootstrap)
    assert_matches_sql(bootstrapped_df, loading_sql.COIN_STORE_BOOTSTRAP, small_dir)


def test_new_files_stream_deduplicates_by_file_name(spark, medium_dir, tmp_path):
    source_df = read_table(spark, medium_dir, "coin_snapshots")
    source_rows = set(
        collect_sorted_rows(source_df.select("file_name", "snapshot_id", "fetched_at"))
    )
    output_rows = collect_sorted_rows(
        loading.coin_stream_new_files(spark, medium_dir, output_dir=str(tmp_path))
    )
    assert set(output_rows) <= source_rows
    assert sorted(row[0] for row in output_rows) == sorted(
        {row[0] for row in source_rows}
    )
    assert_rows(
        loading.coin_stream_new_files(spark, medium_dir, output_dir=str(tmp_path)),
        output_rows,
    )
