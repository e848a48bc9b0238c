"""Tests for SQL access to the price store and data skipping on coin lookups."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, ParseException

from tabseries.store.prices import PriceStore
from tabseries.streaming.snapshots import SnapshotStream
from tests.small_store import fail_once
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_rows,
    collect_sorted_rows,
    count_scanned_rows,
    session_settings,
)

COINS, DAYS = 20_000, 25


def assert_views_match_store(
    spark, store, daily_view="coin_daily", monthly_view="coin_monthly"
):
    assert spark.table(daily_view).dtypes == store.days().dtypes
    assert_rows(spark.table(daily_view), store.days().collect())
    assert_rows(spark.table(monthly_view), store.months().collect())


def test_views_reflect_updates_new_partitions_compaction_and_bootstrap(
    spark, store, history, snapshots
):
    store.publish()
    writer = PriceStore(spark, store.root)
    reader = spark.newSession()
    writer.ingest(snapshots((1, "a_2020-02-01", "1"), (2, "c_2021-05-05", "2")))
    writer.ingest(snapshots((3, "a_2020-02-01", "null")))
    prices = reader.sql(
        "SELECT coin_id, price_usd FROM coin_daily WHERE price_date > '2020-01-01'"
    )
    assert_rows(prices, [("a", None), ("b", 6), ("c", 2)])
    assert_views_match_store(reader, store)
    writer.compact()
    assert set(reader.table("coin_daily").inputFiles()) == set(
        store.days().inputFiles()
    )
    writer.bootstrap(history)
    assert reader.table("coin_daily").count() == 3


def test_stream_refreshes_database_qualified_views(spark, store, snapshots, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS prices")
    store.publish("prices.days", "prices.months")
    snapshots((1, "c_2020-02-01", "1")).write.parquet(str(tmp_path / "landing"))
    SnapshotStream(spark, str(tmp_path / "landing")).load_into(store).awaitTermination()
    assert (
        spark.table("prices.days").count() == spark.table("prices.months").count() == 4
    )


def test_retry_refreshes_stale_views_after_failed_ingest(
    spark, store, snapshots, monkeypatch
):
    store.publish()
    fail_once(monkeypatch, store.daily, "commit", after=True)
    with pytest.raises(OSError):
        store.ingest(snapshots((1, "c_2020-02-01", "1")))
    store.ingest(snapshots((1, "c_2020-02-01", "1")))
    assert spark.table("coin_daily").count() == 4


def test_tables_and_columns_have_comments(spark, store):
    store.publish()
    for name, table in (("coin_daily", store.daily), ("coin_monthly", store.monthly)):
        assert spark.catalog.getTable(name).description == table.layout.comment
        assert all(column.description for column in spark.catalog.listColumns(name))


def test_ingest_preserves_views_of_another_store(
    spark, store, history, snapshots, tmp_path
):
    other_store = PriceStore(spark, str(tmp_path / "it's `empty`, really"))
    other_store.bootstrap(history.limit(0))
    store.publish()
    other_store.publish()
    store.ingest(snapshots((1, "c_2020-02-01", "1")))
    assert_views_match_store(spark, other_store)
    other_store.ingest(snapshots((1, "d_2020-02-01", "1")))
    assert_rows(spark.sql("SELECT coin_id FROM coin_daily"), [("d",)])
    assert store.sql("SELECT * FROM coin_daily").count() == 4


def test_store_sql_works_in_new_session_and_is_read_only(
    spark, store, snapshots, tmp_path
):
    store.ingest(snapshots((1, "a_2020-02-01", "9")))
    files = set(Path(store.root).rglob("*"))
    reader = PriceStore(spark.newSession(), store.root)
    query = """
        WITH own AS (SELECT * FROM coin_daily WHERE coin_id = :coin)
        SELECT price_usd, '{}' FROM own SEMI JOIN coin_monthly ON max_price = price_usd
        ORDER BY price_usd DESC;"""
    assert list(map(tuple, reader.sql(query, coin="a").collect())) == [
        (9, "{}"),
        (2, "{}"),
    ]
    for command in (
        "DROP VIEW coin_daily",
        f"INSERT OVERWRITE DIRECTORY '{tmp_path}/x' SELECT 1",
    ):
        with pytest.raises(ParseException):
            reader.sql(command)
    assert set(Path(store.root).rglob("*")) == files


def test_rejects_view_inserts_invalid_view_names_and_missing_store(
    spark, store, tmp_path
):
    store.publish()
    with pytest.raises(AnalysisException):
        spark.sql("INSERT INTO coin_monthly SELECT * FROM coin_monthly")
    with pytest.raises(ValueError, match="DATABASE.NAME"):
        store.publish("days; --")
    with pytest.raises(FileNotFoundError, match="no price store"):
        PriceStore(spark, str(tmp_path / "nowhere")).sql("SELECT 1")


@pytest.fixture(scope="module")
def large_store(spark, tmp_path_factory):
    """Bootstrap one month of prices for many coins from input ordered by date, like downloads."""
    history_df = spark.range(COINS * DAYS).selectExpr(
        "id",
        f"concat('coin', id % {COINS}) AS coin_id",
        f"date_add('2020-02-01', int(id div {COINS})) AS price_date",
        "cast(id AS decimal(20,8)) AS price_usd",
        "to_json(struct(id)) AS raw_json",
        "cast(NULL AS timestamp_ntz) AS created_at",
        "cast(NULL AS timestamp_ntz) AS updated_at",
    )
    store = PriceStore(spark, str(tmp_path_factory.mktemp("large")))
    with session_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.shuffle.partitions": "4"}
    ):
        store.bootstrap(history_df)
    return store


def test_files_within_month_are_range_partitioned_by_coin(large_store):
    files = sorted(Path(large_store.daily.path).glob("000001-full/*/*.parquet"))
    coins = [
        coin for file in files for coin in pq.read_table(file)["coin_id"].to_pylist()
    ]
    assert len(files) == 4 and coins == sorted(coins)


def test_coin_lookup_scans_small_fraction_of_partition(spark, large_store, snapshots):
    large_store.publish()
    large_store.ingest(
        snapshots((1, "coin777_2020-02-03", "0"), (2, "coin5_2020-02-03", "0"))
    )
    view_df = spark.sql("SELECT * FROM coin_daily WHERE coin_id = 'coin777'")
    for df in (large_store.days(["coin777"]), view_df):
        assert (
            len(collect_sorted_rows(df)) == DAYS
            and df.filter("price_usd = 0").count() == 1
        )
        assert count_scanned_rows(df) < 0.01 * COINS * DAYS
    monthly_df = large_store.sql(
        "SELECT * FROM coin_monthly WHERE coin_id = :coin", coin="coin777"
    )
    assert_rows(monthly_df.select("min_price", "num_records"), [(0, DAYS)])
    assert count_scanned_rows(monthly_df) < 0.11 * COINS
    assert (
        count_scanned_rows(large_store.days().filter("raw_json LIKE '%x%'"))
        >= COINS * DAYS
    )
