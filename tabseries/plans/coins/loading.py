"""Price ingestion and export jobs: bootstrap, snapshot loads, backfills, streaming and exports.

For jobs that ingest snapshots, `output_dir` is the price store location. If no store exists there,
it is bootstrapped from `coin_data` first; otherwise the job updates the existing store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_format, length, lit, when

from tabseries.frames import aggregate_rows
from tabseries.functions.dates import DateLike, parse_date_range
from tabseries.operators.ordering import keep_first
from tabseries.operators.series import find_missing_days
from tabseries.plans.coins.series import COIN_SERIES, read_prices
from tabseries.sources.database import Database
from tabseries.sources.json_lines import read_json_lines, write_json_lines
from tabseries.sources.snapshots import (
    DAY_KEY,
    DELIVERY_ORDER,
    MAX_COIN_LENGTH,
    REQUEST_DATE_FORMAT,
    get_rejected_snapshots,
    snapshot_name,
    with_amounts,
    with_coin_and_date,
)
from tabseries.sources.tables import read_table, table_path
from tabseries.sources.versioned import VersionedTable
from tabseries.sources.views import wrap_as_subquery
from tabseries.store.archive import SnapshotArchive
from tabseries.store.export import (
    DAILY_RECORD_SCHEMA,
    MONTHLY_RECORD_SCHEMA,
    serialize_daily_records,
    monthly_records,
)
from tabseries.store.layouts import LATEST_QUOTES, QUARANTINE, SEEN_FILES
from tabseries.store.prices import (
    MONTHLY_AGGREGATE_COLUMNS,
    MONTH_KEY,
    PriceStore,
    history_to_daily_rows,
    aggregate_monthly_prices,
    filter_daily_prices,
)
from tabseries.streaming.snapshots import SnapshotStream
from tabseries.workspace import RunFolder, repartition_if_small

DAYS_BESIDE_MONTHS = r"""
    SELECT d.coin_id, price_date, price_usd,
           CASE WHEN cap RLIKE r'\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z'
                 AND abs(try_cast(cap AS DOUBLE)) < double('infinity')
                THEN try_cast(cap AS DOUBLE) END AS market_cap_usd,
           num_records, min_price, max_price, avg_price
    FROM (SELECT *, get_json_object(raw_json, '$.market_data.market_cap.usd') AS cap
          FROM coin_daily) d
    JOIN coin_monthly m
      ON m.coin_id = d.coin_id AND m.year = year(price_date) AND m.month = month(price_date)"""


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_snapshots")


def open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, reset: bool = False
) -> PriceStore:
    """Open the store in `output_dir` or a new scratch directory; bootstrap it if empty or reset."""
    store = PriceStore(spark, RunFolder(spark, "price-store", output_dir).root)
    if reset or not store.daily.exists():
        store.bootstrap(read_prices(spark, data_dir))
    return store


def _snapshot_stream(spark: SparkSession, data_dir: str) -> SnapshotStream:
    return SnapshotStream(spark, table_path(data_dir, "coin_snapshots"))


def coin_store_bootstrap(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create the daily and monthly tables from the price history and return the monthly table."""
    store = open_store(spark, data_dir, output_dir, reset=True)
    return store.months().select(*MONTH_KEY, *MONTHLY_AGGREGATE_COLUMNS)


def coin_snapshot_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed snapshots into the daily table and return the updated table.

    The latest valid snapshot per coin and date replaces the stored row, even if its price is null.
    Invalid snapshots are quarantined, and the affected monthly aggregates are refreshed.
    """
    store = open_store(spark, data_dir, output_dir)
    store.ingest(read_snapshots(spark, data_dir))
    return store.days().drop("id", "snapshot_id")


def coin_monthly_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest the snapshots and return the stored aggregates for only the affected coin-months."""
    store = open_store(spark, data_dir, output_dir)
    snapshots = read_snapshots(spark, data_dir)
    store.ingest(snapshots)
    return store.months_named_by(snapshots).select(
        *MONTH_KEY, *MONTHLY_AGGREGATE_COLUMNS
    )


def coin_named_tables_query(
    spark: SparkSession,
    data_dir: str,
    *,
    query: str = DAYS_BESIDE_MONTHS,
    output_dir: str | None = None,
) -> DataFrame:
    """Register the store's tables, ingest the snapshots and run a SQL query against the tables.

    The tables are registered as `coin_daily` and `coin_monthly`. The default query joins each
    daily row to its monthly aggregates.
    """
    store = open_store(spark, data_dir, output_dir)
    store.publish()
    store.ingest(read_snapshots(spark, data_dir))
    return spark.sql(wrap_as_subquery(query))


def coin_bulk_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    coins: Sequence[str] | None = None,
    start: DateLike = "2020-03-01",
    end: DateLike = "2020-04-30",
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill missing dates in a range and report each coin-day as skipped, loaded or failed.

    If `coins` is None, all coins in the price history are backfilled.
    """
    start, end = parse_date_range(start, end)
    store = open_store(spark, data_dir, output_dir)
    target_coins = store.months() if coins is None else coins
    return store.backfill(read_snapshots(spark, data_dir), target_coins, start, end)


def coin_backfill_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = "2019-10-01",
    end: DateLike = "2020-05-10",
) -> DataFrame:
    """List the download requests for coin-days in a range that are not yet stored or downloaded."""
    stored_keys = read_prices(spark, data_dir).select(*DAY_KEY)
    downloaded_keys = with_coin_and_date(read_snapshots(spark, data_dir)).select(
        *DAY_KEY
    )
    return find_missing_days(
        stored_keys, stored_keys.union(downloaded_keys), COIN_SERIES, start, end
    ).withColumns(
        {
            "file_name": snapshot_name(*DAY_KEY),
            "request_date": date_format("price_date", REQUEST_DATE_FORMAT),
        }
    )


def coin_snapshot_rejects(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid snapshots and return each with its rejection reason."""
    path = RunFolder(spark, "rejects", output_dir).path("quarantine")
    quarantine = VersionedTable(spark, path, QUARANTINE)
    quarantine.append_new(
        get_rejected_snapshots(read_snapshots(spark, data_dir)), "snapshot_id"
    )
    return quarantine.read().select("snapshot_id", "file_name", "reason")


def coin_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged snapshots that would violate each daily table constraint if loaded."""
    snapshots = read_snapshots(spark, data_dir).select(
        "snapshot_id", "file_name", col("payload").isNull().alias("no_payload")
    )
    staged_counts = (
        with_coin_and_date(snapshots.distinct())
        .groupBy(*DAY_KEY)
        .agg(F.count("*").alias("rows"), count_if("no_payload").alias("no_payload"))
    )
    stored_keys = read_prices(spark, data_dir).select(
        *DAY_KEY, lit(True).alias("stored")
    )
    row_count = col("rows")
    coin_id = col("coin_id")
    price_date = col("price_date")
    has_key = (coin_id != "") & price_date.isNotNull()
    violations = {
        "coin_missing": when(coin_id == "", row_count),
        "coin_too_long": when(length(coin_id) > MAX_COIN_LENGTH, row_count),
        "date_missing": when(price_date.isNull(), row_count),
        "payload_missing": col("no_payload"),
        "key_repeated": when(has_key, row_count - 1),
        "key_stored": when(has_key & col("stored"), row_count),
    }
    aggs_by_rule = {
        rule: {"violations": F.sum(count), "checked": F.sum(row_count)}
        for rule, count in violations.items()
    }
    return aggregate_rows(
        staged_counts.join(stored_keys, DAY_KEY, "left"), "rule", aggs_by_rule
    ).fillna(0)


def coin_snapshot_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by file name, keeping the earliest download, and count the duplicates removed."""
    snapshots = read_snapshots(spark, data_dir).drop("payload")
    return keep_first(snapshots, ["file_name"], DELIVERY_ORDER)


def coin_snapshot_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive the latest valid payload per coin and date as JSON, and read the archive back."""
    archive = SnapshotArchive(spark, RunFolder(spark, "archive", output_dir).root)
    archive.land(read_snapshots(spark, data_dir))
    return archive.read().drop("fetched_at")


def coin_stream_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest all available snapshots with a restartable stream and return the monthly table."""
    store = open_store(spark, data_dir, output_dir)
    _snapshot_stream(spark, data_dir).load_into(store).awaitTermination()
    return store.months().select(*MONTH_KEY, *MONTHLY_AGGREGATE_COLUMNS)


def coin_stream_latest_quote(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert each coin's latest price and market cap from the snapshot stream."""
    quotes = VersionedTable(
        spark, RunFolder(spark, "quotes", output_dir).root, LATEST_QUOTES
    )
    _snapshot_stream(spark, data_dir).keep_latest_quotes(quotes).awaitTermination()
    return quotes.read().drop("fetched_at")


def coin_stream_new_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the snapshot stream by file name, including across restarts."""
    seen_files = VersionedTable(
        spark, RunFolder(spark, "seen-files", output_dir).root, SEEN_FILES
    )
    _snapshot_stream(spark, data_dir).record_new_files(seen_files).awaitTermination()
    return seen_files.read()


def coin_record_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the daily rows as JSON Lines and read them back without the raw payload."""
    path = RunFolder(spark, "export", output_dir).path("records")
    write_json_lines(
        serialize_daily_records(
            repartition_if_small(read_prices(spark, data_dir), "id")
        ),
        path,
    )
    return read_json_lines(spark, path, DAILY_RECORD_SCHEMA).drop("raw_json")


def coin_monthly_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the monthly aggregates with audit timestamps as JSON Lines and read them back."""
    path = RunFolder(spark, "export", output_dir).path("monthly_records")
    monthly = aggregate_monthly_prices(
        history_to_daily_rows(read_prices(spark, data_dir))
    )
    write_json_lines(monthly_records(monthly), path)
    return read_json_lines(spark, path, MONTHLY_RECORD_SCHEMA)


def coin_database_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    url: str | None = None,
    table: str = "coin_data",
    output_dir: str | None = None,
) -> DataFrame:
    """Write the daily rows to a new database table and read it back as a time series.

    Without a JDBC `url` an embedded database is used, which only works in a single process.
    """
    database_dir = RunFolder(spark, "database", output_dir).path("database")
    database = Database(url) if url else Database.embedded(spark, database_dir)
    prices = read_prices(spark, data_dir).repartition(database.connections, "id")
    database.create_table(prices, table, key="id")
    return read_database_series(spark, database, table)


def read_database_series(
    spark: SparkSession,
    database: Database,
    table: str = "coin_data",
    coins: Sequence[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Read an existing price table as a time series, pushing the filters down to the database."""
    prices = database.read_table(spark, table, key="id").drop(
        "created_at", "updated_at"
    )
    filtered_prices = filter_daily_prices(prices, coins, start, end)
    return with_amounts(filtered_prices, "raw_json", "volume_usd", "market_cap_usd")


JOBS = (
    coin_store_bootstrap,
    coin_snapshot_ingest,
    coin_monthly_refresh,
    coin_named_tables_query,
    coin_bulk_backfill,
    coin_backfill_plan,
    coin_snapshot_rejects,
    coin_constraint_report,
    coin_snapshot_keep_first,
    coin_snapshot_archive,
    coin_stream_ingest,
    coin_stream_latest_quote,
    coin_stream_new_files,
    coin_record_export,
    coin_monthly_export,
    coin_database_scan,
)
