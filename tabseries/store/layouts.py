"""Schemas, comments and partitioning of the stored tables."""

from __future__ import annotations

from pyspark.sql.functions import coalesce, col, lit, make_date

from tabseries.functions.dates import month_start
from tabseries.sources.snapshots import PRICE_TYPE, extract_price_date
from tabseries.sources.versioned import Partitioning, TableLayout

DAILY = TableLayout(
    "One row per coin and day, with the provider's full answer.",
    f"""
    id bigint COMMENT 'Row number in the restored history; null if a snapshot created the row',
    coin_id string COMMENT 'The coin; unique together with price_date',
    price_date date COMMENT 'The day that the price is for',
    price_usd {PRICE_TYPE} COMMENT 'Price in US dollars; null if the provider gave none',
    raw_json string COMMENT 'The answer of the provider, unchanged',
    created_at timestamp_ntz COMMENT 'When the row was first delivered, in UTC',
    updated_at timestamp_ntz COMMENT 'When its current values were delivered, in UTC',
    snapshot_id bigint COMMENT 'The snapshot behind the current values; null if restored'
    """,
    Partitioning("month_start", lambda: month_start("price_date")),
    key=("coin_id", "price_date"),
    clustered=True,
)

MONTHLY = TableLayout(
    "Price figures per coin and calendar month, derived from the daily table.",
    f"""
    coin_id string COMMENT 'The coin; unique together with year and month',
    year int COMMENT 'Calendar year',
    month int COMMENT 'Calendar month, 1 to 12',
    max_price {PRICE_TYPE} COMMENT 'Highest price of the month',
    min_price {PRICE_TYPE} COMMENT 'Lowest price of the month',
    avg_price {PRICE_TYPE} COMMENT 'Mean price of the month',
    num_records int COMMENT 'Days with a price',
    created_at timestamp_ntz COMMENT 'Earliest delivery behind the row when it was made, in UTC',
    updated_at timestamp_ntz COMMENT 'Latest delivery, in UTC; moves on whenever the figures do'
    """,
    Partitioning("month_start", lambda: make_date("year", "month", lit(1))),
    key=("coin_id", "year", "month"),
    clustered=True,
)

QUARANTINE = TableLayout(
    "Snapshots that could not be loaded.",
    """
    snapshot_id bigint, file_name string, fetched_at timestamp_ntz, payload string,
    reason string COMMENT 'bad_name, bad_date, coin_too_long, bad_payload, too_large or unreadable'
    """,
)

ARCHIVE = TableLayout(
    "The newest valid payload of each coin and day, as JSON lines.",
    "coin_id string, price_date date, snapshot_id bigint, fetched_at string, payload string",
    Partitioning("day", lambda: col("price_date"), rebalance=True),
    file_format="json",
)

LATEST_QUOTES = TableLayout(
    "The latest price and market cap of each coin.",
    """
    coin_id string, price_date date, snapshot_id bigint, fetched_at timestamp_ntz,
    price_usd double, market_cap_usd double
    """,
    key=("coin_id",),
)

_FILE_MONTH_PARTITIONING = Partitioning(
    "month_in_name",
    lambda: coalesce(month_start(extract_price_date()).cast("string"), lit("undated")),
)

SEEN_FILES = TableLayout(
    "The first delivery of each file name.",
    "file_name string, snapshot_id bigint, fetched_at timestamp_ntz",
    _FILE_MONTH_PARTITIONING,
)

PROCESSED_FILES = TableLayout(
    "Every file of a download folder that a scheduled load has read, and what became of it.",
    f"""
    path string COMMENT 'Where the file lies below the folder; unique',
    file_name string,
    size_bytes bigint,
    run_number int COMMENT 'The run that read the file',
    status string COMMENT 'inserted, updated, superseded, or why the file was quarantined',
    coin_id string, price_date date, price_usd {PRICE_TYPE},
    month_records int COMMENT 'Priced days of that coin and month when the run ended'
    """,
    _FILE_MONTH_PARTITIONING,
)
