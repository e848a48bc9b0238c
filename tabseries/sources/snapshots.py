"""Parsing, validation and deduplication of downloaded price snapshots.

A snapshot is a row of `snapshot_id`, `file_name`, `fetched_at` and `payload`. The file name is
`COIN_YYYY-MM-DD.json` and the payload is the provider's JSON response for that coin and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    max_by,
    struct,
    substring,
    substring_index,
    timestamp_add,
    try_validate_utf8,
    when,
    xxhash64,
)

from tabseries.frames import ColumnOrName
from tabseries.functions.dates import parse_iso_date
from tabseries.functions.json_text import (
    is_json_object,
    extract_json_decimal,
    with_json_numbers,
)
from tabseries.sources.listing import MAX_FILE_BYTES, list_files, read_files
from tabseries.workspace import materialize

DAY_KEY = ["coin_id", "price_date"]
DELIVERY_ORDER = ["fetched_at", "snapshot_id"]
MAX_COIN_LENGTH = 50
PRICE_TYPE = "decimal(20,8)"

# JSON path of each amount in the provider's response.
AMOUNT_PATHS = {
    "price_usd": "market_data.current_price.usd",
    "volume_usd": "market_data.total_volume.usd",
    "market_cap_usd": "market_data.market_cap.usd",
}

# Date format that the provider expects in API requests.
REQUEST_DATE_FORMAT = "dd-MM-yyyy"

_NAME_PATTERN = r"(?s)\A.+_\d{4}-\d\d-\d\d\.json\z"
_ENDING_LENGTH = len("_YYYY-MM-DD.json")


def snapshot_name(coin_id: ColumnOrName, price_date: ColumnOrName) -> Column:
    return concat(
        coin_id, lit("_"), date_format(price_date, "yyyy-MM-dd"), lit(".json")
    )


def extract_file_name(path: ColumnOrName = "path") -> Column:
    return substring_index(path, "/", -1)


def extract_coin_id(file_name: ColumnOrName = "file_name") -> Column:
    """Extract the prefix before the last underscore, or an empty string if there is none."""
    return left(
        file_name, length(file_name) - length(substring_index(file_name, "_", -1)) - 1
    )


def extract_price_date(file_name: ColumnOrName = "file_name") -> Column:
    """Parse the date between the last underscore and `.json`; null if missing or invalid."""
    suffix = substring(file_name, -_ENDING_LENGTH, _ENDING_LENGTH)
    has_delimiters = suffix.startswith("_") & suffix.endswith(".json")
    return when(has_delimiters, parse_iso_date(substring(suffix, 2, len("YYYY-MM-DD"))))


def with_coin_and_date(snapshots: DataFrame) -> DataFrame:
    """Add `coin_id` and `price_date` parsed from the file name, without filtering invalid rows."""
    return snapshots.withColumns(
        {"coin_id": extract_coin_id(), "price_date": extract_price_date()}
    )


def with_amounts(df: DataFrame, payload_col: str, *amount_names: str) -> DataFrame:
    """Replace the payload column with the requested `AMOUNT_PATHS` fields, as doubles."""
    json_paths = {name: AMOUNT_PATHS[name] for name in amount_names}
    return with_json_numbers(df, payload_col, json_paths).drop(payload_col)


def extract_price(payload: ColumnOrName) -> Column:
    """Extract the USD price as `PRICE_TYPE`; null if missing, non-numeric or out of range."""
    return extract_json_decimal(payload, AMOUNT_PATHS["price_usd"], PRICE_TYPE)


def filter_valid_file_names(snapshots: DataFrame) -> DataFrame:
    """Add `coin_id` and `price_date`, keeping rows with a valid coin ID length and a valid date."""
    has_valid_length = length("coin_id").between(1, MAX_COIN_LENGTH)
    return with_coin_and_date(snapshots).filter(
        isnotnull("price_date") & has_valid_length
    )


def filter_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a valid file name and a single JSON object payload; price is optional."""
    return filter_valid_file_names(snapshots).filter(is_json_object("payload"))


def with_rejection_reason(snapshots: DataFrame) -> DataFrame:
    """Add `coin_id`, `price_date` and a `reason` naming the first failed validation, if any.

    For files that were not read, `problem` supplies the reason for the missing payload.
    """
    read_error = col("problem") if "problem" in snapshots.columns else lit(None)
    reason = (
        when(~col("file_name").rlike(_NAME_PATTERN), "bad_name")
        .when(isnull("price_date"), "bad_date")
        .when(length("coin_id") > MAX_COIN_LENGTH, "coin_too_long")
        .when(~is_json_object("payload"), coalesce(read_error, lit("bad_payload")))
    )
    return with_coin_and_date(snapshots).withColumn("reason", reason)


def get_rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the deduplicated invalid snapshots with their rejection `reason`."""
    return (
        with_rejection_reason(snapshots)
        .drop(*DAY_KEY, "problem")
        .dropna(subset="reason")
        .distinct()
    )


def get_latest_snapshots(valid_snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per coin and date, with the group's `first_fetched_at`."""
    latest_snapshot = max_by(
        struct(*DELIVERY_ORDER, "payload"), struct(*DELIVERY_ORDER)
    )
    return (
        valid_snapshots.groupBy(*DAY_KEY)
        .agg(
            latest_snapshot.alias("newest"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
        .select(*DAY_KEY, "newest.*", "first_fetched_at")
    )


def files_to_snapshots(files: DataFrame) -> DataFrame:
    """Convert `FILE_CONTENTS` rows to snapshots, keeping all columns but `modified` and `content`.

    `fetched_at` is the file's modification time, and `snapshot_id` is a hash of the path and that
    time. Content that is not valid UTF-8 produces a null payload.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        xxhash64("path", "modified").alias("snapshot_id"),
        extract_file_name().alias("file_name"),
        timestamp_add("microsecond", "modified", epoch).alias("fetched_at"),
        try_validate_utf8(col("content").cast("string")).alias("payload"),
        "*",
    ).drop("modified", "content")


def read_snapshot_files(
    spark: SparkSession, folder: str, max_file_bytes: int = MAX_FILE_BYTES
) -> DataFrame:
    """Recursively read a download folder as snapshots, materialized so each file is read once."""
    files = read_files(list_files(spark, folder), folder, max_file_bytes)
    return materialize(files_to_snapshots(files), "downloads")
