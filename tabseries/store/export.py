"""Export stored rows as JSON for downstream systems, with ISO dates and floating-point prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    rtrim,
    struct,
    to_json,
)

from tabseries.frames import ColumnOrName
from tabseries.functions.dates import format_iso_timestamp
from tabseries.functions.json_text import to_single_line_json

DAILY_RECORD_SCHEMA = """
    id bigint, coin_id string, date string, price_usd double, raw_json string,
    created_at string, updated_at string"""

MONTHLY_RECORD_SCHEMA = """
    coin_id string, year int, month int, max_price double, min_price double, avg_price double,
    num_records int, created_at string, updated_at string"""


def serialize_daily_records(daily: DataFrame) -> DataFrame:
    """Serialize daily rows to JSON lines, nesting `raw_json` unchanged, or null if malformed."""
    day = col("price_date").cast("string").alias("date")
    json_prefix = _to_json_object("id", "coin_id", day, _as_double("price_usd"))
    json_line = concat(
        rtrim(json_prefix, lit("}")),
        lit(',"raw_json":'),
        coalesce(to_single_line_json("raw_json"), lit("null")),
        lit(","),
        ltrim(_to_json_object(*_format_audit_timestamps()), lit("{")),
    )
    return daily.select(json_line.alias("record"))


def monthly_records(monthly: DataFrame) -> DataFrame:
    """Serialize monthly rows to JSON lines."""
    prices = map(_as_double, ("max_price", "min_price", "avg_price"))
    json_line = _to_json_object(
        "coin_id", "year", "month", *prices, "num_records", *_format_audit_timestamps()
    )
    return monthly.select(json_line.alias("record"))


def _to_json_object(*fields: ColumnOrName) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _as_double(name: str) -> Column:
    return col(name).cast("double").alias(name)


def _format_audit_timestamps() -> list[Column]:
    return [
        format_iso_timestamp(name).alias(name) for name in ("created_at", "updated_at")
    ]
