"""Calendar tables with `calendar` and `date` columns, and holiday flags derived from them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    format_string,
    inline,
    lit,
    struct,
)

from tabseries.calendars.china import china_holidays
from tabseries.calendars.united_states import us_holidays
from tabseries.frames import union_by_name, literal_frame

FLAG_COLUMNS = {"US": "is_us_holiday", "CN": "is_china_holiday"}


def get_distinct_years(df: DataFrame, date_col: str) -> list[int]:
    """Return the distinct years in `date_col`, in ascending order."""
    return sorted(
        row[0] for row in df.select(F.year(date_col)).dropna().distinct().collect()
    )


def get_public_holidays(
    spark: SparkSession,
    years: Iterable[int],
    provisional: bool = False,
    supplement: DataFrame | None = None,
) -> DataFrame:
    """Return US and Chinese public holidays, with their names in the `holiday` column.

    Raises `ValueError` if a calendar does not cover a requested year. `provisional` falls back to
    China's statutory rule for years with no announced schedule. `supplement`, a table of `calendar`
    and `date`, overrides the built-in holidays for each (calendar, year) pair it contains.
    """
    calendars = {
        "US": us_holidays,
        "CN": partial(china_holidays, provisional=provisional),
    }
    overridden = set()
    if supplement is not None:
        supplement = supplement.select("calendar", "date").filter(
            col("calendar").isin(*calendars)
        )
        overridden = set(
            supplement.select("calendar", F.year("date")).distinct().collect()
        )
    rows = [
        (calendar, day, name)
        for year in years
        for calendar, get_holidays in calendars.items()
        if (calendar, year) not in overridden
        for day, name in get_holidays(year).items()
    ]
    built_in_df = literal_frame(
        spark, rows, "calendar string, date date, holiday string"
    )
    return (
        built_in_df if supplement is None else union_by_name([built_in_df, supplement])
    )


def build_recurring_calendars(
    df: DataFrame, date_col: str, month_days: Mapping[str, Sequence[tuple[int, int]]]
) -> DataFrame:
    """Build calendars that repeat the given (month, day) pairs for every year present in `df`."""
    entries = [
        struct(lit(calendar).alias("calendar"), lit(f"-{month}-{day}").alias("ending"))
        for calendar, pairs in month_days.items()
        for month, day in pairs
    ]
    years_df = df.select(F.year(date_col).alias("year")).distinct()
    date = format_string("%04d%s", "year", "ending").try_cast("date")
    exploded_df = years_df.select("year", inline(array(*entries)))
    return exploded_df.select("calendar", date.alias("date")).dropna()


def with_holiday_flags(
    df: DataFrame,
    date_col: str,
    calendars_df: DataFrame,
    flags: Mapping[str, str] = FLAG_COLUMNS,
) -> DataFrame:
    """Add a 0/1 column per calendar in `flags`. Duplicate dates never cause join fan-out."""
    flag_exprs = [
        F.max((col("calendar") == calendar).cast("int")).alias(column)
        for calendar, column in flags.items()
    ]
    # At most one row per date, so this is safe to broadcast however large `calendars_df` is.
    daily_flags_df = calendars_df.groupBy(col("date").alias(date_col)).agg(*flag_exprs)
    flagged_df = df.join(broadcast(daily_flags_df), date_col, "left").fillna(
        0, list(flags.values())
    )
    return flagged_df.select(*df.columns, *flags.values())
