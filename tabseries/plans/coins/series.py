"""Time series jobs on stored prices: filtering, lookups, null filling and price changes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, desc, isnull, lit

from tabseries.functions.dates import DateLike, month_start
from tabseries.operators.ordering import top_per_group
from tabseries.operators.series import Series
from tabseries.sources.snapshots import DAY_KEY, filter_valid_file_names, with_amounts
from tabseries.sources.tables import read_table
from tabseries.store.prices import PriceStore, filter_daily_prices
from tabseries.workspace import RunFolder, repartition_if_small

COIN_SERIES = Series(("coin_id",), "price_date")
PRICE = "price_usd"
VOLUME = "volume_usd"
MARKET_CAP = "market_cap_usd"
MAIN_COINS = ("zorvatt", "quillmark", "ombrelix")


def read_prices(
    spark: SparkSession,
    data_dir: str,
    coins: Sequence[str] | None = None,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Read daily rows from the price store in `data_dir`, falling back to the `coin_data` table."""
    store = PriceStore(spark, str(data_dir))
    if store.daily.exists():
        return store.days(coins, start, end).drop("snapshot_id")
    return filter_daily_prices(
        read_table(spark, data_dir, "coin_data"), coins, start, end
    )


def to_series(daily: DataFrame) -> DataFrame:
    """Extract price, volume and market cap from stored rows as doubles and drop the payload."""
    prices = daily.select(*DAY_KEY, col(PRICE).cast("double"), "raw_json")
    return with_amounts(prices, "raw_json", VOLUME, MARKET_CAP)


def prepare_series(rows: DataFrame, tie_break: Sequence[str] = ()) -> DataFrame:
    """Forward-fill prices, forward- and backward-fill volumes, then drop rows with a null price.

    Market caps are never filled, and missing dates are not added. Stored rows are unique per coin
    and date. For other input, `tie_break` orders the duplicates, and only the first with a non-null
    price is kept.
    """
    series = replace(COIN_SERIES, tie_break=tuple(tie_break))
    fill_exprs = {PRICE: series.fill_forward(PRICE)}
    if VOLUME in rows.columns:
        fill_exprs[VOLUME] = series.fill_both_ways(VOLUME)
    filled_rows = rows.withColumns(fill_exprs).filter(col(PRICE).isNotNull())
    if not tie_break:
        return filled_rows
    flagged_rows = filled_rows.withColumn("_repeat", series.repeats_day())
    return flagged_rows.filter(~col("_repeat")).drop("_repeat")


def filled_series(daily: DataFrame) -> DataFrame:
    """Convert stored rows to a prepared series of price, volume and market cap."""
    return prepare_series(to_series(repartition_if_small(daily, "coin_id")))


def priced_series(daily: DataFrame) -> DataFrame:
    """Prepare a price-only series, which avoids reading the payload column."""
    return prepare_series(daily.select(*DAY_KEY, col(PRICE).cast("double")))


def count_unpriced_rows(rows: DataFrame) -> DataFrame:
    """Return a single-row count of the leading null-price rows that `prepare_series` drops."""
    has_price = col(PRICE).isNotNull()
    first_price_dates = (
        rows.filter(has_price)
        .groupBy("coin_id")
        .agg(F.min("price_date").alias("start"))
    )
    null_price_rows = rows.filter(~has_price).join(first_price_dates, "coin_id", "left")
    is_dropped = isnull("start") | (col("price_date") < col("start"))
    return null_price_rows.agg(count_if(is_dropped).alias("dropped_rows"))


def coin_series_range(
    spark: SparkSession,
    data_dir: str,
    *,
    coins: Sequence[str] | None = MAIN_COINS,
    start: DateLike | None = "2020-01-01",
    end: DateLike | None = "2020-03-31",
) -> DataFrame:
    """Load the series for `coins` between `start` and `end`; pass None to disable any filter."""
    return to_series(read_prices(spark, data_dir, coins, start, end))


def coin_series_trailing(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    coins: Sequence[str] | None = None,
) -> DataFrame:
    """Load each coin's series starting `days` days before the latest date across all coins."""
    daily = read_prices(spark, data_dir)
    cutoff_date = daily.agg(date_sub(F.max("price_date"), days)).scalar()
    return to_series(
        filter_daily_prices(daily, coins).filter(col("price_date") >= cutoff_date)
    )


def coin_latest_rows(
    spark: SparkSession, data_dir: str, *, rows: int = 10
) -> DataFrame:
    """Return the most recent stored rows for each coin; `recency` is 1 for the latest."""
    daily = read_prices(spark, data_dir)
    latest_rows = top_per_group(
        daily, ["coin_id"], [desc("price_date")], rows, "recency"
    )
    return with_amounts(latest_rows, "raw_json", MARKET_CAP).select(
        *DAY_KEY, "recency", PRICE, MARKET_CAP
    )


def look_up_days(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return a `found` flag, the price and monthly aggregates for each requested coin and date."""
    month_keys = ["coin_id", "month"]
    month = month_start("price_date")
    price_lookup = daily.select(*DAY_KEY, lit(True).alias("found"), PRICE)
    monthly_stats = daily.groupBy("coin_id", month.alias("month")).agg(
        count(PRICE).cast("int").alias("month_records"),
        F.min(PRICE).alias("month_min_price"),
        F.max(PRICE).alias("month_max_price"),
    )
    return (
        requests.select(*DAY_KEY)
        .distinct()
        .join(price_lookup, DAY_KEY, "left")
        .withColumn("month", month)
        .join(monthly_stats, month_keys, "left")
        .drop("month")
        .fillna({"found": False, "month_records": 0})
    )


def coin_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored prices by the coin and date parsed from each valid snapshot file name."""
    requests = filter_valid_file_names(read_table(spark, data_dir, "coin_snapshots"))
    return look_up_days(requests, read_prices(spark, data_dir))


def coin_series_prepare(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fill null prices and volumes, and drop rows whose price is still null.

    Side output: `unpriced_rows`, the number of rows dropped.
    """
    daily = read_prices(spark, data_dir)
    RunFolder(spark, "series", output_dir).save(
        unpriced_rows=count_unpriced_rows(daily)
    )
    return filled_series(daily)


def coin_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in each coin's forward-filled price at lags of 1 and 7 rows."""
    filled_price = COIN_SERIES.fill_forward(col(PRICE).cast("double"))
    return (
        read_prices(spark, data_dir)
        .select(*DAY_KEY, filled_price.alias(PRICE))
        .select(
            *DAY_KEY,
            COIN_SERIES.change(PRICE).alias("daily_return"),
            COIN_SERIES.change(PRICE, steps=7).alias("price_change_7d"),
        )
    )


def coin_rebased_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase each coin's price to start at 100 so that different price scales are comparable."""
    prices = priced_series(read_prices(spark, data_dir))
    return prices.select(*DAY_KEY, COIN_SERIES.rebased(PRICE).alias("normalized_price"))


JOBS = (
    coin_series_range,
    coin_series_trailing,
    coin_latest_rows,
    coin_key_lookup,
    coin_series_prepare,
    coin_price_changes,
    coin_rebased_index,
)
