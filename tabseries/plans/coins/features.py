"""Coin feature engineering: returns, risk, trend, volume, calendar and lag features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, try_divide, var_samp
from pyspark.sql.types import NumericType

from tabseries.calendars.flags import (
    get_public_holidays,
    build_recurring_calendars,
    with_holiday_flags,
    get_distinct_years,
)
from tabseries.frames import columns_of_type, alias_columns
from tabseries.functions.dates import calendar_fields
from tabseries.ml.encoding import Vocabulary
from tabseries.operators.correlation import correlation_matrix
from tabseries.operators.drawdowns import with_risk_label
from tabseries.operators.indicators import trading_indicators
from tabseries.operators.profiling import null_profile
from tabseries.plans.coins.series import (
    COIN_SERIES,
    PRICE,
    VOLUME,
    filled_series,
    priced_series,
    read_prices,
    count_unpriced_rows,
)
from tabseries.sources.snapshots import DAY_KEY
from tabseries.workspace import RunFolder, materialize, repartition_if_small

# A 7-day price trend covers seven intervals, so its window is eight rows; 7-day volume uses seven.
TREND_ROWS = 8
VOLUME_ROWS = 7
ROLLING_LENGTHS = (7, 30)
LAG_COUNT = 7
TARGET = "price_target"

# The (month, day) of the holidays that fall on the same date every year.
FIXED_HOLIDAYS = {
    "US": [(1, 1), (7, 4), (11, 11), (12, 25)],
    "CN": [(1, 1), (5, 1), (10, 1), (10, 2), (10, 3)],
}


def trend_features() -> dict[str, Column]:
    return {
        "price_trend_7d": COIN_SERIES.trend(PRICE, TREND_ROWS),
        "price_var_7d": COIN_SERIES.rolling(var_samp, PRICE, TREND_ROWS),
    }


def volume_features() -> dict[str, Column]:
    rolling_mean = COIN_SERIES.rolling(avg, VOLUME, VOLUME_ROWS)
    return {
        "volume_7d_avg": rolling_mean,
        "volume_ratio": try_divide(VOLUME, rolling_mean),
        "volume_trend": COIN_SERIES.slope(VOLUME, VOLUME_ROWS),
    }


def with_features(
    prices: DataFrame,
    *,
    risk: bool = True,
    trend: bool = True,
    volume: bool = True,
    calendar: bool = True,
    statistics: bool = False,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Add the daily return and the enabled feature groups to a preprocessed price series.

    Volume features are skipped if there is no volume column. `holidays` has `calendar` and `date`
    columns. Preprocessing and feature computation share a single shuffle.
    """
    df = prices.withColumn("daily_return", COIN_SERIES.change(PRICE))
    base_cols = df.columns
    features = {}
    if trend:
        features |= trend_features()
    if volume and VOLUME in base_cols:
        features |= volume_features()
    if calendar:
        features |= calendar_fields("price_date")
    if statistics:
        features |= COIN_SERIES.rolling_statistics(PRICE, ROLLING_LENGTHS, "price")
    df = df.select("*", *alias_columns(features))
    if risk:
        # The risk label requires a sort by month, so add it last to avoid an extra sort.
        df = with_risk_label(df, COIN_SERIES, PRICE).select(
            *base_cols, "risk_type", *features
        )
    return df if holidays is None else with_holiday_flags(df, "price_date", holidays)


def with_lags(prices: DataFrame, lags: int = LAG_COUNT) -> DataFrame:
    """Add lagged prices as `price_lag_<n>` and the next price as `price_target`."""
    lag_cols = COIN_SERIES.lags(PRICE, lags, "price_lag")
    return prices.withColumns({**lag_cols, TARGET: COIN_SERIES.later(PRICE)})


def build_holiday_table(
    daily: DataFrame, provisional: bool = False, supplement: DataFrame | None = None
) -> DataFrame:
    """Return the US and Chinese public holidays for the years present in `daily`."""
    years = get_distinct_years(daily, "price_date")
    return get_public_holidays(daily.sparkSession, years, provisional, supplement)


def coin_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    risk: bool = True,
    trend: bool = True,
    volume: bool = True,
    calendar: bool = True,
    statistics: bool = False,
    holidays: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the feature table from the stored prices, with a flag for each feature group.

    Side output: `unpriced_rows`, the number of rows dropped due to a missing price.
    """
    daily = read_prices(spark, data_dir)
    RunFolder(spark, "features", output_dir).save(
        unpriced_rows=count_unpriced_rows(daily)
    )
    return with_features(
        filled_series(daily),
        risk=risk,
        trend=trend,
        volume=volume,
        calendar=calendar,
        statistics=statistics,
        holidays=build_holiday_table(daily) if holidays else None,
    )


def coin_rolling_stats(
    spark: SparkSession, data_dir: str, *, lengths: Sequence[int] = ROLLING_LENGTHS
) -> DataFrame:
    """Compute each coin's rolling price mean, stddev, min and max (7 and 30 rows by default)."""
    rolling_stats = COIN_SERIES.rolling_statistics(PRICE, lengths, "price")
    daily = repartition_if_small(read_prices(spark, data_dir), "coin_id")
    return priced_series(daily).select(*DAY_KEY, *alias_columns(rolling_stats))


def coin_trading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs, MACD, RSI and Bollinger bands for each day with a price."""
    daily = repartition_if_small(read_prices(spark, data_dir), "coin_id")
    return trading_indicators(priced_series(daily), COIN_SERIES, PRICE)


def coin_lag_features(
    spark: SparkSession, data_dir: str, *, lags: int = LAG_COUNT
) -> DataFrame:
    """Build lag features and the next-price target for each day with a price."""
    return with_lags(priced_series(read_prices(spark, data_dir)), lags)


def coin_holiday_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    calendars: DataFrame | Mapping[str, Sequence[tuple[int, int]]] = FIXED_HOLIDAYS,
) -> DataFrame:
    """Flag holidays for each coin and date using configurable 'US' and 'CN' calendars.

    `calendars` is a table of `calendar` and `date`, or the (month, day) pairs that recur yearly.
    """
    dates = read_prices(spark, data_dir).select(*DAY_KEY)
    if not isinstance(calendars, DataFrame):
        calendars = build_recurring_calendars(dates, "price_date", calendars)
    return with_holiday_flags(dates, "price_date", calendars)


def coin_public_holiday_features(
    spark: SparkSession,
    data_dir: str,
    *,
    provisional: bool = False,
    supplement: DataFrame | None = None,
) -> DataFrame:
    """Flag official US and Chinese holidays, including movable ones, for each coin and date.

    Raises an error for years the calendars do not cover; see `get_public_holidays` for options.
    """
    dates = read_prices(spark, data_dir).select(*DAY_KEY)
    return with_holiday_flags(
        dates, "price_date", build_holiday_table(dates, provisional, supplement)
    )


def coin_one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode risk label and coin as sparse indices, dropping the first level of each."""
    labelled = with_risk_label(
        priced_series(read_prices(spark, data_dir)), COIN_SERIES, PRICE
    )
    risk_labels = materialize(labelled.drop(PRICE), "risk-labels")
    vocabulary = Vocabulary.fit(
        risk_labels, ["risk_type", "coin_id"]
    ).without_first_levels()
    return vocabulary.with_positions(risk_labels).drop("risk_type")


def coin_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of all numeric features for a heatmap."""
    features = with_features(filled_series(read_prices(spark, data_dir)), risk=False)
    return correlation_matrix(features, columns_of_type(features, NumericType))


def coin_feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features and lags by descending null count, before incomplete rows are dropped."""
    features = with_features(filled_series(read_prices(spark, data_dir)), risk=False)
    return null_profile(with_lags(features).drop(*DAY_KEY)).drop("data_type")


JOBS = (
    coin_feature_table,
    coin_rolling_stats,
    coin_trading_indicators,
    coin_lag_features,
    coin_holiday_flags,
    coin_public_holiday_features,
    coin_one_hot_encode,
    coin_feature_correlations,
    coin_feature_gaps,
)
