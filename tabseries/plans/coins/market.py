"""Market dominance, return correlation and autoregressive forecasts for each coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from tabseries.operators.autoregression import autoregressive_forecast
from tabseries.operators.joins import with_group_aggregates
from tabseries.plans.coins.series import (
    COIN_SERIES,
    MAIN_COINS,
    MARKET_CAP,
    PRICE,
    filled_series,
    priced_series,
    read_prices,
)
from tabseries.sources.snapshots import DAY_KEY
from tabseries.workspace import materialize

LEAD_COIN = MAIN_COINS[0]
CORRELATION_DAYS = 30


def market_features(prepared_series: DataFrame, lead_coin: str, days: int) -> DataFrame:
    """Compute market cap dominance and a rolling correlation for each row of a prepared series.

    The correlation is between the daily returns of the coin and the lead coin over the last `days`
    calendar days, using the `paired_days` on which both are non-null. There is no look-ahead.
    Market totals are aggregated to one row per date to avoid shuffling all rows for a date into
    one partition.
    """
    daily_return = COIN_SERIES.change(PRICE).alias("daily_return")
    returns = materialize(
        prepared_series.select(*DAY_KEY, MARKET_CAP, daily_return), "returns"
    )

    def get_lead_coin_value(col_name: str) -> Column:
        return F.max(when(col("coin_id") == lead_coin, col(col_name)))

    def compute_dominance_pct(col_name: str) -> Column:
        return try_divide(100 * col(col_name), "total_market_cap")

    returns_with_market = with_group_aggregates(
        returns,
        ["price_date"],
        total_market_cap=F.sum(MARKET_CAP),
        lead_cap=get_lead_coin_value(MARKET_CAP),
        lead_return=get_lead_coin_value("daily_return"),
    )
    pair_count, correlation = COIN_SERIES.recent_correlation(
        "daily_return", "lead_return", days
    )
    return returns_with_market.select(
        *DAY_KEY,
        "total_market_cap",
        compute_dominance_pct(MARKET_CAP).alias("dominance_pct"),
        compute_dominance_pct("lead_cap").alias("lead_dominance_pct"),
        pair_count.cast("int").alias("paired_days"),
        correlation.alias("lead_correlation"),
    )


def coin_market_comovement(
    spark: SparkSession,
    data_dir: str,
    *,
    lead_coin: str = LEAD_COIN,
    days: int = CORRELATION_DAYS,
) -> DataFrame:
    """Compute each coin's daily market dominance and its return correlation with the lead coin."""
    return market_features(filled_series(read_prices(spark, data_dir)), lead_coin, days)


def coin_autoregressive_outlook(
    spark: SparkSession, data_dir: str, *, lags: int = 7, horizon: int = 7
) -> DataFrame:
    """Forecast prices by fitting a separate autoregressive model to each coin's price changes."""
    prices = priced_series(read_prices(spark, data_dir))
    forecast = autoregressive_forecast(prices, COIN_SERIES, PRICE, lags, horizon)
    return forecast.withColumnRenamed("last_value", "last_price")


JOBS = (coin_market_comovement, coin_autoregressive_outlook)
