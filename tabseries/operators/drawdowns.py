"""Drawdowns in a keyed series: monthly risk labels and rebounds after consecutive declines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tabseries.functions.categories import threshold_label
from tabseries.functions.dates import month_start
from tabseries.operators.series import Series

HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"


@dataclass(frozen=True)
class RiskThresholds:
    """Minimum fractional price drops for a month to be labelled high or medium risk."""

    high: float = 0.5
    medium: float = 0.2

    def label(self, max_drop: Column, num_days: Column) -> Column:
        """Return a month's risk label. A month with only one day of data is always low risk."""
        thresholds = {HIGH_RISK: self.high, MEDIUM_RISK: self.medium}
        return threshold_label(when(num_days > 1, max_drop), thresholds, LOW_RISK)


DEFAULT_RISK_THRESHOLDS = RiskThresholds()


def _with_drops(df: DataFrame, series: Series, price_col: str) -> DataFrame:
    """Add the one-day drop and, if the previous row is in the same month, the compounded two-day drop."""
    month = month_start(series.day)
    daily_return = col("_gain")
    compounded_drop = 1 - (1 + series.earlier(daily_return)) * (1 + daily_return)
    drop_exprs = {
        "_month": month,
        "_day_drop": 0 - daily_return,
        "_pair_drop": when(series.earlier(series.day) >= month, compounded_drop),
    }
    return (
        df.withColumn("_gain", series.change(price_col))
        .withColumns(drop_exprs)
        .drop("_gain")
    )


def monthly_risk(
    df: DataFrame,
    series: Series,
    price_col: str,
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
) -> DataFrame:
    """Return the day count, largest two-day and one-day drops and their labels per key and month."""
    num_days = count("*")
    max_two_day_drop = F.max("_pair_drop")
    max_one_day_drop = F.max("_day_drop")
    return (
        _with_drops(df, series, price_col)
        .groupBy(*series.keys, col("_month").alias("month_start"))
        .agg(
            num_days.cast("int").alias("days"),
            max_two_day_drop.alias("worst_pair_drop"),
            max_one_day_drop.alias("worst_day_drop"),
            thresholds.label(max_two_day_drop, num_days).alias("risk_type"),
            thresholds.label(max_one_day_drop, num_days).alias("risk_type_single"),
        )
    )


def with_risk_label(
    df: DataFrame,
    series: Series,
    price_col: str,
    thresholds: RiskThresholds = DEFAULT_RISK_THRESHOLDS,
    compounded: bool = True,
) -> DataFrame:
    """Add the month's `risk_type` to each row, using two-day drops if `compounded`, else one-day.

    The label depends on later days of the month, so using it in a forecast would leak future data.
    """
    month_window = Window.partitionBy(*series.keys, "_month")
    max_drop = F.max("_pair_drop" if compounded else "_day_drop").over(month_window)
    label = thresholds.label(max_drop, count("*").over(month_window))
    return _with_drops(df, series, price_col).select(
        *df.columns, label.alias("risk_type")
    )


def rebounds(
    df: DataFrame, series: Series, price_col: str, min_declines: int = 3
) -> DataFrame:
    """Return rows that end at least `min_declines` consecutive strict declines and precede a rise.

    Rows with null prices are ignored. `rise` is the fractional increase, or null if the price is 0.
    """
    price = col(price_col)
    next_price = series.later(price_col)
    decline_conditions = (
        series.earlier(price_col, lag) < series.earlier(price_col, lag + 1)
        for lag in range(min_declines)
    )
    rebound_exprs = {
        "_turns": reduce(and_, decline_conditions, next_price > price),
        "rise": try_divide(next_price - price, price),
    }
    return (
        df.filter(price.isNotNull())
        .withColumns(rebound_exprs)
        .filter("_turns")
        .drop("_turns")
    )
