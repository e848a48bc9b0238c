"""Technical indicators of a price series: moving averages, MACD, RSI and Bollinger bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, stddev_pop, try_divide, when

from tabseries.operators.series import Series

FAST_ROWS, SLOW_ROWS, SIGNAL_ROWS = 12, 26, 9
RSI_PERIOD = 14
BAND_ROWS, BAND_DEVIATIONS = 20, 2


def trading_indicators(df: DataFrame, series: Series, price_col: str) -> DataFrame:
    """Compute indicators per key and date. `price_col` must be non-null; periods are in rows.

    EMAs are seeded with their first value and cover the full history. `rsi_14` is null for the
    first 14 rows and until the price first changes; Bollinger bands are null for the first 19 rows.
    """
    band_mid = series.rolling(avg, price_col, BAND_ROWS)
    band_offset = BAND_DEVIATIONS * series.rolling(stddev_pop, price_col, BAND_ROWS)
    windowed_df = df.select(
        *series.keys,
        series.day,
        col(price_col).alias("price"),
        (col(price_col) - series.earlier(price_col)).alias("move"),
        series.earlier(price_col, RSI_PERIOD).isNotNull().alias("has_history"),
        band_mid.alias("band_mid"),
        (band_mid + band_offset).alias("band_upper"),
        (band_mid - band_offset).alias("band_lower"),
    )
    fast_ema_col = f"ema_{FAST_ROWS}"
    slow_ema_col = f"ema_{SLOW_ROWS}"

    def update_state(state: Column, row: Column) -> dict[str, Column]:
        def update_ema(name: str, value: Column, alpha: float) -> Column:
            return coalesce(state[name] + alpha * (value - state[name]), value)

        price_change = row["move"]
        emas = {
            fast_ema_col: update_ema(fast_ema_col, row["price"], 2 / (FAST_ROWS + 1)),
            slow_ema_col: update_ema(slow_ema_col, row["price"], 2 / (SLOW_ROWS + 1)),
            "gain": update_ema(
                "gain", (F.abs(price_change) + price_change) / 2, 1 / RSI_PERIOD
            ),
            "loss": update_ema(
                "loss", (F.abs(price_change) - price_change) / 2, 1 / RSI_PERIOD
            ),
        }
        macd = emas[fast_ema_col] - emas[slow_ema_col]
        return emas | {
            "macd_signal": update_ema("macd_signal", macd, 2 / (SIGNAL_ROWS + 1))
        }

    rsi = 100 * try_divide("gain", col("gain") + col("loss"))
    return series.recur(windowed_df, update_state).select(
        *series.keys,
        series.day,
        fast_ema_col,
        slow_ema_col,
        (col(fast_ema_col) - col(slow_ema_col)).alias("macd"),
        "macd_signal",
        when(col("has_history"), rsi).alias(f"rsi_{RSI_PERIOD}"),
        "band_mid",
        "band_upper",
        "band_lower",
    )
