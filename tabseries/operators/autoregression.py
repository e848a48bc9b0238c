"""Per-series autoregressive model fitting and forecasting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    element_at,
    greatest,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
)

from tabseries.operators.series import Series
from tabseries.session import ship_module_to_executors

MIN_FIT_ROWS = 30

ship_module_to_executors(__name__)


def autoregressive_forecast(
    df: DataFrame,
    series: Series,
    value_col: str,
    lags: int,
    horizon: int,
    min_rows: int = MIN_FIT_ROWS,
) -> DataFrame:
    """Forecast each series 1 to `horizon` steps ahead. `value_col` must not contain nulls.

    First differences are regressed on the previous `lags` differences and an intercept by least
    squares, then forecast recursively. The result has the series keys, `horizon`, `last_date`,
    `last_value`, `fit_rows` and `forecast`, which is null if there are fewer than `min_rows`
    training rows or no unique solution. Each series is collected into a single array, whose size is
    bounded by the number of dates.
    """
    if lags < 1 or horizon < 1:
        raise ValueError("lags and horizon must be at least 1")

    def forecast_batch(histories: pa.Array) -> pa.Array:
        history_arrays = histories.to_numpy(zero_copy_only=False)
        forecasts = [
            _forecast_series(values, lags, horizon, min_rows)
            for values in history_arrays
        ]
        return pa.array(forecasts, pa.list_(pa.float64()))

    row = struct(
        col(series.day).alias("day"), col(value_col).cast("double").alias("value")
    )
    history_df = df.groupBy(*series.keys).agg(
        sort_array(collect_list(row)).alias("_rows")
    )
    last_row = element_at("_rows", -1)
    forecasts_df = history_df.select(
        *series.keys,
        last_row["day"].alias("last_date"),
        last_row["value"].alias("last_value"),
        greatest(size("_rows") - 1 - lags, lit(0)).alias("fit_rows"),
        arrow_udf(forecast_batch, "array<double>")("_rows.value").alias("_forecasts"),
    )
    exploded_df = forecasts_df.select(
        "*", posexplode_outer("_forecasts").alias("_step", "forecast")
    )
    horizon_expr = (col("_step") + 1).alias("horizon")
    return exploded_df.select(
        *series.keys, horizon_expr, "last_date", "last_value", "fit_rows", "forecast"
    )


def _forecast_series(
    values: np.ndarray, lags: int, horizon: int, min_rows: int
) -> list[float | None]:
    if (
        len(values) - 1 - lags < max(min_rows, lags + 1)
        or not np.isfinite(values).all()
    ):
        return [None] * horizon
    diffs = np.diff(values)
    windows = sliding_window_view(diffs, lags + 1)
    means = windows.mean(axis=0)
    centred = windows - means
    coefficients, _, _, singular_values = np.linalg.lstsq(
        centred[:, :-1], centred[:, -1]
    )
    # Differences inherit the values' rounding error, so a linear series can appear to be full rank.
    if singular_values.min() <= np.finfo(float).eps * np.abs(values).max() * len(
        values
    ):
        return [None] * horizon
    for _ in range(horizon):
        diffs = np.append(
            diffs, means[-1] + (diffs[-lags:] - means[:-1]) @ coefficients
        )
    return (values[-1] + diffs[-horizon:].cumsum()).tolist()
