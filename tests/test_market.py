"""Tests for cross-coin market features and per-coin autoregressive forecasts."""

from datetime import date, timedelta

import numpy as np
import pytest

from tabseries.operators.autoregression import autoregressive_forecast
from tabseries.plans.coins import market
from tabseries.plans.coins.series import COIN_SERIES
from tabseries.plans.coins.series_sql import forward_fill_prices
from tests.support import assert_rows, connect_duckdb, count_shuffles


def day(offset):
    return date(2020, 1, 1) + timedelta(offset)


def reference_forecasts(prices, lags, horizon):
    """Return one series' training row count and forecasts, using an explicit design matrix."""
    diffs = list(np.diff(prices))
    design_matrix = np.array(
        [[1, *diffs[i - lags : i]] for i in range(lags, len(diffs))]
    )
    if len(design_matrix) < 30 or np.linalg.matrix_rank(design_matrix) <= lags:
        return len(design_matrix), [None] * horizon
    coefficients = np.linalg.lstsq(design_matrix, diffs[lags:])[0]
    for _ in range(horizon):
        diffs.append(np.dot([1, *diffs[-lags:]], coefficients))
    return len(design_matrix), (prices[-1] + np.cumsum(diffs[-horizon:])).tolist()


@pytest.mark.parametrize(
    "tables, lags, horizon", [("medium_dir", 7, 7), ("awkward_dir", 2, 9)]
)
def test_forecast_matches_least_squares_per_coin(request, spark, tables, lags, horizon):
    data_dir = request.getfixturevalue(tables)
    series_sql = f"""
        SELECT coin_id, max(price_date), list(price_usd ORDER BY price_date)
        FROM ({forward_fill_prices()}) GROUP BY coin_id"""
    expected = []
    for coin, last_date, prices in (
        connect_duckdb(data_dir).execute(series_sql).fetchall()
    ):
        n_train_rows, forecasts = reference_forecasts(prices, lags, horizon)
        for step, forecast in enumerate(forecasts, start=1):
            expected.append((coin, step, last_date, prices[-1], n_train_rows, forecast))
    result_df = market.coin_autoregressive_outlook(
        spark, data_dir, lags=lags, horizon=horizon
    )
    assert count_shuffles(result_df) == 1
    assert_rows(result_df, expected)
    assert {row[-1] is None for row in expected} == {True, False}


def test_series_without_unique_fit_get_null_forecasts_without_affecting_others(table):
    decaying_prices = [100 * 0.9**step for step in range(32)]
    series = {
        "fitted": decaying_prices,
        "one row short": decaying_prices[:31],
        "one row": [1.0],
        "zero": [0.0] * 40,
        "straight": [1000 + 0.1 * step for step in range(40)],
        "infinite": [*decaying_prices, float("inf")],
    }
    rows = [
        (coin, day(n), price) for coin in series for n, price in enumerate(series[coin])
    ]
    ddl = "coin_id string, price_date date, price double"
    result_df = autoregressive_forecast(
        table(ddl, rows[::-1]), COIN_SERIES, "price", 1, 1
    )
    expected = dict.fromkeys(series) | {"fitted": 100 * 0.9**32}
    assert_rows(result_df.select("coin_id", "forecast"), expected.items())
    assert autoregressive_forecast(table(ddl, []), COIN_SERIES, "price", 1, 1).isEmpty()


def test_rolling_correlation_uses_calendar_days_and_custom_benchmark_coin(table):
    rows = [
        ("lead", day(n), price, 30.0)
        for n, price in enumerate([1.0, 2.0, 2.0, 6.0, 6.0])
    ]
    rows += [
        ("b", day(n), price, 10.0)
        for n, price in [(0, 4.0), (1, 2.0), (2, 2.0), (4, 2.0)]
    ]
    rows += [("b", day(9), 1.0, 0.0), ("b", day(10), 1.0, None)]
    ddl = "coin_id string, price_date date, price_usd double, market_cap_usd double"
    features_df = market.market_features(table(ddl, rows), "lead", days=3).filter(
        "coin_id = 'b'"
    )
    assert_rows(
        features_df.drop("coin_id"),
        [
            (day(0), 40.0, 25.0, 75.0, 0, None),
            (day(1), 40.0, 25.0, 75.0, 1, None),
            (day(2), 40.0, 25.0, 75.0, 2, -1.0),
            (day(4), 40.0, 25.0, 75.0, 2, None),
            (day(9), 0.0, None, None, 0, None),
            (day(10), None, None, None, 0, None),
        ],
    )
