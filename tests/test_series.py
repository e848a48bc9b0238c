from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, var_samp

from tabseries.operators.drawdowns import (
    RiskThresholds,
    monthly_risk,
    rebounds,
    with_risk_label,
)
from tabseries.operators.series import Series, build_date_grid, find_missing_days
from tests.support import assert_rows

SERIES = Series(("key",), "day")


@pytest.fixture
def series(table):
    """Return a DataFrame factory that builds one daily time series per keyword argument."""

    def build_df(start_date=date(2020, 1, 1), **values_by_key):
        rows = [
            (key, start_date + timedelta(day_offset), value)
            for key, values in values_by_key.items()
            for day_offset, value in enumerate(values)
        ]
        return table("key string, day date, x double", reversed(rows))

    return build_df


def collect_column_values(df, expression):
    return [
        row[2]
        for row in df.select("key", "day", expression).orderBy("key", "day").collect()
    ]


@given(
    st.lists(st.one_of(st.none(), *[st.integers(1, 99)] * 4), min_size=1, max_size=25)
)
def test_fills_and_rolling_statistics_match_pandas(series, values):
    x = pd.Series(values, dtype=float)
    cases = [
        (SERIES.fill_forward("x"), x.ffill()),
        (SERIES.fill_backward("x"), x.bfill()),
        (SERIES.fill_both_ways("x"), x.ffill().bfill()),
        (SERIES.trend("x", 3, "pct_change"), x / x.shift(2) - 1),
        (SERIES.rolling(var_samp, "x", 3), x.rolling(3).var()),
        (
            SERIES.slope("x", 3),
            x.rolling(3).apply(lambda w: np.polyfit(range(3), w, 1)[0]),
        ),
        (
            SERIES.slope("x", 4),
            x.rolling(4).apply(lambda w: np.polyfit(range(4), w, 1)[0]),
        ),
    ]
    actual = collect_column_values(
        series(a=values, b=[1000]), array(*(column for column, _ in cases))
    )
    expected = np.column_stack([column for _, column in cases])
    np.testing.assert_allclose(np.array(actual[:-1], dtype=float), expected, atol=1e-8)


def test_constant_series_has_exactly_zero_slope_and_variance(series):
    df = series(a=[0.1] * 8)
    assert collect_column_values(df, SERIES.slope("x", 8)) == [*[None] * 7, 0]
    assert collect_column_values(df, SERIES.rolling(var_samp, "x", 8)) == [
        *[None] * 7,
        0,
    ]


def test_change_and_rebased_return_null_for_zero_base(series):
    df = series(a=[0, 5, 10])
    assert collect_column_values(df, SERIES.change("x")) == [None, None, 1]
    assert collect_column_values(df, SERIES.rebased("x")) == [None] * 3


def test_single_series_works_without_partition_keys(series):
    assert collect_column_values(series(a=[1, 2]), Series((), "day").change("x")) == [
        None,
        1,
    ]


def test_trend_rejects_unknown_method():
    with pytest.raises(ValueError, match="median"):
        SERIES.trend("x", 8, "median")


def test_risk_levels(series):
    df = series(high=[100, 70, 45], medium=[100, 90, 76.5], low=[100, 99, 98])
    risk_df = monthly_risk(df, SERIES, "x").select("key", "risk_type")
    assert_rows(
        risk_df, [("high", "High Risk"), ("medium", "Medium Risk"), ("low", "Low Risk")]
    )
    strict_df = monthly_risk(df, SERIES, "x", RiskThresholds(high=0.2, medium=0.01))
    assert_rows(
        strict_df.select("risk_type").distinct(), [("High Risk",), ("Medium Risk",)]
    )


def test_consecutive_drops_are_not_compounded_across_months(series):
    df = series(start_date=date(2020, 1, 30), a=[100, 70, 40])
    assert (
        collect_column_values(with_risk_label(df, SERIES, "x"), "risk_type")
        == ["Low Risk"] * 3
    )
    uncompounded_df = with_risk_label(df, SERIES, "x", compounded=False)
    assert collect_column_values(uncompounded_df, "risk_type") == [
        "Medium Risk",
        "Medium Risk",
        "Low Risk",
    ]


def test_rebounds_require_strict_decreases_and_skip_null_prices(series):
    df = series(
        a=[11, 10, 9, None, 8, 5, None, 6], b=[10, 9, 9, 8, 9], c=[3, 2, 1, 0, 1]
    )
    assert_rows(
        rebounds(df, SERIES, "x").select("key", "rise"), [("a", 0.2), ("c", None)]
    )


def test_find_missing_days_matches_date_grid_anti_join(series, table):
    df = series(a=[1, None], other=[1])
    keys_df = table("key string", [("a",), ("b",), ("b",)])
    missing_df = find_missing_days(keys_df, df, SERIES, "2019-12-31", "2020-01-02")
    grid_df = build_date_grid(keys_df, "day", "2019-12-31", "2020-01-02")
    assert grid_df.count() == 6
    assert_rows(missing_df, grid_df.join(df, ["key", "day"], "anti").collect())
