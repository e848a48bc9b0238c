"""DuckDB reference queries for the forecast jobs that do not train a model."""

from tabseries.plans.coins.features_sql import (
    COIN_FEATURE_TABLE,
    COIN_LAG_FEATURES,
    LAG_COLUMNS,
    LAG_NAMES,
    NUMERIC_FEATURES,
)
from tabseries.plans.coins.series_sql import BY_DAY

_FEATURES = [
    *(name for name in NUMERIC_FEATURES if name not in ("price_usd", "daily_return")),
    *LAG_NAMES,
]

_SPLIT_COLUMN = """
    CASE WHEN 5 * row_number() OVER (ORDER BY price_date, coin_id) <= 4 * count(*) OVER ()
         THEN 'train' ELSE 'test' END AS split"""

_WITH_ALL_LAGS = f"""
    SELECT * FROM ({COIN_LAG_FEATURES})
    WHERE price_lag_7 IS NOT NULL AND price_target IS NOT NULL"""

COIN_TEMPORAL_SPLIT = (
    f"SELECT coin_id, price_date, {_SPLIT_COLUMN} FROM ({_WITH_ALL_LAGS})"
)

_OVER_TRAIN_ROWS = "FILTER (split = 'train') OVER ()"
_STANDARDISED = ", ".join(
    f"""(c.{name} - avg(c.{name}) {_OVER_TRAIN_ROWS})
        / CASE WHEN min(c.{name}) {_OVER_TRAIN_ROWS} = max(c.{name}) {_OVER_TRAIN_ROWS} THEN 1
               ELSE stddev_pop(c.{name}) {_OVER_TRAIN_ROWS} END AS {name}"""
    for name in _FEATURES
)

COIN_FORECAST_DATASET = f"""
    WITH complete AS (
        SELECT *, {_SPLIT_COLUMN} FROM (SELECT *, {LAG_COLUMNS} FROM ({COIN_FEATURE_TABLE}) {BY_DAY})
        WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ["price_target", *_FEATURES])})
    SELECT coin_id, price_date, split, price_target, {_STANDARDISED} FROM complete c"""

COIN_FORECAST_SCOREBOARD = f"""
    WITH scored AS ({_WITH_ALL_LAGS}),
    errors AS (
        SELECT unnest(['lag_mean', 'last_price', 'drift']) AS model, price_target,
               unnest([({" + ".join(LAG_NAMES)}) / 7, price_usd,
                       price_usd + (price_usd - price_lag_7) / 7]) - price_target AS miss
        FROM (SELECT 1) LEFT JOIN scored ON true),
    metrics AS (
        SELECT model, count(miss) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
               1 - avg(miss * miss) / nullif(var_pop(price_target), 0) AS r2,
               avg(100 * abs(miss / nullif(price_target, 0))) AS mape
        FROM errors GROUP BY model)
    SELECT *,
           round_even(100 * (1 - mape / (
               SELECT nullif(mape, 0) FROM metrics WHERE model = 'lag_mean')), 2) AS mape_gain_pct,
           row_number() OVER (ORDER BY mape NULLS LAST, rmse, model) = 1 AS is_best
    FROM metrics"""
