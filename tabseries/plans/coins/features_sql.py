"""DuckDB reference queries for the coin feature jobs."""

from tabseries.plans.coins.series_sql import (
    BY_DAY,
    COIN_SERIES_PREPARE,
    forward_fill_prices,
)
from tabseries.plans.sql_parts import correlation, quoted_list

NUMERIC_FEATURES = """
    price_usd volume_usd market_cap_usd daily_return price_trend_7d price_var_7d volume_7d_avg
    volume_ratio volume_trend day_of_week is_weekend week_of_year month quarter""".split()

LAG_NAMES = [f"price_lag_{offset}" for offset in range(1, 8)]

LAG_COLUMNS = ", ".join(
    [
        *(
            f"lag(price_usd, {n}) OVER by_day AS {name}"
            for n, name in enumerate(LAG_NAMES, 1)
        ),
        "lead(price_usd) OVER by_day AS price_target",
    ]
)


def risk_label(drop_expr: str) -> str:
    return f"""
        CASE WHEN {drop_expr} >= 0.5 THEN 'High Risk' WHEN {drop_expr} >= 0.2 THEN 'Medium Risk'
             ELSE 'Low Risk' END"""


def with_drops(prices_sql: str) -> str:
    """Return SQL that adds the row number, month, daily return and `pair_drop`.

    `pair_drop` is the compounded price drop over the current and next row in the same month.
    """
    return f"""
        SELECT *, 1 - (1 + daily_return) * (1 + lead(daily_return) OVER (
            PARTITION BY coin_id, month_start ORDER BY price_date)) AS pair_drop
        FROM (SELECT *, row_number() OVER by_day AS step,
                     date_trunc('month', price_date)::DATE AS month_start,
                     price_usd / nullif(lag(price_usd) OVER by_day, 0) - 1 AS daily_return
              FROM ({prices_sql}) {BY_DAY})"""


def _rolling(agg_func: str, expr: str, num_rows: int, *extra_args: str) -> str:
    frame = f"OVER (by_day ROWS {num_rows - 1} PRECEDING)"
    arguments = ", ".join([expr, *extra_args])
    return f"CASE WHEN count({expr}) {frame} = {num_rows} THEN {agg_func}({arguments}) {frame} END"


COIN_FEATURE_TABLE = f"""
    SELECT coin_id, price_date, price_usd, volume_usd, market_cap_usd, daily_return,
           {risk_label("max(pair_drop) OVER (PARTITION BY coin_id, month_start)")} AS risk_type,
           {_rolling("regr_slope", "price_usd", 8, "step")} AS price_trend_7d,
           {_rolling("var_samp", "price_usd", 8)} AS price_var_7d,
           {_rolling("avg", "volume_usd", 7)} AS volume_7d_avg,
           volume_usd / nullif({_rolling("avg", "volume_usd", 7)}, 0) AS volume_ratio,
           {_rolling("regr_slope", "volume_usd", 7, "step")} AS volume_trend,
           (isodow(price_date) - 1)::INT AS day_of_week,
           (isodow(price_date) > 5)::INT AS is_weekend, week(price_date)::INT AS week_of_year,
           month(price_date)::INT AS month, quarter(price_date)::INT AS quarter
    FROM ({with_drops(COIN_SERIES_PREPARE)}) {BY_DAY}"""

_STATISTICS = ", ".join(
    f"{_rolling(agg_func, 'price_usd', num_rows)} AS price_{name}_{num_rows}d"
    for num_rows in (7, 30)
    for name, agg_func in {
        "ma": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
    }.items()
)

COIN_ROLLING_STATS = (
    f"SELECT coin_id, price_date, {_STATISTICS} FROM ({forward_fill_prices()}) {BY_DAY}"
)


def _exponential_mean(expr: str, alpha: str) -> str:
    history = f"list({expr}) FILTER ({expr} IS NOT NULL) OVER by_day"
    return f"list_reduce({history}, lambda mean, x: mean + {alpha} * (x - mean))"


COIN_TRADING_INDICATORS = f"""
    WITH moves AS (
        SELECT *, price_usd - lag(price_usd) OVER by_day AS move FROM ({forward_fill_prices()}) {BY_DAY}),
    means AS (
        SELECT coin_id, price_date, row_number() OVER by_day AS step,
               {_exponential_mean("price_usd", "2 / 13")} AS ema_12,
               {_exponential_mean("price_usd", "2 / 27")} AS ema_26, ema_12 - ema_26 AS macd,
               {_exponential_mean("if(move < 0, 0, move)", "1 / 14")} AS gain,
               {_exponential_mean("if(move > 0, 0, -move)", "1 / 14")} AS loss,
               {_rolling("avg", "price_usd", 20)} AS band_mid,
               {_rolling("stddev_pop", "price_usd", 20)} AS deviation
        FROM moves {BY_DAY})
    SELECT coin_id, price_date, ema_12, ema_26, macd,
           {_exponential_mean("macd", "0.2")} AS macd_signal,
           CASE WHEN step >= 15 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi_14, band_mid,
           band_mid + 2 * deviation AS band_upper, band_mid - 2 * deviation AS band_lower
    FROM means {BY_DAY}"""

COIN_LAG_FEATURES = f"SELECT *, {LAG_COLUMNS} FROM ({forward_fill_prices()}) {BY_DAY}"

COIN_HOLIDAY_FLAGS = """
    SELECT coin_id, price_date,
           (month_day IN ('01-01', '07-04', '11-11', '12-25'))::INT AS is_us_holiday,
           (month_day IN ('01-01', '05-01', '10-01', '10-02', '10-03'))::INT AS is_china_holiday
    FROM (SELECT *, strftime(price_date, '%m-%d') AS month_day FROM coin_data)"""

COIN_ONE_HOT_ENCODE = f"""
    WITH ranked AS (
        SELECT coin_id, price_date, dense_rank() OVER (ORDER BY risk_type) - 1 AS risk,
               dense_rank() OVER (ORDER BY coin_id) - 1 AS coin
        FROM ({COIN_FEATURE_TABLE}))
    SELECT coin_id, price_date, (max(risk) OVER () + max(coin) OVER ())::INT AS width,
           list_concat(CASE WHEN risk > 0 THEN [risk - 1] ELSE [] END,
                       CASE WHEN coin > 0 THEN [max(risk) OVER () + coin - 1] ELSE [] END
           )::INT[] AS positions
    FROM ranked"""

_NAMES = f"unnest([{quoted_list(NUMERIC_FEATURES)}])"

COIN_FEATURE_CORRELATIONS = f"""
    WITH vectors AS (
        SELECT [{", ".join(NUMERIC_FEATURES)}]::DOUBLE[] AS v FROM ({COIN_FEATURE_TABLE})
        UNION ALL SELECT []),
    firsts AS (SELECT {_NAMES} AS feature_a, unnest(v) AS x, v FROM vectors),
    pairs AS (SELECT feature_a, x, {_NAMES} AS feature_b, unnest(v) AS y FROM firsts)
    SELECT feature_a, feature_b, {correlation("x", "y")} FROM pairs GROUP BY feature_a, feature_b"""

_GAP_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS present, count(*) - count({name}) AS missing"
    " FROM lagged"
    for name in [*NUMERIC_FEATURES, *LAG_NAMES, "price_target"]
)

COIN_FEATURE_GAPS = f"""
    WITH lagged AS MATERIALIZED (SELECT *, {LAG_COLUMNS} FROM ({COIN_FEATURE_TABLE}) {BY_DAY})
    SELECT *, (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS missing_rank
    FROM ({_GAP_COUNTS})"""
