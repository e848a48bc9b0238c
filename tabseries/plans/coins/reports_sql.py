"""DuckDB reference queries for the coin reports."""

from tabseries.plans.coins.features_sql import (
    COIN_FEATURE_TABLE,
    risk_label,
    with_drops,
)
from tabseries.plans.coins.loading_sql import COIN_SNAPSHOT_INGEST
from tabseries.plans.coins.series_sql import BY_DAY, STORED_SERIES, forward_fill_prices
from tabseries.plans.sql_parts import summary_stats


def _monthly_risk(daily_table: str) -> str:
    return f"""
        SELECT coin_id, month_start, count(*)::INT AS days, max(pair_drop) AS worst_pair_drop,
               max(-daily_return) AS worst_day_drop, {risk_label("max(pair_drop)")} AS risk_type,
               {risk_label("if(count(*) > 1, max(-daily_return), NULL)")} AS risk_type_single
        FROM ({with_drops(forward_fill_prices(daily_table))}) GROUP BY coin_id, month_start"""


COIN_MONTHLY_REPORT = """
    SELECT coin_id, make_date(year(price_date), month(price_date), 1) AS month_start,
           avg(price_usd) AS avg_price, min(price_usd) AS min_price, max(price_usd) AS max_price,
           count(price_usd) AS num_days
    FROM coin_data GROUP BY ALL HAVING num_days > 0"""

_REBOUND_CTES = f"""
    WITH moves AS (
        SELECT *, price_usd < lag(price_usd) OVER by_day AS fell,
               lead(price_usd) OVER by_day - price_usd AS next_move
        FROM coin_data WHERE price_usd IS NOT NULL {BY_DAY}),
    turns AS (
        SELECT * FROM moves {BY_DAY}
        QUALIFY sum(fell::INT) OVER (by_day ROWS 2 PRECEDING) = 3 AND next_move > 0)"""

COIN_DROP_RECOVERY = f"""{_REBOUND_CTES},
    latest AS (
        SELECT coin_id, arg_max_null(market_cap_usd, price_date) AS current_market_cap_usd
        FROM ({STORED_SERIES}) GROUP BY coin_id)
    SELECT coin_id,
           avg(100 * next_move / nullif(price_usd, 0))::DECIMAL(38, 9)::DECIMAL(30, 2)
               AS avg_increase_pct,
           count(*) AS num_recovery_events, current_market_cap_usd
    FROM turns JOIN latest USING (coin_id) GROUP BY ALL"""

COIN_LOADED_STORE_STUDY = f"""
    WITH loaded AS MATERIALIZED ({COIN_SNAPSHOT_INGEST})
    SELECT * FROM (
        WITH coin_data AS (FROM loaded),
        last_days AS (
            SELECT *, date_trunc('month', price_date)::DATE AS month_start
            FROM ({COIN_FEATURE_TABLE})
            QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id, month_start)),
        events AS ({_REBOUND_CTES}
            SELECT coin_id, date_trunc('month', price_date)::DATE AS month_start, count(*) AS n
            FROM turns GROUP BY ALL)
        SELECT coin_id, month_start, avg_price, num_days, price_date AS last_date, risk_type,
               price_trend_7d, price_var_7d, volume_7d_avg, market_cap_usd,
               coalesce(n, 0) AS num_recovery_events
        FROM ({COIN_MONTHLY_REPORT})
        JOIN last_days USING (coin_id, month_start)
        LEFT JOIN events USING (coin_id, month_start))"""

COIN_MONTHLY_RISK = _monthly_risk("coin_data")

COIN_RISK_DISTRIBUTION = f"""
    SELECT coin_id, count(*) FILTER (risk_type = 'High Risk') AS high_risk_days,
           count(*) FILTER (risk_type = 'Medium Risk') AS medium_risk_days,
           count(*) FILTER (risk_type = 'Low Risk') AS low_risk_days
    FROM ({COIN_FEATURE_TABLE}) GROUP BY coin_id"""

COIN_INGEST_RISK_CHANGES = f"""
    SELECT coin_id, month_start, b.risk_type AS risk_before, a.risk_type AS risk_after
    FROM ({COIN_MONTHLY_RISK}) b
    FULL JOIN ({_monthly_risk(f"({COIN_SNAPSHOT_INGEST})")}) a USING (coin_id, month_start)
    WHERE a.risk_type IS DISTINCT FROM b.risk_type"""

COIN_QUALITY_SUMMARY = f"""
    SELECT coin_id, count(*) AS records, min(price_date) AS first_date,
           max(price_date) AS last_date, count(*) - count(price_usd) AS null_prices,
           count(*) - count(volume_usd) AS null_volumes,
           count(*) - count(market_cap_usd) AS null_market_caps, {summary_stats("price_usd")}
    FROM ({STORED_SERIES}) GROUP BY coin_id"""

COIN_TREND_SUMMARY = f"""
    SELECT coin_id, measure, count(x) AS n, {summary_stats("x")}
    FROM (SELECT coin_id, unnest(['price_trend_7d', 'price_var_7d']) AS measure,
                 unnest([price_trend_7d, price_var_7d]) AS x
          FROM ({COIN_FEATURE_TABLE}))
    GROUP BY coin_id, measure"""
