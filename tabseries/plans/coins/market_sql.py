"""DuckDB reference query for the market comovement job."""

from tabseries.plans.coins.features_sql import COIN_FEATURE_TABLE
from tabseries.plans.sql_parts import correlation

COIN_MARKET_COMOVEMENT = f"""
    WITH days AS MATERIALIZED (
        SELECT coin_id, price_date, daily_return,
               sum(market_cap_usd) OVER (PARTITION BY price_date) AS total_market_cap,
               100 * market_cap_usd / nullif(total_market_cap, 0) AS dominance_pct
        FROM ({COIN_FEATURE_TABLE})),
    beside_lead AS (
        SELECT d.*, l.dominance_pct AS lead_dominance_pct, l.daily_return AS lead_return
        FROM days d LEFT JOIN days l ON l.price_date = d.price_date AND l.coin_id = 'zorvatt'),
    windows AS (
        SELECT d.coin_id, d.price_date, {correlation("e.daily_return", "e.lead_return")}
        FROM days d JOIN beside_lead e
          ON e.coin_id = d.coin_id AND d.price_date - e.price_date BETWEEN 0 AND 29
        GROUP BY ALL)
    SELECT coin_id, price_date, total_market_cap, dominance_pct, lead_dominance_pct,
           n::INT AS paired_days, correlation AS lead_correlation
    FROM beside_lead JOIN windows USING (coin_id, price_date)"""
