"""DuckDB reference queries for the coin series jobs."""

from tabseries.plans.sql_parts import finite, parse_date


def extract_amount_text(payload: str, field: str) -> str:
    json_path = f"'$.market_data.{field}.usd'"
    return f"json_extract_string(CASE WHEN json_valid({payload}) THEN {payload} END, {json_path})"


def extract_amount(payload: str, field: str) -> str:
    return finite(f"TRY_CAST({extract_amount_text(payload, field)} AS DOUBLE)")


def forward_fill_prices(daily_table: str = "coin_data") -> str:
    """Build a query that forward-fills prices and drops rows whose price is still null."""
    return f"""
        SELECT coin_id, price_date,
               last_value(d.price_usd::VARCHAR::DOUBLE IGNORE NULLS) OVER by_day AS price_usd
        FROM {daily_table} d {BY_DAY}
        QUALIFY count(d.price_usd) OVER by_day > 0"""


BY_DAY = "WINDOW by_day AS (PARTITION BY coin_id ORDER BY price_date)"

AMOUNTS = f"""
    {extract_amount("raw_json", "total_volume")} AS volume_usd,
    {extract_amount("raw_json", "market_cap")} AS market_cap_usd"""

STORED_SERIES = f"""
    SELECT coin_id, price_date, price_usd::VARCHAR::DOUBLE AS price_usd, {AMOUNTS} FROM coin_data"""

PARSED_SNAPSHOT_NAMES = rf"""
    SELECT DISTINCT *,
           regexp_extract(file_name, '(?s)^(.*)_', 1) AS coin_id,
           regexp_extract(file_name, '_(\d{{4}}-\d\d-\d\d)\.json$', 1) AS date_text,
           {parse_date("date_text")} AS price_date
    FROM coin_snapshots"""

COIN_SERIES_RANGE = f"""{STORED_SERIES}
    WHERE coin_id IN ('zorvatt', 'quillmark', 'ombrelix')
      AND price_date BETWEEN '2020-01-01' AND '2020-03-31'"""

COIN_SERIES_TRAILING = (
    f"{STORED_SERIES} QUALIFY price_date >= max(price_date) OVER () - 30"
)

COIN_LATEST_ROWS = f"""
    SELECT coin_id, price_date,
           (row_number() OVER (PARTITION BY coin_id ORDER BY price_date DESC))::INT AS recency,
           price_usd, {extract_amount("raw_json", "market_cap")} AS market_cap_usd
    FROM coin_data QUALIFY recency <= 10"""

COIN_KEY_LOOKUP = f"""
    WITH requests AS (
        SELECT DISTINCT coin_id, price_date FROM ({PARSED_SNAPSHOT_NAMES})
        WHERE length(coin_id) BETWEEN 1 AND 50 AND price_date IS NOT NULL)
    SELECT r.coin_id, r.price_date, count(*) FILTER (d.price_date = r.price_date) > 0 AS found,
           max(d.price_usd) FILTER (d.price_date = r.price_date) AS price_usd,
           count(d.price_usd)::INT AS month_records, min(d.price_usd) AS month_min_price,
           max(d.price_usd) AS month_max_price
    FROM requests r LEFT JOIN coin_data d
      ON r.coin_id = d.coin_id AND last_day(r.price_date) = last_day(d.price_date)
    GROUP BY r.coin_id, r.price_date"""

COIN_SERIES_PREPARE = f"""
    SELECT coin_id, price_date, last_value(s.price_usd IGNORE NULLS) OVER by_day AS price_usd,
           coalesce(
               last_value(s.volume_usd IGNORE NULLS) OVER by_day,
               first_value(s.volume_usd IGNORE NULLS)
                   OVER (by_day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS volume_usd,
           market_cap_usd
    FROM ({STORED_SERIES}) s {BY_DAY}
    QUALIFY count(s.price_usd) OVER by_day > 0"""

COIN_PRICE_CHANGES = f"""
    SELECT coin_id, price_date,
           f.price_usd / nullif(lag(f.price_usd) OVER by_day, 0) - 1 AS daily_return,
           f.price_usd / nullif(lag(f.price_usd, 7) OVER by_day, 0) - 1 AS price_change_7d
    FROM coin_data LEFT JOIN ({forward_fill_prices()}) f USING (coin_id, price_date) {BY_DAY}"""

COIN_REBASED_INDEX = f"""
    SELECT coin_id, price_date,
           100 * price_usd / nullif(first_value(price_usd) OVER by_day, 0) AS normalized_price
    FROM ({forward_fill_prices()}) {BY_DAY}"""
