"""DuckDB reference queries for the coin loading jobs."""

from tabseries.plans.coins.series_sql import (
    AMOUNTS,
    PARSED_SNAPSHOT_NAMES,
    extract_amount,
    extract_amount_text,
)

# DuckDB's parser accepts trailing commas and non-finite literals, which are not valid JSON.
_IS_OBJECT = r"""
    json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')"""

# DuckDB parses unquoted numbers as doubles, so quote them first to preserve precision.
_PRICE_TEXT = extract_amount_text(
    r"""regexp_replace(payload, '("usd"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')""",
    "current_price",
)

CHECKED_SNAPSHOTS = f"""
    WITH staged AS (
        SELECT *, CASE WHEN coin_id = '' OR date_text = '' THEN 'bad_name'
                       WHEN price_date IS NULL THEN 'bad_date'
                       WHEN length(coin_id) > 50 THEN 'coin_too_long'
                       WHEN NOT coalesce({_IS_OBJECT}, false) THEN 'bad_payload' END AS reason
        FROM ({PARSED_SNAPSHOT_NAMES})),
    winners AS (
        SELECT *, TRY_CAST({_PRICE_TEXT} AS DECIMAL(20, 8)) AS price_usd,
               min(fetched_at) OVER same_day AS first_fetched_at
        FROM staged WHERE reason IS NULL
        WINDOW same_day AS (PARTITION BY coin_id, price_date)
        QUALIFY row_number() OVER (same_day ORDER BY fetched_at DESC, snapshot_id DESC) = 1)"""


def _monthly_aggregates(daily_table: str) -> str:
    """Build the monthly price aggregation query.

    The mean is rounded with integer arithmetic because DuckDB divides decimals as floats.
    """
    return f"""
        SELECT coin_id, year, month, max_price, min_price,
               (sign(units) * ((2 * abs(units) + n) // (2 * n)) * 0.00000001)::DECIMAL(20, 8)
                   AS avg_price,
               n::INT AS num_records
        FROM (SELECT coin_id, year(price_date)::INT AS year, month(price_date)::INT AS month,
                     max(price_usd) AS max_price, min(price_usd) AS min_price,
                     (sum(price_usd) * 100000000)::HUGEINT AS units, count(price_usd) AS n
              FROM {daily_table} GROUP BY ALL)"""


def _coin_date_grid(start: str, end: str) -> str:
    return f"""
        SELECT coin_id,
               unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY))::DATE
                   AS price_date
        FROM (SELECT DISTINCT coin_id FROM coin_data)"""


def _format_iso_timestamp(col_name: str) -> str:
    return f"replace(strftime({col_name}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS {col_name}"


COIN_STORE_BOOTSTRAP = _monthly_aggregates("coin_data")

COIN_SNAPSHOT_INGEST = f"""{CHECKED_SNAPSHOTS}
    SELECT * EXCLUDE (id) FROM coin_data ANTI JOIN winners USING (coin_id, price_date)
    UNION ALL
    SELECT coin_id, price_date, w.price_usd, payload,
           CASE WHEN id IS NULL THEN first_fetched_at ELSE created_at END, fetched_at
    FROM winners w LEFT JOIN coin_data USING (coin_id, price_date)"""

COIN_STREAM_INGEST = _monthly_aggregates(f"({COIN_SNAPSHOT_INGEST})")

COIN_MONTHLY_REFRESH = f"""{CHECKED_SNAPSHOTS}
    SELECT * FROM ({COIN_STREAM_INGEST}) m SEMI JOIN winners w
      ON m.coin_id = w.coin_id AND m.year = year(price_date) AND m.month = month(price_date)"""

COIN_NAMED_TABLES_QUERY = f"""
    SELECT d.coin_id, price_date, price_usd, {extract_amount("raw_json", "market_cap")} AS market_cap_usd,
           num_records, min_price, max_price, avg_price
    FROM ({COIN_SNAPSHOT_INGEST}) d JOIN ({COIN_STREAM_INGEST}) m
      ON m.coin_id = d.coin_id AND m.year = year(price_date) AND m.month = month(price_date)"""

COIN_BULK_BACKFILL = f"""{CHECKED_SNAPSHOTS}
    SELECT coin_id, price_date,
           CASE WHEN id IS NOT NULL THEN 'skipped' WHEN snapshot_id IS NOT NULL THEN 'loaded'
                ELSE 'failed' END AS status,
           CASE WHEN id IS NOT NULL THEN d.price_usd ELSE w.price_usd END AS price_usd
    FROM ({_coin_date_grid("2020-03-01", "2020-04-30")})
    LEFT JOIN coin_data d USING (coin_id, price_date)
    LEFT JOIN winners w USING (coin_id, price_date)"""

COIN_BACKFILL_PLAN = f"""
    SELECT * FROM (
        SELECT *, coin_id || '_' || price_date || '.json' AS file_name,
               strftime(price_date, '%d-%m-%Y') AS request_date
        FROM ({_coin_date_grid("2019-10-01", "2020-05-10")}))
    ANTI JOIN coin_data USING (coin_id, price_date)
    ANTI JOIN coin_snapshots USING (file_name)"""

COIN_SNAPSHOT_REJECTS = f"""{CHECKED_SNAPSHOTS}
    SELECT snapshot_id, file_name, reason FROM staged WHERE reason IS NOT NULL"""

COIN_CONSTRAINT_REPORT = f"""{CHECKED_SNAPSHOTS},
    keyed AS (SELECT * FROM staged WHERE coin_id <> '' AND price_date IS NOT NULL)
    SELECT *, (SELECT count(*) FROM staged) AS checked FROM (
        SELECT 'coin_missing' AS rule, count(*) AS violations FROM staged WHERE coin_id = ''
        UNION ALL SELECT 'coin_too_long', count(*) FROM staged WHERE length(coin_id) > 50
        UNION ALL SELECT 'date_missing', count(*) FROM staged WHERE price_date IS NULL
        UNION ALL SELECT 'payload_missing', count(*) FROM staged WHERE payload IS NULL
        UNION ALL SELECT 'key_repeated', count(*) - count(DISTINCT (coin_id, price_date)) FROM keyed
        UNION ALL SELECT 'key_stored', count(*)
                  FROM keyed SEMI JOIN coin_data USING (coin_id, price_date))"""

COIN_SNAPSHOT_KEEP_FIRST = """
    SELECT file_name, snapshot_id, fetched_at, count(*) OVER same_name - 1 AS duplicates_removed
    FROM coin_snapshots WINDOW same_name AS (PARTITION BY file_name)
    QUALIFY row_number() OVER (same_name ORDER BY fetched_at, snapshot_id) = 1"""

COIN_SNAPSHOT_ARCHIVE = f"""{CHECKED_SNAPSHOTS}
    SELECT coin_id, price_date, snapshot_id, payload FROM winners"""

COIN_STREAM_LATEST_QUOTE = f"""{CHECKED_SNAPSHOTS}
    SELECT coin_id, price_date, snapshot_id, {extract_amount("payload", "current_price")} AS price_usd,
           {extract_amount("payload", "market_cap")} AS market_cap_usd
    FROM winners QUALIFY price_date = max(price_date) OVER (PARTITION BY coin_id)"""

COIN_RECORD_EXPORT = f"""
    SELECT id, coin_id, price_date::VARCHAR AS date, price_usd::VARCHAR::DOUBLE AS price_usd,
           {_format_iso_timestamp("created_at")}, {_format_iso_timestamp("updated_at")}
    FROM coin_data"""

COIN_MONTHLY_EXPORT = f"""
    SELECT coin_id, year, month, max_price::DOUBLE AS max_price, min_price::DOUBLE AS min_price,
           avg_price::DOUBLE AS avg_price, num_records,
           {_format_iso_timestamp("created_at")}, {_format_iso_timestamp("updated_at")}
    FROM ({COIN_STORE_BOOTSTRAP}) JOIN (
        SELECT coin_id, year(price_date)::INT AS year, month(price_date)::INT AS month,
               min(created_at) AS created_at, max(updated_at) AS updated_at
        FROM coin_data GROUP BY ALL) USING (coin_id, year, month)"""

COIN_DATABASE_SCAN = (
    f"SELECT id, coin_id, price_date, price_usd, {AMOUNTS} FROM coin_data"
)
