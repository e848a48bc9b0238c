"""DuckDB SQL fragments shared by the reference queries of several datasets."""

from __future__ import annotations

from collections.abc import Iterable


def quoted_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{value}'" for value in values)


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_decimal(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)')"
        f" THEN TRY_CAST({expr} AS DOUBLE) END"
    )


def parse_date(expr: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} >= '0001'"
        f" THEN TRY_CAST({expr} AS DATE) END"
    )


def quartiles(expr: str) -> str:
    return f"""
        quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median,
        quantile_cont({expr}, 0.75) AS q3"""


def summary_stats(expr: str) -> str:
    return f"""
        avg({expr}) AS mean, stddev_samp({expr}) AS std, min({expr}) AS min,
        {quartiles(expr)}, max({expr}) AS max"""


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation over rows where both values are non-null."""
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""
        count(*) {non_null_filter} AS n,
        CASE WHEN count(DISTINCT {x}) {non_null_filter} > 1 AND count(DISTINCT {y}) {non_null_filter} > 1
             THEN corr({x}, {y}) END AS correlation"""


def box_plot(source_query: str, group_by: str) -> str:
    """Build SQL for per-group box plot statistics of column `x` in `source_query`."""
    return f"""
        WITH points AS (SELECT * FROM ({source_query}) WHERE isfinite(x)),
        boxes AS (SELECT {group_by}, count(*) AS n, {quartiles("x")} FROM points GROUP BY ALL)
        SELECT {group_by}, n, q1, median, q3,
               min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
               count(*) FILTER (NOT inside) AS outliers
        FROM (SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
              FROM points JOIN boxes USING ({group_by}))
        GROUP BY {group_by}, n, q1, median, q3"""


def histogram(source_query: str, bins: int) -> str:
    """Build SQL for an equal-width histogram of column `x` in `source_query`, per `measure`."""
    return f"""
        WITH points AS ({source_query}),
        ranges AS (
            SELECT measure, min(x) AS low, max(x) AS high, avg(x) AS mean FROM points GROUP BY ALL),
        binned AS (
            SELECT measure, x, CASE WHEN low = high THEN 0
                ELSE least(floor({bins} * (x - low) / (high - low)), {bins - 1}) END::INT AS bin
            FROM points JOIN ranges USING (measure)),
        slots AS (SELECT *, unnest(range({bins}))::INT AS bin FROM ranges)
        SELECT measure, bin, low + bin * (high - low) / {bins} AS bin_from,
               low + (bin + 1) * (high - low) / {bins} AS bin_to, count(x) AS n, mean
        FROM slots LEFT JOIN binned USING (measure, bin)
        GROUP BY ALL"""
