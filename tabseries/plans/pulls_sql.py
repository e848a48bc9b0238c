"""DuckDB SQL reference queries for the pull request jobs."""

from tabseries.plans.sql_parts import histogram

_TIMESTAMPED_PULLS_CTE = r"""
    WITH timed AS (
        SELECT pid, author, TRY_CAST(opened_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS opened
        FROM pulls
        WHERE opened IS NOT NULL AND opened_at >= '0001' AND regexp_full_match(
            opened_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'))"""

PULL_ACTIVITY_STUDY = f"""{_TIMESTAMPED_PULLS_CTE}
    SELECT year(opened)::INT AS year, month(opened)::INT AS month, count(*) AS file_changes,
           count(DISTINCT pid) AS pull_requests
    FROM timed JOIN pull_files USING (pid) GROUP BY ALL"""

_CONTRIBUTIONS = """
    SELECT unnest(['file_changes', 'pull_requests']) AS measure, unnest(amounts) AS x
    FROM (SELECT [count(*), count(DISTINCT pid)] AS amounts
          FROM pulls JOIN pull_files USING (pid) WHERE author IS NOT NULL GROUP BY author)"""

PULL_AUTHOR_HISTOGRAM = f"""
    SELECT measure, bin, bin_from, bin_to, n AS authors FROM ({histogram(_CONTRIBUTIONS, 50)})"""

PULL_LATEST_FILES = f"""{_TIMESTAMPED_PULLS_CTE},
    latest AS (SELECT pid FROM timed GROUP BY pid ORDER BY max(opened) DESC, pid DESC LIMIT 10)
    SELECT file_path, count(DISTINCT pid)::INT AS pull_requests
    FROM latest JOIN pull_files USING (pid) WHERE file_path IS NOT NULL GROUP BY file_path"""

PULL_FILE_EXPERTS = """
    SELECT file_path, author, count(*) AS changes,
           (row_number() OVER (PARTITION BY file_path ORDER BY count(*) DESC, author))::INT AS place
    FROM pulls JOIN pull_files USING (pid)
    WHERE author IS NOT NULL AND file_path IS NOT NULL GROUP BY file_path, author
    QUALIFY place <= 3"""

PULL_FILE_RECENT_AUTHORS = f"""{_TIMESTAMPED_PULLS_CTE},
    recent AS (
        SELECT file_path, pid
        FROM (SELECT DISTINCT * FROM pull_files WHERE file_path IS NOT NULL)
        JOIN (SELECT pid, max(opened) AS latest FROM timed GROUP BY pid) USING (pid)
        QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY latest DESC, pid DESC) <= 10)
    SELECT file_path, author, count(DISTINCT pid)::INT AS recent_requests
    FROM recent JOIN timed USING (pid) WHERE author IS NOT NULL GROUP BY ALL"""

_YEAR_COLUMNS = ", ".join(
    f"count(DISTINCT pid) FILTER (year(opened) = {year}) AS y{year}"
    for year in range(2011, 2019)
)

PULL_AUTHOR_YEAR_PIVOT = f"""{_TIMESTAMPED_PULLS_CTE}
    SELECT author, {_YEAR_COLUMNS}
    FROM timed WHERE author IS NOT NULL AND year(opened) BETWEEN 2011 AND 2018 GROUP BY author"""

PULL_FILE_AUTHOR_YEARS = f"""{_TIMESTAMPED_PULLS_CTE}
    SELECT file_path, year(opened)::INT AS year,
           count(*) FILTER (author = 'tidybot-vz') AS first_author_changes,
           count(*) FILTER (author = 'orlo-quennix') AS second_author_changes
    FROM timed JOIN pull_files USING (pid)
    WHERE author IN ('tidybot-vz', 'orlo-quennix') AND file_path IS NOT NULL GROUP BY ALL"""

EXACT_DISTINCT_COUNTS = f"""{_TIMESTAMPED_PULLS_CTE}
    SELECT year(opened)::INT AS year, count(*) AS file_changes, count(DISTINCT author) AS authors,
           count(DISTINCT file_path) AS files
    FROM timed JOIN pull_files USING (pid) GROUP BY ALL"""
