"""DuckDB reference queries for the opinion poll jobs."""

from tabseries.plans.sql_parts import box_plot

_QUESTIONS = ("environment", "law_enforcement", "drugs")
_TEXT_COLUMNS = (
    "labor_status",
    "self_employed",
    "marital_status",
    "degree",
    *_QUESTIONS,
)
_OPINIONS = "['TOO LITTLE', 'ABOUT RIGHT', 'TOO MUCH']"
_DEGREES = "['HIGH SCHOOL', 'COLLEGE/UNIVERSITY']"

_CLEAN_OPINIONS = ", ".join(
    f"CASE WHEN list_contains({_OPINIONS}, {name}) THEN {name} END AS {name}_clean"
    for name in _QUESTIONS
)
_OPINION_ORDERS = ", ".join(
    f"list_position({_OPINIONS}, {name}) - 1 AS {name}_order" for name in _QUESTIONS
)

SURVEY_RECODE_STUDY = f"""
    SELECT response_id,
           CASE WHEN labor_status IN ('UNEMPL, LAID OFF', 'TEMP NOT WORKING') THEN 'UNEMPLOYED'
                WHEN labor_status IN ('WORKING FULLTIME', 'WORKING PARTTIME') THEN 'EMPLOYED'
                ELSE labor_status END AS labor_status_clean,
           CASE WHEN degree IN ('LT HIGH SCHOOL', 'HIGH SCHOOL') THEN 'HIGH SCHOOL'
                WHEN degree IN ('JUNIOR COLLEGE', 'BACHELOR', 'GRADUATE', 'COLLEGE/UNIVERSITY')
                THEN 'COLLEGE/UNIVERSITY' END AS degree_clean,
           {_CLEAN_OPINIONS},
           CASE WHEN survey_year BETWEEN 1971 AND 2019 THEN survey_year // 10 || '0s' END AS decade,
           list_position({_DEGREES}, degree_clean) - 1 AS degree_order,
           {_OPINION_ORDERS}
    FROM survey_responses"""

_CLEANED = (
    f"SELECT * FROM survey_responses JOIN ({SURVEY_RECODE_STUDY}) USING (response_id)"
)

_LEVEL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {name} AS level, count(*) AS n "
    f"FROM survey_responses WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in _TEXT_COLUMNS
)
_COLUMN_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count({name}) AS non_null_count, "
    f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS levels "
    "FROM survey_responses"
    for name in _TEXT_COLUMNS
)

SURVEY_CATEGORY_PROFILE = f"""
    SELECT * FROM ({_COLUMN_COUNTS}) LEFT JOIN (
        SELECT column_name, level AS top_level, n AS top_count FROM ({_LEVEL_COUNTS})
        QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) = 1
    ) USING (column_name)"""

SURVEY_LEVEL_SHARES = f"""
    SELECT column_name, level,
           (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT AS level_index,
           n, n / sum(n) OVER (PARTITION BY column_name) AS share
    FROM ({_LEVEL_COUNTS})"""

_CODES = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::INT AS {name}_encoded"
    for name in ("labor_status", "marital_status", "degree")
)

SURVEY_LABEL_ENCODE = f"SELECT response_id, {_CODES} FROM survey_responses"

SURVEY_HOUSEHOLD_BY_DECADE = f"""
    SELECT decade, count(household_size) AS n, avg(household_size) AS mean_household_size
    FROM (SELECT unnest(['1970s', '1980s', '1990s', '2000s', '2010s']) AS decade)
    LEFT JOIN (SELECT * FROM ({_CLEANED}) WHERE isfinite(household_size)) USING (decade)
    GROUP BY decade"""

SURVEY_AGE_BOX = box_plot(
    f"SELECT labor_status_clean, age AS x FROM ({_CLEANED})", "labor_status_clean"
)

SURVEY_OPINION_MOSAIC = f"""
    WITH cells AS (
        SELECT degree_clean, opinion, count(response_id) AS n
        FROM (SELECT *, unnest({_OPINIONS}) AS opinion
              FROM (SELECT unnest({_DEGREES}) AS degree_clean))
        LEFT JOIN (SELECT *, law_enforcement_clean AS opinion FROM ({_CLEANED}))
        USING (degree_clean, opinion)
        GROUP BY ALL)
    SELECT *, sum(n) OVER same_degree / nullif(sum(n) OVER (), 0) AS degree_share,
           n / nullif(sum(n) OVER same_degree, 0) AS opinion_share,
           n / nullif(sum(n) OVER (), 0) AS joint_share
    FROM cells WINDOW same_degree AS (PARTITION BY degree_clean)"""

SURVEY_MARITAL_SHARES = """
    WITH used AS (
        SELECT * FROM survey_responses
        WHERE survey_year IS NOT NULL AND marital_status IS NOT NULL),
    grid AS (
        SELECT survey_year, unnest((SELECT list(DISTINCT marital_status) FROM used)) AS status
        FROM (SELECT DISTINCT survey_year FROM used))
    SELECT g.survey_year, status AS marital_status, count(response_id) AS n,
           n / sum(n) OVER (PARTITION BY g.survey_year) AS proportion
    FROM grid g LEFT JOIN used u ON g.survey_year = u.survey_year AND status = u.marital_status
    GROUP BY g.survey_year, status"""
