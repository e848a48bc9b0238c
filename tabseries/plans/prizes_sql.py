"""DuckDB SQL reference queries for the prize jobs."""

from tabseries.plans.sql_parts import parse_date

PRIZE_DECADE_STUDY = """
    WITH dated AS (
        SELECT *, (floor(award_year / 10) * 10)::INT AS decade FROM prize_awards),
    decades AS (
        SELECT decade,
               avg(coalesce(birth_country = 'United States of America', false)::INT) AS usa_share
        FROM dated GROUP BY decade)
    SELECT decade, category, count(*) AS awards,
           avg(coalesce(sex = 'Female', false)::INT) AS female_share, usa_share AS decade_usa_share
    FROM dated JOIN decades USING (decade)
    WHERE category IS NOT NULL GROUP BY ALL"""

PRIZE_TOP_COUNTRIES = """
    SELECT birth_country, count(*) AS awards,
           (row_number() OVER (ORDER BY count(*) DESC, birth_country))::INT AS place
    FROM prize_awards WHERE birth_country IS NOT NULL GROUP BY birth_country
    QUALIFY place <= 10"""

PRIZE_REPEAT_WINNERS = """
    SELECT award_id, full_name, award_year, category,
           count(full_name) OVER (PARTITION BY full_name) AS awards
    FROM prize_awards QUALIFY awards >= 2"""

PRIZE_RECORD_HOLDERS = f"""
    WITH aged AS (
        SELECT *, (award_year - year({parse_date("birth_date")}))::INT AS age FROM prize_awards),
    candidates AS (
        SELECT 'first_woman' AS record, award_year AS score, * FROM aged WHERE sex = 'Female'
        UNION ALL SELECT 'oldest', -age, * FROM aged
        UNION ALL SELECT 'youngest', age, * FROM aged)
    SELECT record, award_id, full_name, award_year, category, age
    FROM candidates WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record ORDER BY score, award_id) = 1"""
