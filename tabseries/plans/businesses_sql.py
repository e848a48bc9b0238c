"""DuckDB reference queries for the business jobs."""

_BUSINESS_CTES = """
    WITH main_list AS (SELECT * FROM businesses WHERE source_list = 'main'),
    countries AS (
        SELECT code AS country_code, title AS country, continent
        FROM business_codes WHERE kind = 'country'),
    categories AS (
        SELECT code AS category_code, title AS category
        FROM business_codes WHERE kind = 'category')"""

BUSINESS_AGE_STUDY = f"""{_BUSINESS_CTES}
    SELECT continent, category, min(year_founded) AS oldest_year, count(*) AS business_count
    FROM main_list JOIN countries USING (country_code) JOIN categories USING (category_code)
    WHERE continent IS NOT NULL GROUP BY ALL"""

BUSINESS_OLDEST_PER_CONTINENT = f"""{_BUSINESS_CTES}
    SELECT continent, country, business, year_founded
    FROM main_list JOIN countries USING (country_code)
    WHERE continent IS NOT NULL
    QUALIFY year_founded = min(year_founded) OVER (PARTITION BY continent)"""

BUSINESS_COUNTRY_COVERAGE = f"""{_BUSINESS_CTES}
    SELECT country_code, country, continent, business, year_founded,
           CASE WHEN source_list IS NULL THEN 'right_only' ELSE 'both' END AS matched
    FROM countries LEFT JOIN main_list USING (country_code)"""

BUSINESS_COVERAGE_GAPS = f"""{_BUSINESS_CTES}
    SELECT continent, count(*) AS missing_before,
           count(*) FILTER (
               NOT EXISTS (FROM businesses b WHERE b.country_code = c.country_code)
           ) AS count_missing
    FROM countries c ANTI JOIN main_list USING (country_code)
    WHERE continent IS NOT NULL GROUP BY continent"""

BUSINESS_CATEGORY_TOTALS = f"""{_BUSINESS_CTES}
    SELECT category, count(*) AS records, count(business) AS named_businesses,
           coalesce(sum(year_founded), 0)::BIGINT AS founding_year_sum
    FROM main_list JOIN categories USING (category_code) GROUP BY category"""

BUSINESS_FILTER_EXPRESSION = f"""{_BUSINESS_CTES}
    SELECT business, year_founded, country_code, category
    FROM main_list JOIN categories USING (category_code)
    WHERE category_code = 'CAT4' AND year_founded < 1800"""

BUSINESS_SORTED_LIST = """
    SELECT row_number() OVER (
        ORDER BY year_founded NULLS LAST, business NULLS LAST, category_code NULLS LAST,
                 country_code NULLS LAST, source_list) AS place, *
    FROM businesses"""
