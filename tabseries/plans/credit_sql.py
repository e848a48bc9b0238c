"""DuckDB reference queries for the credit application jobs."""

from tabseries.plans.credit import CODES, NUMBERS
from tabseries.plans.sql_parts import parse_decimal, summary_stats

_FIELDS = """
    gender age debt married bank_customer education ethnicity years_employed prior_default employed
    credit_score drivers_license citizen zip_code income approved""".split()


def _render_per_field(
    template: str, fields: tuple[str, ...] | list[str], separator: str = ", "
) -> str:
    """Render the template once per field, replacing `@` with its name, and join the results."""
    return separator.join(template.replace("@", field) for field in fields)


_TYPED_FIELDS = ", ".join(
    (
        f"{parse_decimal(f'a.{name}')} AS {name}"
        if name in NUMBERS
        else f"nullif(nullif(a.{name}, ''), '?') AS {name}"
    )
    for name in _FIELDS
)

CREDIT_FILE_LOAD = f"SELECT application_id, {_TYPED_FIELDS} FROM credit_applications a"

_SPLIT_CTES = f"""
    WITH typed AS ({CREDIT_FILE_LOAD}),
    sides AS (
        SELECT *, CASE WHEN 100 * (row_number() OVER (ORDER BY md5('42:' || application_id)) - 1)
                            < 33 * count(*) OVER () THEN 'test' ELSE 'train' END AS split
        FROM typed),
    train AS (SELECT * FROM sides WHERE split = 'train')"""

CREDIT_TRAIN_TEST_SPLIT = f"{_SPLIT_CTES} SELECT application_id, split FROM sides"

_FIELD_PROFILE = f"""
    SELECT '@' AS column_name, count(v) AS present, count(*) - count(v) AS missing,
           count({parse_decimal("v")}) AS numeric_values, bool_or(contains(v, '.')) AS has_point
    FROM (SELECT nullif(nullif(@, ''), '?') AS v FROM credit_applications)"""

CREDIT_MISSING_PROFILE = f"""
    SELECT column_name, present, missing,
           (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS missing_rank,
           numeric_values,
           CASE WHEN present = 0 OR numeric_values <> present THEN 'text'
                WHEN has_point THEN 'float' ELSE 'integer' END AS inferred_type
    FROM ({_render_per_field(_FIELD_PROFILE, _FIELDS, " UNION ALL ")})"""

_FIELD_SUMMARY = (
    f"SELECT '@' AS column_name, count(@) AS n, {summary_stats('@')} FROM typed"
)

CREDIT_NUMERIC_SUMMARY = (
    f"{_SPLIT_CTES} {_render_per_field(_FIELD_SUMMARY, NUMBERS, ' UNION ALL ')}"
)

_FIELD_SKEWNESS = """
    SELECT '@' AS feature,
           CASE WHEN min(@) < max(@) THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness
    FROM (SELECT @, @ - avg(@) OVER () AS d FROM typed)"""

CREDIT_SKEWNESS_REPORT = f"""{_SPLIT_CTES}
    SELECT *, abs(skewness) AS abs_skewness,
           coalesce(abs(skewness) > 1, false) AS recommend_log_transform
    FROM ({_render_per_field(_FIELD_SKEWNESS, NUMBERS, " UNION ALL ")})"""

CREDIT_LOG_TRANSFORM = f"""{_SPLIT_CTES}
    SELECT application_id,
           {_render_per_field("CASE WHEN min(@) OVER () >= 0 THEN ln(1 + abs(@)) END AS @_log", NUMBERS)}
    FROM typed"""

_MEAN_FILL = "coalesce(s.@, (SELECT avg(@) FROM train)) AS @"
_MODE_FILL = """
    coalesce(s.@, (SELECT @ FROM train WHERE @ IS NOT NULL
                   GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)) AS @"""

CREDIT_IMPUTE_MISSING = f"""{_SPLIT_CTES}
    SELECT application_id, split, {_render_per_field(_MEAN_FILL, NUMBERS)}, {_render_per_field(_MODE_FILL, CODES)}
    FROM sides s"""

_SCALED = """
    (s.@ - (SELECT min(@) FROM train))
    / (SELECT coalesce(nullif(max(@) - min(@), 0), 1) FROM train) AS @"""

CREDIT_MINMAX_SCALE = f"""{_SPLIT_CTES}
    SELECT application_id, split, {_render_per_field(_SCALED, NUMBERS)} FROM sides s"""

_CODE_VALUES = " UNION ALL ".join(
    f"SELECT application_id, split, {index} AS field, {name} AS level FROM sides"
    for index, name in enumerate(CODES)
)

CREDIT_ONE_HOT_ALIGNED = f"""{_SPLIT_CTES},
    codes AS ({_CODE_VALUES}),
    indicators AS (
        SELECT *, (row_number() OVER (ORDER BY field, level) - 1)::INT AS slot
        FROM (SELECT DISTINCT field, level FROM codes WHERE split = 'train' AND level IS NOT NULL))
    SELECT application_id, split, (SELECT count(*) FROM indicators)::INT AS width,
           coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS positions
    FROM codes LEFT JOIN indicators USING (field, level)
    GROUP BY application_id, split"""

CREDIT_CONFUSION_MATRIX = """
    WITH decided AS (
        SELECT application_id, approved AS actual,
               CASE WHEN prior_default = 'f' THEN '+' ELSE '-' END AS predicted
        FROM credit_applications WHERE approved IN ('+', '-'))
    SELECT actual, predicted, count(application_id) AS n,
           (SELECT avg((actual = predicted)::INT) FROM decided) AS accuracy
    FROM (VALUES ('+', '+'), ('+', '-'), ('-', '+'), ('-', '-')) pairs(actual, predicted)
    LEFT JOIN decided USING (actual, predicted)
    GROUP BY actual, predicted"""
