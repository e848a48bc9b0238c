"""Compare job side outputs with DuckDB reference results on the edge-case tables."""

from collections import Counter
from datetime import datetime

import pytest

from tabseries.concurrency import map_concurrently
from tabseries.plans import (
    apps_sql,
    businesses_sql,
    credit,
    credit_sql,
    crops,
    poll,
    poll_sql,
)
from tabseries.plans.catalog import JOBS
from tabseries.plans.coins import features_sql, forecast_sql, series_sql
from tabseries.plans.sql_parts import correlation, finite, parse_date
from tabseries.sources.tables import SCHEMAS
from tests.support import assert_rows, connect_duckdb


def build_union_query(columns, template):
    return " UNION ALL ".join(
        f"({template.replace('@', column)})" for column in columns
    )


def build_null_counts_query(table, columns):
    return build_union_query(
        columns, f"SELECT '@', count(@), count(*) - count(@) FROM {table}"
    )


def spreads(subquery, columns):
    aggregates = "avg(@), stddev_pop(@), min(@)::DOUBLE, max(@)::DOUBLE"
    return f"WITH fitted AS MATERIALIZED {subquery}" + build_union_query(
        columns, f"SELECT '@', {aggregates} FROM fitted"
    )


APP_CATALOG_SQL = f"({apps_sql.APP_CATALOG_STUDY})"
APP_COLUMNS = "app category rating size_mb installs price app_type".split()
SOIL_SQL = f"""(
    SELECT * REPLACE ({", ".join(f"{finite(name)} AS {name}" for name in crops.MEASURES)})
    FROM soil_measures)"""
CREDIT_TRAINING_SQL = f"""(
    FROM ({credit_sql.CREDIT_FILE_LOAD})
    JOIN ({credit_sql.CREDIT_TRAIN_TEST_SPLIT}) USING (application_id) WHERE split = 'train')"""
FORECAST_TRAINING_SQL = f"""(
    FROM (SELECT *, {features_sql.LAG_COLUMNS}
          FROM ({features_sql.COIN_FEATURE_TABLE}) {series_sql.BY_DAY})
    SEMI JOIN (FROM ({forecast_sql.COIN_FORECAST_DATASET}) WHERE split = 'train')
    USING (coin_id, price_date))"""
UNPRICED_COUNT_SQL = """
    SELECT count(*) FROM coin_data d WHERE NOT EXISTS (
        FROM coin_data e
        WHERE e.coin_id = d.coin_id AND e.price_date <= d.price_date AND e.price_usd IS NOT NULL)"""
CREDIT_LEVELS_SQL = build_union_query(
    credit.CODES,
    f"SELECT '@' AS field, @ AS level, count(*) AS n FROM {CREDIT_TRAINING_SQL} GROUP BY ALL",
)

# Maps (job, side output) to (columns to compare, SQL for the expected rows).
EXPECTED_SIDE_OUTPUTS = {
    ("coin_series_prepare", "unpriced_rows"): ("dropped_rows", UNPRICED_COUNT_SQL),
    ("coin_feature_table", "unpriced_rows"): ("dropped_rows", UNPRICED_COUNT_SQL),
    ("app_catalog_study", "headline"): (
        "listings mean_rating",
        f"SELECT count(*), avg(rating) FROM {APP_CATALOG_SQL}",
    ),
    ("app_catalog_study", "columns"): (
        "column_name present missing",
        build_null_counts_query(APP_CATALOG_SQL, APP_COLUMNS),
    ),
    ("app_catalog_study", "categories"): (
        "category listings",
        f"SELECT category, count(*) FROM {APP_CATALOG_SQL} WHERE category IS NOT NULL GROUP BY ALL",
    ),
    ("app_price_spread", "junk_listings"): (
        "app",
        "SELECT app FROM (SELECT DISTINCT * FROM apps) WHERE price = '$1,200.01'",
    ),
    ("business_age_study", "oldest_first"): (
        "business year_founded country continent category",
        """SELECT business, year_founded, c.title, c.continent, k.title FROM businesses
           JOIN business_codes c ON c.code = country_code AND c.kind = 'country'
           JOIN business_codes k ON k.code = category_code AND k.kind = 'category'
           WHERE source_list = 'main'""",
    ),
    ("business_sorted_list", "head"): (
        "*",
        f"FROM ({businesses_sql.BUSINESS_SORTED_LIST}) ORDER BY place LIMIT 5",
    ),
    ("business_sorted_list", "tail"): (
        "*",
        f"FROM ({businesses_sql.BUSINESS_SORTED_LIST}) ORDER BY place DESC LIMIT 5",
    ),
    ("credit_log_transform", "skipped_fields"): ("field", "SELECT 'debt'"),
    ("credit_impute_missing", "fill_values"): (
        "field mean mode",
        f"""{build_union_query(credit.NUMBERS, f"SELECT '@', avg(@), NULL FROM {CREDIT_TRAINING_SQL}")}
            UNION ALL SELECT field, NULL, first(level ORDER BY level IS NULL, n DESC, level)
            FROM ({CREDIT_LEVELS_SQL}) GROUP BY field""",
    ),
    ("credit_one_hot_aligned", "indicators"): (
        "position column_name level",
        f"""SELECT rank() OVER (ORDER BY list_position({list(credit.CODES)}, field), level) - 1,
                   field, level
            FROM ({CREDIT_LEVELS_SQL}) WHERE level IS NOT NULL""",
    ),
    ("credit_minmax_scale", "scaling"): (
        "field mean deviation min max",
        spreads(CREDIT_TRAINING_SQL, credit.NUMBERS),
    ),
    ("crop_choice_model", "columns"): (
        "column_name present missing",
        build_null_counts_query(SOIL_SQL, ["sample_id", *crops.MEASURES, "crop"]),
    ),
    ("crop_choice_model", "crops"): (
        "crop n",
        "SELECT crop, count(*) FROM soil_measures WHERE crop IS NOT NULL GROUP BY crop",
    ),
    ("crop_choice_model", "correlations"): (
        "feature_a feature_b n correlation",
        " UNION ALL ".join(
            build_union_query(
                crops.MEASURES,
                f"SELECT '{name}', '@', {correlation(name, '@')} FROM {SOIL_SQL}",
            )
            for name in crops.MEASURES
        ),
    ),
    ("prize_decade_study", "awards"): (
        "award_id decade is_female is_usa_born age",
        f"""SELECT award_id, (10 * floor(award_year / 10))::BIGINT,
                   sex IS NOT DISTINCT FROM 'Female',
                   birth_country IS NOT DISTINCT FROM 'United States of America',
                   award_year - year({parse_date("birth_date")})
            FROM prize_awards""",
    ),
    ("prize_decade_study", "awards_by_sex"): (
        "max(awards)",
        "SELECT count(*) FROM prize_awards",
    ),
    ("survey_recode_study", "levels"): (
        "column_name level n",
        build_union_query(
            ["labor_status_clean", "degree_clean", "decade"]
            + [f"{name}_clean" for name in poll.SPENDING_QUESTIONS],
            f"SELECT '@', @, count(*) FROM ({poll_sql.SURVEY_RECODE_STUDY}) GROUP BY ALL",
        ),
    ),
}


@pytest.fixture(scope="module")
def outputs(spark, awkward_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("side-outputs")
    jobs = {job for job, _ in EXPECTED_SIDE_OUTPUTS}
    map_concurrently(
        spark, lambda job: JOBS[job](spark, awkward_dir, output_dir=out_dir / job), jobs
    )
    return out_dir


@pytest.mark.parametrize("job, name", EXPECTED_SIDE_OUTPUTS)
def test_side_output_matches_duckdb(spark, awkward_dir, outputs, job, name):
    columns, sql = EXPECTED_SIDE_OUTPUTS[job, name]
    expected = connect_duckdb(awkward_dir).execute(sql).fetchall()
    assert expected
    assert_rows(
        spark.read.parquet(f"{outputs}/{job}/{name}").selectExpr(columns.split()),
        expected,
    )


def test_change_history_joins_pull_requests_to_files_many_to_many(
    spark, table, tmp_path, at_both_sizes
):
    utc_times = {
        "2015-01-31T23:00:00-02:00": datetime(2015, 2, 1, 1),
        "2015-03-01T00:00:00Z": datetime(2015, 3, 1),
        "2016-01-01T00:30:00+01:00": datetime(2015, 12, 31, 23, 30),
    }
    ts1, ts2, ts3 = utc_times
    pulls = [(1, "ann", ts1), (1, "ann", ts2), (1, "bo", ts3), (1, "bo", ts3)]
    pulls += [(2, None, ts1), (3, "cy", "yesterday"), (3, "cy", None), (4, "di", ts1)]
    pulls += [(9, f"author {n}", ts2) for n in range(100)]
    files = [(1, "a"), (1, "a"), (1, None), (2, "b"), (3, "c"), (5, "d")]
    files += [(9, f"file {n}") for n in range(100)]
    exported_pulls = [(*row, ["early", "late"][n % 2]) for n, row in enumerate(pulls)]
    for name, rows in (("pulls", exported_pulls), ("pull_files", files)):
        table(SCHEMAS[name], rows).write.parquet(f"{tmp_path}/{name}.parquet")

    JOBS["pull_activity_study"](spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    history_df = spark.read.parquet(f"{tmp_path}/out/change_history")
    assert Counter(map(tuple, history_df.collect())) == Counter(
        (pid, author, utc_times[opened_at], path)
        for pid, author, opened_at in pulls
        for file_pid, path in files
        if pid == file_pid and opened_at in utc_times
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/out/unreadable_times")
    assert_rows(rejected_df, [row for row in pulls if row[2] not in utc_times])
