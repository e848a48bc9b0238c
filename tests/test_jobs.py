"""Tests for jobs with no SQL equivalent, and for other jobs' options, side outputs and plans."""

import bisect
import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest

from tabseries.plans import apps, businesses, prizes, pulls, pulls_sql
from tabseries.plans.catalog import JOBS
from tabseries.plans.coins import features, loading, reports, series
from tabseries.plans.sql_parts import parse_date
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    get_physical_plan,
    count_shuffles,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_age_trend_matches_reference_lowess_per_series(spark, data_dir):
    points_by_series = defaultdict(list)
    age_sql = f"SELECT category, award_year, award_year - year({parse_date('birth_date')}) AS age"
    for category, year, age in query(
        data_dir, f"{age_sql} FROM prize_awards WHERE age IS NOT NULL"
    ):
        points_by_series["all"].append((year, age))
        if category is not None:
            points_by_series[f"category:{category}"].append((year, age))
    expected = [
        (name, int(year), sum(x == year for x, _ in points), float(age))
        for name, points in points_by_series.items()
        for year, age in brute_force.lowess(points).items()
    ]
    assert_rows(prizes.prize_age_trend(spark, data_dir), expected)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values_sql = """
        SELECT app, list(sentiment_polarity ORDER BY sentiment_polarity) FROM app_reviews
        WHERE app IS NOT NULL AND isfinite(sentiment_polarity) GROUP BY app"""
    values_by_app = dict(query(data_dir, values_sql))
    rows = apps.review_quartiles_approx(spark, data_dir).collect()
    assert len(rows) == len(values_by_app)
    for app, n, min_value, *quartiles, max_value in rows:
        values = values_by_app[app]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for p, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            assert min_rank <= max_rank
            assert min_rank - (0.01 * n + 1) <= p * n <= max_rank + (0.01 * n + 1)


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    approx_rows = sorted(pulls.pull_distinct_counts_approx(spark, data_dir).collect())
    exact_rows = sorted(query(data_dir, pulls_sql.EXACT_DISTINCT_COUNTS))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.04)


def test_random_sample_returns_five_unmodified_rows(spark, data_dir):
    sample = {
        repr(tuple(row)) for row in apps.app_random_sample(spark, data_dir).collect()
    }
    assert len(sample) == 5
    assert sample <= set(map(repr, query(data_dir, "FROM apps")))


def test_public_holiday_features_flag_movable_holidays(spark, medium_dir):
    rows = features.coin_public_holiday_features(spark, medium_dir).collect()
    assert [(len(rows),)] == query(medium_dir, "SELECT count(*) FROM coin_data")
    flags = {day: (us, china) for _, day, us, china in rows}
    assert flags[date(2019, 11, 28)] == (1, 0)
    assert flags[date(2020, 1, 1)] == (1, 1)
    assert flags[date(2020, 1, 2)] == (0, 0)
    assert flags[date(2020, 1, 25)] == (0, 1)


def test_custom_calendar_does_not_duplicate_rows(spark, small_dir, table):
    day = date(2020, 2, 2)
    calendars_df = table(
        "calendar string, date date", [("US", day), ("US", day), ("DE", day)]
    )
    flagged_df = features.coin_holiday_flags(spark, small_dir, calendars=calendars_df)
    expected_sql = f"""
        SELECT coin_id, price_date, (price_date = '{day}')::INT AS is_us_holiday,
               0 AS is_china_holiday
        FROM coin_data"""
    assert_matches_sql(flagged_df, expected_sql, small_dir)


def test_feature_groups_can_be_toggled(spark, small_dir):
    disabled_groups = dict.fromkeys(["risk", "trend", "volume", "calendar"], False)
    minimal_df = features.coin_feature_table(spark, small_dir, **disabled_groups)
    assert minimal_df.columns[-2:] == ["market_cap_usd", "daily_return"]
    full_df = features.coin_feature_table(
        spark, small_dir, statistics=True, holidays=True
    )
    assert {"risk_type", "price_std_30d", "is_china_holiday"} <= set(full_df.columns)
    assert full_df.count() == minimal_df.count()
    no_volume_df = series.priced_series(series.read_prices(spark, small_dir))
    assert not [
        name
        for name in features.with_features(no_volume_df).columns
        if "volume" in name
    ]


def test_prepare_series_forward_fills_before_deduplicating(table):
    day1, day2 = date(2020, 1, 1), date(2020, 1, 2)
    rows = [
        (1, "a", day1, None),
        (2, "a", day1, 5),
        (3, "a", day1, 6),
        (4, "a", day2, None),
    ]
    raw_df = table("line int, coin_id string, price_date date, price_usd double", rows)
    prepared_df = series.prepare_series(raw_df, tie_break=["line"])
    assert_rows(prepared_df.select("line", "price_usd"), [(2, 5.0), (4, 6.0)])


def test_series_range_can_be_open_ended(spark, small_dir):
    result_df = series.coin_series_range(
        spark, small_dir, coins=None, start=None, end="2019-10-02"
    )
    expected_sql = (
        "SELECT coin_id, price_date FROM coin_data WHERE price_date <= '2019-10-02'"
    )
    assert_matches_sql(
        result_df.select("coin_id", "price_date"), expected_sql, small_dir
    )


@pytest.mark.parametrize(
    "job", [loading.coin_backfill_plan, loading.coin_bulk_backfill]
)
def test_backfill_rejects_start_after_end(spark, small_dir, job):
    with pytest.raises(ValueError, match="after the end"):
        job(spark, small_dir, start="2020-02-02", end="2020-02-01")


def test_filter_expression_can_reference_joined_category(spark, awkward_dir):
    result_df = businesses.business_filter_expression(
        spark, awkward_dir, condition="category = 'Trade'"
    )
    assert_rows(result_df.select("category").distinct(), [("Trade",)])


@pytest.mark.parametrize(
    "job",
    [
        features.coin_feature_table,
        features.coin_rolling_stats,
        features.coin_trading_indicators,
        reports.coin_risk_distribution,
        reports.coin_trend_summary,
    ],
)
def test_series_jobs_shuffle_once(spark, small_dir, at_both_sizes, job):
    assert count_shuffles(job(spark, small_dir)) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "PushedFilters: [IsNotNull(price_date), In(coin_id" in get_physical_plan(
        series.coin_series_range(spark, small_dir)
    )
    assert "raw_json" not in get_physical_plan(
        reports.coin_monthly_risk(spark, small_dir)
    )


def test_docs_list_every_job_with_its_docstring_summary():
    markdown = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", markdown, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in JOBS.items()
    }
