from datetime import date

import pytest
from pyspark.sql import functions as F
from tabseries.calendars.flags import get_public_holidays, build_recurring_calendars
from tests.support import assert_rows


def format_month_days(holidays):
    return " ".join(f"{day:%m-%d}" for day in holidays)


@pytest.mark.parametrize(
    "year, provisional",
    [(1977, True), (2100, True), (-5, True), (2012, False), (2027, False)],
)
def test_rejects_unsupported_year(spark, year, provisional):
    with pytest.raises(ValueError, match=f"not for {year}"):
        get_public_holidays(spark, [2020, year], provisional)


def test_supplemental_calendar_is_used_for_years_it_covers(spark, table):
    supplement = table("calendar string, date date", [("CN", date(2040, 2, 2))])
    holidays = get_public_holidays(spark, [2020, 2040], supplement=supplement)
    expected_counts = [
        ("CN", 2020, 23),
        ("CN", 2040, 1),
        ("US", 2020, 11),
        ("US", 2040, 13),
    ]
    assert_rows(holidays.groupBy("calendar", F.year("date")).count(), expected_counts)


def test_leap_day_recurs_only_in_leap_years(table):
    days = table("day date", [(date(2019, 5, 5),), (date(2020, 5, 5),), (None,)])
    assert_rows(
        build_recurring_calendars(days, "day", {"X": [(2, 29)]}),
        [("X", date(2020, 2, 29))],
    )
