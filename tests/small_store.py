"""Fixtures for a three-row price store and its snapshots. All coins and payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tabseries.sources.tables import SCHEMAS
from tabseries.store.prices import PriceStore
from tests.awkward_tables import payload
from tests.support import collect_sorted_rows

STORED_AT = datetime(2020, 2, 2)


@pytest.fixture
def history(table):
    daily_prices = [
        ("a", date(2020, 1, 1), 2),
        ("a", date(2020, 2, 1), 4),
        ("b", date(2020, 2, 1), 6),
    ]
    rows = [
        (row_id, coin, day, Decimal(price), "{}", STORED_AT, STORED_AT)
        for row_id, (coin, day, price) in enumerate(daily_prices)
    ]
    return table(SCHEMAS["coin_data"], rows)


@pytest.fixture
def store(spark, tmp_path, history):
    store = PriceStore(spark, str(tmp_path / "store"))
    store.bootstrap(history)
    return store


@pytest.fixture
def snapshots(table):
    """Return a factory that builds snapshots from (fetch day in March, file stem, price) tuples."""

    def build(*specs):
        rows = [
            (
                fetch_day,
                f"{file_stem}.json",
                datetime(2020, 3, fetch_day),
                payload(price),
            )
            for fetch_day, file_stem, price in specs
        ]
        return table(SCHEMAS["coin_snapshots"], rows)

    return build


def fail_once(monkeypatch, target, method_name, after=False):
    """Patch a method to raise on its next call only. If `after` is set, run the original first."""
    original_method = getattr(target, method_name)

    def inject_failure(*args):
        monkeypatch.setattr(target, method_name, original_method)
        if after:
            original_method(*args)
        raise OSError("stopped midway")

    monkeypatch.setattr(target, method_name, inject_failure)


def collect_store_tables(store):
    return [
        collect_sorted_rows(table.read())
        for table in (store.daily, store.monthly, store.quarantine)
    ]
