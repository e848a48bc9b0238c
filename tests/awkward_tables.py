"""A small copy of every input table that is made of edge cases.

All rows are made up for the tests, and the broken names, payloads and numbers are deliberate.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import cycle

from tabseries.frames import literal_frame
from tabseries.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
# The last two sort differently by code point than by UTF-16 unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    "a ",
    'q"t',
    "c,d",
    "l\nm",
    "r\r\ns",
    "\\N",
    "nan",
    *" aAé\uff5e😀",
]
NUMERIC_STRINGS = [
    None,
    "",
    "?",
    "0",
    "07",
    "1.",
    ".5",
    "+3",
    "1,5",
    " 2",
    "2\n",
    "1e3",
    "n/a",
    "12.25",
]


def write_tables(spark, folder, rows_by_table):
    for name, ddl in SCHEMAS.items():
        rows = literal_frame(spark, rows_by_table.get(name, []), ddl)
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")


def make_edge_case_rows():
    rng = random.Random(7)

    def draw(count, *choices, numbered=False):
        rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
        rows += rows[:5]
        return [(3 * i - 9, *row) for i, row in enumerate(rows)] if numbered else rows

    reals = [None, NAN, INF, -INF, 0.0, -1.5, 1.0, 2.5, 4.0, 4.9, 5.0, 80.0]
    codes = [None, "", "?", "x", "x", "y", "X", " y", "😀"]
    opinions = [None, "TOO LITTLE", "ABOUT RIGHT", "DK", "IAP", "too much"]
    authors = [*EDGE_CASE_STRINGS, "tidybot-vz", "orlo-quennix"]
    return {
        "coin_data": _make_coin_rows(rng),
        "coin_snapshots": _make_snapshot_rows(),
        "apps": draw(
            900,
            EDGE_CASE_STRINGS,
            [None, "tools", *["GAME"] * 8, "FINANCE"],
            reals,
            reals,
            [None, "", "0", "1,000,000+", "50+", "Free", "1M+", "-5", "+"],
            [None, "0", "$2.99", "$100", "$200.00", "$1,200.01", "€1,5", "$"],
            [None, "Free", "Paid", "paid", ""],
        ),
        "app_reviews": draw(
            400,
            [*EDGE_CASE_STRINGS, "unlisted"],
            EDGE_CASE_STRINGS,
            [None, "", "Positive"],
            reals,
            reals,
        ),
        "pulls": draw(120, range(30), authors, _TIMESTAMP_STRINGS, ["a", "", "b/c"]),
        "pull_files": draw(300, range(3, 35), EDGE_CASE_STRINGS),
        "prize_awards": draw(
            200,
            [None, -15, 1901, 1909, 1910, 1950, 1951, 1987, 2016],
            [None, "", "Physics", "physics", "all"],
            EDGE_CASE_STRINGS,
            [None, "Female", "female", "Male"],
            [
                None,
                "1931-00-00",
                "c. 1900",
                "1900-02-29",
                "1880-1-1",
                "1850-05-05",
                "1888-12-31",
            ],
            [*EDGE_CASE_STRINGS, "United States of America"],
            EDGE_CASE_STRINGS,
            numbered=True,
        ),
        "survey_responses": draw(
            200,
            [None, 1970, 1971, 1979, 1980, 2019, 2020],
            reals,
            reals,
            [*EDGE_CASE_STRINGS, "UNEMPL, LAID OFF", "WORKING FULLTIME", "EMPLOYED"],
            [None],
            EDGE_CASE_STRINGS,
            [None, "LT HIGH SCHOOL", "HIGH SCHOOL", "DK", "nan"],
            *[opinions] * 3,
            numbered=True,
        ),
        "credit_applications": draw(
            96,
            codes,
            NUMERIC_STRINGS,
            [*NUMERIC_STRINGS, "-1"],
            [f"rare{number}" for number in range(60)],
            [None, "?"],
            EDGE_CASE_STRINGS,
            codes,
            ["0.1", "?"],
            [None, "f", "t", "F"],
            ["t"],
            ["?", "n/a"],
            ["1", "02"],
            codes,
            ["1.5", "2", ""],
            NUMERIC_STRINGS,
            [None, "?", "+", "+", "-", "-", "+ "],
            numbered=True,
        ),
        "soil_measures": draw(
            300,
            reals,
            [0.1, None],
            reals,
            reals,
            [None, "", "a", "A", "😀"],
            numbered=True,
        ),
        "businesses": draw(
            300,
            EDGE_CASE_STRINGS,
            [None, -3, 578, 578, 1799, 1800],
            [None, "CAT4", "cat4", "CAT1", "CAT2", "AAA"],
            [None, "AAA", "AAA ", "BB", "CCC", "CAT1"],
            ["main", "main", "new", "Main"],
        )
        + [(None, None, None, "DDD", "new")],
        "business_codes": [
            ("AAA", "country", "Aland, Upper", "North"),
            ("BB", "country", "Bé", "South"),
            ("CCC", "country", "Nowhere", None),
            ("DDD", "country", "Newly found", "North"),
            ("EEE", "country", "Never found", "West"),
            ("CAT1", "category", "Trade", None),
            ("CAT2", "category", "Trade", None),
            ("CAT4", "category", 'Inns, "bars"', None),
        ],
    }


_TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2014-01-31T23:30:00-08:00",
    "2015-01-01T00:10:00+05:30",
    "2015-01-01T00:10:00-00:30",
    "2016-03-13T02:30:00Z",
    "2016-03-13T02:30:00.5Z",
    "2018-12-31T23:59:59.999999Z",
    "2018-12-31T23:00:00-20:00",
    "2010-12-31T23:59:59Z",
    "2015-02-29T00:00:00Z",
    "2015-02-01T24:00:00Z",
    "2015-02-01T10:00:00",
    "2015-02-01 10:00:00Z",
    "2015-02-01T10:00:00Z\n",
    "2015-02-01T10:00:00+0100",
]


def payload(price="1", volume="2", cap="3"):
    """A provider's answer with the given JSON texts as its amounts."""
    amounts = {"current_price": price, "total_volume": volume, "market_cap": cap}
    fields = ",\r\n".join(
        f'"{kind}": {{"usd": {text}}}' for kind, text in amounts.items()
    )
    return f'{{"name": "Ø 😀 \\"x\\"",\n "market_data": {{{fields}}}}}'


def _make_coin_rows(rng):
    def walk(length, level):
        return [f"{level * rng.uniform(0.4, 1.3):.8f}" for _ in range(length)]

    series = {
        "zorvatt": walk(70, 100),
        "Zorvatt": walk(20, 0.0001),
        "a_b": [None, None, *walk(12, 5), None, None, *walk(40, 5), None],
        "flat": ["0.1"] * 40,
        "zero": ["0", "4", "3", "2", "0", "1", "0", "0", "-1", "2", "2", "1"],
        "tie": ["11", "10", "9", "8", "8.0004"],
        "unpriced": [None] * 9,
        "single": ["999999999999.99999999"],
        "😀" * 50: walk(15, 2),
        "\uff5e": walk(15, 2),
    }
    amounts = [
        "5",
        "7.25",
        '"8.5"',
        "1e3",
        '"n/a"',
        "null",
        "0",
        "1e999",
        "true",
        "[1]",
        "11",
        "6",
    ]
    broken = cycle(["{}", "not json", payload()[:-9], '{"market_data": 5}', "[]"])
    times = [None, datetime(2020, 3, 8, 2, 30), datetime(2030, 1, 1, 0, 0, 0, 120)]
    rows = []
    for coin, prices in series.items():
        day = date(2019, 12, 27)
        for price in prices:
            day += timedelta(rng.choice([1, 1, 1, 3]))
            volume = "0" if coin == "zero" else rng.choice(amounts)
            text = (
                next(broken)
                if rng.random() < 0.1
                else payload("1", volume, rng.choice(amounts))
            )
            audit = rng.choice(times), rng.choice(times)
            rows.append(
                (len(rows) ** 7 - 5, coin, day, price and Decimal(price), text, *audit)
            )
    return rows


def _make_snapshot_rows():
    names = [
        "zorvatt_today.json",
        "_2020-03-01.json",
        "2020-03-01.json",
        "zorvatt_2020-02-30.json",
        "zorvatt_0000-01-01.json",
        "zorvatt_01-03-2020.json",
        "zorvatt_2020-03-01.JSON",
        "zorvatt_2020-03-01.json.tmp",
        "zorvatt_2020-03-01.json\n",
        " zorvatt_2020-03-01.json",
        "line\nbreak_2020-03-01.json",
        "__2020-03-01.json",
        "old_1400-03-01.json",
        "x" * 51 + "_2020-03-01.json",
        "x" * 51 + "_2020-13-01.json",
        "😀" * 50 + "_2020-03-01.json",
        "",
    ]
    prices = [
        "0.123456785",
        "-0.123456785",
        '"2.5"',
        "1.5e-3",
        "1e12",
        "null",
        '""',
        "true",
        "{}",
    ]
    texts = [
        *map(payload, [*prices, "123456789012.123456785", "999999999999.999999995"]),
        *[
            None,
            "",
            " ",
            "null",
            "[]",
            "5",
            "<html>",
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            "{'a': 1}",
        ],
        *[payload()[:-1], payload("NaN"), '{"a": 1,}', '{"a": "tab\there"}', " {}\n"],
        '{"k": 1, "k": 2, "market_data": {"current_price": {"usd": 4}}}',
        json.dumps({"market_data": [1]}),
    ]
    deliveries = [(name, payload()) for name in names]
    for coin, month in [("zorvatt", 1), ("flat", 3), ("new", 4)]:
        first = date(2020, month, 20)
        deliveries += [
            (f"{coin}_{first + timedelta(i)}.json", t) for i, t in enumerate(texts)
        ]
    deliveries += [("a_b_2020-04-01.json", text) for text in texts]
    deliveries += [
        ("unpriced_2019-11-30.json", payload("3")),
        ("single_2019-12-28.json", "{}"),
    ]
    times = cycle(datetime(2020, 3, 8, 2, 30, 0, micros) for micros in (5, 1, 5, 3))
    rows = [(i, name, next(times), text) for i, (name, text) in enumerate(deliveries)]
    return rows + rows[::7]
