"""Tests for text quality filtering. All texts are synthetic; some are deliberately low quality."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabseries.llm.quality import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    filter_by_quality,
)
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, prose
from tests.support import assert_rows, get_physical_plan, count_shuffles

CLEAN_TEXT = prose(1, 120)

EXPECTED_LINE_LABELS = {
    "Home | News | About us | Contact": "navigation",
    "» Back to top «": "navigation",
    "Copyright © 2020 Example Ltd. All rights reserved.": "boilerplate",
    CLEAN_TEXT.split("\n")[0]: "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "what### is$$$ this***.": "punctuation",
    "It costs $5 & tax, which is more than we had hoped to pay for it.": None,
    'He said "stop." twice': None,
    "今日は晴れです。": None,
    " \t": None,
    "Yes.\nYes.": None,
    "see www.example.com click here now buy cheap": "punctuation",
    "Tags: shoes bags hats cheap sale": "punctuation",
    "12:30 posted by admin in news": "punctuation",
    "Dr. Example shoes bags hats cheap sale": "punctuation",
    "Alle Rechte vorbehalten.": "boilerplate",
    "TOUS DROITS RÉSERVÉS.": "boilerplate",
    "Leer más.": "navigation",
    f"{'-' * 150} Read more {'-' * 150}.": "navigation",
    f"{prose(2, 20, 20)} We use cookies. {prose(3, 20, 20)}": "boilerplate",
    prose(4, 3000, line_words=3000): None,
    f"{prose(5, 400, 400)} {prose(6, 60, 60)[:-1]}": None,
    "The steps are these:\r": None,
    "(Was that all?)": None,
}


def test_each_line_fails_only_the_expected_rule(table):
    docs = table(
        "line string, text string",
        [(line, f"{CLEAN_TEXT}\n{line}") for line in EXPECTED_LINE_LABELS],
    )
    for row in assess_quality(docs).collect():
        failed_rules = {rule for rule in LINE_RULES if row[f"n_{rule}_lines"]}
        assert failed_rules == {EXPECTED_LINE_LABELS[row.line]} - {None}, row.line
        assert row.clean_text == (CLEAN_TEXT if failed_rules else row.text)
        assert row.kept


@pytest.mark.parametrize("limit, kept", [(0.5, True), (0.49, False)])
def test_document_is_rejected_above_max_lost_share(table, limit, kept):
    junk_line = "x" * len(CLEAN_TEXT.replace("\n", ""))
    docs = table(DOCS_SCHEMA, [(1, f"{CLEAN_TEXT}\n\n{junk_line}")])
    row = assess_quality(docs, QualityRules(max_lost_share=limit)).first()
    assert (row.base_failed, row.lost_share, row.kept) == (False, 0.5, kept)


@given(
    texts=st.lists(
        st.none() | st.text("ab#é😀 \n\t\r\u00a0", max_size=150), max_size=40
    )
)
def test_text_metrics_match_brute_force(table, texts):
    metrics_df = assess_quality(table(DOCS_SCHEMA, enumerate(texts))).drop("text")
    expected = [
        (i, *brute_force.compute_text_metrics(text)) for i, text in enumerate(texts)
    ]
    assert_rows(metrics_df.select(metrics_df.columns[:7]), expected)


def test_filter_preserves_columns_and_duplicate_rows(table):
    ddl = "kept string, text string, row int, `a.b` int"
    rows = [("x", f"Menu\n{CLEAN_TEXT}", None, 1)] * 2 + [
        ("y", None, 2, 2),
        ("z", "Too short.", 3, 3),
    ]
    filtered_df = filter_by_quality(table(ddl, rows))
    assert filtered_df.columns == ["kept", "text", "row", "a.b"]
    assert_rows(filtered_df, [("x", CLEAN_TEXT, None, 1)] * 2)
    assert count_shuffles(filtered_df) == 0 and "Python" not in get_physical_plan(
        filtered_df
    )
