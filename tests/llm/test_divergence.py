import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabseries.llm import divergence
from tabseries.llm.divergence import AuditConfig, audit_sources, count_terms, terms_of
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS
from tests.support import assert_rows

DOCS_SCHEMA = "lang string, source string, text string"


def make_skewed_documents(n_docs, n_sources):
    """Generate documents with skewed term frequencies, a third of them from a single source."""
    rng = random.Random(n_docs)
    terms = ["".join(rng.choices("abcDÉ😀", k=3)) for _ in range(150)]
    return [
        (
            rng.choice(["en", "de"]),
            "hot" if doc_index % 3 == 0 else f"s{rng.randrange(n_sources)}",
            "-".join(
                terms[int(150 * rng.random() ** 3)] for _ in range(rng.randrange(25))
            ),
        )
        for doc_index in range(n_docs)
    ]


@given(st.text())
def test_term_counts_match_regex_tokenization(text):
    text += "".join(f"x{chr(code)}" for code in range(300))
    expected = Counter(
        term.encode()
        for term in brute_force.tokenize_lowercase(text, brute_force.TERM_PATTERN)
    )
    assert terms_of(text.encode()) == expected


@pytest.mark.parametrize("stretch", [1, 2, 7])
@given(st.text("aB é😀-]^\\\0"))
def test_terms_are_not_split_at_slice_boundaries(monkeypatch, stretch, text):
    monkeypatch.setattr(divergence, "_SLICE_BYTES", stretch)
    text += "Longer😀thanAstretch]^\\ é-x"
    expected = Counter(
        term.encode()
        for term in brute_force.tokenize_lowercase(text, brute_force.TERM_PATTERN)
    )
    assert terms_of(text.encode()) == expected


def test_term_counting_peak_memory_is_below_input_size(monkeypatch):
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 10_000)
    text = b"Some words. " * 100_000
    tracemalloc.start()
    try:
        counts = terms_of(text)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts == {b"some": 100_000, b"words": 100_000} and peak_bytes < len(text)


@pytest.mark.parametrize(
    "audit", [AuditConfig(), AuditConfig(2, 5, tile_sources=3, tile_terms=20)], ids=str
)
def test_audit_matches_brute_force(table, audit, at_both_sizes):
    docs = make_skewed_documents(240, 9)
    expected = brute_force.compute_source_divergence(
        docs, audit.min_documents, audit.top_terms
    )
    assert_rows(audit_sources(table(DOCS_SCHEMA, docs), audit), expected)


def test_audit_handles_edge_case_rows(table):
    docs = [
        (lang, s, text)
        for lang in (None, "")
        for s in (None, "é", "😀")
        for text in EDGE_CASE_TEXTS
    ]
    docs += [
        ("", "～", None),
        ("rare", "a", "once"),
        ("rare", "b", "12"),
        ("alone", "a", "x"),
    ]
    docs += [
        ("long", "a", "word " * 300_000 + "y" * 100_000),
        *[("long", "b", "tie word")] * 3,
    ]
    docs_df = table(
        f"{DOCS_SCHEMA}, term int, count int, rank int",
        [(*doc, 1, 1, 1) for doc in docs],
    )
    expected = list(brute_force.compute_source_divergence(docs))
    assert_rows(audit_sources(docs_df), expected)
    assert ("rare", "a", "pair", "b", 0, 1) in expected


def test_audit_handles_empty_input(table):
    assert audit_sources(table(DOCS_SCHEMA, [])).isEmpty()


def test_count_terms_returns_term_and_document_frequencies(table):
    counts_df = count_terms(
        table(DOCS_SCHEMA, [("en", None, "A a, b"), ("en", "", "a")])
    )
    assert_rows(counts_df, [("en", "", "a", 3, 2), ("en", "", "b", 1, 1)])


def test_flushing_partial_aggregates_preserves_totals(monkeypatch):
    batch = pa.record_batch(
        list(zip(*make_skewed_documents(90, 4))), ["lang", "source", "text"]
    )

    def aggregate_counts():
        partial_batches = list(divergence._count_batches([batch, batch]))
        grouped = pa.Table.from_batches(partial_batches).group_by(
            ["lang", "source", "term"]
        )
        totals = grouped.aggregate([("count", "sum"), ("documents", "sum")])
        return len(partial_batches), sorted(map(str, totals.to_pylist()))

    n_batches, expected_totals = aggregate_counts()
    monkeypatch.setattr(divergence, "_SLICE_BYTES", 300)
    monkeypatch.setattr(divergence, "_HELD_ROWS", 3000)
    assert (
        aggregate_counts()[1] == expected_totals
        and aggregate_counts()[0] > n_batches == 1
    )


def test_smoothed_probability_is_exact_for_trillions_of_occurrences(table):
    rows = [
        (count, 3 * 10**13, 7)
        for count in (0, 9_223_372_035, 9_223_372_036, 10**13 + 1)
    ]
    counts_df = table("count long, tokens long, n_terms long", rows)
    expected = [
        (1 + 10**9 * (count + 1) // (tokens + terms),) for count, tokens, terms in rows
    ]
    assert_rows(
        counts_df.select(divergence._smoothed_probability("count", "tokens")), expected
    )
