import random

import pytest
from pyspark.sql.functions import col, concat_ws, expr, lit, size

from tabseries.llm import decontamination
from tabseries.llm.decontamination import measure_contamination, remove_contamination
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, prose
from tests.support import assert_rows, get_physical_plan, count_shuffles

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = prose(7, 13)


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 200], ids=["whole", "in parts"])
def test_contamination_matches_brute_force(at_both_sizes, table, broadcast_bytes):
    rng = random.Random(3)

    def make_text(n_words):
        words = rng.choices(["a", "B", "b", "É", "é", "7", "😀"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(i % 9, make_text(2 + i)) for i in range(12)] + [
        (None, make_text(5)),
        (20, None),
        (21, "?!"),
    ]
    texts = [
        *(make_text(i) for i in range(60)),
        *EDGE_CASE_TEXTS,
        items[5][1],
        items[5][1],
    ]
    result_df = measure_contamination(
        table(DOCS_SCHEMA, [(None, text) for text in texts]),
        table(ITEMS_SCHEMA, items + items[:3]),
        window_words=4,
        broadcast_bytes=broadcast_bytes,
    )
    expected = [
        (t, *metrics)
        for t, metrics in zip(texts, brute_force.contamination(texts, items, 4))
    ]
    assert_rows(result_df.select("text", "n_words", "n_hit", "item_ids"), expected)
    assert "Python" not in get_physical_plan(result_df)


@pytest.mark.parametrize("broadcast_bytes, shuffles", [(1 << 20, 0), (120, 2)])
def test_drops_documents_at_five_percent_contamination(
    as_if_large, table, broadcast_bytes, shuffles
):
    rows = [(n, f"{prose(n, n - 13)} {QUESTION.upper()}", True) for n in (260, 261)]
    rows += [(12, QUESTION.rsplit(maxsplit=1)[0], True), (None, None, None)]
    docs_df = table("n_hit int, text string, contaminated boolean", rows)
    items_df = table(ITEMS_SCHEMA, [(1, QUESTION)])
    clean_df = remove_contamination(
        docs_df, items_df, cut=False, broadcast_bytes=broadcast_bytes
    )
    assert count_shuffles(clean_df) == shuffles
    assert_rows(clean_df, rows[1:])


def test_removes_matched_passages_from_original_text(table):
    rows = [(1, f"😀 Q: {QUESTION} A: é, {QUESTION.upper()}"), (2, "Clean."), (3, None)]
    clean_df = remove_contamination(
        table(DOCS_SCHEMA, rows), table(ITEMS_SCHEMA, [(1, QUESTION)]), drop=False
    )
    assert_rows(clean_df, [(1, "😀 Q: …. A: é, …."), *rows[1:]])


def test_passage_removal_does_not_create_new_matches(table):
    items_df = table(ITEMS_SCHEMA, [(1, "open close"), (2, "open … close")])
    clean_df = remove_contamination(
        table(DOCS_SCHEMA, [(1, "open open close close")]), items_df, drop=False
    )
    assert_rows(clean_df, [(1, "open …… close")])


def test_hash_collision_is_not_a_match(table, monkeypatch):
    """Simulate a collision by replacing the benchmark windows' text while keeping their hashes."""
    original_windows = decontamination._windows
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("window", lit("other")),
    )
    docs_df = table(DOCS_SCHEMA, [(1, QUESTION)])
    assert_rows(
        remove_contamination(docs_df, table(ITEMS_SCHEMA, [(1, QUESTION)])),
        [(1, QUESTION)],
    )


def test_large_benchmark_with_shared_template_uses_single_scan(
    spark, table, monkeypatch
):
    scan_calls = []
    original_scan = decontamination._scan
    monkeypatch.setattr(
        decontamination,
        "_scan",
        lambda *args: scan_calls.append(1) or original_scan(*args),
    )
    unique_words_sql = (
        "array_join(transform(sequence(1, 20), n -> concat('w', id, 'x', n)), ' ')"
    )
    text = concat_ws(" ", lit(QUESTION), expr(unique_words_sql))
    items_df = spark.range(20_000).select(
        col("id").alias("item_id"), text.alias("text")
    )
    texts = [
        *(f"{QUESTION} {n}" for n in range(300)),
        " ".join(f"w7x{n}" for n in range(1, 15)),
    ]
    result_df = measure_contamination(table(DOCS_SCHEMA, enumerate(texts)), items_df)
    assert_rows(
        result_df.select("n_hit", size("item_ids")), [(13, 20_000)] * 300 + [(14, 1)]
    )
    assert len(scan_calls) == 1
