import math

import pytest
from pyspark.sql.functions import col

from tabseries.llm import lookup, shingles
from tabseries.llm.jaccard import SimilarityConfig, near_duplicate_groups
from tabseries.llm.lattice import Vocabulary
from tabseries.llm.likelihood import score_documents
from tabseries.llm.lookup import SLOTS, TokenLookup, compute_fan_outs
from tabseries.llm.runtime import Segments, distribute_library
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.support import assert_rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a " * 70_000,
    *(apply_random_edits(prose(i % 9, 60), i, i % 3) for i in range(40)),
]


@pytest.fixture
def narrow(monkeypatch):
    monkeypatch.setattr(lookup, "MAX_FAN_OUT", 3)


@pytest.mark.parametrize("segments", [1, 256, 257, 10_000, 65_537, 12_500_000])
def test_buckets_cover_all_segments_with_bounded_fan_out(segments):
    fan_outs = compute_fan_outs(segments)
    assert max(fan_outs) <= lookup.MAX_FAN_OUT and len(fan_outs) <= 3
    assert segments <= math.prod(fan_outs) <= 1.1 * segments


def test_shuffle_rows_per_segment_are_bounded_at_each_hop(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_FAN_OUT", 6)
    distribute_library(spark)

    def count_rows_per_hop(n_segments):
        text_sql = "array_join(sequence(id * 1000, id * 1000 + 400), ' ') AS text"
        segments = Segments(
            spark.range(n_segments).selectExpr("int(id) AS segment", text_sql),
            n_segments,
            4,
        )
        token_lookup = TokenLookup.ask(
            segments, lambda rows, n: shingles._count_slots(rows, n, 1), SLOTS
        )
        return [hop.count() for hop in token_lookup.hops]

    small_counts = count_rows_per_hop(108)
    large_counts = count_rows_per_hop(216)
    assert len(small_counts) == len(large_counts) == 3
    assert max(small_counts) <= 6 * 108 and max(large_counts) <= 6 * 216


def test_multi_hop_word_counts_match_brute_force(table, narrow):
    docs = list(enumerate(TEXTS))
    vocabulary = Vocabulary.from_scores({"▁": -1, "a": -1})
    scores_df = score_documents(
        table(DOCS_SCHEMA, docs), vocabulary, col("doc_id") % 5 > 0, 0, 5000
    )
    assert_rows(
        scores_df.drop("score"),
        brute_force.compute_document_log_probs(docs, lambda i: i % 5 == 0),
    )


def test_multi_hop_duplicate_groups_match_brute_force(table, narrow):
    docs = list(enumerate(TEXTS))
    groups_df = near_duplicate_groups(
        table(DOCS_SCHEMA, docs), SimilarityConfig(segment_bytes=10_000)
    )
    assert_rows(groups_df, brute_force.find_duplicate_groups(docs))
