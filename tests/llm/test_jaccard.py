import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, lit

from tabseries.llm import jaccard, signature_tree
from tabseries.llm.components import connected_components
from tabseries.llm.jaccard import SimilarityConfig
from tests.llm import brute_force
from tests.llm.samples import DOCS_SCHEMA, EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.support import assert_rows


def make_corpus():
    """Build a corpus with near-threshold groups, a long chain, a shared passage, duplicates and edge cases."""
    texts = [
        apply_random_edits(prose(group, 90), i, i % 4)
        for group in range(5)
        for i in range(25)
    ]
    words = prose(9, 700).split()
    texts += [" ".join(words[start : start + 74]) for start in range(0, 600, 10)]
    texts += [f"{prose(10, 80)} {prose(100 + i, i)}" for i in range(40)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        "a b",
        "A  b",
        "b a",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts, start=-5))


@settings(max_examples=300)
@given(
    sets=st.lists(
        st.frozensets(st.integers(0, 9), min_size=1), min_size=2, max_size=25
    ),
    percent=st.sampled_from([30, 75, 100]),
)
def test_tree_traversal_matches_brute_force(sets, percent):
    args = [np.array(list(s)) for s in sets], list(map(len, sets)), percent
    expected = list(brute_force.find_similar_pairs(dict(enumerate(sets)), percent))
    half = len(sets) // 2
    assert sorted(signature_tree.find_similar_sets(*args)) == expected
    cross_pairs = [(a, b) for a, b in expected if a < half <= b]
    assert sorted(signature_tree.find_similar_sets(*args, n_hosts=half)) == cross_pairs
    spanning_edges = signature_tree.find_similar_sets(*args, spanning=True)
    nodes = range(len(sets))
    assert len(spanning_edges) < len(sets)
    assert brute_force.find_connected_components(
        nodes, spanning_edges
    ) == brute_force.find_connected_components(nodes, expected)


@pytest.mark.parametrize("group_size", [2, 1000])
def test_tree_traversal_prunes_most_pairs(monkeypatch, group_size):
    comparisons = []
    original_may_link = signature_tree._may_link
    monkeypatch.setattr(
        signature_tree,
        "_may_link",
        lambda *args: comparisons.append(1) or original_may_link(*args),
    )
    sets = [np.arange(50) + 100 * (i // group_size) for i in range(1000)]
    pairs = signature_tree.find_similar_sets(sets, [52] * 1000, 75, spanning=True)
    assert len(pairs) == 1000 - 1000 // group_size
    assert len(comparisons) < 10_000


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tree_sets=4, segment_bytes=3000),
        SimilarityConfig(2, 50, tree_sets=16),
    ],
    ids=["one tree", "tiny trees", "other limits"],
)
def test_jaccard_join_and_duplicate_groups_match_brute_force(table, similarity):
    docs = make_corpus()
    similarity_args = (similarity.shingle_words, similarity.min_percent)
    groups_df = jaccard.near_duplicate_groups(table(DOCS_SCHEMA, docs), similarity)
    assert_rows(groups_df, brute_force.find_duplicate_groups(docs, *similarity_args))

    sets = brute_force.build_shingle_sets(docs, similarity.shingle_words)
    set_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    members_df, pairs_df = jaccard.jaccard_join(table(DOCS_SCHEMA, docs), similarity)
    assert_rows(members_df, [(i, len(s), set_ids.get(s, i)) for i, s in sets.items()])
    assert_rows(
        pairs_df,
        brute_force.find_similar_pairs(
            {i: s for s, i in set_ids.items()}, similarity.min_percent
        ),
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(
    as_if_large, spark, monkeypatch
):
    probe_counts, original_meet = [], jaccard._meet

    def count_probes(plan_df, *args, **kwargs):
        probe_counts.append(plan_df.select("set_id", "host").distinct().count())
        return original_meet(plan_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_meet", count_probes)
    text = concat_ws(" ", lit(prose(1, 100)), "id").alias("text")
    docs_df = spark.range(6000).select(col("id").alias("doc_id"), text)
    groups_df = jaccard.near_duplicate_groups(docs_df, SimilarityConfig(tree_sets=50))
    assert_rows(groups_df.groupBy("component_id").count(), [(0, 6000)])
    assert sum(probe_counts) < 600


def test_deduplication_keeps_one_row_per_group(table):
    text = prose(1, 200)
    rows = [
        ("x", 5, apply_random_edits(text, 1, 1), 1),
        ("y", 3, text, None),
        ("y", 3, text, None),
    ]
    rows += [
        ("z", 8, None, 2),
        ("z", 9, None, 2),
        ("w", None, "no id", 3),
        ("v", None, None, 4),
    ]
    docs_df = table("component_id string, doc_id int, text string, `_place` int", rows)
    docs_df = docs_df.withColumn("a.b", lit(0))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df, [(*row, 0) for row in rows[2:]])


def test_null_id_rows_get_shingle_counts_but_no_group(table):
    text = prose(1, 20)
    docs_df = table(
        DOCS_SCHEMA, [(2, text), (1, text), (None, text), (None, text), (None, None)]
    )
    expected = [
        (1, 16, 1),
        (2, 16, 1),
        (None, 16, None),
        (None, 16, None),
        (None, 0, None),
    ]
    assert_rows(jaccard.near_duplicate_groups(docs_df), expected)


def test_connected_components_on_path_star_and_random_graphs(at_both_sizes, table):
    rng = random.Random(2)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((500, i) for i in range(400, 600)), (7, 7)]
    edges += [tuple(rng.choices(range(1000, 1300), k=2)) for _ in range(160)]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(table("a long, b long", edges * 2))
    assert_rows(
        components_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )
