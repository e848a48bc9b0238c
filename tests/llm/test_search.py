import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabseries.llm.metric_tree import (
    NO_MIN_SCORE,
    BestFirstSearch,
    Sphere,
    assemble_tree,
    build_pages,
    distance,
)
from tabseries.llm.search import IndexLayout, MetricIndex, quantize
from tests.llm.brute_force import find_top_k_inner_products
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"
TINY_INDEX_LAYOUT = IndexLayout(page_entries=4, tree_bytes=40 * 8 * 64, max_regions=6)


def clustered(n_rows, dimensions=16, clusters=30, noise=15):
    rng = np.random.default_rng(n_rows)
    centroids = rng.normal(size=(clusters, dimensions))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    row_centroids = centroids[rng.integers(clusters, size=n_rows)]
    return (row_centroids + rng.normal(0, noise, row_centroids.shape)).astype(np.int64)


def build_single_tree(vectors, capacity):
    sphere = Sphere(vectors.shape[1], np.linalg.norm(vectors, axis=1).max() or 1.0)
    return sphere, build_pages(np.arange(len(vectors)), vectors, sphere, capacity)


def run_best_first_search(vectors, sphere, pages, query_ids, k):
    min_scores = np.full(len(query_ids), NO_MIN_SCORE)
    return BestFirstSearch(
        sphere, vectors[query_ids], np.array(query_ids), min_scores, k
    ).run(pages)


def test_pages_respect_capacity_and_store_correct_distances():
    vectors = clustered(2000)
    vectors[::3] = vectors[0]
    sphere, pages = build_single_tree(vectors, capacity=8)
    points = sphere.lift(vectors)

    def check_subtree(page, routing_point):
        entries = sphere.lift(page.vectors)
        assert len(entries) <= 8
        assert page.parent_distances == pytest.approx(
            distance(entries @ routing_point), abs=1e-6
        )
        if page.is_leaf:
            return list(page.targets)
        ids_per_child = [
            check_subtree(pages[child], entry)
            for child, entry in zip(page.targets, entries)
        ]
        for ids, entry, radius in zip(ids_per_child, entries, page.radii):
            assert distance(points[ids] @ entry).max() == pytest.approx(
                radius, abs=1e-6
            )
        return [i for ids in ids_per_child for i in ids]

    assert sorted(check_subtree(pages[-1], sphere.lift(pages[-1].vectors)[0])) == list(
        range(2000)
    )


@pytest.mark.parametrize("capacity", [2, 5, 64])
@pytest.mark.parametrize(
    "spread", [0, 2, 1000, 10**9], ids=["zeros", "ties", "plain", "huge"]
)
def test_single_tree_search_matches_brute_force(capacity, spread):
    vectors = np.random.default_rng(capacity).integers(-spread, spread + 1, (400, 3))
    query_ids = list(range(0, 400, 9))
    result = run_best_first_search(
        vectors, *build_single_tree(vectors, capacity), query_ids, k=7
    )
    rows = list(enumerate(vectors.tolist()))
    expected = find_top_k_inner_products(rows, [rows[i] for i in query_ids], 7)
    matches = zip(
        np.array(query_ids)[result.queries], result.ids, result.scores.tolist()
    )
    assert list(matches) == [(query, i, score) for query, _, i, score in expected]


@pytest.mark.parametrize("pieces", [1, 3, 500])
@pytest.mark.parametrize("shuffled", [False, True])
def test_search_is_independent_of_page_chunking_and_order(pieces, shuffled):
    vectors = clustered(400, dimensions=3, noise=80)
    vectors[::3] = vectors[0]
    sphere, pages = build_single_tree(vectors, capacity=5)
    page_ids = (
        np.random.default_rng(0).permutation(len(pages))
        if shuffled
        else range(len(pages))
    )
    query_ids = np.arange(0, 400, 7)
    search = BestFirstSearch(
        sphere,
        vectors[query_ids],
        query_ids,
        np.full(len(query_ids), NO_MIN_SCORE),
        k=6,
    )
    for chunk in np.array_split(page_ids, pieces):
        result = search.run(
            assemble_tree({page_id: pages[page_id] for page_id in chunk}, sphere)
        )
    rows = list(enumerate(vectors.tolist()))
    expected = find_top_k_inner_products(rows, [rows[i] for i in query_ids], 6)
    matches = zip(query_ids[result.queries], result.ids, result.scores.tolist())
    assert list(matches) == [(query, i, score) for query, _, i, score in expected]


@pytest.mark.parametrize(
    "longest", [1, 127, 128, 2**15 - 1, 2**15, 2**31 - 1, 2**31, 2**62]
)
def test_stored_components_do_not_overflow(longest):
    vectors = np.array([[longest], [-longest]])
    assert (vectors.astype(Sphere(1, float(longest)).component_type) == vectors).all()


def test_radius_and_parent_distance_pruning_each_reduce_computations():
    vectors = clustered(20_000, dimensions=4, noise=60)
    sphere, pages = build_single_tree(vectors, capacity=32)

    def count_computations(pages):
        return sum(
            run_best_first_search(vectors, sphere, pages, [i], k=5).computed
            for i in range(20)
        )

    unbounded_leaves = [
        p._replace(radii=p.radii + 9) if p.is_leaf else p for p in pages
    ]
    assert (
        count_computations(pages)
        < count_computations(unbounded_leaves)
        < 0.02 * 20 * len(vectors)
    )


def test_rejects_scores_that_overflow_int64():
    vectors = np.full((3, 2), 4 * 10**9)
    with pytest.raises(ValueError, match="64 bits"):
        run_best_first_search(vectors, *build_single_tree(vectors, 4), [0], k=1)


@pytest.mark.parametrize("max_visits", [0, 1000], ids=["broadcast", "sent"])
def test_multi_tree_index_is_balanced_and_exact_with_duplicate_vectors(
    table, max_visits
):
    vectors = clustered(600, noise=200)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = MetricIndex.build(
        table(VECTORS_SCHEMA, rows), replace(TINY_INDEX_LAYOUT, max_visits=max_visits)
    )
    tree_sizes_df = (
        index.pages.filter("is_leaf")
        .groupBy("region", "tree")
        .agg(F.sum(F.size("targets")))
    )
    sizes = [size for _, _, size in tree_sizes_df.collect()]
    assert sum(sizes) == 600 and max(sizes) < 70
    queries = rows[::2]
    assert_rows(
        index.search(table(VECTORS_SCHEMA, queries)),
        find_top_k_inner_products(rows, queries, 10),
    )


def test_search_prunes_distant_regions(table, monkeypatch):
    rows = list(enumerate(clustered(900, clusters=3, noise=5).tolist()))
    index = MetricIndex.build(
        table(VECTORS_SCHEMA, rows), IndexLayout(16, 200 * 8 * 64, max_visits=1000)
    )
    visit_counts = []
    original_visit = MetricIndex._visit
    monkeypatch.setattr(
        MetricIndex,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    assert_rows(
        index.search(table(VECTORS_SCHEMA, rows[:50]), 3),
        find_top_k_inner_products(rows, rows[:50], 3),
    )
    assert sum(visit_counts) < 0.6 * 50 * index.trees.sum()


def test_unselective_queries_run_in_bounded_batches(table, monkeypatch):
    rows = list(enumerate(clustered(900, clusters=6, noise=5).tolist()))
    layout = IndexLayout(8, 100 * 8 * 64, max_visits=14, block_trees=1)
    index = MetricIndex.build(table(VECTORS_SCHEMA, rows), layout)
    # An all-zero query has the same score against every vector, so no region can be pruned.
    queries = rows[:40] + [(1000 + i, [0] * 16) for i in range(250)]
    batch_sizes = []
    visit_counts = []
    original_sweep = MetricIndex._sweep
    original_visit = MetricIndex._visit
    monkeypatch.setattr(
        MetricIndex,
        "_sweep",
        lambda *args: batch_sizes.append(args[1].num_rows) or original_sweep(*args),
    )
    monkeypatch.setattr(
        MetricIndex,
        "_visit",
        lambda *args: visit_counts.append(args[1].count()) or original_visit(*args),
    )
    repartitioned_index = replace(index, pages=index.pages.repartition(3, "page"))
    assert_rows(
        repartitioned_index.search(table(VECTORS_SCHEMA, queries), 3),
        find_top_k_inner_products(rows, queries, 3),
    )
    assert 250 <= sum(batch_sizes) < len(queries) and max(batch_sizes) < 140
    assert 0 < visit_counts[-1] <= 40 * layout.max_visits


@pytest.mark.parametrize("max_visits", [0, 1000], ids=["broadcast", "sent"])
def test_handles_edge_case_and_invalid_vectors(table, max_visits):
    valid_rows = [
        (1, [1.0, -0.0001]),
        (1, [1.0, -0.0001]),
        (2, []),
        (3, [0.5]),
        (-4, [-2.0, 1.0, 3.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan]),
        (8, [-math.inf, 1.0]),
    ]
    ddl = "vec_id long, embedding array<double>, vector int, row int, score int"
    vectors = quantize(
        table(ddl, [(*row, 0, 0, 0) for row in valid_rows + invalid_rows])
    )
    rows = [(i, [math.floor(1024 * x) for x in vector]) for i, vector in valid_rows]
    index = MetricIndex.build(vectors, IndexLayout(max_visits=max_visits))
    assert_rows(index.search(vectors), find_top_k_inner_products(rows, rows, 10))
    higher_dim_queries = [(9, [1, 1, 1, 10**6])]
    assert_rows(
        index.search(table(VECTORS_SCHEMA, higher_dim_queries), 2),
        find_top_k_inner_products(rows, higher_dim_queries, 2),
    )


def test_empty_inputs_and_self_matches_return_no_results(table):
    single_row_df = table(VECTORS_SCHEMA, [(0, [1, 2])])
    empty_df = table(VECTORS_SCHEMA, [])
    assert MetricIndex.build(empty_df).search(single_row_df).isEmpty()
    index = MetricIndex.build(single_row_df)
    assert index.search(single_row_df).isEmpty() and index.search(empty_df).isEmpty()
