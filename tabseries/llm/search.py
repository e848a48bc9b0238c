"""Exact top-k inner product search over an M-tree stored as a table with one row per page.

The root node is bounded in size and broadcast. Each of its entries covers a region, whose vectors
are split into as many bounded-size subtrees as needed. A query first searches one subtree of its
nearest region. The k-th score found there is a lower bound, used to prune regions that cannot
match it. Queries are routed to each subtree in bounded-size batches.

On unstructured vectors no exact method can prune much, and routing each query to every subtree
would shuffle queries times subtrees rows. Queries with many candidate subtrees are broadcast in
bounded-size blocks instead, and each task searches its input pages for a whole block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tabseries.frames import union_by_name
from tabseries.llm.metric_tree import (
    NO_MIN_SCORE,
    BestFirstSearch,
    Page,
    Sphere,
    assemble_tree,
    build_pages,
    distance,
    search_radius,
)
from tabseries.llm.runtime import materialize_and_cleanup, distribute_library
from tabseries.operators.ordering import top_per_group

PAGE_SCHEMA = """
    region int, tree int, page int, is_leaf boolean, targets array<long>, vectors binary,
    radii array<double>, parent_distances array<double>"""

_SUBTREE_KEYS = ["region", "tree"]
_QUERY_COLUMNS = ["row", "vec_id", "vector", "floor"]
_MATCH_SCHEMA = "row long, query_id long, vec_id long, score long"
_QUERY_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Partition and batch sizes for the index. These do not affect search results.

    Each subtree and query batch holds about `tree_bytes` of vectors. The root node's routing
    vectors are a sample capped at `max_regions` rows and `tree_bytes`; every row is still indexed.
    A query is routed to at most `max_visits` subtrees. Queries that need more are broadcast in
    blocks of about `block_trees` times `tree_bytes`.
    """

    page_entries: int = 256
    tree_bytes: int = 8 << 20
    max_regions: int = 4096
    max_visits: int = 16
    block_trees: int = 4

    def __post_init__(self) -> None:
        if self.page_entries < 2 or min(self.max_regions, self.block_trees) < 1:
            raise ValueError(
                "page_entries must be at least 2, max_regions and block_trees 1"
            )

    def tree_vectors(self, dimensions: int) -> int:
        return max(self.tree_bytes // (8 * max(dimensions, 64)), 1)


def quantize(
    embeddings: DataFrame, scale: int = 1024, column: str = "embedding"
) -> DataFrame:
    """Return (`vec_id`, `vector`), quantizing each component x to the integer floor(`scale` * x).

    A vector with a null or non-finite component becomes null.
    """
    components = col(column).cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    vector = when(is_finite, transform(components, lambda x: floor(scale * x)))
    return embeddings.select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class MetricIndex:
    """A materialized `PAGE_SCHEMA` table and a root node (pivot, radius, subtree count per region).

    Indexed rows and queries have a `vec_id` and an integer `vector`; other columns are ignored.
    Rows with a null ID, vector or component are skipped. Shorter vectors are zero-padded. Duplicate
    rows are treated as separate candidates and separate queries.
    """

    pages: DataFrame
    sphere: Sphere
    pivots: np.ndarray
    radii: np.ndarray
    trees: np.ndarray
    layout: IndexLayout

    @classmethod
    def build(
        cls, vectors: DataFrame, layout: IndexLayout = IndexLayout()
    ) -> MetricIndex:
        distribute_library(vectors.sparkSession)
        rows = _assign_row_ids(vectors, "vectors")
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        n_rows, dimensions, max_norm = rows.agg(
            count("*"), F.max(size("vector")), F.max(sqrt(squared_norm))
        ).first()
        sphere = Sphere(dimensions or 1, max_norm or 1.0)
        vectors_per_tree = layout.tree_vectors(sphere.dimensions)
        n_regions = min(
            math.ceil(4 * n_rows / vectors_per_tree),
            layout.max_regions,
            vectors_per_tree,
        )
        sample = (
            rows.orderBy(xxhash64("vec_id")).limit(n_regions).select("vector").toArrow()
        )
        pivots = sphere.lift(
            np.unique(_to_matrix(sample["vector"], sphere.dimensions), axis=0)
        )

        with_regions = materialize_and_cleanup(
            _assign_regions(rows, sphere, pivots), "regions"
        )
        radii = np.full(len(pivots), -np.inf)
        tree_counts = np.zeros(len(pivots), np.int64)
        region_stats = with_regions.groupBy("region").agg(F.max("distance"), count("*"))
        for region, radius, n_vectors in region_stats.collect():
            radii[region], tree_counts[region] = radius, math.ceil(
                n_vectors / vectors_per_tree
            )

        def build_subtree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
            group = group.sort_by("row")
            matrix = _to_matrix(group["vector"], sphere.dimensions)
            pages = build_pages(
                group["vec_id"].to_numpy(), matrix, sphere, layout.page_entries
            )
            return _pages_to_table(key, pages, sphere)

        with_trees = with_regions.withColumn(
            "tree", _salt("tree", _lookup_by_region(tree_counts))
        )
        pages = materialize_and_cleanup(
            with_trees.groupBy(*_SUBTREE_KEYS).applyInArrow(build_subtree, PAGE_SCHEMA),
            "pages",
        )
        return cls(pages, sphere, pivots, radii, tree_counts, layout)

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return (`query_id`, `rank`, `vec_id`, `score`) for each query's top `k` inner products.

        Rows with the query's own ID are excluded. Ties go to the lower `vec_id`, and a query with
        fewer than `k` candidates returns them all. Raises an error if vector norms are so large
        that a score could overflow 64 bits.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        valid_queries = _assign_row_ids(
            queries if self.trees.any() else queries.limit(0), "queries"
        )
        initial_probes = valid_queries.withColumn(
            "region", self._nearest_region()
        ).withColumns(
            {
                "tree": _salt("tree", _lookup_by_region(self.trees)),
                "floor": lit(NO_MIN_SCORE),
            }
        )
        initial_probes = materialize_and_cleanup(initial_probes, "homes")
        initial_matches = materialize_and_cleanup(
            self._visit(initial_probes, k), "first-matches"
        )

        min_scores = initial_matches.groupBy("row").agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        with_min_scores = (
            initial_probes.select(
                "row", "vec_id", "vector", struct(*_SUBTREE_KEYS).alias("home")
            )
            .join(min_scores, "row", "left")
            .withColumn("floor", coalesce("floor", lit(NO_MIN_SCORE)))
        )
        routes = materialize_and_cleanup(
            with_min_scores.withColumn("regions", self._reachable_regions()), "routes"
        )
        remaining_probes = (
            routes.withColumn("region", explode("regions"))
            .withColumn(
                "tree", explode(sequence(lit(0), _lookup_by_region(self.trees) - 1))
            )
            .filter(struct(*_SUBTREE_KEYS) != col("home"))
        )
        broadcast_matches = [
            self._sweep(block, k)
            for block in self._blocks(routes.filter(isnull("regions")))
        ]
        if broadcast_matches:
            initial_matches = initial_matches.join(
                routes.filter(isnotnull("regions")), "row", "left_semi"
            )
        return union_by_name(
            [
                _rank_top_k(initial_matches.union(self._visit(remaining_probes, k)), k),
                *broadcast_matches,
            ]
        )

    def _nearest_region(self) -> Column:
        sphere = self.sphere
        root_node = self._broadcast_top_node()

        def find_nearest(vectors: pa.Array) -> pa.Array:
            pivots, radii = root_node.value
            regions = [
                np.where(radii >= 0, distances, np.inf).argmin(axis=1)
                for _, distances in _iter_pivot_distances(vectors, sphere, pivots)
            ]
            return pa.array(np.concatenate(regions), pa.int32())

        return arrow_udf(find_nearest, "int")("vector")

    def _reachable_regions(self) -> Column:
        """Return the regions that may hold a better match, or null if they span too many subtrees."""
        sphere = self.sphere
        root_node = self._broadcast_top_node()
        tree_counts = self.trees
        max_probes = self.layout.max_visits

        def find_candidates(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            regions = [
                (
                    np.flatnonzero(mask).astype(np.int32)
                    if n_probes <= max_probes
                    else None
                )
                for is_candidate in _iter_candidate_regions(
                    vectors, min_scores, sphere, *root_node.value
                )
                for mask, n_probes in zip(is_candidate, is_candidate @ tree_counts)
            ]
            return pa.array(regions, pa.list_(pa.int32()))

        return arrow_udf(find_candidates, "array<int>")("vector", "floor")

    def _blocks(self, queries: DataFrame) -> Iterator[pa.Table]:
        """Collect the queries one block at a time, clustered by nearest region."""
        queries = queries.withColumn("region", col("home.region"))
        query_counts = np.zeros(len(self.pivots), np.int64)
        for region, n_queries in queries.groupBy("region").count().collect():
            query_counts[region] = n_queries
        block_size = self.layout.block_trees * self.layout.tree_vectors(
            self.sphere.dimensions
        )
        offset_in_region = pmod(
            xxhash64("row"), _lookup_by_region(query_counts, "long")
        )
        position = (
            _lookup_by_region(np.cumsum(query_counts) - query_counts, "long")
            + offset_in_region
        )
        with_positions = queries.select(*_QUERY_COLUMNS, position.alias("place"))
        if query_counts.sum() > block_size:
            with_positions = materialize_and_cleanup(
                with_positions.sort("place"), "blocks"
            )
        for start in range(0, query_counts.sum(), block_size):
            block = with_positions.filter(
                col("place").between(start, start + block_size - 1)
            ).toArrow()
            if block.num_rows:
                yield block

    def _sweep(self, block: pa.Table, k: int) -> DataFrame:
        """Broadcast a query block and return its ranked matches.

        Pages are not shuffled, and pruned regions are skipped.
        """
        sphere = self.sphere
        is_needed = np.zeros(len(self.pivots), bool)
        root_node = self.pivots, self.radii
        for is_candidate in _iter_candidate_regions(
            block["vector"], block["floor"], sphere, *root_node
        ):
            is_needed |= is_candidate.any(axis=0)
        broadcast_block = self.pages.sparkSession.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield from _search_pages(
                batches, broadcast_block.value, sphere, k
            ).to_batches()

        pages = self.pages.filter(_lookup_by_region(is_needed.astype(int)) == 1)
        ranked = materialize_and_cleanup(
            _rank_top_k(pages.mapInArrow(search_partition, _MATCH_SCHEMA), k),
            "block-matches",
        )
        broadcast_block.destroy()
        return ranked

    def _broadcast_top_node(self) -> Broadcast:
        return self.pages.sparkSession.sparkContext.broadcast((self.pivots, self.radii))

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Search each subtree for the queries routed to it, shuffling only the probed regions."""
        sphere = self.sphere
        batch_counts = np.zeros(len(self.pivots), np.int64)
        max_query_counts = (
            probes.groupBy(*_SUBTREE_KEYS).count().groupBy("region").agg(F.max("count"))
        )
        for region, n_queries in max_query_counts.collect():
            batch_counts[region] = math.ceil(
                n_queries / self.layout.tree_vectors(sphere.dimensions)
            )
        n_batches = _lookup_by_region(batch_counts)
        replicated_pages = self.pages.filter(n_batches > 0).withColumn(
            "party", explode(sequence(lit(0), n_batches - 1))
        )
        salted_queries = probes.select(
            *_SUBTREE_KEYS, _salt("party", n_batches).alias("party"), *_QUERY_COLUMNS
        )

        def search_subtree(pages: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_pages(pages.to_batches(), queries, sphere, k)

        cogrouped = replicated_pages.groupBy(*_SUBTREE_KEYS, "party").cogroup(
            salted_queries.groupBy(*_SUBTREE_KEYS, "party")
        )
        return cogrouped.applyInArrow(search_subtree, _MATCH_SCHEMA)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_per_group(matches, ["row"], [desc("score"), "vec_id"], k, "rank")
    return ranked.select("query_id", "rank", "vec_id", "score")


def _assign_row_ids(vectors: DataFrame, label: str) -> DataFrame:
    """Assign row IDs, drop invalid rows and materialize, since the IDs depend on row position."""
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    # Assign IDs first; otherwise the filter would be pushed down and recompute each vector.
    with_ids = typed.withColumn("row", monotonically_increasing_id())
    has_no_nulls = forall("vector", lambda x: x.isNotNull())
    return materialize_and_cleanup(
        with_ids.filter(isnotnull("vec_id") & has_no_nulls), label
    )


def _lookup_by_region(values: np.ndarray, element_type: str = "int") -> Column:
    array_literal = from_json(lit(str(values.tolist())), f"array<{element_type}>")
    return get(array_literal, col("region"))


def _salt(namespace: str, n_buckets: Column) -> Column:
    """Compute a salt from the row ID, so that duplicate vectors are also evenly distributed."""
    return pmod(xxhash64("row", lit(namespace)), n_buckets).cast("int")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `dimensions`.

    Truncation is safe because extra components would only be multiplied by zero.
    """
    padded = pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
    return pc.list_flatten(padded).fill_null(0).to_numpy().reshape(-1, dimensions)


def _iter_batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _QUERY_BATCH_SIZE)
        for start in range(0, n_rows, _QUERY_BATCH_SIZE)
    )


def _iter_pivot_distances(
    queries: pa.Array, sphere: Sphere, pivots: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and its distances to all pivots."""
    matrix = _to_matrix(queries, sphere.dimensions)
    directions = matrix * (sphere.radius / sphere.top_scores(matrix))[:, None]
    return (
        (batch_slice, distance(directions[batch_slice] @ pivots[:, :-1].T))
        for batch_slice in _iter_batch_slices(len(matrix))
    )


def _iter_candidate_regions(
    queries: pa.Array,
    min_scores: pa.Array,
    sphere: Sphere,
    pivots: np.ndarray,
    radii: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield a mask per batch marking the regions that could meet each query's minimum score."""
    max_scores = sphere.top_scores(_to_matrix(queries, sphere.dimensions))
    search_radii = search_radius(min_scores.to_numpy(), max_scores)
    for batch_slice, distances in _iter_pivot_distances(queries, sphere, pivots):
        yield (radii >= 0) & (distances - radii <= search_radii[batch_slice, None])


def _assign_regions(rows: DataFrame, sphere: Sphere, pivots: np.ndarray) -> DataFrame:
    """Add the `region` of the nearest pivot, and the `distance` to that pivot."""
    broadcast_pivots = rows.sparkSession.sparkContext.broadcast(pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch[batch_slice]
            for input_batch in batches
            for batch_slice in _iter_batch_slices(input_batch.num_rows)
        ):
            cosines = (
                sphere.lift(_to_matrix(batch["vector"], sphere.dimensions))
                @ broadcast_pivots.value.T
            )
            batch = batch.append_column(
                "region", pa.array(cosines.argmax(axis=1), pa.int32())
            )
            yield batch.append_column(
                "distance", pa.array(distance(cosines.max(axis=1)))
            )

    return rows.mapInArrow(
        assign, f"{rows.schema.toDDL()}, region int, distance double"
    )


def _pages_to_table(
    key: tuple[pa.Scalar, ...], pages: Sequence[Page], sphere: Sphere
) -> pa.Table:
    packed = (
        p._replace(vectors=p.vectors.astype(sphere.component_type).tobytes())
        for p in pages
    )
    key_columns = [pa.repeat(value, len(pages)) for value in key]
    columns = [
        *key_columns,
        pa.array(range(len(pages)), pa.int32()),
        *map(pa.array, zip(*packed)),
    ]
    return pa.table(columns, [*_SUBTREE_KEYS, "page", *Page._fields])


def _iter_subtrees(
    batches: Iterable[pa.RecordBatch], sphere: Sphere
) -> Iterator[list[Page]]:
    """Yield a tree for each run of rows from one subtree, even if it is split across partitions."""
    column_names = [*_SUBTREE_KEYS, "page", *Page._fields]
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_numpy(zero_copy_only=False) for name in column_names)
        )
    )
    for _, subtree_rows in groupby(rows, lambda row: row[: len(_SUBTREE_KEYS)]):
        pages = {}
        for _, _, page_id, is_leaf, targets, packed, *distances in subtree_rows:
            vectors = np.frombuffer(packed, sphere.component_type).reshape(
                len(targets), -1
            )
            pages[page_id] = Page(is_leaf, targets, vectors, *distances)
        yield assemble_tree(pages, sphere)


def _search_pages(
    page_batches: Iterable[pa.RecordBatch], queries: pa.Table, sphere: Sphere, k: int
) -> pa.Table:
    """Return each query's top `k` matches across the pages, loading one subtree at a time."""
    matrix = _to_matrix(queries["vector"], sphere.dimensions)
    row_ids, query_ids, min_scores = (
        queries[name].to_numpy() for name in ("row", "vec_id", "floor")
    )
    batch_slices = list(_iter_batch_slices(queries.num_rows))
    searches = [
        BestFirstSearch(sphere, matrix[s], query_ids[s], min_scores[s], k)
        for s in batch_slices
    ]
    top_matches = []
    for pages in _iter_subtrees(page_batches, sphere):
        top_matches = [search.run(pages) for search in searches]
    results = [np.empty((4, 0), np.int64)]
    for batch_slice, matches in zip(batch_slices, top_matches):
        results.append(
            [
                row_ids[batch_slice][matches.queries],
                query_ids[batch_slice][matches.queries],
                matches.ids,
                matches.scores,
            ]
        )
    return pa.table(list(np.hstack(results)), ["row", "query_id", "vec_id", "score"])
