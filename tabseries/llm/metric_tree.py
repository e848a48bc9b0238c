"""Task-local construction and search of an M-tree (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so an extra coordinate maps all vectors onto one sphere
(Bachrach et al., 2014). This reduces maximum inner product search to nearest neighbour search.
Distances are used only for pruning. Scores are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NO_MIN_SCORE = np.iinfo(np.int64).min

# Safety margin for bounds: rounding can shift a distance on the unit sphere by about 1e-7.
_TOLERANCE = 1e-5
_EXACT_FLOAT_LIMIT = 2.0**52
# Distances are at most 2, so one sort key orders visits by query, lower bound and routing distance.
_VISIT_ORDER = np.array([4, 0, 1, 1e-6])


@dataclass(frozen=True)
class Sphere:
    """The metric space of vectors with `dimensions` components and a norm of at most `radius`."""

    dimensions: int
    radius: float

    @property
    def component_type(self) -> type[np.signedinteger]:
        """The narrowest integer dtype that holds every component of an indexed vector."""
        dtypes = np.int8, np.int16, np.int32
        return next(
            (dtype for dtype in dtypes if self.radius < np.iinfo(dtype).max), np.int64
        )

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Map indexed vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.radius
        extra_coordinate = np.sqrt(
            np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
        )
        return np.hstack([scaled, extra_coordinate])

    def top_scores(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's maximum possible score, that of a point at distance 0."""
        return self.radius * np.maximum(np.linalg.norm(queries, axis=1), 1)


class Page(NamedTuple):
    """An M-tree node. Each entry stores a vector and its distance to the page's routing vector.

    In a leaf, `targets` are row ids. In an internal node they are page numbers, and every vector in
    an entry's subtree lies within that entry's covering radius.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


class Matches(NamedTuple):
    """Parallel arrays of query index, row id and score, plus the number of scores computed."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    computed: int


def distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def search_radius(min_scores: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
    """Return the maximum distance at which a point can still reach each query's minimum score."""
    return np.where(
        min_scores == NO_MIN_SCORE,
        np.inf,
        distance(min_scores / max_scores) + _TOLERANCE,
    )


def build_pages(
    ids: np.ndarray, vectors: np.ndarray, sphere: Sphere, capacity: int
) -> list[Page]:
    """Bulk-load pages of at most `capacity` entries. The last page is the root, with one entry."""
    points, pages = sphere.lift(vectors), []
    rng = np.random.default_rng(0)

    def build_subtree(rows: np.ndarray) -> tuple[int, int, float]:
        """Build the subtree for `rows`; return its page number, routing row and covering radius."""
        node_points = points[rows]
        routing_row = rows[np.argmax(node_points @ node_points.mean(axis=0))]
        if len(rows) <= capacity:
            entries = rows
            targets = ids[rows]
            radii = np.zeros(len(rows))
        else:
            children = [
                build_subtree(rows[group])
                for group in _cluster_points(node_points, capacity, rng)
            ]
            targets, entries, radii = map(np.array, zip(*children))
        parent_distances = distance(points[entries] @ points[routing_row])
        pages.append(
            Page(
                len(rows) <= capacity,
                targets,
                vectors[entries],
                radii,
                parent_distances,
            )
        )
        return (
            len(pages) - 1,
            routing_row,
            distance(node_points @ points[routing_row]).max(),
        )

    top_page, routing_row, radius = build_subtree(np.arange(len(ids)))
    root = Page(
        False,
        np.array([top_page]),
        vectors[[routing_row]],
        np.array([radius]),
        np.zeros(1),
    )
    return [*pages, root]


def assemble_tree(pages_by_number: Mapping[int, Page], sphere: Sphere) -> list[Page]:
    """Assemble any subset of one tree's pages into a tree over the leaves in that subset.

    Entries that point to missing pages are dropped, and orphaned pages are attached to a new root.
    """
    pages: list[Page] = []
    orphans: dict[int, int] = {}
    for page_number, page in sorted(pages_by_number.items()):
        if not page.is_leaf:
            is_present = [target in orphans for target in page.targets]
            targets = np.array(
                [orphans.pop(target) for target in page.targets[is_present]]
            )
            page = Page(False, targets, *(column[is_present] for column in page[2:]))
        if len(page.targets):
            orphans[page_number] = len(pages)
            pages.append(page)
    routing_vectors = np.zeros((len(orphans), sphere.dimensions), np.int64)
    radii = np.zeros(len(orphans))
    for entry, page_idx in enumerate(orphans.values()):
        page = pages[page_idx]
        points = sphere.lift(page.vectors)
        parent_distances = distance(points @ points[0])
        pages[page_idx] = page._replace(parent_distances=parent_distances)
        routing_vectors[entry], radii[entry] = (
            page.vectors[0],
            (parent_distances + page.radii).max(),
        )
    targets = np.fromiter(orphans.values(), np.int64)
    return [
        *pages,
        Page(False, targets, routing_vectors, radii, np.zeros(len(orphans))),
    ]


def _cluster_points(
    points: np.ndarray, capacity: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Cluster points around sampled pivots into at most `capacity` groups.

    A group with more than half the points, for example due to duplicates, is split in two.
    """
    n_pivots = min(capacity - 1, -(-2 * len(points) // capacity))
    cosines = points @ points[rng.choice(len(points), n_pivots, replace=False)].T
    for pivot, group in _group_indices(cosines.argmax(axis=1)):
        if 2 * len(group) > len(points):
            yield from np.array_split(group[np.argsort(cosines[group, pivot])], 2)
        else:
            yield group


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices at which it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def _positions_within_runs(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    sizes = np.bincount(sorted_keys)
    return np.arange(len(sorted_keys)) - (np.cumsum(sizes) - sizes)[sorted_keys]


class BestFirstSearch:
    """Batched top-`k` search over an M-tree, with ties broken by lowest id.

    Each query excludes rows with its own id and rows scoring below its entry in `min_scores`. It
    visits pending pages in order of their distance lower bound. Queries that visit the same page in
    the same round share one matrix product, and the number of pages per round grows.

    Running on several trees in turn keeps the overall top `k`, which progressively tightens pruning.
    """

    def __init__(
        self,
        sphere: Sphere,
        queries: np.ndarray,
        ids: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._top_scores = sphere.top_scores(queries)
        if self._top_scores.max() >= 2.0**63:
            raise ValueError(
                "the vectors are so long that their scores may not fit 64 bits"
            )
        is_exact = self._top_scores.max() < _EXACT_FLOAT_LIMIT
        self._queries = queries.astype(np.float64 if is_exact else np.int64)
        self._own_ids = ids
        self._floors = min_scores.copy()
        self._k = k
        self._reach = search_radius(self._floors, self._top_scores)
        self._best = np.empty((3, 0), np.int64)
        self._computed = 0

    def run(self, pages: Sequence[Page]) -> Matches:
        """Search one tree and return the best matches found so far.

        Each column of `pending` is a visit: query, page, distance lower bound and routing distance.
        """
        pending = np.zeros((4, len(self._queries)))
        pending[0], pending[1] = np.arange(len(self._queries)), len(pages) - 1
        page_limit = 0.25
        while pending.size:
            pending = pending.take(
                np.argsort(_VISIT_ORDER @ pending, kind="stable"), axis=1
            )
            is_next = _positions_within_runs(pending[0].astype(int)) < page_limit
            batch = pending[:, is_next]
            deferred = [pending[:, ~is_next]]
            hits = []
            for page_number, visits in _group_indices(batch[1].astype(np.int64)):
                result = self._open(
                    pages[page_number], batch[0, visits].astype(int), batch[3, visits]
                )
                (hits if pages[page_number].is_leaf else deferred).append(result)
            self._keep_best(hits)
            pending = np.hstack(deferred)
            pending = pending[:, pending[2] <= self._reach[pending[0].astype(int)]]
            page_limit *= 2
        return Matches(*self._best, self._computed)

    def _open(
        self, page: Page, query_idx: np.ndarray, routing_distances: np.ndarray
    ) -> np.ndarray:
        """Return (query, id, score) hits for a leaf, or the child visits for an internal page."""
        # By the triangle inequality, a query can only match within a ring around the routing vector.
        search_radii = self._reach[query_idx]
        parent_distances = page.parent_distances
        inner = (routing_distances - search_radii).min()
        outer = (routing_distances + search_radii).max()
        entries = np.flatnonzero(
            (parent_distances + page.radii >= inner)
            & (parent_distances - page.radii <= outer)
        )
        scores = (
            self._queries[query_idx]
            @ page.vectors[entries].astype(self._queries.dtype).T
        )
        self._computed += scores.size
        targets = page.targets[entries]
        if page.is_leaf:
            min_scores = self._floors[query_idx, None].astype(scores.dtype)
            rows, columns = np.divmod(
                np.flatnonzero(scores >= min_scores), len(entries)
            )
            hits = np.stack(
                [query_idx[rows], targets[columns], scores[rows, columns].astype(int)]
            )
            return hits[:, hits[1] != self._own_ids[hits[0]]]
        distances = distance(scores / self._top_scores[query_idx, None])
        lower_bounds = np.maximum(distances - page.radii[entries], 0)
        in_range = rows, columns = np.nonzero(
            lower_bounds <= self._reach[query_idx, None]
        )
        return np.stack(
            [
                query_idx[rows],
                targets[columns],
                lower_bounds[in_range],
                distances[in_range],
            ]
        )

    def _keep_best(self, hits: list[np.ndarray]) -> None:
        """Merge hits into the top `k`, and shrink the search radius of queries with `k` matches."""
        queries, ids, scores = merged = np.hstack([self._best, *hits])
        merged = merged[:, np.lexsort((ids, -scores, queries))]
        ranks = _positions_within_runs(merged[0])
        self._best = merged[:, ranks < self._k]
        queries, _, scores = merged[:, ranks == self._k - 1]
        self._floors[queries] = scores
        self._reach = search_radius(self._floors, self._top_scores)
