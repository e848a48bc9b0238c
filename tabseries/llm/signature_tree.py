"""Signature trees and dual-tree traversal for similarity joins on a bounded number of token sets.

Each node stores the bitwise OR of the token bitmaps in its subtree and their min and max set sizes.
The bits shared by two nodes give an upper bound on the overlap of any pair of their sets, so most
node pairs are pruned near the root. Each token has its own bit, so the bound is exact for leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(slots=True)
class Node:
    bitmap: int
    smallest: int
    largest: int
    fewest_unshared: int
    first: int
    children: tuple[Node, ...] = ()
    is_one_group: bool = True


def find_similar_sets(
    tokens: Sequence[np.ndarray],
    sizes: Sequence[int],
    min_percent: int,
    n_hosts: int | None = None,
    spanning: bool = False,
) -> list[tuple[int, int]]:
    """Return index pairs (i, j), i < j, of sets with Jaccard similarity of at least `min_percent`.

    `tokens[i]` may omit tokens unique to that set, but `sizes[i]` must count them. Similar sets
    should be adjacent in the input. With `n_hosts`, the first `n_hosts` sets are compared with the
    rest, with no comparisons within either side. With `spanning`, already connected sets are
    skipped, which yields the same connected components from fewer than `len(sizes)` pairs.
    """
    if n_hosts in (0, len(sizes)):
        return []
    leaves = _build_leaves(tokens, sizes)
    reference_tree = _build_tree(leaves[:n_hosts])
    query_tree = reference_tree if n_hosts is None else _build_tree(leaves[n_hosts:])
    parent = list(range(len(leaves)))
    pairs: list[tuple[int, int]] = []

    def find(node: Node) -> int | None:
        """Return the union-find root shared by all sets in the subtree, if one is known."""
        if not node.is_one_group:
            left, right = node.children
            if not (
                left.is_one_group and right.is_one_group and find(left) == find(right)
            ):
                return None
            node.is_one_group = True
        index = node.first
        while parent[index] != index:
            parent[index] = parent[parent[index]]
            index = parent[index]
        return index

    def visit(a: Node, b: Node) -> None:
        if not a.bitmap or not _may_link(a, b, min_percent):
            return
        if a is b:
            if a.children:
                left, right = a.children
                visit(left, left)
                visit(right, right)
                visit(left, right)
        elif spanning and (root := find(a)) == find(b) and root is not None:
            return
        elif a.children or b.children:
            for x in a.children or (a,):
                for y in b.children or (b,):
                    visit(x, y)
        else:
            pairs.append((a.first, b.first))
            parent[find(b)] = find(a)

    visit(reference_tree, query_tree)
    return pairs


def _may_link(a: Node, b: Node, min_percent: int) -> bool:
    """Check whether the Jaccard upper bound (max overlap / min union) reaches `min_percent`."""
    overlap = min((a.bitmap & b.bitmap).bit_count(), a.largest, b.largest)
    size_a = max(a.smallest, overlap + a.fewest_unshared)
    size_b = max(b.smallest, overlap + b.fewest_unshared)
    return 100 * overlap >= min_percent * (size_a + size_b - overlap)


def _build_leaves(tokens: Sequence[np.ndarray], sizes: Sequence[int]) -> list[Node]:
    """Build one leaf per set, assigning bits only to tokens that occur in at least two sets."""
    _, inverse, counts = np.unique(
        np.concatenate(tokens), return_inverse=True, return_counts=True
    )
    bit_indices = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    end_offsets = np.cumsum([len(token_set) for token_set in tokens])
    leaves = []
    for index, bits in enumerate(np.split(bit_indices, end_offsets[:-1])):
        bits, size = bits[bits >= 0], sizes[index]
        flags = np.zeros(bits.max(initial=0) + 1, bool)
        flags[bits] = True
        bitmap = int.from_bytes(
            np.packbits(flags, bitorder="little").tobytes(), "little"
        )
        leaves.append(Node(bitmap, size, size, size - len(bits), index))
    return leaves


def _build_tree(nodes: Sequence[Node]) -> Node:
    if len(nodes) == 1:
        return nodes[0]
    left = _build_tree(nodes[: len(nodes) // 2])
    right = _build_tree(nodes[len(nodes) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        min(left.fewest_unshared, right.fewest_unshared),
        left.first,
        (left, right),
        is_one_group=False,
    )
