"""Exact Jaccard self-join on document word shingles, using a forest of signature trees.

1. Filter out documents that cannot match any other, and deduplicate identical shingle sets.
2. Sort the remaining sets so that similar ones are adjacent, and split them into trees of bounded
   size. Self-join each tree.
3. Index the tree roots in Spark in sparse form: their prefix tokens, with size ranges. Two
   matching sets must share one of their rarest tokens (prefix filtering), so a set only needs to
   probe the trees whose roots contain such a token and allow enough overlap. The sets that probe
   a host tree are built into further trees, which are joined against it.

Buckets, match lists and texts are never truncated. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    bit_xor,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tabseries.llm.components import connected_components
from tabseries.llm.expressions import unique_column_name
from tabseries.llm.runtime import (
    SEGMENT_BYTES,
    materialize_and_cleanup,
    materialize_coalesced,
    slices_by_weight,
)
from tabseries.llm.shingles import build_shingle_sets
from tabseries.llm.signature_tree import find_similar_sets
from tabseries.operators.joins import lookup_join
from tabseries.operators.ordering import top_per_group


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and work unit sizes. The work unit sizes do not affect results.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set holds
    its distinct shingles of `shingle_words` words, or a single shingle of all its words if it is
    shorter. Two documents match if their intersection is at least `min_percent` of their union.
    A text that is null or has no words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    min_percent: int = 75
    tree_sets: int = 1024
    tree_tokens: int = 1 << 18
    segment_bytes: int = SEGMENT_BYTES

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingle_words must be positive and min_percent from 1 to 100"
            )


class JaccardJoinResult(NamedTuple):
    """`members`: (doc_id, n_shingles, set_id). `pairs`: (set_id, other_id), the lower id first."""

    members: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find all matching pairs of distinct sets, identifying each set by its lowest `doc_id`.

    `members` has one row per row of `docs`; `set_id` is null where `doc_id` is null. The number of
    pairs is quadratic in the size of a near-duplicate group; `near_duplicate_groups` avoids
    enumerating them.
    """
    members, forest = _build_forest(docs, similarity, spanning=False)
    postings = _find_cross_tree_tokens(forest, similarity).withColumn(
        "group", col("set_id")
    )
    visits = _find_candidate_trees(postings, postings, similarity).filter("host < tree")
    cross_tree_links = _meet(
        visits, _filter_sets_by_id(forest, postings), similarity, spanning=False
    )
    links = _get_intra_tree_links(forest).union(cross_tree_links)
    ordered_pairs = links.select(least("a", "b"), greatest("a", "b")).toDF(
        "set_id", "other_id"
    )
    return JaccardJoinResult(
        members, ordered_pairs.filter("set_id < other_id").distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Label each document with the lowest `doc_id` in its connected component of near duplicates.

    Returns one (`doc_id`, `n_shingles`, `component_id`) row per row of `docs`, so duplicate rows
    get identical results. An id shared by two different texts may merge their components. Rows
    with a null id cannot be linked, so their `component_id` is null.

    Sets already known to be connected are not compared, so the cost is roughly linear in group
    size: a few representatives per tree first connect the trees of a large group, and then only
    sets outside a token's largest group probe other trees.
    """
    members, forest = _build_forest(docs, similarity, spanning=True)
    postings = _find_cross_tree_tokens(forest, similarity)
    # The set with the fewest rarer tokens is the most representative, and so the likeliest to match.
    representative_id = min_by("set_id", struct(col("size") - col("reach"), "set_id"))
    representatives = postings.groupBy(
        "token", "tree", col("first_tree").alias("host")
    ).agg(representative_id.alias("set_id"))
    initial_links = _meet(
        representatives.filter("tree != host"),
        _filter_sets_by_id(forest, representatives),
        similarity,
        True,
    )
    groups = connected_components(_get_intra_tree_links(forest).union(initial_links))

    grouped_postings = materialize_coalesced(_with_group(postings, groups), "crossings")
    counts_by_token = (
        grouped_postings.groupBy("token", "group").count().groupBy("token")
    )
    largest_groups = counts_by_token.agg(
        F.max(struct("count", "group"))["group"].alias("largest"),
        count("*").alias("groups"),
    )
    unresolved = lookup_join(
        grouped_postings, largest_groups.filter("groups > 1").drop("groups"), ["token"]
    )
    unresolved = materialize_coalesced(unresolved, "contested")
    if not unresolved.isEmpty():
        visits = _find_candidate_trees(
            unresolved.filter("group != largest"), unresolved, similarity
        )
        remaining_links = _meet(
            visits, _filter_sets_by_id(forest, unresolved), similarity, True
        )
        groups = connected_components(groups.union(remaining_links))
    return _with_group(members, groups).select(
        "doc_id", "n_shingles", col("group").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group: the first by `doc_id`, then by text.

    Rows with a null id belong to no group and are all kept.
    """
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = groups.filter("doc_id != component_id").select("doc_id").distinct()
    canonical_docs = lookup_join(
        docs.filter(isnotnull("doc_id")), duplicate_ids, ["doc_id"], "left_anti"
    )
    rank_col = unique_column_name(docs, "place")
    deduplicated = top_per_group(
        canonical_docs, ["doc_id"], [asc_nulls_last("text")], 1, rank_col
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated.drop(rank_col))


def _build_forest(
    docs: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and the distinct sets partitioned into trees."""
    sets = build_shingle_sets(
        docs, similarity.shingle_words, similarity.min_percent, similarity.segment_bytes
    )
    can_link = isnotnull("digest") & isnotnull("doc_id")
    linkable = sets.filter(can_link)
    singletons = sets.filter(~can_link)
    set_ids = linkable.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    members = (
        lookup_join(linkable.drop("tokens"), set_ids, ["digest"])
        .select("doc_id", col("size").alias("n_shingles"), "set_id")
        .union(singletons.select("doc_id", "size", "doc_id"))
    )
    distinct_sets = linkable.groupBy("digest", "size").agg(
        F.min("doc_id").alias("set_id"), first("tokens").alias("tokens")
    )
    sorted_sets = distinct_sets.select(
        "set_id",
        "size",
        "tokens",
        _weight(similarity).alias("weight"),
        array_min(_prefix_tokens(similarity)).alias("likeness"),
    ).sort("likeness", "size", "set_id")

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row_slice in slices_by_weight(
                batch["weight"].to_numpy(), similarity.tree_tokens
            ):
                tree, tree_id = batch[row_slice].drop_columns("weight"), tree_id + 1
                linked_ids: list[list[int]] = [[] for _ in range(tree.num_rows)]
                for row, other_id in _find_tree_links(tree, similarity, None, spanning):
                    linked_ids[row].append(other_id)
                tree = tree.append_column("tree", pa.repeat(tree_id, tree.num_rows))
                yield tree.append_column(
                    "linked", pa.array(linked_ids, pa.list_(pa.int64()))
                )

    schema = """
        set_id long, size long, tokens array<long>, likeness long, tree long, linked array<long>"""
    return members, materialize_and_cleanup(
        sorted_sets.mapInArrow(build_trees, schema), "forest"
    )


def _find_tree_links(
    sets: pa.RecordBatch | pa.Table,
    similarity: SimilarityConfig,
    n_hosts: int | None,
    spanning: bool,
) -> list[tuple[int, int]]:
    """Return (row index, other set id) links. If `spanning`, each targets its group's lowest id."""
    ids = sets["set_id"].to_numpy().tolist()
    sizes = sets["size"].to_numpy().tolist()
    tokens = list(sets["tokens"].to_numpy(zero_copy_only=False))
    pairs = find_similar_sets(tokens, sizes, similarity.min_percent, n_hosts, spanning)
    if not spanning:
        return [(row, ids[other]) for row, other in pairs]
    groups = [[row] for row in range(len(ids))]
    for a, b in pairs:
        smaller, larger = sorted((groups[a], groups[b]), key=len)
        larger += smaller
        for row in smaller:
            groups[row] = larger
    links = []
    for rows in {rows[0]: rows for rows in groups}.values():
        min_id = min(ids[row] for row in rows)
        links += [(row, min_id) for row in rows if ids[row] != min_id]
    return links


def _weight(similarity: SimilarityConfig) -> Column:
    """Return a set's weight in tokens. The minimum weight limits the small sets per tree."""
    return greatest("size", lit(similarity.tree_tokens // similarity.tree_sets))


def _prefix_tokens(similarity: SimilarityConfig) -> Column:
    """Return the prefix that must contain the first shared token for a match to be possible."""
    min_overlap = expr(f"(size * {similarity.min_percent} + 99) div 100")
    return F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))


def _get_intra_tree_links(forest: DataFrame) -> DataFrame:
    return forest.select(col("set_id").alias("a"), explode("linked").alias("b"))


def _meets_threshold(
    overlap: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    return 100 * overlap >= similarity.min_percent * (total_size - overlap)


def _find_cross_tree_tokens(
    forest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings of prefix tokens that occur in more than one tree.

    `reach` counts a set's tokens from that token onward, an upper bound on the overlap if it is
    the first shared token. In any match, the smaller set's reach also meets the threshold against
    a set of its own size, so tokens with no such set are pruned.
    """
    exploded_prefix = posexplode_outer(_prefix_tokens(similarity)).alias(
        "place", "token"
    )
    max_overlap = (col("shared") - col("place")).cast("long").alias("reach")
    token_positions = forest.select(
        "tree", "set_id", "size", size("tokens").alias("shared"), exploded_prefix
    )
    postings = token_positions.select("token", "tree", "set_id", "size", max_overlap)
    token_stats = postings.groupBy("token").agg(
        F.min("tree").alias("first_tree"),
        F.max("tree").alias("last_tree"),
        bool_or(_meets_threshold(col("reach"), 2 * col("size"), similarity)).alias(
            "can_start"
        ),
    )
    shared_tokens = token_stats.filter("first_tree < last_tree and can_start").select(
        "token", "first_tree"
    )
    return materialize_coalesced(
        lookup_join(postings, shared_tokens, ["token"]), "crossings"
    )


def _with_group(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lookup_join(df, groups.toDF("set_id", "group"), ["set_id"], "left")
    return joined.withColumn("group", coalesce("group", "set_id"))


def _find_candidate_trees(
    probes: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each probe set with every other tree (`host`) whose root bounds allow a new link.

    Tokens that occur in the same trees share one join key, `route`, so a probe set is not paired
    with the same tree once per shared token.
    """
    trees_by_token = postings.select("token", "tree").distinct().groupBy("token")
    routes = materialize_coalesced(
        trees_by_token.agg(bit_xor(xxhash64("tree")).alias("route")), "routes"
    )
    probes_by_route = lookup_join(probes, routes, ["token"]).groupBy(
        "route", "tree", "set_id", "size", "group"
    )
    probes = materialize_coalesced(
        probes_by_route.agg(F.max("reach").alias("reach")), "visitors"
    )
    hosts = lookup_join(postings, routes, ["token"])
    roots = hosts.groupBy("route", col("tree").alias("host")).agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("host_reach"),
        when(F.min("group") == F.max("group"), F.min("group")).alias("only_group"),
    )
    max_overlap = least("reach", "host_reach")
    min_total_size = col("size") + col("smallest")
    return lookup_join(probes, roots, ["route"]).filter(
        (col("host") != col("tree"))
        & ~col("only_group").eqNullSafe(col("group"))
        & _meets_threshold(max_overlap, min_total_size, similarity)
    )


def _filter_sets_by_id(forest: DataFrame, candidates: DataFrame) -> DataFrame:
    """Semi-join on `set_id` so that only cross-tree candidates are shuffled again."""
    ids = candidates.select("set_id").distinct()
    return materialize_and_cleanup(
        lookup_join(forest.drop("linked"), ids, ["set_id"], "left_semi"), "travellers"
    )


def _meet(
    visits: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Find links (a, b) between host trees and their probe sets, hashed into tree-sized buckets."""
    columns = ["set_id", "size", "tokens", "likeness"]
    visits = materialize_coalesced(visits.select("set_id", "host").distinct(), "visits")
    probes = visits.join(sets, "set_id")
    bucket_counts = probes.groupBy("host").agg(
        ceil(F.sum(_weight(similarity)) / similarity.tree_tokens).alias("parties")
    )
    bucket_counts = materialize_coalesced(bucket_counts, "parties")
    probe_bucket = pmod(xxhash64("set_id"), "parties").alias("party")
    probes = lookup_join(probes, bucket_counts, ["host"]).select(
        "host", probe_bucket, *columns
    )
    hosts = lookup_join(
        sets.select(col("tree").alias("host"), *columns), bucket_counts, ["host"]
    )
    all_buckets = explode(sequence(lit(0), col("parties") - 1)).alias("party")
    # Both sides derive from one DataFrame, so cogroup needs new aliases to disambiguate the columns.
    hosts = hosts.select(
        "host", all_buckets, *(col(name).alias(name) for name in columns)
    )

    def find_bucket_links(host_sets: pa.Table, probe_sets: pa.Table) -> pa.Table:
        sort_keys = [
            ("likeness", "ascending"),
            ("size", "ascending"),
            ("set_id", "ascending"),
        ]
        sides = [
            side.select(columns).sort_by(sort_keys) for side in (host_sets, probe_sets)
        ]
        sets = pa.concat_tables(sides, promote_options="default")
        matches = _find_tree_links(sets, similarity, host_sets.num_rows, spanning)
        links = np.array(matches, np.int64).reshape(-1, 2)
        return pa.table({"a": sets["set_id"].to_numpy()[links[:, 0]], "b": links[:, 1]})

    cogrouped = hosts.groupBy("host", "party").cogroup(probes.groupBy("host", "party"))
    return cogrouped.applyInArrow(find_bucket_links, "a long, b long")
