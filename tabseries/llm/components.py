"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tabseries.llm.runtime import materialize_coalesced
from tabseries.operators.joins import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (`node`, `component`) rows for an undirected graph given as a two-column edge list.

    A component's ID is its smallest node, which is omitted from the `node` column. No step grows
    the edge count or collects a node's neighbours, so components can be arbitrarily large.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    edges = materialize_coalesced(edges.filter("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize_coalesced(_large_star(edges), "edges")
        edges = materialize_coalesced(_small_star(edges), "edges")
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 and n > 1").count() == 0
