"""Distributed connected components for graphs of any size.

Following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), two steps alternate until
every node points directly to the smallest node in its component: each block of edges is replaced by a
spanning forest of stars, and path compression redirects each edge to the parent of its smaller endpoint.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.blocks import block_count, hash_block_id, salted_left_join
from riskspark.sources.scratch import materialise

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_BLOCK = 1_000_000


def connected_components(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the smallest node) as ``parent``.

    ``links`` is an undirected edge list with the same two columns. Duplicates and self-loops are allowed, and
    edges with a null endpoint are ignored. Every step is materialised in the shared scratch directory.
    """
    links = materialise(
        links.filter(F.col("node") != F.col("parent")).select("node", "parent")
    )
    num_blocks = block_count(links.sparkSession, links.count(), links_per_block)
    # After this pass a node has at most one parent per block, so partitioning by node alone cannot be skewed.
    forest = _build_spanning_forests(links, num_blocks, "node", "parent")
    while not _is_flat(forest):
        forest = _build_spanning_forests(_compress_paths(forest), num_blocks, "node")
    return forest


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs. ``roots`` and the result map each item to the smallest member of its set."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents


def _build_spanning_forests(links: DataFrame, num_blocks: int, *keys: str) -> DataFrame:
    partitioned = links.withColumn(
        "block", hash_block_id(num_blocks, *keys)
    ).repartitionById(num_blocks, "block")
    return materialise(
        partitioned.groupBy("block").applyInArrow(_to_star_edges, EDGE_SCHEMA)
    )


def _to_star_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["node"], links["parent"]]), return_inverse=True
    )
    parents = nodes[union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))]
    return pa.table({"node": nodes, "parent": parents}).filter(nodes != parents)


def _compress_paths(forest: DataFrame) -> DataFrame:
    grandparents = (
        forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_left_join(forest, grandparents, "parent", "node")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    children = forest.select(
        "node", F.lit(1).alias("parents"), F.lit(0).alias("is_parent")
    )
    roles = children.union(forest.select("parent", F.lit(0), F.lit(1)))
    return (
        roles.groupBy("node")
        .agg((F.sum("parents") + F.max("is_parent")).alias("ties"))
        .filter("ties > 1")
        .isEmpty()
    )
