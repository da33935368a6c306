"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telerelay.llm.storage import write_shared


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links to the least member of each component of a few links held in memory.

    Tasks use it to pass on one link per member instead of all links of a group.
    """
    nodes, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = codes[: len(left)], codes[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``links`` (columns ``a``, ``b``).

    ``component`` is the least node reachable.  Alternates two steps until
    nothing changes: every node tells its larger neighbours, then its smaller
    ones, of the least neighbour it knows.  The number of steps grows with the
    logarithm of the graph, and each ends in the shared folder.  An empty
    table of links gives an empty result.
    """
    links = _tidy(links.select("a", "b"))
    before = None
    while True:
        links = write_shared(_tidy(_tell(_tell(links, larger=True), larger=False)), "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    # Now every node links to the least one of its component.
    leaves = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _tidy(links: DataFrame) -> DataFrame:
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tell(links: DataFrame, larger: bool) -> DataFrame:
    """New links from each node's neighbours to its least neighbour (``a > b`` in each link)."""
    known = links.union(links.select("b", "a")).toDF("node", "other") if larger else links.toDF("node", "other")
    # Read from files, so that Spark can split the join at a node with many links.
    least = write_shared(known.groupBy("node").agg(F.min("other").alias("least")), "least_neighbours")
    told = known.join(least, "node").withColumn("least", F.least("least", "node"))
    if larger:
        return _tidy(told.where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b")))
    return reduce(DataFrame.union, [told.select("other", "least"), told.select("node", "least")]).toDF("a", "b")
