"""Connected components of a graph given as a table of edges.

Edges are rewired towards smaller ids in two alternating steps until every
node points at the smallest id of its component (large-star and small-star,
Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Chains
of any length take a logarithmic number of rounds. A hub costs one partial
minimum per task and a join that adaptive execution can split.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import Stages


def components(edges: DataFrame, stages: Stages) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b, both long).

    ``root`` is the smallest node id of the component. A root itself has no
    row, and neither has a node without edges. Self-loops, repeated and
    reversed edges change nothing; null ends are ignored.
    """
    current = stages.save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        ends = current.select("a", "b").union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = ends.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(
            F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b"))))
        )
        step = stages.save(small.where("a <> b").distinct())
        stages.retire(current)
        current = step


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The components of one task's edges as few edges: (node, smallest node).

    Keeps what the edges connect and forgets which of them did.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        if (root[x] == root[y]).all():
            break
        np.minimum.at(root, root[x], low)
        np.minimum.at(root, root[y], low)
        while (root[root] != root).any():
            root = root[root]
    far = root != np.arange(len(nodes))
    return nodes[far], nodes[root[far]]
