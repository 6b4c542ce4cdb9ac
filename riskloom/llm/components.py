"""Connected components of a table of links, and the reductions that keep such tables small."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.shared import staged


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a-b held by one task: every linked node and the smallest node it reaches.

    Linking each node with its root keeps all that the links connect, with one
    row for a node instead of one for a pair.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        np.minimum.at(new, x, low)
        np.minimum.at(new, y, low)
        new = new[new]
        if np.array_equal(new, root):
            return nodes, nodes[root]
        root = new


def deal_into_cells(df: DataFrame, group: list[str], key: str, rows: int) -> DataFrame:
    """Copies of rows such that any two rows of a group meet in exactly one cell of bounded size.

    Each group is cut by a hash of ``key`` into tiles of about ``rows`` rows;
    cell (low, high) gets two tiles, or one where low = high.  Adds the columns
    ``tile``, ``low`` and ``high``.
    """
    sizes = df.groupBy(*group).agg(F.ceil(F.count("*") / rows).cast("int").alias("tiles"))
    return (df.join(sizes, group)
            .withColumn("tile", F.pmod(F.xxhash64(key), "tiles").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
            .drop("tiles", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each pass replaces every node's links by links with its smallest neighbour,
    first from the larger neighbours and then from the smaller ones.  The
    passes needed grow with the logarithm of the longest chain; a node with very
    many links is an ordinary join key, which adaptive execution can split.
    """
    edges = staged(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                                            .alias("link")).select("link.*")
        edges = staged(small.where("a != b").distinct(), "component_links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if now == state:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        state = now
