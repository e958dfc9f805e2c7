"""Connected components of a graph given as links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsense.llm.common import settle


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least node that each of ``n`` nodes reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (columns ``a``, ``b``).

    ``root`` is the least node that links reach. Each step ties the greater
    neighbours of a node to its least one, then the lesser ones, until every
    node hangs on its root; the number of steps grows with the logarithm of the
    longest chain. Steps use minima and joins only, so a node with very many
    links is no group that one task must hold.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, before = settle(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select(F.col("u").alias("n"), F.least("u", "low").alias("low"))
        large = both.join(least, F.col("u") == F.col("n")).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = settle(large.distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("low")).withColumnRenamed("u", "n")
        small = large.join(least, F.col("u") == F.col("n"))
        small = small.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))).alias("e"))
        edges = settle(small.select("e.*").where("u != v").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
