"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstat.llm.store import stored


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links a-b."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up


def _contracted(links: DataFrame) -> DataFrame:
    """The same components with at most one link per node and task."""
    def contract(batches: Iterator[pa.RecordBatch]):
        held = [np.zeros((0, 2), np.int64)]
        size = 0

        def forest():
            nodes, flat = np.unique(np.concatenate(held), return_inverse=True)
            flat = flat.reshape(-1, 2)
            root = local_roots(flat[:, 0], flat[:, 1], len(nodes))
            child = np.flatnonzero(root != np.arange(len(nodes)))
            return np.stack([nodes[child], nodes[root[child]]], 1)

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], 1))
            size += batch.num_rows
            if size > 4_000_000:
                held = [forest()]
                size = len(held[0])
        out = forest()
        yield pa.RecordBatch.from_arrays([pa.array(out[:, 0]), pa.array(out[:, 1])],
                                         names=["hi", "lo"])

    return links.mapInArrow(contract, "hi long, lo long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two long columns, one row per link).

    A component is named by its smallest node.  Nodes without a link to
    another node have no row; null ends are ignored.  Rounds of the
    large-star and small-star steps turn every component into a star around
    its smallest node; each round is written out, so its inputs are never
    computed again.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter(
        (a != b))
    edges = stored(_contracted(links), "components")
    before = None
    while True:
        # The same edges twice in a row are stars.
        sums = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")))
        now = tuple(sums.first())
        if now == before or not now[0]:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")
                                ).unionByName(edges.select(
                                    F.col("lo").alias("node"),
                                    F.col("lo").alias("component")).distinct())
        before = now
        # Large star: neighbours above a node move to its smallest neighbour.
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m"))
        large = both.join(least, "hi").filter("lo > hi").select(
            F.col("lo").alias("hi"), F.least("m", "hi").alias("lo")).distinct()
        # Small star: neighbours below a node move to the smallest of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").filter("lo != m").select(
            F.col("lo").alias("hi"), F.col("m").alias("lo"))
        least = least.select("hi", F.col("m").alias("lo"))
        edges = stored(_contracted(small.unionByName(least).hint("rebalance")), "components")
