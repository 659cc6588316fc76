"""Connected components of a graph kept in Spark tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged


def local_roots(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each id the smallest one that the links a[i] - b[i] reach; `a` and `b` hold places in `ids`."""
    roots, settled = ids.copy(), False
    while not settled:
        before = roots.copy()
        np.minimum.at(roots, a, before[b])
        np.minimum.at(roots, b, before[a])
        settled = (roots == before).all()
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in `links` (a, b); the component is its smallest id.

    Every round hangs each id's neighbours on the smallest of them, first the
    larger ones and then the smaller ones, until only stars are left. Long
    chains shrink by a factor each round. An id with very many links costs only a partial
    minimum and a join, never a gathered list.
    """
    edges = staged(_stars(_downward(links)), "links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if size == before:
            break
        before = size
        edges = staged(_stars(edges), "links")
    roots = edges.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger id to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _stars(edges: DataFrame) -> DataFrame:
    """One round over links that lead to smaller ids."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    larger = _downward(larger)
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(smaller.unionByName(least.select("a", F.col("least").alias("b"))))
