"""Approximate nearest neighbours with a forest of random-projection trees.

The trees are grown on a bounded sample, and every vector is filed in one leaf of
each. A query keeps the open branches of all trees in one priority queue, nearest first,
and opens leaves until they hold enough vectors; these are then ranked
exactly. Leaves are searched in blocks, so a leaf full of copies is no burden
to one task.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.llm.vectors import dimensions, matrix, usable

TREES = 4
DEPTH = 5
SAMPLE = 20_000
BLOCK = 4096
# Queries that are ranked at once against a block of vectors.
QUERIES = 256
# Vectors without structure need much of the index opened to find nine in ten of the nearest; embeddings
# with clusters need far less.
SEARCH_SHARE = 0.55
LEAST_SEARCHED = 4000


class Forest:
    """Complete trees stored by level: node i has the children 2i + 1 and 2i + 2."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.trees, self.depth, inner = trees, depth, 2**depth - 1
        self.directions = np.zeros((trees, inner, sample.shape[1]))
        self.borders = np.zeros((trees, inner))
        for tree in range(trees):
            held = {0: np.arange(len(sample))}
            for node in range(inner):
                rows = held.pop(node)
                direction = rng.normal(size=sample.shape[1])
                if len(rows) > 1:
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    direction = a - b if (a != b).any() else direction
                self.directions[tree, node] = direction / np.linalg.norm(direction)
                side = sample[rows] @ self.directions[tree, node]
                self.borders[tree, node] = np.median(side) if len(rows) else 0.0
                right = side > self.borders[tree, node]
                held[2 * node + 1], held[2 * node + 2] = rows[~right], rows[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        found = np.zeros((len(vectors), self.trees), "int32")
        for tree in range(self.trees):
            node = np.zeros(len(vectors), "int64")
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, self.directions[tree, node]) > self.borders[tree, node]
                node = 2 * node + 1 + right
            found[:, tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def search(self, query: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
        """Leaves to open, by the worst border crossed on the way, until they hold `enough` vectors."""
        sides = self.directions @ query - self.borders
        inner = 2**self.depth - 1
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        opened, held = [], 0
        while queue and held < enough:
            crossed, tree, node = heapq.heappop(queue)
            if node >= inner:
                opened.append(node - inner + tree * 2**self.depth)
                held += sizes[opened[-1]]
            else:
                side = sides[tree, node]
                heapq.heappush(queue, (max(crossed, side), tree, 2 * node + 1))
                heapq.heappush(queue, (max(crossed, -side), tree, 2 * node + 2))
        return opened


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(queries, vectors, inner products) of the k best for each query, some queries at a time; ties go to smaller ids."""
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    for start in range(0, len(queries), QUERIES):
        asked, asked_ids = queries[start : start + QUERIES], query_ids[start : start + QUERIES]
        rough = asked @ vectors.T
        rough[asked_ids[:, None] == ids] = -np.inf
        near = rough > -np.inf
        if len(ids) > k:
            # Fast products may differ in the last bit; whatever is near the border is scored again.
            border = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
            near &= rough >= (border - 1e-9 * np.maximum(1.0, np.abs(border)))[:, None]
        rows, columns = np.nonzero(near)
        # In parts, as copies of one vector are all near the border.
        parts = [slice(i, i + BLOCK) for i in range(0, len(rows), BLOCK)]
        scores = np.concatenate([np.zeros(0), *((vectors[columns[part]] * asked[rows[part]]).sum(axis=1) for part in parts)])
        order = np.lexsort((-scores, rows.astype("u2")))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield asked_ids[rows[order]], ids[columns[order]], scores[order]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, search_share: float = SEARCH_SHARE, sample: int = SAMPLE,
    least_searched: int = LEAST_SEARCHED,
) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k largest inner products found for every query.

    Both tables have vec_id and embedding; a query never finds its own id. Leaves
    are opened until they hold `search_share` of all vectors once for every tree, and `least_searched` at least, so small tables are searched
    whole.

    Defined cases: vectors without a direction or an id take no part; equal scores go
    to the smaller id; a repeated id counts once, with its best score; empty tables give no rows;
    other columns are ignored.
    """
    spark = vectors.sparkSession
    vectors, queries = (x.where(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding") for x in (vectors, queries))
    result = "query_id long, vec_id long, score double"
    width = dimensions(vectors)
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    drawn = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).toArrow()
    forest = Forest(matrix(drawn["embedding"]))
    schema = "vec_id long, embedding array<float>, leaf array<int>"

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.leaves(matrix(batch.column(1)))
            offsets = np.arange(0, leaves.size + 1, forest.trees, dtype="int32")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, leaves.ravel())], names=["vec_id", "embedding", "leaf"])

    filed = staged(vectors.mapInArrow(file, schema), "filed-vectors")
    sizes = np.zeros(forest.trees * 2**forest.depth, "int64")
    for row in filed.select(F.explode("leaf").alias("leaf")).groupBy("leaf").count().collect():  # one row a leaf
        sizes[row.leaf] = row["count"]
    total = int(sizes.sum()) // forest.trees
    enough = max(least_searched, math.ceil(search_share * total)) * forest.trees
    blocks = np.maximum(1, -(-sizes // BLOCK))
    query_blocks = max(1, -(-queries.count() // BLOCK))

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = [forest.search(q, sizes, enough) for q in matrix(batch.column(1))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(opened, pa.list_(pa.int32()))], names=["vec_id", "embedding", "leaf"])

    block_count = F.element_at(F.lit(blocks.tolist()), F.col("leaf") + 1).cast("int")
    members = (
        filed.select("vec_id", "embedding", F.explode("leaf").alias("leaf"))
        .withColumn("block", F.pmod(F.xxhash64("vec_id", "embedding"), block_count))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    )
    asked = (
        queries.mapInArrow(open_leaves, schema).select("vec_id", "embedding", F.explode("leaf").alias("leaf"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), block_count.cast("long") - 1)))
        .withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int"))
    )

    def rank(members: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0))]
        if members.num_rows and asked.num_rows:
            found += best(asked["vec_id"].to_numpy(), matrix(asked["embedding"]), members["vec_id"].to_numpy(), matrix(members["embedding"]), k)
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    key = ["leaf", "block", "query_block"]
    found = members.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(rank, result)
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return once.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
