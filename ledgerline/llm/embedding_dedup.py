"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector against a few random planes name its bucket in a table, and
several tables make it very likely that two similar vectors meet. Vectors of a
bucket are compared exactly, block by block; a pair that meets in several tables
counts in the first. Equal vectors are compared once, as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components, local_roots
from ledgerline.llm.staging import staged
from ledgerline.llm.vectors import dimensions, matrix, usable

THRESHOLD = 0.9
# The chance that a pair right at the threshold meets in no table; closer pairs are missed far less.
MISS_CHANCE = 1e-6
BUCKET_ROWS = 512
BLOCK = 2048


def table_shape(vectors: int, threshold: float = THRESHOLD) -> tuple[int, int]:
    """(tables, planes of each): buckets stay near `BUCKET_ROWS` rows, and the tables make up for more planes."""
    planes = max(6, round(math.log2(max(1, vectors) / BUCKET_ROWS)))
    meets = (1 - math.acos(threshold) / math.pi) ** planes
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - meets)), planes


def _linked(group: pa.Table, threshold: float) -> pa.Table:
    """(id, links, root) for the linked vectors of two blocks, or of one with itself."""
    ids, copies, block = (group[n].to_numpy() for n in ("id", "copies", "block"))
    first = group["first_block"][0].as_py()
    vectors = matrix(group["embedding"])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = matrix(group["codes"]).astype("int64")
    left = np.flatnonzero(block == first)
    right = np.flatnonzero(block != first) if group["last_block"][0].as_py() != first else left
    a, b = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
    a, b = left[a], right[b]
    new = (ids[a] < ids[b]) if right is left else np.ones(len(a), bool)
    for table in range(group["bucket_table"][0].as_py()):
        new &= codes[a, table] != codes[b, table]
    a, b = a[new], b[new]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    roots = local_roots(ids, a, b)
    kept = links > 0
    return pa.table({"id": ids[kept], "links": links[kept].astype("int64"), "root": roots[kept]})


def near_duplicate_embeddings(vectors: DataFrame, threshold: float = THRESHOLD, seed: int = 5) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding).

    Defined cases: vectors without a direction link with nothing; equal rows are
    vectors of their own that link with each other; those without an id link with nothing and are kept; an empty table gives no rows;
    other columns are ignored. All vectors have one length.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    distinct = rows.where(usable() & F.col("vec_id").isNotNull()).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    width = dimensions(rows)
    tables, planes = table_shape(rows.count(), threshold)
    signs = np.random.default_rng(seed).normal(size=(width, tables * planes))
    powers = 1 << np.arange(planes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (matrix(batch.column(0)) @ signs > 0).reshape(batch.num_rows, tables, planes)
            codes = (sides @ powers).astype("int32").ravel()
            offsets = np.arange(0, len(codes) + 1, tables, dtype="int32")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, codes)], names=[*batch.schema.names, "codes"])

    coded = staged(distinct.mapInArrow(encode, "embedding array<float>, id long, copies long, codes array<int>"), "coded-vectors")
    placed = coded.select("*", F.posexplode("codes").alias("bucket_table", "bucket"))
    sizes = staged(
        placed.groupBy("bucket_table", "bucket").count().where("count > 1")
        .select("bucket_table", "bucket", F.ceil(F.col("count") / BLOCK).alias("blocks")), "bucket-sizes",
    )
    met = (
        placed.join(sizes, ["bucket_table", "bucket"])
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"first_block": F.least("block", "other"), "last_block": F.greatest("block", "other")})
    )
    linked = staged(
        met.groupBy("bucket_table", "bucket", "first_block", "last_block")
        .applyInArrow(lambda group: _linked(group, threshold), "id long, links long, root long"), "linked-vectors",
    )
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = coded.select("embedding", "id", "copies").join(links, "id", "left").join(components, "id", "left")
    return (
        rows.join(found, "embedding", "left")
        .select(
            "vec_id", F.when(F.col("vec_id").isNull() | F.col("copies").isNull(), 0).otherwise(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "id", "vec_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def deduplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more."""
    return near_duplicate_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
