"""Keyed result tables, such as model answers and run summaries, that are updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.files import checkpointed, list_files

BUCKETS = 64
_FOLDERS = ("key_buckets", "key_bucket")


def _stored_buckets(spark: SparkSession, path: str) -> int | None:
    """How many buckets a table was made with, None if nothing has been published yet."""
    folders = list_files(spark, f"{path.rstrip('/')}/{_FOLDERS[0]}=*").collect()
    return int(folders[0].path.rpartition("=")[2]) if folders else None


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table that `publish_keyed` keeps."""
    return spark.read.option("mergeSchema", "true").parquet(path).drop(*_FOLDERS)


def publish_keyed(spark: SparkSession, results: DataFrame, path: str, *keys: str, buckets: int = BUCKETS) -> DataFrame:
    """Replaces the rows of the table at `path` whose `keys` occur in `results`, keeps the others, and returns the table.

    Rows lie in hash buckets of their keys. Only buckets that `results` touches are read and written again; the files of all
    others stay as they are. Publishing the same results twice gives the same table. A null key is a key like any
    other. `buckets` counts for a new table only.
    """
    stored = _stored_buckets(spark, path)
    total, bucket = _FOLDERS
    fresh = results.withColumn(total, F.lit(stored or buckets)).withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(stored or buckets)).cast("int"))
    fresh = checkpointed(fresh)
    touched = [row[0] for row in fresh.select(bucket).distinct().collect()]
    if not touched:
        return read_keyed(spark, path) if stored else results
    merged = fresh
    if stored:
        old = spark.read.option("mergeSchema", "true").parquet(path).where(F.col(bucket).isin(touched)).alias("old")
        new = fresh.select(*keys).distinct().alias("new")
        same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in keys]
        merged = old.join(new, same, "left_anti").unionByName(fresh, allowMissingColumns=True)
    writer = merged.repartition(bucket).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*_FOLDERS).parquet(path)
    return read_keyed(spark, path)
