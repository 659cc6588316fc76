"""Stored metrics documents: loaded from files, followed over time, and held against the files they describe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.inspection import read_metrics_files
from ledgerline.operators.ordered import with_last_before
from ledgerline.schemas import METRICS_SCHEMA
from ledgerline.sources.files import list_files, parent_folder


def load_metrics_root(spark: SparkSession, root: str, file_name: str = "metrics.json") -> DataFrame:
    """One row for each folder directly below `root` that holds a metrics document, named after the folder.

    A document is decoded as a whole. `parse_ok` is false, and the values are null, for one that is not exactly one
    JSON object, such as a truncated or an empty file. Folder names stay text: 001 and 1 are two datasets.
    """
    listed = list_files(spark, f"{root.rstrip('/')}/*/{file_name}")
    # Spark's readers skip empty files, so the listing says which documents there are.
    texts = (
        spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").option("pathGlobFilter", file_name).load(root)
        .select(parent_folder(F.col("_metadata.file_path")).alias("folder"), F.col("value").alias("body"))
    )
    documents = listed.select(F.regexp_replace("path", "/[^/]*$", "").alias("folder")).join(texts, "folder", "left").select(
        F.col("folder").alias("path"), F.regexp_extract("folder", "([^/]*)$", 1).alias("dataset_id"), F.lit(None).cast("timestamp").alias("written_at"),
        F.coalesce("body", F.lit("")).alias("body"),
    )
    return read_metrics_files(documents).select("dataset_id", "parse_ok", *METRICS_SCHEMA.fieldNames())


def metrics_history(metrics_log: DataFrame) -> DataFrame:
    """Each document of `metrics_log` (path, dataset_id, written_at, body) beside the last readable one of its dataset before it."""
    values = ("curated_rows", "total_revenue")
    parsed = read_metrics_files(metrics_log).select("path", "dataset_id", "written_at", "parse_ok", *values)
    readable = F.when(F.col("parse_ok"), F.struct("path", *values))
    return with_last_before(parsed, ("dataset_id",), "written_at", ("path",), readable, "previous").select(
        "path", "dataset_id", "written_at", "parse_ok", *values, F.col("previous.path").alias("previous_path"),
        *(F.col(f"previous.{name}").alias(f"previous_{name}") for name in values),
        *((F.col(name) - F.col(f"previous.{name}")).alias(f"{name}_change") for name in values),
    )


def curated_row_reconciliation(datasets: DataFrame, output_files: DataFrame, part_footers: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows in the part files of each curated folder against the `curated_rows` stored for it.

    `part_footers` (path, row_count) has the readable files only; `latest` is the newest metrics document of each dataset.
    """
    name = F.col("file_name")
    parts = output_files.where((F.instr(name, "/") == 0) & name.startswith("part-") & name.endswith(".parquet")).join(part_footers, "path", "left")
    stored = datasets.where("output_exists").select("dataset_id").join(
        latest.select("dataset_id", "written_at", F.col("curated_rows").alias("stored_curated_rows")), "dataset_id", "left"
    )
    # The metrics' time goes to the files, so that each task counts its own.
    counted = parts.join(latest.select("dataset_id", "written_at"), "dataset_id", "left").groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("parts"), F.count_if(F.col("row_count").isNull()).alias("unreadable_parts"), F.sum("row_count").alias("part_rows"),
        F.count_if(F.col("modified_at") > F.col("written_at")).alias("later"),
    )
    zero = F.lit(0).cast("long")
    found = stored.join(counted, "dataset_id", "left").select(
        "dataset_id", *(F.coalesce(c, zero).alias(c) for c in ("parts", "unreadable_parts", "part_rows")), "stored_curated_rows",
        F.when(F.col("written_at").isNotNull(), F.coalesce("later", zero)).alias("parts_after_metrics"),
    )
    matches = (F.col("stored_curated_rows") == F.col("part_rows")) & (F.col("unreadable_parts") == 0)
    return found.withColumn("matches", F.when(F.col("stored_curated_rows").isNotNull(), matches))
