"""Run-inspection queries over order_lines, datasets, output_files, metric_files, assets and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import inspection as I
from ledgerline.operators import metrics as M
from ledgerline.operators import metrics_store
from ledgerline.schemas import PREFLIGHT_PREVIEW_CHARS, QUESTION_PREVIEW_CHARS
from ledgerline.sources.files import scratch_folder
from ledgerline.sources.tables import read_table


def raw_text_preview(spark: SparkSession, tables_dir: str, n_chars: int = QUESTION_PREVIEW_CHARS) -> DataFrame:
    return I.raw_text_preview(read_table(spark, tables_dir, "order_lines"), n_chars)


def preflight_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.raw_text_preview(read_table(spark, tables_dir, "order_lines"), PREFLIGHT_PREVIEW_CHARS)


def list_output_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.list_output_parts(read_table(spark, tables_dir, "output_files"))


def first_parts(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return I.first_parts(list_output_parts(spark, tables_dir), k)


def output_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.output_status(read_table(spark, tables_dir, "datasets"), list_output_parts(spark, tables_dir))


def read_metrics_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.read_metrics_files(read_table(spark, tables_dir, "metric_files"))


def latest_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latest_metrics(read_table(spark, tables_dir, "datasets"), read_metrics_files(spark, tables_dir))


def describe_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.describe_assets(read_table(spark, tables_dir, "assets"))


def question_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.question_prompts(read_table(spark, tables_dir, "questions"))


def question_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.question_context(
        read_table(spark, tables_dir, "questions"),
        raw_text_preview(spark, tables_dir),
        describe_assets(spark, tables_dir),
        latest_metrics(spark, tables_dir),
    )


def run_summary_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.run_summary_context(
        output_status(spark, tables_dir), latest_metrics(spark, tables_dir), preflight_preview(spark, tables_dir)
    )


def metrics_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    actual = M.metrics_by_dataset(read_table(spark, tables_dir, "order_lines"))
    return I.metrics_drift(latest_metrics(spark, tables_dir), actual)


def upsert_run_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the metrics store anew, with recomputed datasets replaced, and returns it as stored."""
    fresh = M.curation_metrics_by_dataset(
        read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "datasets")
    )
    store = scratch_folder(spark, "metrics-store")
    I.merge_metrics(latest_metrics(spark, tables_dir), fresh).write.parquet(store)
    return spark.read.parquet(store)


def output_folder_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.output_folder_hygiene(read_table(spark, tables_dir, "datasets"), read_table(spark, tables_dir, "output_files"))


def metrics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics_store.metrics_history(read_table(spark, tables_dir, "metrics_log"))


def curated_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = (read_table(spark, tables_dir, name) for name in ("datasets", "output_files", "part_footers"))
    return metrics_store.curated_row_reconciliation(*tables, latest_metrics(spark, tables_dir))
