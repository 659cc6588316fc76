"""Order curation and order analytics over the `order_lines` and `datasets` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import analytics as A
from ledgerline.operators import metrics as M
from ledgerline.operators import orders as O
from ledgerline.operators import raw_schema
from ledgerline.sources.files import scratch_folder
from ledgerline.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_lines")


def parse_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.parse_order_lines(_lines(spark, tables_dir))


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.quarantine_malformed_lines(_lines(spark, tables_dir))


def curate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.curate_orders(_lines(spark, tables_dir))


def curation_metrics(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    return M.curation_metrics(_lines(spark, tables_dir), output_path)


def curation_metrics_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.curation_metrics_by_dataset(_lines(spark, tables_dir), read_table(spark, tables_dir, "datasets"))


def preflight_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.preflight_profile(_lines(spark, tables_dir))


def high_value_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.high_value_order_rows(O.curate_orders(_lines(spark, tables_dir)))


def status_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.status_inventory(_lines(spark, tables_dir))


def duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.duplicate_order_ids(_lines(spark, tables_dir))


def raw_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.raw_file_profile(_lines(spark, tables_dir))


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_day(O.curate_orders(_lines(spark, tables_dir)))


def revenue_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_by_status(O.curate_orders(_lines(spark, tables_dir)))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_order_summary(O.curate_orders(_lines(spark, tables_dir)))


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_customers_by_revenue(A.customer_order_summary(O.curate_orders(_lines(spark, tables_dir))))


def top_products_by_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_products_by_dataset(O.curate_orders_with_dataset(_lines(spark, tables_dir)))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_customers(O.curate_orders_with_dataset(_lines(spark, tables_dir)))


def revenue_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.revenue_percentiles(O.curate_orders_with_dataset(_lines(spark, tables_dir)))


def backdated_orders(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Both the medians and the comparison read the order times, so these are decoded once into a staging table."""
    staging = scratch_folder(spark, "order-times")
    orders = O.curate_orders_with_dataset(_lines(spark, tables_dir))
    orders.select("dataset_id", "order_id", "customer_id", "order_ts").write.parquet(staging)
    return A.backdated_orders(spark.read.parquet(staging), days)


def customer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_concentration(O.curate_orders_with_dataset(_lines(spark, tables_dir)))


def curated_order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return A.latest_order_versions(O.curate(O.parse_order_lines(lines), keep=O.LINE_KEYS))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.customer_retention(O.curate_orders(_lines(spark, tables_dir)))


def raw_order_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_schema.raw_order_schema(_lines(spark, tables_dir))


def outlier_orders(spark: SparkSession, tables_dir: str, factor: float = 50) -> DataFrame:
    return A.outlier_orders(_lines(spark, tables_dir), factor)
