"""Run metrics and pre-flight quality counts.

Each result is one aggregate of conditional counts over decoded lines: a single
scan, partial aggregation on every task, one small shuffle (none for the
global form). A hot dataset only adds rows to its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.orders import exact_revenue_sum, gross_revenue, is_high_value, parse_order_ts
from ledgerline.operators.orders import decode_lines
from ledgerline.schemas import HIGH_VALUE_THRESHOLD, RAW_ORDER_FIELDS


def metric_aggregates(threshold: float = HIGH_VALUE_THRESHOLD) -> list[Column]:
    """input_rows, curated_rows, high_value_orders and total_revenue over decoded lines."""
    kept = ~F.col("blank") & F.col("customer_id").isNotNull()
    q, p = F.col("quantity"), F.col("unit_price")
    revenue = F.when(kept, gross_revenue(q, p))
    return [
        F.count_if(~F.col("blank")).alias("input_rows"),
        F.count_if(kept).alias("curated_rows"),
        F.count_if(kept & is_high_value(q, p, threshold)).alias("high_value_orders"),
        exact_revenue_sum(revenue).alias("total_revenue"),
    ]


def input_rows(raw_orders: DataFrame) -> DataFrame:
    """Raw orders read (one per non-blank line, malformed ones included), as one row."""
    return raw_orders.agg(F.count(F.lit(1)).alias("input_rows"))


def curated_rows(curated: DataFrame) -> DataFrame:
    """Curated rows written, as one row."""
    return curated.agg(F.count(F.lit(1)).alias("curated_rows"))


def high_value_orders(curated: DataFrame) -> DataFrame:
    """Curated rows flagged high-value; NULL flags are not counted."""
    return curated.agg(F.count_if(F.col("is_high_value")).alias("high_value_orders"))


def total_revenue(curated: DataFrame) -> DataFrame:
    """Sum of rounded revenue over all statuses; NULL when nothing is summed."""
    return curated.agg(exact_revenue_sum(F.col("gross_revenue")).alias("total_revenue"))


def _metric_inputs(order_lines: DataFrame, by: tuple[str, ...]) -> DataFrame:
    return decode_lines(order_lines.select(*by, "line"), keep=by)


def curation_metrics(order_lines: DataFrame, output_path: str | None = None,
                     threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One metrics row over all lines; `output_path` is returned unchanged."""
    agg = _metric_inputs(order_lines, ()).agg(*metric_aggregates(threshold))
    return agg.select("*", F.lit(output_path).cast("string").alias("output_path"))


def metrics_by_dataset(order_lines: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """One metrics row per dataset with at least one non-blank line."""
    return (
        _metric_inputs(order_lines, ("dataset_id",))
        .groupBy("dataset_id")
        .agg(*metric_aggregates(threshold))
        .where(F.col("input_rows") > 0)
    )


def curation_metrics_by_dataset(order_lines: DataFrame, datasets: DataFrame,
                                threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Per-dataset metrics with the registered output_path (NULL when unregistered).

    The join runs after aggregation, so both sides are one row per dataset;
    adaptive execution broadcasts the smaller side by its measured size.
    """
    m = metrics_by_dataset(order_lines, threshold)
    paths = datasets.select("dataset_id", "output_path")
    return m.join(paths, "dataset_id", "left").select(
        "dataset_id", "input_rows", "curated_rows", "high_value_orders", "total_revenue", "output_path"
    )


def preflight_profile(order_lines: DataFrame) -> DataFrame:
    """Rows, malformed lines, NULLs per raw field and unparseable timestamps, per dataset."""
    decoded = decode_lines(order_lines.select("dataset_id", "line"), keep=("dataset_id",)).where(~F.col("blank"))
    counts = [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("malformed")).alias("malformed_lines"),
    ]
    for name, _ in RAW_ORDER_FIELDS:
        counts.append(F.count_if(F.col(name).isNull()).alias(f"null_{name}"))
        if name == "customer_id":
            counts.append(F.count_if(F.col("customer_id") == "").alias("empty_customer_id"))
        if name == "order_ts":
            bad = F.col("order_ts").isNotNull() & parse_order_ts(F.col("order_ts")).isNull()
            counts.append(F.count_if(bad).alias("bad_order_ts"))
    return decoded.groupBy("dataset_id").agg(*counts)
