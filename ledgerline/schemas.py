"""Declared schemas and fixed values shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Seven fields of a raw order record, in file order.
RAW_ORDER_FIELDS = (
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("order_ts", T.StringType()),
    ("product", T.StringType()),
    ("status", T.StringType()),
    ("quantity", T.LongType()),
    ("unit_price", T.DoubleType()),
)

RAW_ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_ORDER_FIELDS])

# Curated column order.
CURATED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_ts",
    "product",
    "status",
    "quantity",
    "unit_price",
    "gross_revenue",
    "is_high_value",
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("input_rows", T.LongType(), True),
        T.StructField("curated_rows", T.LongType(), True),
        T.StructField("high_value_orders", T.LongType(), True),
        T.StructField("total_revenue", T.DoubleType(), True),
        T.StructField("output_path", T.StringType(), True),
    ]
)

METRIC_COLUMNS = ("input_rows", "curated_rows", "high_value_orders", "total_revenue")

# An order is high-value when quantity x unit_price reaches this amount.
HIGH_VALUE_THRESHOLD = 100

# Allowed assessment values: priorities and owning teams.
PRIORITIES = ("p0", "p1", "p2", "p3")
TEAMS = ("platform", "spark", "lineage")

# Handler that receives the tickets of each owning team.
DEFAULT_ROUTES = {
    "platform": "handle_platform_ticket",
    "spark": "handle_spark_ticket",
    "lineage": "handle_lineage_ticket",
}

# Texts used when a ticket or an operations question is not given.
DEFAULT_TICKET = "The nightly Spark transform failed and no curated orders dataset was produced."
DEFAULT_QUESTION = (
    "What is this demo stack made of, what data does the Spark job read, "
    "and what should I inspect after a run?"
)

# First line of every run-summary prompt; the pre-flight note follows it.
SUMMARY_HEADING = "What was noted before this run:\n"

# Characters of a raw file shown with an operations question and before a run.
QUESTION_PREVIEW_CHARS = 1200
PREFLIGHT_PREVIEW_CHARS = 1600

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("ticket_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("latency_ms", T.IntegerType()),
        T.StructField("response", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

LINEAGE_EVENT_SCHEMA = (
    "event_type string, event_time timestamp, run struct<run_id:string>, job struct<namespace:string,name:string>, "
    "inputs array<struct<namespace:string,name:string>>, outputs array<struct<namespace:string,name:string>>, "
    "producer string, received_at timestamp"
)
