"""Raw order lines to raw orders, and raw orders to curated orders.

All of this is map-side work: one projection and one filter, no shuffle and no
Python. Parsing, curation and the quality flags are computed in one pass so the
aggregates in `metrics` can read them without a second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.orders import (
    gross_revenue,
    is_blank,
    is_high_value,
    normalize_status,
    parse_order_ts,
)
from ledgerline.schemas import CURATED_COLUMNS, HIGH_VALUE_THRESHOLD, RAW_ORDER_FIELDS

LINE_KEYS = ("dataset_id", "file_path", "line_no")
RAW_FIELD_NAMES = tuple(n for n, _ in RAW_ORDER_FIELDS)


def _raw_fields(values: Column) -> list[Column]:
    """Typed raw fields from the struct of variants that `fields_struct` reads."""
    out = []
    for name, dtype in RAW_ORDER_FIELDS:
        v = values[name]
        if dtype.typeName() == "string":
            out.append(J.string_value(v).alias(name))
        elif dtype.typeName() == "long":
            out.append(J.integer_value(v).alias(name))
        else:
            out.append(J.number_value(v).alias(name))
    return out


def decode_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] | None = None) -> DataFrame:
    """Every line with `blank` and `malformed` flags and the seven raw fields.

    A line that is not exactly one JSON object has all seven fields NULL; a value
    of the wrong JSON type makes only its own field NULL. Blank lines are kept
    here (flagged) so per-file profiles can count them.
    """
    keep = tuple(c for c in (keep if keep is not None else lines.columns) if c != line_col)
    line = F.col(line_col)
    parsed = lines.select(*keep, line.alias(line_col), J.decoded_once(J.box(line)).alias("_boxed"))
    staged = parsed.select(
        *keep,
        line_col,
        is_blank(line).alias("blank"),
        J.decoded_once(J.strict_object(line, F.col("_boxed"))).alias("_obj"),
    )
    values = J.decoded_once(J.fields_struct(F.col("_obj"), RAW_FIELD_NAMES))
    with_values = staged.select(*keep, line_col, "blank", F.col("_obj").isNull().alias("_bad"), values.alias("_v"))
    return with_values.select(
        *keep,
        line_col,
        "blank",
        (~F.col("blank") & F.col("_bad")).alias("malformed"),
        *_raw_fields(F.col("_v")),
    )


def parse_order_lines(order_lines: DataFrame) -> DataFrame:
    """One raw order per non-blank line, typed by the declared raw schema."""
    decoded = decode_lines(order_lines, keep=LINE_KEYS)
    return decoded.where(~F.col("blank")).select(*LINE_KEYS, *RAW_FIELD_NAMES)


def quarantine_malformed_lines(order_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, text unchanged."""
    line = F.col("line")
    parsed = order_lines.select(*LINE_KEYS, "line", J.decoded_once(J.box(line)).alias("_boxed"))
    bad = ~is_blank(line) & J.strict_object(line, F.col("_boxed")).isNull()
    return parsed.where(bad).select(*LINE_KEYS, "line")


def drop_null_customers(raw_orders: DataFrame) -> DataFrame:
    """The only rule that drops orders: a NULL customer_id. Empty ids and repeated orders stay."""
    return raw_orders.where(F.col("customer_id").isNotNull())


def curated_columns(df: DataFrame) -> DataFrame:
    """The nine curated columns in order; any others are dropped."""
    return df.select(*CURATED_COLUMNS)


def curated_projection(threshold: float = HIGH_VALUE_THRESHOLD) -> list[Column]:
    q, p = F.col("quantity"), F.col("unit_price")
    return [
        F.col("order_id"),
        F.col("customer_id"),
        parse_order_ts(F.col("order_ts")).alias("order_ts"),
        F.col("product"),
        normalize_status(F.col("status")).alias("status"),
        q.alias("quantity"),
        p.alias("unit_price"),
        gross_revenue(q, p).alias("gross_revenue"),
        is_high_value(q, p, threshold).alias("is_high_value"),
    ]


def curate(raw_orders: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Curated orders from raw orders: drop rows without a customer, then derive columns.

    `keep` carries extra columns (such as dataset_id) in front of the curated ones.
    """
    return drop_null_customers(raw_orders).select(*keep, *curated_projection(threshold))


def curate_orders(order_lines: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    return curate(parse_order_lines(order_lines), threshold)


def curate_orders_with_dataset(order_lines: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    return curate(parse_order_lines(order_lines), threshold, keep=("dataset_id",))


def high_value_order_rows(curated: DataFrame) -> DataFrame:
    """Curated rows whose flag is true; NULL flags are left out."""
    return curated.where(F.col("is_high_value")).select(*CURATED_COLUMNS)


def status_inventory(order_lines: DataFrame) -> DataFrame:
    """Raw status spellings of kept orders, their curated form and their counts."""
    raw = parse_order_lines(order_lines).where(F.col("customer_id").isNotNull())
    return (
        raw.groupBy(F.col("status").alias("raw_status"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("raw_status", normalize_status(F.col("raw_status")).alias("status"), "orders")
    )


def duplicate_order_ids(order_lines: DataFrame) -> DataFrame:
    """Order ids on two or more raw rows; `versions` counts distinct line texts among them.

    Each line gives its text, with the number of its occurrences, and its dataset. These are
    made distinct before they meet at their order id, so a much reused id is no burden to one
    task. Texts travel as the first 128 bits of their SHA-256 digest.
    """
    decoded = decode_lines(order_lines, keep=("dataset_id",))
    rows = decoded.where(~F.col("blank") & F.col("order_id").isNotNull())
    text = F.substring(F.unhex(F.sha2("line", 256)), 1, 16)
    values = F.array(
        F.struct(text.alias("text"), F.lit(None).cast("string").alias("dataset"), F.lit(1).alias("n")),
        F.struct(F.lit(None).cast("binary").alias("text"), F.col("dataset_id").alias("dataset"), F.lit(0).alias("n")),
    )
    distinct = rows.select("order_id", F.inline(values)).groupBy("order_id", "text", "dataset").agg(F.sum("n").alias("n"))
    return (
        distinct.groupBy("order_id")
        .agg(F.sum("n").alias("occurrences"), F.count("text").alias("versions"), F.count("dataset").alias("datasets"))
        .where(F.col("occurrences") >= 2)
    )


def raw_file_profile(order_lines: DataFrame) -> DataFrame:
    """Per raw file: lines, blank, malformed and kept lines, and its last line number."""
    decoded = decode_lines(order_lines, keep=("dataset_id", "file_path", "line_no"))
    kept = ~F.col("blank") & F.col("customer_id").isNotNull()
    return (
        decoded.groupBy("file_path", "dataset_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("blank")).alias("blank_lines"),
            F.count_if(F.col("malformed")).alias("malformed_lines"),
            F.count_if(~F.col("blank")).alias("input_rows"),
            F.count_if(kept).alias("curated_rows"),
            F.max("line_no").alias("last_line_no"),
        )
    )
