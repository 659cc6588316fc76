"""Aggregates over curated orders: revenue by day, status and customer, top-k and sketches.

Every grouping aggregates partially on each task before its shuffle, so a hot
customer, product or dataset costs one partial row per task. Global top-k uses
`orderBy().limit()`, which Spark runs as a per-task top-k and a small merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.orders import exact_revenue_sum
from ledgerline.operators.orders import curate, parse_order_lines
from ledgerline.schemas import CURATED_COLUMNS

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts):
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    # Whole days divide without a remainder, so the double quotient is exact however late the time.
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int"))


def _order_measures():
    return [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("is_high_value")).alias("high_value_orders"),
        exact_revenue_sum(F.col("gross_revenue")).alias("total_revenue"),
    ]


def revenue_by_day(curated: DataFrame) -> DataFrame:
    """Orders, high-value orders and revenue per UTC date; NULL times form one row."""
    return curated.groupBy(utc_date(F.col("order_ts")).alias("order_date")).agg(*_order_measures())


def revenue_by_status(curated: DataFrame) -> DataFrame:
    """The same measures per exact upper-cased status text; NULL is one group."""
    return curated.groupBy("status").agg(*_order_measures())


def customer_order_summary(curated: DataFrame) -> DataFrame:
    """Per exact customer_id: orders, high-value orders, revenue, first and last order time."""
    return curated.groupBy("customer_id").agg(
        *_order_measures(),
        F.min("order_ts").alias("first_order_ts"),
        F.max("order_ts").alias("last_order_ts"),
    )


def top_customers_by_revenue(summary: DataFrame, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue, ties by customer_id; ranks 1..k."""
    top = (
        summary.where(F.col("total_revenue").isNotNull())
        .select("customer_id", "total_revenue")
        .orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_revenue").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total_revenue")


def top_products_by_dataset(curated: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the highest revenue in each dataset, ties by product."""
    per_product = (
        curated.where(F.col("product").isNotNull())
        .groupBy("dataset_id", "product")
        .agg(F.count(F.lit(1)).alias("orders"), exact_revenue_sum(F.col("gross_revenue")).alias("total_revenue"))
        .where(F.col("total_revenue").isNotNull())
    )
    w = Window.partitionBy("dataset_id").orderBy(F.col("total_revenue").desc(), F.col("product").asc())
    return (
        per_product.select("*", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("dataset_id", "rank", "product", "orders", "total_revenue")
    )


def approx_distinct_customers(curated: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per dataset.

    The sketch keeps exact coupon lists for small sets, so small counts come back
    exact; with lg_k 14 the relative standard error is under 1%. Sketches merge
    across tasks, so the shuffle carries one sketch per task and dataset. Sketches
    skip empty text, so each id is counted behind a prefix.
    """
    return curated.groupBy("dataset_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col("customer_id")), lg_k)).cast("double").alias("approx_customers")
    )


def revenue_percentiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of gross revenue per dataset, with exact n."""
    rev = curated.where(F.col("gross_revenue").isNotNull())
    pct = F.percentile_approx("gross_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        rev.groupBy("dataset_id")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select("dataset_id", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))
    )


def backdated_orders(curated: DataFrame, days: int = 30, accuracy: int = 10000) -> DataFrame:
    """Curated orders dated more than `days` before their dataset's median order time.

    Mis-dated or very late records land in the wrong day's revenue; this lists
    them with how far back they sit. The median is approximate (one small
    sketch per dataset); the join is against one row per dataset.
    """
    micros = F.unix_micros("order_ts")
    medians = (
        curated.where(F.col("order_ts").isNotNull())
        .groupBy("dataset_id")
        .agg(F.percentile_approx(micros, 0.5, accuracy).alias("_median"))
    )
    j = curated.where(F.col("order_ts").isNotNull()).join(medians, "dataset_id")
    behind = (F.col("_median") - micros) / F.lit(MICROS_PER_DAY)
    return j.where(behind > F.lit(days)).select(
        "dataset_id",
        "order_id",
        "customer_id",
        "order_ts",
        F.timestamp_micros(F.col("_median")).alias("dataset_median_ts"),
        behind.cast("double").alias("days_before_median"),
    )


def customer_concentration(curated: DataFrame) -> DataFrame:
    """Per dataset: customers, revenue, and how much of it the top customer brings.

    A hot customer skews joins and groupings downstream; this reports it. Two
    partial aggregations: (dataset, customer), then dataset. The top customer
    has the highest revenue, ties going to the least customer_id; the share is
    NULL unless the dataset's total revenue is positive.
    """
    per_customer = curated.groupBy("dataset_id", "customer_id").agg(
        exact_revenue_sum(F.col("gross_revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    # Customers without revenue have no place in the order, so they are never the top one.
    order = F.when(F.col("revenue").isNotNull(), F.struct((-F.col("revenue")).alias("r"), F.col("customer_id").alias("c")))
    totals = per_customer.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        exact_revenue_sum(F.col("revenue")).alias("total_revenue"),
        F.min_by("customer_id", order).alias("top_customer_id"),
        F.max("revenue").alias("top_customer_revenue"),
    )
    share = F.when(F.col("total_revenue") > 0, F.col("top_customer_revenue") / F.col("total_revenue"))
    return totals.select(
        "dataset_id", "customers", F.col("orders").cast("long"), "total_revenue", "top_customer_id",
        "top_customer_revenue", share.alias("top_customer_share"),
    )


def latest_order_versions(curated: DataFrame) -> DataFrame:
    """One curated row per order_id: the version with the latest order_ts, and its copy count.

    Versions without a parsed order_ts rank below all others; ties go to the
    greatest (dataset_id, file_path, line_no), so the pick does not depend on
    the read order. Rows without an order_id cannot be matched to any other and
    are all kept, one copy each: their line position joins the grouping key, so
    the whole job is one scan and one shuffle. `max_by` aggregates partially on
    each task, so an order id repeated on a third of all lines still sends one
    row per task through the shuffle.
    """
    where = ("dataset_id", "file_path", "line_no")
    row = F.struct(*where, *CURATED_COLUMNS)
    rank = F.struct(F.col("order_ts").isNotNull(), "order_ts", *where)
    unmatched = F.when(F.col("order_id").isNull(), F.struct(*where)).alias("_line")
    return (
        curated.groupBy("order_id", unmatched)
        .agg(F.max_by(row, rank).alias("_r"), F.count(F.lit(1)).alias("copies"))
        .select(*[F.col(f"_r.{c}").alias(c) for c in (*where, *CURATED_COLUMNS)], "copies")
    )


def customer_retention(curated: DataFrame) -> DataFrame:
    """How many customers of each first-order month order again so many months later.

    A customer comes down to the set of months with an order before the shuffle,
    however many orders there are. Orders without a time don't count.
    """
    day = utc_date(F.col("order_ts"))
    month = F.year(day) * 12 + F.month(day) - 1
    customers = curated.where(F.col("order_ts").isNotNull()).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months").alias("first")
    pairs = customers.select(first, F.explode("months").alias("month")).groupBy("first", "month").agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort is there in its first month, so no later count is greater.
    size = F.max("customers").over(Window.partitionBy("first"))
    return pairs.select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("first")).alias("months_later"), "customers", size.alias("cohort_size"),
    )


def outlier_orders(order_lines: DataFrame, factor: float = 50) -> DataFrame:
    """Curated orders whose revenue, without its sign, is more than `factor` times what their product typically brings.

    Typical is the exact median of the product's positive revenues, counted value by value on each task first. Amounts are
    compared as decimals, so exactly `factor` times isn't enough.
    """
    keys = ("dataset_id", "file_path", "line_no")
    rows = curate(parse_order_lines(order_lines), keep=keys).where("product is not null and gross_revenue is not null")
    typical = rows.where("gross_revenue > 0").groupBy("product").agg(F.median("gross_revenue").alias("typical_revenue"))

    def exact(amount: str | Column) -> Column:
        return F.col(amount).try_cast("decimal(28,3)") if isinstance(amount, str) else amount.try_cast("decimal(9,3)")

    limit = exact(F.lit(factor)) * exact("typical_revenue")
    # Amounts of 10^25 and more have no exact form here.
    beyond = F.coalesce(F.abs(exact("gross_revenue")) > limit, F.abs("gross_revenue") > factor * F.col("typical_revenue"))
    found = rows.join(typical, "product").where(beyond)
    return found.select(*keys, "order_id", "product", "quantity", "unit_price", "gross_revenue", "typical_revenue")
