"""Approximate answers checked against exact ones computed with DuckDB."""

import pytest

from pyspark.sql import functions as F

from ledgerline.operators import orders as O
from ledgerline.operators.order_sql import RAW_ORDERS_CTE
from ledgerline.sources.tables import read_table
from ledgerline.plans import lineage, orders, triage

from .oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_distinct_customers_within_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    exact = dict(duckdb_rows(tables, RAW_ORDERS_CTE + " select dataset_id, count(distinct customer_id) from curated_all group by 1"))
    got = {r.dataset_id: r.approx_customers for r in orders.approx_distinct_customers(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for ds, n in exact.items():
        if n <= 100:
            assert got[ds] == n
        else:
            assert abs(got[ds] - n) <= 0.05 * n


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    tol = max(1, 0.01 * n)
    return v in values and lo - tol <= q * n <= hi + tol


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_revenue_percentiles_ranks(spark, request, folder):
    tables = request.getfixturevalue(folder)
    vals = {}
    for ds, g in duckdb_rows(tables, RAW_ORDERS_CTE + " select dataset_id, gross_revenue from curated_all where gross_revenue is not null"):
        vals.setdefault(ds, []).append(g)
    rows = orders.revenue_percentiles(spark, tables).collect()
    assert {r.dataset_id for r in rows} == vals.keys()
    for r in rows:
        v = vals[r.dataset_id]
        assert r.n == len(v)
        assert r.p50 <= r.p90 <= r.p99
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(v, x, q), (r.dataset_id, q, x)


def test_latency_percentiles_ranks(spark, sf):
    vals = {}
    for m, lat in duckdb_rows(sf, "select model, latency_ms from responses"):
        vals.setdefault(m, []).append(lat)
    for r in triage.response_latency_percentiles(spark, sf).collect():
        assert r.n == len(vals[r.model])
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals[r.model], x, q)


def test_backdated_orders_against_their_median(spark, sf):
    rows = orders.backdated_orders(spark, sf).collect()
    assert rows, "the test tables hold back-dated orders"
    for r in rows:
        assert (r.dataset_median_ts - r.order_ts).total_seconds() / 86400 > 30
        assert abs(r.days_before_median - (r.dataset_median_ts - r.order_ts).total_seconds() / 86400) < 1e-6
    medians = {r.dataset_id: r.dataset_median_ts for r in rows}
    c = O.curate_orders_with_dataset(read_table(spark, sf, "order_lines")).where(F.col("order_ts").isNotNull())
    for ds, med in medians.items():
        expected = c.where((F.col("dataset_id") == ds) & (F.col("order_ts") < F.lit(med) - F.expr("INTERVAL 30 DAYS"))).count()
        assert expected == sum(1 for r in rows if r.dataset_id == ds)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_watermark_delays_ranks(spark, request, folder):
    tables = request.getfixturevalue(folder)
    sql = """
    select job.namespace, greatest((epoch_us(min(received_at)) - epoch_us(event_time)) / 1000000.0, 0)
    from lineage_events group by event_type, event_time, run, job, inputs, outputs
    """
    vals = {}
    for ns, d in duckdb_rows(tables, sql):
        if d is not None:
            vals.setdefault(ns, []).append(d)
    rows = lineage.lineage_watermark_delays(spark, tables).collect()
    assert {r.namespace for r in rows if r.events} == vals.keys()
    for r in rows:
        v = vals.get(r.namespace, [])
        assert r.events == len(v)
        if not v:
            continue
        assert r.delay_p90_seconds <= r.delay_p99_seconds <= r.delay_p99_9_seconds <= r.max_delay_seconds
        assert abs(r.max_delay_seconds - max(v)) < 1e-6
        for q, x in ((0.9, r.delay_p90_seconds), (0.99, r.delay_p99_seconds), (0.999, r.delay_p99_9_seconds)):
            assert _rank_ok(v, x, q), (r.namespace, q, x)
