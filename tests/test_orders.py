import pytest

from ledgerline.operators import order_sql as S
from ledgerline.operators.orders import duplicate_order_ids
from ledgerline.plans import orders as P

from .oracle import assert_same

CASES = [
    (P.parse_order_lines, S.PARSED_ORDERS_SQL),
    (P.quarantine_malformed_lines, S.MALFORMED_LINES_SQL),
    (P.curate_orders, S.CURATED_ORDERS_SQL),
    (P.high_value_order_rows, S.HIGH_VALUE_ROWS_SQL),
    (P.curation_metrics, S.RUN_METRICS_SQL),
    (P.curation_metrics_by_dataset, S.RUN_METRICS_BY_DATASET_SQL),
    (P.preflight_profile, S.PREFLIGHT_PROFILE_SQL),
    (P.status_inventory, S.STATUS_INVENTORY_SQL),
    (P.duplicate_order_ids, S.DUPLICATE_ORDER_IDS_SQL),
    (P.raw_file_profile, S.RAW_FILE_PROFILE_SQL),
    (P.revenue_by_day, S.REVENUE_BY_DAY_SQL),
    (P.revenue_by_status, S.REVENUE_BY_STATUS_SQL),
    (P.customer_order_summary, S.CUSTOMER_ORDER_SUMMARY_SQL),
    (P.top_customers_by_revenue, S.TOP_CUSTOMERS_SQL),
    (P.top_products_by_dataset, S.TOP_PRODUCTS_SQL),
    (P.customer_concentration, S.CUSTOMER_CONCENTRATION_SQL),
    (P.curated_order_dedup, S.CURATED_ORDER_DEDUP_SQL),
    (P.customer_retention, S.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_order_queries_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_reused_order_ids_send_two_rows_a_line(spark):
    """Lines made up for the test: copies, a second version, no dataset, no id, no text, and an id that occurs once."""
    a, b, once, no_id = '{"order_id":"a"}', '{"order_id":"b"}', '{"order_id":"c"}', '{"order_id":null}'
    rows = [("x", a), ("x", a), ("y", a), (None, a + " "), (None, b), (None, b), ("x", once), ("x", no_id), ("x", no_id), ("x", None), ("x", " "), ("x", "b")]
    found = duplicate_order_ids(spark.createDataFrame(rows, "dataset_id string, line string"))
    assert sorted(tuple(row) for row in found.collect()) == [("a", 4, 2, 2), ("b", 2, 1, 0)]
    plan = found._jdf.queryExecution().toString()
    assert "Expand" not in plan and plan.split("Optimized Logical Plan")[1].split("Physical Plan")[0].count("Aggregate") == 2
