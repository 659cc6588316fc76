"""Physical plans keep the shape the jobs are designed for."""

from ledgerline.operators import orders as O
from ledgerline.plans import orders, triage
from ledgerline.sources.tables import read_table


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_curation_has_no_shuffle_and_no_python(spark, sf):
    plan = plan_of(O.curate_orders(read_table(spark, sf, "order_lines")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_curation_scan_reads_only_the_line(spark, sf):
    plan = plan_of(orders.curate_orders(spark, sf))
    assert "ReadSchema: struct<line:string>" in plan


def test_metrics_by_dataset_aggregate_partially_before_one_shuffle(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(orders.curation_metrics_by_dataset(spark, sf))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("HashAggregate") >= 2
    assert "Exchange hashpartitioning(dataset_id" in plan


def test_triage_runs_python_only_for_the_fallback(spark, sf):
    plan = plan_of(triage.parse_assessments(spark, sf))
    assert plan.count("ArrowEvalPython") == 1


def test_profiles_move_no_texts_and_sort_no_lines(spark, sf):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for query in (orders.duplicate_order_ids, orders.raw_file_profile):
            plan = plan_of(query(spark, sf))
            assert "SortAggregate" not in plan
            assert not [x for x in plan.split("\n") if "Exchange" in x and "line#" in x]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_concentration_decodes_each_line_once(spark, sf):
    plan = plan_of(orders.customer_concentration(spark, sf))
    assert plan.count("FileScan") == 1


def test_backdated_orders_read_staged_times(spark, sf):
    plan = plan_of(orders.backdated_orders(spark, sf))
    assert "line:string" not in plan
