import pytest

from ledgerline.operators import inspection_sql as IS
from ledgerline.operators import lineage_sql as LS
from ledgerline.operators import triage_sql as TS
from ledgerline.plans import inspection as I
from ledgerline.plans import lineage as L
from ledgerline.plans import triage as T

from .oracle import assert_same

CASES = [
    (I.raw_text_preview, IS.RAW_PREVIEW_SQL),
    (I.preflight_preview, IS.PREFLIGHT_PREVIEW_SQL),
    (I.list_output_parts, IS.LISTED_PARTS_SQL),
    (I.first_parts, IS.FIRST_PARTS_SQL),
    (I.output_status, IS.OUTPUT_STATUS_SQL),
    (I.read_metrics_files, IS.METRICS_FILES_SQL),
    (I.latest_metrics, IS.LATEST_METRICS_SQL),
    (I.describe_assets, IS.DESCRIBE_ASSETS_SQL),
    (I.question_prompts, IS.QUESTION_PROMPTS_SQL),
    (I.question_context, IS.QUESTION_CONTEXT_SQL),
    (I.run_summary_context, IS.RUN_SUMMARY_CONTEXT_SQL),
    (I.metrics_drift, IS.METRICS_DRIFT_SQL),
    (I.upsert_run_metrics, IS.UPSERT_METRICS_SQL),
    (I.output_folder_hygiene, IS.FOLDER_HYGIENE_SQL),
    (I.metrics_history, IS.METRICS_HISTORY_SQL),
    (I.curated_row_reconciliation, IS.ROW_RECONCILIATION_SQL),
    (L.overlapping_runs, LS.OVERLAPPING_RUNS_SQL),
    (L.distinct_lineage_events, LS.DISTINCT_EVENTS_SQL),
    (L.lineage_edges, LS.LINEAGE_EDGES_SQL),
    (L.lineage_edges_by_run, LS.RUN_EDGES_SQL),
    (L.dataset_last_writer, LS.LAST_WRITER_SQL),
    (L.run_states, LS.RUN_STATES_SQL),
    (L.job_failure_rates, LS.JOB_FAILURE_RATES_SQL),
    (L.lineage_upstream_closure, LS.UPSTREAM_CLOSURE_SQL),
    (L.declared_lineage_coverage, LS.DECLARED_COVERAGE_SQL),
    (L.lineage_arrival_lag, LS.ARRIVAL_LAG_SQL),
    (T.ticket_prompts, TS.TICKET_PROMPTS_SQL),
    (T.model_call_outcomes, TS.MODEL_CALL_OUTCOMES_SQL),
    (T.repeated_ticket_prompts, TS.REPEATED_PROMPTS_SQL),
    (T.strip_code_fence, TS.STRIPPED_RESPONSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__.split('.')[-1]}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_queries_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)
