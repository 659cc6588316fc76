"""Lineage queries over the `lineage_events` and `datasets` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import lineage as L
from ledgerline.operators import overlaps, rebuild, run_effects
from ledgerline.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lineage_events")


def distinct_lineage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_lineage_events(_events(spark, tables_dir))


def run_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_states(_events(spark, tables_dir))


def lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lineage_edges(_events(spark, tables_dir))


def job_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.job_failure_rates(L.run_states(_events(spark, tables_dir)))


def lineage_upstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lineage_upstream_closure(L.lineage_edges(_events(spark, tables_dir)))


def lineage_downstream_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = L.lineage_edges(_events(spark, tables_dir))
    return L.lineage_downstream_impact(edges, L.lineage_upstream_closure(edges))


def stale_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stale_outputs(L.lineage_edges(_events(spark, tables_dir)))


def declared_lineage_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.declared_lineage_coverage(read_table(spark, tables_dir, "datasets"), L.lineage_edges(_events(spark, tables_dir)))


def lineage_arrival_lag(spark: SparkSession, tables_dir: str, late_seconds: float = 3600) -> DataFrame:
    return L.lineage_arrival_lag(_events(spark, tables_dir), late_seconds)


def lineage_edges_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_lineage_edges(_events(spark, tables_dir))


def dataset_last_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dataset_last_writer(_events(spark, tables_dir))


def lineage_watermark_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.watermark_delays(_events(spark, tables_dir))


def rebuild_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rebuild.rebuild_plan(L.lineage_edges(_events(spark, tables_dir)))


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlaps.overlapping_runs(_events(spark, tables_dir))


def processing_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_effects.processing_outages(_events(spark, tables_dir))


def run_data_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_effects.run_data_reach(_events(spark, tables_dir))
