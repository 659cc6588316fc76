"""Triage queries over the `tickets` and `responses` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import triage as T
from ledgerline.sources.tables import read_table


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "responses")


def strip_code_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.strip_code_fences(_responses(spark, tables_dir))


def extract_object_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.extract_object_spans(_responses(spark, tables_dir))


def decode_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.decode_responses(_responses(spark, tables_dir))


def parse_assessments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.parse_assessments(_responses(spark, tables_dir))


def route_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.route_tickets(T.parse_assessments(_responses(spark, tables_dir)))


def team_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.team_messages(T.parse_assessments(_responses(spark, tables_dir)))


def suggested_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.suggested_replies(T.parse_assessments(_responses(spark, tables_dir)))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.reject_reason_counts(_responses(spark, tables_dir))


def ticket_latest_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.ticket_latest_assessment(read_table(spark, tables_dir, "tickets"), _responses(spark, tables_dir))


def priority_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.priority_by_team(ticket_latest_assessment(spark, tables_dir))


def triage_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.triage_backlog(read_table(spark, tables_dir, "tickets"), _responses(spark, tables_dir))


def ticket_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.ticket_prompts(read_table(spark, tables_dir, "tickets"))


def model_call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.model_call_outcomes(_responses(spark, tables_dir))


def response_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.response_latency_percentiles(_responses(spark, tables_dir))


def repeated_ticket_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.repeated_prompts(read_table(spark, tables_dir, "tickets"))


def triage_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.triage_turnaround(read_table(spark, tables_dir, "tickets"), _responses(spark, tables_dir))


def model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.model_agreement(_responses(spark, tables_dir))
