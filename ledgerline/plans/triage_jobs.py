"""Triage jobs that store responses and deliver queues, replies and quarantine tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import triage as T
from ledgerline.operators.inference import TRIAGE_SYSTEM_PROMPT, ModelFactory, generate_text
from ledgerline.schemas import DEFAULT_TICKET
from ledgerline.sources.files import checkpointed, list_files, write_document, write_team_queues


def deliver(parsed: DataFrame, out_root: str, key: str = "response_id", text_col: str = "response") -> None:
    """Writes the queue (partitioned by route), the replies and the quarantine from one parse.

    `parsed` must already be materialized, so all three tables read the same
    decoded answers. Each write replaces the previous run's table.
    """
    valid = parsed.where(F.col("reject_reason").isNull())
    queue = T.team_messages(valid, key=key)
    write_team_queues(queue, f"{out_root}/queue")
    T.suggested_replies(valid, key=key).write.mode("overwrite").parquet(f"{out_root}/replies")
    keys = [key, "ticket_id"] if key != "ticket_id" else ["ticket_id"]
    parsed.where(F.col("reject_reason").isNotNull()).select(*keys, text_col, "reject_reason").write.mode(
        "overwrite"
    ).parquet(f"{out_root}/quarantine")


def team_queues_run(spark: SparkSession, responses: DataFrame, out_root: str) -> DataFrame:
    """Parses every stored response once, delivers the three tables, returns the queue rows."""
    parsed = checkpointed(T.assess(responses, ("response_id", "ticket_id"), "response", keep_text=True))
    deliver(parsed, out_root)
    return spark.read.parquet(f"{out_root}/queue").select("response_id", "ticket_id", "route", "message")


DELIVERED = "_DELIVERED"
_DELIVERED_COLUMNS = {
    "queue": "response_id long, ticket_id long, message string, route string",
    "replies": "response_id long, ticket_id long, reply string",
}


def team_queues_strict_run(spark: SparkSession, responses: DataFrame, out_root: str) -> DataFrame:
    """Delivers queue messages and replies only if every response is valid; returns the rejected ones with their reasons.

    Both tables go to a new folder below `out_root`, which counts as delivered once a marker file lies in it. A run that is
    refused, or stops half-way, leaves what `delivered` reads as it was.
    """
    parsed = checkpointed(T.assess(responses, ("response_id", "ticket_id"), "response"))
    rejected = parsed.where("reject_reason is not null").select("response_id", "ticket_id", "reject_reason")
    if rejected.isEmpty():
        folder = f"{out_root.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex}"
        write_team_queues(T.team_messages(parsed, key="response_id"), f"{folder}/queue")
        T.suggested_replies(parsed, key="response_id").write.parquet(f"{folder}/replies")
        write_document(spark, "", f"{folder}/{DELIVERED}")
    return rejected


def delivered(spark: SparkSession, out_root: str, table: str) -> DataFrame | None:
    """The `queue` or `replies` of the last complete strict run, None before the first one."""
    last = list_files(spark, f"{out_root.rstrip('/')}/*/{DELIVERED}").agg(F.max("path")).first()[0]
    return spark.read.schema(_DELIVERED_COLUMNS[table]).parquet(f"{last.removesuffix(DELIVERED)}{table}") if last else None


def triage_tickets(
    spark: SparkSession,
    tickets: DataFrame,
    model: ModelFactory,
    out_root: str,
    default_ticket: str = DEFAULT_TICKET,
    **model_options,
) -> DataFrame:
    """Asks the model once per ticket, stores the answers, then validates, replies and routes.

    Responses are written to `<out_root>/responses` before anything parses them,
    so replies and queue messages come from the same stored answer.
    """
    prompts = T.ticket_prompts(tickets, default_ticket)
    answers = generate_text(prompts, ("ticket_id",), "prompt", TRIAGE_SYSTEM_PROMPT, model, "response",
                            materialize=False, **model_options)
    answers.write.mode("overwrite").parquet(f"{out_root}/responses")
    stored = spark.read.parquet(f"{out_root}/responses")
    parsed = T.with_route(T.assess(stored, ("ticket_id", "error"), "response", keep_text=True))
    full = checkpointed(parsed)
    deliver(full, out_root, key="ticket_id")
    return full.select("ticket_id", "response", "error", *T.ASSESSMENT_FIELDS, "reject_reason", "route")
