"""Ticket triage: model responses to validated assessments, routes, messages and replies.

Decoding is Spark's variant parser first; only the spans it rejects reach the
Python fallback (single quotes, trailing commas, NaN, duplicate keys). Validation
and routing are built-in expressions, so a table of responses is one narrow
projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.literal import decode_fallback
from ledgerline.functions.responses import default_text, extract_object_span, strip_code_fence
from ledgerline.schemas import DEFAULT_ROUTES, DEFAULT_TICKET, PRIORITIES, TEAMS

ASSESSMENT_FIELDS = ("summary", "priority", "owning_team", "reply")


def _literal_map(mapping: dict[str, str]) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def strip_code_fences(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", strip_code_fence(F.col("response")).alias("cleaned"))


def extract_object_spans(responses: DataFrame) -> DataFrame:
    return responses.select("response_id", extract_object_span(strip_code_fence(F.col("response"))).alias("span"))


def decode_spans(df: DataFrame, text_col: str = "response") -> DataFrame:
    """Adds `_value` (the boxed variant), `decoded_by` and `top_type` for the span of `text_col`.

    Spark decodes strict JSON; the fallback UDF is handed NULL for those rows,
    so Python only works on the spans Spark could not read.
    """
    span = extract_object_span(strip_code_fence(F.col(text_col)))
    staged = (
        df.select("*", span.alias("_span"))
        .select("*", J.decoded_once(J.box(F.col("_span"))).alias("_boxed"))
        .select(*df.columns, "_span", J.strict_value(F.col("_span"), F.col("_boxed")).alias("_strict"))
    )
    fallback_arg = F.when(F.col("_strict").isNull(), F.col("_span"))
    staged = staged.select("*", decode_fallback(fallback_arg).alias("_fb"))
    strict = F.col("_strict").isNotNull()
    return staged.select(
        *[c for c in df.columns],
        F.when(strict, F.col("_strict")).otherwise(J.box(F.col("_fb.value_json"))).alias("_value"),
        F.when(strict, F.lit("json")).otherwise(F.col("_fb.decoded_by")).alias("decoded_by"),
        F.when(strict, J.value_kind(F.col("_strict"))).otherwise(F.col("_fb.top_type")).alias("top_type"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    return decode_spans(responses.select("response_id", "response")).select("response_id", "decoded_by", "top_type")


def assess(df: DataFrame, keep: tuple[str, ...], text_col: str = "response", keep_text: bool = False) -> DataFrame:
    """Validated assessment fields and `reject_reason` for every row of `df`."""
    decoded = decode_spans(df.select(*keep, text_col), text_col)
    value = F.col("_value")
    inner_path = J.child(J.ROOT, "parameters")
    is_obj = F.col("top_type") == "object"
    use_inner = is_obj & J.is_object_at(value, inner_path)

    def read(f: str) -> Column:
        return F.when(use_inner, J.string_at(value, J.child(inner_path, f))).otherwise(J.string_field(value, f))

    staged = decoded.select(
        *keep,
        text_col,
        "decoded_by",
        F.coalesce(is_obj, F.lit(False)).alias("_is_obj"),
        *[read(f).alias(f"_{f}") for f in ASSESSMENT_FIELDS],
    )
    all_strings = F.lit(True)
    for f in ASSESSMENT_FIELDS:
        all_strings = all_strings & F.col(f"_{f}").isNotNull()
    enums_ok = F.col("_priority").isin(*PRIORITIES) & F.col("_owning_team").isin(*TEAMS)
    reason = (
        F.when(F.col(text_col).isNull(), F.lit("no_response"))
        .when(F.col("decoded_by").isNull(), F.lit("undecodable"))
        .when(~F.col("_is_obj"), F.lit("not_object"))
        .when(~all_strings, F.lit("bad_field"))
        .when(~enums_ok, F.lit("bad_enum"))
    )
    with_reason = staged.select("*", reason.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    return with_reason.select(
        *keep,
        *([text_col] if keep_text else []),
        *[F.when(valid, F.col(f"_{f}")).alias(f) for f in ASSESSMENT_FIELDS],
        "reject_reason",
    )


def parse_assessments(
    responses: DataFrame, keep: tuple[str, ...] = ("response_id", "ticket_id"), on_error: str = "reject"
) -> DataFrame:
    """An assessment or a `reject_reason` for each response; with `on_error="fail"` the first bad one stops the job."""
    assessed = assess(responses, keep)
    if on_error == "fail":
        why = F.concat(F.lit("bad response: "), F.to_json(F.struct(*keep, "reject_reason")))
        return assessed.where(F.when(F.col("reject_reason").isNull(), True).otherwise(F.raise_error(why).cast("boolean")))
    return assessed


def with_route(assessments: DataFrame, routes: dict[str, str] = DEFAULT_ROUTES) -> DataFrame:
    """Adds `route`: the handler of the owning team, NULL for rejected rows. Priority plays no part."""
    route = F.when(F.col("reject_reason").isNull(), F.try_element_at(_literal_map(routes), F.col("owning_team")))
    return assessments.select("*", route.alias("route"))


def route_tickets(assessments: DataFrame, routes: dict[str, str] = DEFAULT_ROUTES) -> DataFrame:
    return (
        with_route(assessments.where(F.col("reject_reason").isNull()), routes)
        .select("response_id", "ticket_id", "owning_team", "priority", "route")
    )


def team_message(team: Column, summary: Column) -> Column:
    """`Platform team handling: <summary>` and likewise for the other teams."""
    labels = _literal_map({t: t[:1].upper() + t[1:] for t in TEAMS})
    return F.concat(F.try_element_at(labels, team), F.lit(" team handling: "), summary)


def team_messages(assessments: DataFrame, key: str = "response_id",
                  routes: dict[str, str] = DEFAULT_ROUTES) -> DataFrame:
    keys = [key, "ticket_id"] if key != "ticket_id" else ["ticket_id"]
    valid = with_route(assessments.where(F.col("reject_reason").isNull()).drop("route"), routes)
    return valid.select(*keys, "route", team_message(F.col("owning_team"), F.col("summary")).alias("message"))


def suggested_replies(assessments: DataFrame, key: str = "response_id") -> DataFrame:
    keys = [key, "ticket_id"] if key != "ticket_id" else ["ticket_id"]
    return assessments.where(F.col("reject_reason").isNull()).select(*keys, "reply")


def reject_reason_counts(responses: DataFrame) -> DataFrame:
    parsed = assess(responses, ("response_id", "model"))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("valid"))
    return parsed.groupBy("model", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("responses"))


def ticket_latest_assessment(tickets: DataFrame, responses: DataFrame,
                             routes: dict[str, str] = DEFAULT_ROUTES) -> DataFrame:
    """Each ticket's assessment from its latest attempt (ties: greatest response_id).

    `max_by` picks the latest response per ticket with partial aggregation, so
    only one response per ticket is decoded and no per-ticket sort is needed.
    """
    order = F.struct("attempt", "response_id")
    latest = responses.groupBy("ticket_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.col("response"), order).alias("response"),
        F.max_by(F.col("response_id"), order).alias("response_id"),
    )
    joined = tickets.select("ticket_id").join(latest, "ticket_id", "left")
    parsed = assess(joined, ("ticket_id", "attempts", "response_id"))
    no_call = F.col("response_id").isNull()
    out = parsed.select(
        "ticket_id",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        *ASSESSMENT_FIELDS,
        F.when(no_call, F.lit("no_response")).otherwise(F.col("reject_reason")).alias("reject_reason"),
    )
    return with_route(out, routes)


def priority_by_team(latest: DataFrame) -> DataFrame:
    return (
        latest.where(F.col("reject_reason").isNull())
        .groupBy("owning_team", "priority")
        .agg(F.count(F.lit(1)).alias("tickets"))
    )


def triage_backlog(tickets: DataFrame, responses: DataFrame) -> DataFrame:
    """Tickets with no valid response, with the reason their latest attempt failed."""
    parsed = assess(responses, ("response_id", "ticket_id", "attempt"))
    per_ticket = parsed.groupBy("ticket_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.bool_or(F.col("reject_reason").isNull()).alias("any_valid"),
        F.max_by(F.col("reject_reason"), F.struct("attempt", "response_id")).alias("last_reason"),
    )
    joined = tickets.select("ticket_id", "submitted_at", "channel").join(per_ticket, "ticket_id", "left")
    return joined.where(~F.coalesce(F.col("any_valid"), F.lit(False))).select(
        "ticket_id",
        "submitted_at",
        "channel",
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.coalesce(F.col("last_reason"), F.lit("no_call")).alias("last_reason"),
    )


def ticket_prompts(tickets: DataFrame, default: str = DEFAULT_TICKET) -> DataFrame:
    return tickets.select("ticket_id", default_text(F.col("ticket"), default).alias("prompt"))



def repeated_prompts(tickets: DataFrame, default: str = DEFAULT_TICKET) -> DataFrame:
    """Prompts that two or more tickets would send, with the first ticket that carried each.

    Texts resubmitted under new ids give the model the same input, so one
    answer can serve the whole group. The key is the exact, whole prompt,
    NULL texts included through the default. The first ticket is the one
    submitted earliest (tickets without a time come last), then the least id.
    Partial aggregation runs before the shuffle, so a prompt shared by a third
    of all tickets sends one row per task.
    """
    prompts = tickets.select(
        "ticket_id", "submitted_at", "requester", default_text(F.col("ticket"), default).alias("prompt")
    )
    first = F.struct(F.col("submitted_at").isNull(), "submitted_at", "ticket_id")
    g = prompts.groupBy("prompt").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.min_by("ticket_id", first).alias("first_ticket_id"),
        F.count_distinct("requester").alias("requesters"),
        F.min("submitted_at").alias("first_submitted_at"),
        F.max("submitted_at").alias("last_submitted_at"),
    )
    return g.where(F.col("tickets") >= 2).select(
        "first_ticket_id", "tickets", "requesters", "first_submitted_at", "last_submitted_at",
        F.length("prompt").alias("prompt_chars"), "prompt",
    )

def model_call_outcomes(responses: DataFrame) -> DataFrame:
    """Calls, failures, tickets, retried tickets and latency per model, in two partial aggregations."""
    per_ticket = responses.groupBy("model", "ticket_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("response").isNull()).alias("failed"),
        F.sum(F.col("latency_ms").cast("long")).alias("latency"),
        F.count(F.col("latency_ms")).alias("timed"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return per_ticket.groupBy("model").agg(
        F.sum("calls").alias("calls"),
        F.sum("failed").alias("failed"),
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("calls") > 1).alias("retried_tickets"),
        (F.sum("latency") / F.sum("timed")).alias("mean_latency_ms"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


def response_latency_percentiles(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        responses.groupBy("model")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select("model", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"), F.col("_p")[2].alias("p99"))
    )


def triage_turnaround(tickets: DataFrame, responses: DataFrame) -> DataFrame:
    """Tickets and their wait for the first valid answer to arrive, by that answer's team and priority.

    A ticket whose valid answers all lack a time counts, but adds nothing to the waits.
    """
    parsed = assess(responses, ("response_id", "ticket_id", "requested_at", "latency_ms")).where(F.col("reject_reason").isNull())
    arrived = F.unix_micros("requested_at") + F.col("latency_ms").cast("long") * 1000
    first = parsed.select("ticket_id", F.struct(
        arrived.isNull().alias("untimed"), arrived.alias("arrived"), "response_id", "owning_team", "priority"
    ).alias("answer")).groupBy("ticket_id").agg(F.min("answer").alias("answer"))
    waited = (F.col("answer.arrived") - F.unix_micros("submitted_at")) / F.lit(1_000_000.0)
    return tickets.select("ticket_id", "submitted_at").join(first, "ticket_id").groupBy("answer.owning_team", "answer.priority").agg(
        F.count(F.lit(1)).alias("tickets"), F.avg(waited).alias("mean_seconds"), F.max(waited).alias("max_seconds")
    )


def model_agreement(responses: DataFrame) -> DataFrame:
    """For each two models the tickets that both assessed, and on how many of them team and priority agree.

    A model's verdict is its last valid answer on the ticket. Verdicts are paired within a ticket, which has
    one for each model at most.
    """
    last = F.struct("attempt", "response_id")
    verdicts = (
        assess(responses, ("response_id", "ticket_id", "attempt", "model"))
        .where("reject_reason is null and ticket_id is not null and model is not null")
        .groupBy("ticket_id", "model").agg(F.max(F.struct(last.alias("last"), "owning_team", "priority")).alias("verdict"))
    )
    tickets = verdicts.groupBy("ticket_id").agg(
        F.collect_list(F.struct("model", "verdict.owning_team", "verdict.priority")).alias("verdicts")
    )
    pairs = tickets.select("verdicts", F.explode("verdicts").alias("a")).select(
        "a", F.explode(F.filter("verdicts", lambda v: v["model"] > F.col("a.model"))).alias("b")
    )
    team, priority = (F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("owning_team", "priority"))
    return pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(team).alias("same_team"),
        F.count_if(priority).alias("same_priority"), F.count_if(team & priority).alias("same_both"),
    )
