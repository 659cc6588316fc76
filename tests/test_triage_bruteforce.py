"""parse_assessments against a plain-Python parser over whole response tables."""

import ast
import contextlib
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import triage as T

PRIORITIES = {"p0", "p1", "p2", "p3"}
TEAMS = {"platform", "spark", "lineage"}
FIELDS = ("summary", "priority", "owning_team", "reply")


WHITE = " \t\n\r\x0b\f"
LANGUAGES = (("json", json.loads), ("literal", ast.literal_eval))
BROKEN = (ValueError, SyntaxError, TypeError, MemoryError, RecursionError)

# What a valid assessment must fulfil, in the order in which failures are reported.
RULES = {
    "not_object": lambda v: isinstance(v, dict),
    "bad_field": lambda v: {type(v.get(f)) for f in FIELDS} <= {str, bytes},
    "bad_enum": lambda v: v["priority"] in PRIORITIES and v["owning_team"] in TEAMS,
}


def _span(response):
    """The outermost braces with what they hold, else the whole text without its fence."""
    if response is None:
        return None
    body = response.strip(WHITE)
    if body[:3] == "```":
        tag, body = re.fullmatch("`*(json)?(.*?)`*", body, re.DOTALL | re.IGNORECASE).groups()
        body = body.strip(WHITE) if tag else body
    opening, closing = body.find("{"), body.rfind("}")
    return body[opening : closing + 1] if -1 < opening < closing else body


def _read(span):
    """(language, value) by the first language that takes the whole span, or (None, None)."""
    for language, load in LANGUAGES if span is not None else ():
        with contextlib.suppress(*BROKEN):
            return language, load(span)
    return None, None


def expected(response):
    language, value = _read(_span(response))
    if language is None:
        return ("no_response" if response is None else "undecodable"), None
    inner = value.get("parameters") if isinstance(value, dict) else None
    value = inner if isinstance(inner, dict) else value
    broken = next((reason for reason, holds in RULES.items() if not holds(value)), None)
    return broken, None if broken else tuple(map(value.get, FIELDS))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_parse_matches_python(spark, request, folder):
    tables = request.getfixturevalue(folder)
    path = os.path.join(tables, "responses.parquet")
    got = {
        r.response_id: (r.reject_reason, None if r.reject_reason else (r.summary, r.priority, r.owning_team, r.reply))
        for r in T.parse_assessments(spark.read.parquet(path)).collect()
    }
    rows = pq.read_table(path, columns=["response_id", "response"]).to_pylist()
    assert len(got) == len(rows)
    mismatches = [(r["response_id"], r["response"], got[r["response_id"]], expected(r["response"]))
                  for r in rows if got[r["response_id"]] != expected(r["response"])]
    assert not mismatches, mismatches[:5]


ROUTES = {"platform": "handle_platform_ticket", "spark": "handle_spark_ticket", "lineage": "handle_lineage_ticket"}


def _tables(tables):
    responses = pq.read_table(os.path.join(tables, "responses.parquet")).to_pylist()
    tickets = pq.read_table(os.path.join(tables, "tickets.parquet")).to_pylist()
    return tickets, responses


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_ticket_queries_match_python(spark, request, folder):
    from ledgerline.plans import triage as P

    tables = request.getfixturevalue(folder)
    tickets, responses = _tables(tables)
    by_ticket = {}
    for r in responses:
        by_ticket.setdefault(r["ticket_id"], []).append(r)

    latest, backlog = {}, {}
    for t in tickets:
        rs = by_ticket.get(t["ticket_id"], [])
        if rs:
            last = max(rs, key=lambda r: (r["attempt"], r["response_id"]))
            reason, fields = expected(last["response"])
        else:
            reason, fields = "no_response", None
        route = ROUTES[fields[2]] if fields else None
        latest[t["ticket_id"]] = (len(rs), reason, fields, route)
        if not any(expected(r["response"])[0] is None for r in rs):
            backlog[t["ticket_id"]] = (len(rs), reason if rs else "no_call")

    got = {r.ticket_id: (r.attempts, r.reject_reason,
                         None if r.reject_reason else (r.summary, r.priority, r.owning_team, r.reply), r.route)
           for r in P.ticket_latest_assessment(spark, tables).collect()}
    assert got == latest

    got_backlog = {r.ticket_id: (r.attempts, r.last_reason) for r in P.triage_backlog(spark, tables).collect()}
    assert got_backlog == backlog

    counts = {}
    for r in responses:
        key = (r["model"], expected(r["response"])[0] or "valid")
        counts[key] = counts.get(key, 0) + 1
    assert {(r.model, r.outcome): r.responses for r in P.reject_reason_counts(spark, tables).collect()} == counts

    teams = {}
    for n, reason, fields, _ in latest.values():
        if reason is None:
            teams[(fields[2], fields[1])] = teams.get((fields[2], fields[1]), 0) + 1
    assert {(r.owning_team, r.priority): r.tickets for r in P.priority_by_team(spark, tables).collect()} == teams


def _kind(v):
    if isinstance(v, dict):
        return "object"
    if isinstance(v, (list, tuple)):
        return "array"
    if isinstance(v, (set, frozenset)):
        return "set"
    if isinstance(v, (str, bytes)):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


def _decode(span):
    language, value = _read(span)
    return language, _kind(value) if language else None


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_span_decode_route_match_python(spark, request, folder):
    from ledgerline.plans import triage as P

    tables = request.getfixturevalue(folder)
    _, responses = _tables(tables)
    spans = {r.response_id: r.span for r in P.extract_object_span(spark, tables).collect()}
    assert spans == {r["response_id"]: _span(r["response"]) for r in responses}
    decoded = {r.response_id: (r.decoded_by, r.top_type) for r in P.decode_responses(spark, tables).collect()}
    assert decoded == {r["response_id"]: _decode(_span(r["response"])) for r in responses}

    valid = {}
    for r in responses:
        reason, fields = expected(r["response"])
        if reason is None:
            valid[r["response_id"]] = (r["ticket_id"], fields)
    routes = {r.response_id: (r.ticket_id, r.owning_team, r.priority, r.route) for r in P.route_tickets(spark, tables).collect()}
    assert routes == {k: (t, f[2], f[1], ROUTES[f[2]]) for k, (t, f) in valid.items()}
    msgs = {r.response_id: r.message for r in P.team_messages(spark, tables).collect()}
    assert msgs == {k: f"{f[2].capitalize()} team handling: {f[0]}" for k, (t, f) in valid.items()}
    replies = {r.response_id: r.reply for r in P.suggested_replies(spark, tables).collect()}
    assert replies == {k: f[3] for k, (t, f) in valid.items()}


def test_keys_with_any_characters_and_strict_mode(spark):
    # Answers made up for the test.
    good = {"summary": "s", "priority": "p1", "owning_team": "spark", "reply": "r"}
    odd = {"line\nfeed": 1, 'quo"te': {"a`b\n": [1]}, "tick`": None}
    rows = [(1, 1, json.dumps(good | odd)), (2, 2, json.dumps({"parameters": good | odd, "x\ny": 2}))]
    answers = spark.createDataFrame(rows, "response_id long, ticket_id long, response string")
    assert [r.reject_reason for r in T.parse_assessments(answers, on_error="fail").collect()] == [None, None]
    assert {r.top_type for r in T.decode_responses(answers).collect()} == {"object"}
    with pytest.raises(Exception, match="bad response"):
        T.parse_assessments(answers.withColumn("response", F.lit("no")), on_error="fail").collect()
