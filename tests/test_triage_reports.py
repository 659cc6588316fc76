"""Reports over model answers, on small tables made up for the tests."""

import datetime as dt
import json

from ledgerline.operators import triage as T
from ledgerline.plans import triage

START = dt.datetime(2025, 1, 1)
RESPONSES = "response_id long, ticket_id long, attempt int, model string, requested_at timestamp, latency_ms int, response string"


def answer(team, priority):
    return json.dumps({"summary": "s", "priority": priority, "owning_team": team, "reply": "r"})


def after(seconds):
    return START + dt.timedelta(seconds=seconds)


def test_turnaround_takes_the_first_valid_answer_to_arrive(spark):
    tickets = spark.createDataFrame([(i, START) for i in range(1, 6)], "ticket_id long, submitted_at timestamp")
    responses = spark.createDataFrame([
        (1, 1, 1, "m", after(1), 9000, answer("spark", "p1")),   # asked first, arrives at 10 s
        (2, 1, 2, "m", after(2), 500, answer("platform", "p2")),  # arrives at 2.5 s
        (3, 2, 1, "m", after(1), 0, "no idea"),
        (4, 2, 2, "m", after(4), 500, answer("platform", "p2")),
        (5, 3, 1, "m", after(-5), 0, answer("spark", "p1")),      # before the ticket
        (7, 4, 2, "m", None, 10, answer("spark", "p1")),          # no time, yet the only valid answer
        (8, 99, 1, "m", after(1), 10, answer("spark", "p1")),     # no such ticket
    ], RESPONSES)
    got = sorted(tuple(r) for r in T.triage_turnaround(tickets, responses).collect())
    assert got == [("platform", "p2", 2, 3.5, 4.5), ("spark", "p1", 2, -5.0, -5.0)]


def test_turnaround_and_backlog_cover_all_tickets(spark, sf, odd):
    for tables in (sf, odd):
        waits = triage.triage_turnaround(spark, tables).collect()
        backlog = triage.triage_backlog(spark, tables).count()
        assert sum(r.tickets for r in waits) + backlog == spark.read.parquet(f"{tables}/tickets.parquet").count()


def test_agreement_compares_the_last_valid_answers(spark):
    responses = spark.createDataFrame([
        (1, 1, 1, "b", START, 1, answer("spark", "p1")),
        (2, 1, 2, "b", START, 1, answer("platform", "p1")),  # b's verdict on ticket 1
        (3, 1, 3, "b", START, 1, "no idea"),
        (4, 1, 1, "a", START, 1, answer("platform", "p2")),
        (5, 2, 1, "a", START, 1, answer("spark", "p1")),
        (6, 2, 1, "b", START, 1, answer("spark", "p2")),
        (7, 2, 1, "b", START, 1, answer("spark", "p1")),     # ties go to the greater id
        (8, 2, 1, "B", START, 1, answer("platform", "p1")),
        (9, 3, 1, "a", START, 1, answer("spark", "p1")),     # nobody else
        (10, None, 1, "a", START, 1, answer("spark", "p1")),
        (11, None, 1, "b", START, 1, answer("spark", "p1")),
    ], RESPONSES)
    assert sorted(tuple(r) for r in T.model_agreement(responses).collect()) == [
        ("B", "a", 1, 0, 1, 0), ("B", "b", 1, 0, 1, 0), ("a", "b", 2, 2, 1, 1),
    ]
