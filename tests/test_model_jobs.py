"""Jobs that call a model: what they send, what a failed call does, and what they publish. All texts are made up for the tests."""

import glob
import json
import os
from pathlib import Path
from ledgerline.plans import triage_jobs
from ledgerline.plans.publish import publish_keyed, read_keyed

ORDER = {"order_id": "A", "customer_id": "C", "order_ts": "2025-01-01T00:00:00", "product": "p", "status": "new", "quantity": 2, "unit_price": 60.0}


def echo():
    """A stand-in for a model that answers with what it was sent, and fails when told to."""
    def answer(system_prompt, prompt):
        if "FAIL" in prompt:
            raise ValueError("no answer")
        return json.dumps([system_prompt, prompt])

    return answer


def sent(text):
    return json.loads(text)[1]


def test_publishing_writes_only_the_buckets_it_touches(spark, scratch):
    table = f"{scratch}/answers"
    schema = "k long, part string, text string"
    rows = {(i, "x" if i % 2 else None): "old" for i in range(200)}
    publish_keyed(spark, spark.createDataFrame([(*k, v) for k, v in rows.items()], schema), table, "k", "part", buckets=8)
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*/*.parquet")}
    fresh = spark.createDataFrame([(4, None, "new"), (5, None, "added")], schema)
    for _ in range(2):
        published = publish_keyed(spark, fresh, table, "k", "part", buckets=99)
        rows |= {(4, None): "new", (5, None): "added"}
        assert sorted(map(str, published.collect())) == sorted(map(str, spark.createDataFrame([(*k, v) for k, v in rows.items()], schema).collect()))
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*/*.parquet")}
    assert len(before) == 8 and len(before.items() & after.items()) >= 6
    assert publish_keyed(spark, fresh.limit(0), table, "k", "part").count() == read_keyed(spark, table).count() == 201
    wider = publish_keyed(spark, spark.createDataFrame([(4, None, "new", 1)], schema + ", score int"), table, "k", "part")
    assert {r.score for r in wider.collect()} == {None, 1} and wider.count() == 201


def test_strict_delivery_is_all_or_nothing(spark, scratch):
    def answer(**changes):
        return json.dumps({"summary": "s", "priority": "p1", "owning_team": "spark", "reply": "r"} | changes)

    def run(rows):
        responses = spark.createDataFrame(rows, "response_id long, ticket_id long, response string")
        return sorted(tuple(r) for r in triage_jobs.team_queues_strict_run(spark, responses, scratch).collect())

    def tables():
        return [t and sorted(tuple(r) for r in t.collect()) for t in (triage_jobs.delivered(spark, scratch, name) for name in ("queue", "replies"))]

    assert run([(1, 10, "no")]) == [(1, 10, "undecodable")] and tables() == [None, None]
    assert run([(1, 10, answer()), (2, 11, answer(owning_team="lineage"))]) == []
    first = tables()
    assert [r[0] for r in first[0]] == [1, 2] and first[1] == [(1, 10, "r"), (2, 11, "r")]
    assert run([(3, 10, answer()), (4, 11, None), (5, 12, answer(priority="P1")), (6, 12, "{")]) == [
        (4, 11, "no_response"), (5, 12, "bad_enum"), (6, 12, "undecodable"),
    ]
    assert tables() == first
    assert run([]) == [] and tables() == [[], []]
