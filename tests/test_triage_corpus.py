"""Response corpus: every shape a model answer takes, with the expected outcome."""

import datetime as dt
import json

import pytest

from ledgerline.operators import triage as T
from ledgerline.schemas import DEFAULT_TICKET

OBJ = '{"summary":"job stalled","priority":"p1","owning_team":"spark","reply":"on it"}'
SQ = "{'summary': 'job stalled', 'priority': 'p1', 'owning_team': 'spark', 'reply': 'on it'"

CORPUS = [
    (OBJ, None),
    ("```JSON\n" + OBJ + "\n```", None),
    ("\t\n```\n" + OBJ + "\n```", None),
    ('Here it is: {"summary":"job stalled",\n"priority":"p1",\n"owning_team":"spark",\n"reply":"on it"} Thanks.', None),
    ("[" + OBJ + "]", None),
    (SQ + ", 'x': None}", None),
    (OBJ[:-1] + ",}", None),
    ('{"name":"triage","parameters":' + OBJ + "}", None),
    (OBJ[:-1] + ',"parameters":"text"}', None),
    ('{"summary":"job stalled","priority":"p9","priority":"p1","owning_team":"spark","reply":"on it"}', None),
    (OBJ.replace('"on it"', '""'), None),
    (OBJ[:-1] + ',"parameters":{}}', "bad_field"),
    ('{"parameters":{"parameters":' + OBJ + "}}", "bad_field"),
    ('{"summary":"job stalled","priority":"p1","owning_team":"spark"}', "bad_field"),
    (OBJ.replace('"job stalled"', "5"), "bad_field"),
    (OBJ.replace('"p1"', '"P1"'), "bad_enum"),
    (OBJ.replace('"spark"', '"billing"'), "bad_enum"),
    (OBJ + " and " + OBJ, "undecodable"),
    ("[" + OBJ + "," + OBJ + "]", "not_object"),
    (SQ + ", 'x': null}", "undecodable"),
    ("I cannot help.", "undecodable"),
    (OBJ + "] see {note}", "undecodable"),
    (None, "no_response"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, 100 + i, text) for i, (text, _) in enumerate(CORPUS)]
    df = spark.createDataFrame(rows, "response_id long, ticket_id long, response string")
    return {r.response_id: r for r in T.parse_assessments(df).collect()}


@pytest.mark.parametrize("case", range(len(CORPUS)))
def test_corpus_case(parsed, case):
    expected = CORPUS[case][1]
    row = parsed[case]
    assert row.reject_reason == expected
    if expected is None:
        assert (row.summary, row.priority, row.owning_team) == ("job stalled", "p1", "spark")
    else:
        assert row.summary is None and row.reply is None


def test_valid_rows_route_and_message(spark):
    df = spark.createDataFrame([(1, 7, OBJ)], "response_id long, ticket_id long, response string")
    a = T.parse_assessments(df)
    (m,) = T.team_messages(a).collect()
    assert m.route == "handle_spark_ticket" and m.message == "Spark team handling: job stalled"


def test_decode_kinds(spark):
    spans = ["[1, 2]", "{1, 2}", "'a'", "NaN", "True", "None", "(1, 2)", '{"a": 1, "a": 2}', "nope", None]
    df = spark.createDataFrame(list(enumerate(spans)), "response_id long, response string")
    got = {r.response_id: (r.decoded_by, r.top_type) for r in T.decode_responses(df).collect()}
    assert got[0] == ("json", "array")
    assert got[1] == ("literal", "set")
    assert got[2] == ("literal", "string")
    assert got[3] == ("json", "number")
    assert got[4] == ("literal", "boolean")
    assert got[5] == ("literal", "null")
    assert got[6] == ("literal", "array")
    assert got[7] == ("json", "object")
    assert got[8] == (None, None)
    assert got[9] == (None, None)


def test_fence_and_span(spark):
    df = spark.createDataFrame([(1, "  ```json\n{\"a\": 1}\n```  "), (2, "no braces"), (3, None)],
                               "response_id long, response string")
    cleaned = {r.response_id: r.cleaned for r in T.strip_code_fences(df).collect()}
    assert cleaned == {1: '{"a": 1}', 2: "no braces", 3: None}
    spans = {r.response_id: r.span for r in T.extract_object_spans(df).collect()}
    assert spans[1] == '{"a": 1}' and spans[2] == "no braces" and spans[3] is None
    assert json.loads(spans[1]) == {"a": 1}


def test_lone_surrogate_escape_in_fallback(spark):
    # NaN sends the answer to the Python decoder; the summary holds a lone surrogate escape.
    text = '{"summary":"a\\ud800b","priority":"p2","owning_team":"lineage","reply":"r","x":NaN}'
    df = spark.createDataFrame([(1, 1, text)], "response_id long, ticket_id long, response string")
    (row,) = T.parse_assessments(df).collect()
    assert row.reject_reason is None and row.owning_team == "lineage" and row.summary.startswith("a")


def test_repeated_prompts_groups(spark):
    t = dt.datetime(2025, 3, 1)
    # Ticket texts made up for the test.
    rows = [
        (1, t + dt.timedelta(hours=2), "ann", "Job failed"),
        (2, t + dt.timedelta(hours=1), "bob", "Job failed"),
        (3, None, "bob", "Job failed"),
        (4, t, "cy", "Job failed "),
        (5, t, "cy", None),
        (6, t, "dee", None),
        (7, t, "dee", DEFAULT_TICKET),
        (8, t, "eve", ""),
    ]
    tickets = spark.createDataFrame(rows, "ticket_id long, submitted_at timestamp, requester string, ticket string")
    got = sorted((r.prompt, r.first_ticket_id, r.tickets, r.requesters) for r in T.repeated_prompts(tickets).collect())
    assert got == sorted([("Job failed", 2, 3, 2), (DEFAULT_TICKET, 5, 3, 2)])
