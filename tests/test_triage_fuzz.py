"""Generated model answers in many shapes, parsed by Spark and by a plain Python parser."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.operators import triage as T

from .test_triage_bruteforce import expected

text = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12)
field_value = st.one_of(text, st.sampled_from(["p0", "p1", "p3", "P1", "spark", "lineage", "platform", " spark"]),
                        st.integers(-3, 3), st.none(), st.booleans())
assessment = st.fixed_dictionaries(
    {},
    optional={"summary": field_value, "priority": field_value, "owning_team": field_value, "reply": field_value,
              "extra": field_value},
)


def render(obj, shape):
    body = json.dumps(obj)
    return {
        "plain": body,
        "fenced": "```json\n" + body + "\n```",
        "prose": "Sure! " + body + " Hope this helps.",
        "repr": repr(obj),
        "envelope": json.dumps({"name": "triage", "parameters": obj}),
        "array": "[" + body + "]",
        "two": body + " " + body,
        "trailing": body[:-1] + ",}" if len(obj) else body,
    }[shape]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(assessment, st.sampled_from(
    ["plain", "fenced", "prose", "repr", "envelope", "array", "two", "trailing"])), min_size=1, max_size=40))
def test_generated_answers(spark, items):
    responses = [render(obj, shape) for obj, shape in items]
    df = spark.createDataFrame([(i, i, r) for i, r in enumerate(responses)],
                               "response_id long, ticket_id long, response string")
    got = {r.response_id: (r.reject_reason, None if r.reject_reason else (r.summary, r.priority, r.owning_team, r.reply))
           for r in T.parse_assessments(df).collect()}
    assert got == {i: expected(r) for i, r in enumerate(responses)}
