"""Rebuild order and overlapping runs on small graphs and timelines made up for the tests."""

import datetime as dt
import random
from collections import defaultdict

from ledgerline.operators.lineage import lineage_edges
from ledgerline.operators.overlaps import overlapping_runs
from ledgerline.operators.rebuild import rebuild_plan
from ledgerline.plans import lineage
from ledgerline.schemas import LINEAGE_EVENT_SCHEMA

START = dt.datetime(2025, 1, 1)


def event(kind, seconds, run, inputs, outputs, job="j"):
    def refs(names):
        return [(name if name is None else "s", name) for name in names]

    time = START + dt.timedelta(seconds=seconds)
    return kind, time, (run,), ("jobs", job), refs(inputs), refs(outputs), "test", time


def plan(spark, edges):
    """`edges`: (input, output, completion time or None)."""
    events = [event("COMPLETE" if t is not None else "START", t or 0, f"r{i}", [a], [b], f"{a}-{b}") for i, (a, b, t) in enumerate(edges)]
    rows = rebuild_plan(lineage_edges(spark.createDataFrame(events * 2, LINEAGE_EVENT_SCHEMA))).collect()
    return {r.output_uri[4:]: (r.is_stale, r.step, [j.job for j in r.jobs]) for r in rows}


def test_diamond_and_longest_path(spark):
    edges = [("raw", "a", 9), ("a", "b", 5), ("b", "c", 6), ("a", "d", 20), ("c", "d", 6), ("x", "y", 3), ("d", "never", None)]
    assert plan(spark, edges) == {
        "b": (True, 1, ["a-b"]), "c": (False, 2, ["b-c"]), "d": (False, 3, ["a-d", "c-d"]), "never": (False, 4, ["d-never"]),
    }


def test_cycles_have_no_order(spark):
    edges = [
        ("raw", "self", 9), ("self", "self", 1), ("a", "b", 5), ("b", "a", 7), ("b", "behind", 8), ("behind", "further", 9), ("new", "free", 3), ("raw", "new", 4),
        ("b", "self", 2),
    ]
    found = plan(spark, edges)
    assert {name: step for name, (_, step, _) in found.items()} == {"self": None, "a": None, "b": None, "behind": None, "further": None, "free": 1}


def test_steps_of_stored_events_are_longest_chains(spark, sf):
    edges = [(r.input_uri, r.output_uri) for r in lineage.lineage_edges(spark, sf).collect()]
    stale = {r.output_uri for r in lineage.stale_outputs(spark, sf).collect()}
    found = {r.output_uri: r for r in lineage.rebuild_plan(spark, sf).collect()}
    into, affected = defaultdict(set), set(stale)
    for a, b in edges:
        into[b].add(a)
    while more := {b for b in into if b not in affected and into[b] & affected}:
        affected |= more
    assert set(found) == affected and stale == {uri for uri, r in found.items() if r.is_stale}
    assert affected and all(r.step == 1 + max([found[a].step for a in into[uri] & affected], default=0) for uri, r in found.items())


def test_runs_of_all_lengths_overlap(spark):
    rng = random.Random(3)
    spans = {f"r{i:03}": (s := rng.randrange(5000), s + rng.choice([0, 1, 3, 20, 90, 4000])) for i in range(300)}
    spans |= {"long": (0, 9000), "same1": (40, 50), "same2": (40, 50), "touch": (50, 60)}
    outputs = {run: rng.sample(["a", "b", "c"], rng.choice([1, 1, 2])) for run in spans}
    events = []
    for run, (start, end) in spans.items():
        events += [event("START", start, run, [], outputs[run][:1])] * 2 + [event("RUNNING", end, run, ["z"], [*outputs[run], None])]
    events.append(event("START", 3, None, [], ["a"]))
    expected = set()
    for first in spans:
        for second in spans:
            (s1, e1), (s2, e2) = spans[first], spans[second]
            if (s1, first) < (s2, second) and s2 < min(e1, e2):
                expected |= {(f"s://{o}", first, second, float(min(e1, e2) - s2)) for o in set(outputs[first]) & set(outputs[second])}
    rows = overlapping_runs(spark.createDataFrame(events, LINEAGE_EVENT_SCHEMA)).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
