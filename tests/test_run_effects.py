"""Outages and the reach of a run's data, on random timelines made up for the tests, by going through the runs one by one."""

import datetime as dt
import random

from ledgerline.operators.run_effects import processing_outages, run_data_reach
from ledgerline.schemas import LINEAGE_EVENT_SCHEMA

START = dt.datetime(2025, 1, 1)


def timeline(seed, runs=150):
    """run_id -> (job, inputs, outputs, start or None, end, final state)"""
    rng = random.Random(seed)
    made = {}
    for i in range(runs):
        start = rng.randrange(0, 400) * 3600
        end = start + rng.choice([0, 1800, 3600, 7200])
        names = [rng.sample("abcdefg", rng.choice([0, 1, 1, 2])) for _ in range(2)]
        made[f"r{rng.randrange(10**6):06}"] = rng.choice("jk"), *names, rng.choice([start, start, start, None]), end, rng.choice(["COMPLETE", "COMPLETE", "FAIL", "RUNNING"])
    return made


def as_events(spark, runs):
    def event(kind, time, run, job, inputs, outputs):
        refs = [[("s", name) for name in names] + [("s", None)] for names in (inputs, outputs)]
        at = START + dt.timedelta(seconds=time)
        return kind, at, (run,), ("jobs", job), *refs, "test", at

    rows = []
    for run, (job, inputs, outputs, start, end, state) in runs.items():
        if start is not None:
            rows += [event("START", start, run, job, [], outputs)] * 2
        rows += [event(state, end, run, job, inputs, [])] * 2
        rows += [event("RUNNING", end, run, job, [], outputs)]
    return spark.createDataFrame(rows, LINEAGE_EVENT_SCHEMA)


def test_outages_end_with_the_next_completed_run(spark):
    runs = timeline(1)
    expected = set()
    for job in "jk":
        for name in "abcdefg":
            ended = sorted((end, run, state) for run, (j, inputs, _, _, end, state) in runs.items() if j == job and name in inputs and state != "RUNNING")
            failed = []
            for end, run, state in [*ended, (None, None, "COMPLETE")]:
                if state == "FAIL":
                    failed.append((end, run))
                elif failed:
                    expected.add((job, f"s://{name}", failed[0][1], len(failed), None if end is None else float(end - failed[0][0])))
                    failed = []
    rows = processing_outages(as_events(spark, runs)).collect()
    assert {(r.job_name, r.input_uri, r.first_run_id, r.failed_runs, r.outage_seconds) for r in rows} == expected and len(rows) == len(expected) > 20
    assert all((r.recovered_at is None) == (r.outage_seconds is None) for r in rows)


def test_data_reaches_outputs_through_reads(spark):
    runs = timeline(2)
    done = {run: x for run, x in runs.items() if x[5] == "COMPLETE"}
    writes = {name: sorted((x[4], run) for run, x in done.items() if name in x[2]) for name in "abcdefg"}
    sources = {}
    for run, (_, inputs, _, start, _, _) in done.items():
        earlier = [[w for w in writes[name] if start is not None and w[0] <= start and w[1] != run] for name in inputs]
        sources[run] = {found[-1][1] for found in earlier if found}
    expected = {}
    for name, written in writes.items():
        level, hops = {written[-1][1]} if written else set(), 0
        while level:
            expected |= {(run, f"s://{name}"): hops for run in level}
            level, hops = {s for run in level for s in sources[run] if (s, f"s://{name}") not in expected}, hops + 1
    rows = run_data_reach(as_events(spark, runs)).collect()
    assert {(r.run_id, r.output_uri): r.hops for r in rows} == expected and len(rows) == len(expected) and max(expected.values()) > 2
