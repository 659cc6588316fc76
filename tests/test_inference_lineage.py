"""Model calls with a stand-in model, and the lineage closure against a plain search."""

import datetime as dt
import os
from collections import deque
from ledgerline.operators import lineage as L


def echo_model():
    """Made up for the test: answers with the prompt's length and fails on an empty prompt."""
    def answer(system_prompt, prompt):
        if not prompt:
            raise ValueError("empty prompt")
        return f"{len(prompt)}"
    return answer


def bfs_closure(edges):
    graph = {}
    for s, d in edges:
        graph.setdefault(d, set()).add(s)
    out = {}
    for start in {d for _, d in edges}:
        seen, q = {}, deque([(start, 0)])
        while q:
            node, h = q.popleft()
            for up in graph.get(node, ()):
                if up != start and up not in seen:
                    seen[up] = h + 1
                    q.append((up, h + 1))
        for up, h in seen.items():
            out[(start, up)] = h
    return out


def test_closure_matches_search_with_cycle(spark):
    pairs = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "b"), ("a", "d"), ("x", "x"), ("y", "a")]
    t = dt.datetime(2025, 1, 1)
    rows = [("COMPLETE", t, ("r",), ("ns", "j"), [("file", s)], [("file", d)]) for s, d in pairs]
    events = spark.createDataFrame(
        rows,
        "event_type string, event_time timestamp, run struct<run_id:string>, job struct<namespace:string,name:string>, "
        "inputs array<struct<namespace:string,name:string>>, outputs array<struct<namespace:string,name:string>>",
    )
    got = {(r.dataset_uri, r.upstream_uri): r.hops for r in L.lineage_upstream_closure(L.lineage_edges(events)).collect()}
    want = {(f"file://{d}", f"file://{u}"): h for (d, u), h in bfs_closure(pairs).items()}
    assert got == want


def test_impact_and_staleness_match_python(spark, sf):
    edges = L.lineage_edges(spark.read.parquet(f"{sf}/lineage_events.parquet"))
    rows = edges.collect()
    closure = L.lineage_upstream_closure(edges)
    pairs = {(r.dataset_uri, r.upstream_uri): r.hops for r in closure.collect()}
    uris = {u for r in rows for u in (r.input_uri, r.output_uri) if u is not None}
    want_impact = {}
    for u in uris:
        deps = [h for (d, up), h in pairs.items() if up == u]
        want_impact[u] = (len(deps), max(deps) if deps else None)
    got_impact = {r.uri: (r.downstream, r.max_hops) for r in L.lineage_downstream_impact(edges, closure).collect()}
    assert got_impact == want_impact

    built = {}
    for r in rows:
        if r.last_completed_at is not None:
            built[r.output_uri] = max(built.get(r.output_uri, r.last_completed_at), r.last_completed_at)
    want_stale = {}
    for out, b in built.items():
        inputs = {r.input_uri for r in rows if r.output_uri == out and r.input_uri in built}
        if inputs:
            newest = max(built[i] for i in inputs)
            name = min(i for i in inputs if built[i] == newest)
            if newest > b:
                want_stale[out] = (b, name, newest)
    got_stale = {r.output_uri: (r.built_at, r.newest_input_uri, r.newest_input_built_at)
                 for r in L.stale_outputs(edges).collect()}
    assert got_stale == want_stale


def test_last_writer_and_run_edges(spark):
    t1, t2 = dt.datetime(2025, 1, 1, 10), dt.datetime(2025, 1, 1, 12)
    src, out = [("file", "/raw/a")], [("file", "/cur/a")]
    rows = [
        ("START", t1, ("r1",), ("ns", "load"), src, out),
        ("COMPLETE", t1, ("r1",), ("ns", "load"), src, out),
        ("COMPLETE", t1, ("r1",), ("ns", "load"), src, out),  # redelivered
        # r2 and r3 complete at the same time; the greater run id is the last writer.
        ("COMPLETE", t2, ("r2",), ("ns", "load"), src, out),
        ("COMPLETE", t2, ("r3",), ("ns", "reload"), src, out),
        # A later failure names the output but does not write it.
        ("FAIL", dt.datetime(2025, 1, 2), ("r4",), ("ns", "load"), src, out),
        ("START", t1, ("r5",), ("ns", "load"), [], out),
    ]
    events = spark.createDataFrame(
        rows,
        "event_type string, event_time timestamp, run struct<run_id:string>, job struct<namespace:string,name:string>, "
        "inputs array<struct<namespace:string,name:string>>, outputs array<struct<namespace:string,name:string>>",
    )
    w = L.dataset_last_writer(events).collect()
    assert [(r.dataset_uri, r.last_run_id, r.job, r.last_completed_at, r.completed_runs) for r in w] == [
        ("file:///cur/a", "r3", "reload", t2, 3)
    ]
    got = sorted((r.run_id, r.state, r.input_uri, r.output_uri) for r in L.run_lineage_edges(events).collect())
    assert got == [
        ("r1", "COMPLETE", "file:///raw/a", "file:///cur/a"),
        ("r2", "COMPLETE", "file:///raw/a", "file:///cur/a"),
        ("r3", "COMPLETE", "file:///raw/a", "file:///cur/a"),
        ("r4", "FAIL", "file:///raw/a", "file:///cur/a"),
    ]
