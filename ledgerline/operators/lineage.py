"""Lineage as tables: events, runs, dataset edges and their transitive closure.

Events are grouped by identity with partial aggregation, so redeliveries cost
nothing beyond the scan. Edges come from pairing each event's inputs with its
outputs (two explodes of the event's own lists, never a join of tables). The
closure is a breadth-first search written as repeated joins, with the found
pairs checkpointed each round so the plan stays one join deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.files import checkpointed

EVENT_IDENTITY = ("event_type", "event_time", "run", "job", "inputs", "outputs")
TERMINAL = ("COMPLETE", "FAIL")


def dataset_uri(ref: Column) -> Column:
    """`namespace://name`, so `file` and `/data/x` give `file:///data/x`."""
    return F.concat(ref["namespace"], F.lit("://"), ref["name"])


def distinct_lineage_events(events: DataFrame) -> DataFrame:
    """One row per event; producer and received_at do not count toward identity."""
    g = events.groupBy(*EVENT_IDENTITY).agg(
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("deliveries")
    )
    return g.select(
        F.col("run.run_id").alias("run_id"),
        "event_type",
        "event_time",
        F.col("job.namespace").alias("namespace"),
        F.col("job.name").alias("job_name"),
        "inputs",
        "outputs",
        "first_received_at",
        "deliveries",
    )


def run_states(events: DataFrame) -> DataFrame:
    """Final state, start, end and duration per run; redeliveries change nothing."""
    t = F.col("event_type")
    terminal = t.isin(*TERMINAL)
    end_order = F.when(terminal, F.struct(F.col("event_time"), (t == "COMPLETE").alias("c")))
    runs = events.groupBy(F.col("run.run_id").alias("run_id")).agg(
        F.min("job.namespace").alias("namespace"),
        F.min("job.name").alias("job_name"),
        F.min(F.when(t == "START", F.col("event_time"))).alias("started_at"),
        F.max(F.when(terminal, F.col("event_time"))).alias("ended_at"),
        F.max_by(F.when(terminal, t), end_order).alias("_end_type"),
        F.max_by(t, F.struct(F.col("event_time"), t)).alias("_last_type"),
    )
    started, ended = F.col("started_at"), F.col("ended_at")
    duration = (F.unix_micros(ended) - F.unix_micros(started)) / F.lit(1_000_000.0)
    return runs.select(
        "run_id",
        "namespace",
        "job_name",
        F.coalesce(F.col("_end_type"), F.col("_last_type")).alias("state"),
        "started_at",
        "ended_at",
        duration.cast("double").alias("duration_seconds"),
    )


def job_failure_rates(states: DataFrame) -> DataFrame:
    s = F.col("state")
    g = states.groupBy("namespace", "job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "COMPLETE").alias("completed"),
        F.count_if(s == "FAIL").alias("failed"),
        F.count_if(~F.coalesce(s.isin("COMPLETE", "FAIL"), F.lit(False))).alias("unfinished"),
    )
    finished = F.col("completed") + F.col("failed")
    return g.select("*", F.when(finished > 0, F.col("failed") / finished).alias("failure_rate"))


def lineage_edges(events: DataFrame) -> DataFrame:
    """(job namespace, job, input_uri, output_uri) pairs with the last COMPLETE time."""
    pairs = (
        events.select("event_type", "event_time", "job", F.explode("inputs").alias("i"), "outputs")
        .select("event_type", "event_time", "job", "i", F.explode("outputs").alias("o"))
    )
    completed = F.when(F.col("event_type") == "COMPLETE", F.col("event_time"))
    return pairs.groupBy(
        F.col("job.namespace").alias("namespace"),
        F.col("job.name").alias("job"),
        dataset_uri(F.col("i")).alias("input_uri"),
        dataset_uri(F.col("o")).alias("output_uri"),
    ).agg(F.max(completed).alias("last_completed_at"))


def run_lineage_edges(events: DataFrame) -> DataFrame:
    """Each run's (input_uri, output_uri) pairs, named by any of its events, with the run's final state.

    Both sides are keyed by run_id: the pairs are made distinct per run before
    the join, and the run table has one row per run, so neither side repeats
    a run's events. The null-safe key keeps events without a run id.
    """
    pairs = (
        events.select(F.col("run.run_id").alias("run_id"), F.explode("inputs").alias("i"), "outputs")
        .select("run_id", dataset_uri(F.col("i")).alias("input_uri"), F.explode("outputs").alias("o"))
        .select("run_id", "input_uri", dataset_uri(F.col("o")).alias("output_uri"))
        .distinct()
    )
    states = run_states(events).select(
        F.col("run_id").alias("_run"), "namespace", F.col("job_name").alias("job"), "state", "ended_at"
    )
    return pairs.join(states, pairs["run_id"].eqNullSafe(states["_run"])).select(
        "run_id", "namespace", "job", "input_uri", "output_uri", "state", "ended_at"
    )


def dataset_last_writer(events: DataFrame) -> DataFrame:
    """Per dataset written by a COMPLETE event: the run that wrote it last and how many runs did.

    Ties in event time go to the greater run id. The grouping is by output
    dataset with partial aggregation, so a dataset written by a third of all
    runs still sends one partial row per task.
    """
    done = events.where(F.col("event_type") == "COMPLETE").select(
        F.col("run.run_id").alias("run_id"), "job", "event_time", F.explode("outputs").alias("o")
    )
    writer = F.struct("run_id", F.col("job.namespace").alias("namespace"), F.col("job.name").alias("job"))
    g = done.groupBy(dataset_uri(F.col("o")).alias("dataset_uri")).agg(
        F.max_by(writer, F.struct("event_time", "run_id")).alias("_w"),
        F.max("event_time").alias("last_completed_at"),
        F.count_distinct("run_id").alias("completed_runs"),
    )
    return g.select(
        "dataset_uri",
        F.col("_w.run_id").alias("last_run_id"),
        F.col("_w.namespace").alias("namespace"),
        F.col("_w.job").alias("job"),
        "last_completed_at",
        "completed_runs",
    )


def watermark_delays(events: DataFrame, shares: tuple[float, ...] = (0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Per job namespace: the watermark delay that keeps each share of events, and the delay that keeps all.

    An event is lost to a watermark when its first delivery arrives later than
    the delay after it happened, so each distinct event counts once, with the
    lag of its earliest delivery; redeliveries cannot rescue it. Lags below
    zero (clocks ahead of the receiver) need no delay. Both steps aggregate
    partially on each task, and the quantiles are sketches, so a namespace
    holding a third of all events still sends one small row per task.
    `events` counts the events with both an event time and a receipt time.
    """
    first = events.groupBy(*EVENT_IDENTITY).agg(F.min("received_at").alias("first_received_at"))
    lag = (F.unix_micros("first_received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    delays = first.select(F.col("job.namespace").alias("namespace"), F.greatest(lag, F.lit(0.0)).alias("delay"))
    g = delays.groupBy("namespace").agg(
        F.count("delay").alias("events"),
        F.percentile_approx("delay", list(shares), accuracy).alias("_q"),
        F.max("delay").alias("max_delay_seconds"),
    )
    names = [f"delay_p{str(q * 100).rstrip('0').rstrip('.').replace('.', '_')}_seconds" for q in shares]
    return g.select("namespace", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "max_delay_seconds")


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cuts the plan with a reliable checkpoint in the session's checkpoint folder."""
    return checkpointed(df)


def lineage_upstream_closure(edges: DataFrame) -> DataFrame:
    """Every (dataset_uri, upstream_uri) reachable by one or more edges, with the fewest hops.

    Round h joins the pairs first found at h hops to the edges once more; pairs
    seen before are dropped with an anti join, so cycles end on their own. Each
    round's result is checkpointed, which keeps every plan one round deep.
    """
    graph = _checkpointed(
        edges.select(F.col("input_uri").alias("src"), F.col("output_uri").alias("dst"))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
    )
    frontier = _checkpointed(
        graph.where(F.col("src") != F.col("dst")).select(
            F.col("dst").alias("dataset_uri"), F.col("src").alias("upstream_uri"), F.lit(1).alias("hops")
        )
    )
    found = frontier
    hops = 1
    while not frontier.isEmpty():
        hops += 1
        step = (
            frontier.join(graph, frontier["upstream_uri"] == graph["dst"])
            .select("dataset_uri", F.col("src").alias("upstream_uri"))
            .where(F.col("dataset_uri") != F.col("upstream_uri"))
            .distinct()
        )
        fresh = step.join(found, ["dataset_uri", "upstream_uri"], "left_anti").select(
            "dataset_uri", "upstream_uri", F.lit(hops).alias("hops")
        )
        frontier = _checkpointed(fresh)
        found = _checkpointed(found.unionByName(frontier))
    return found.select("dataset_uri", "upstream_uri", F.col("hops").cast("int").alias("hops"))


def lineage_downstream_impact(edges: DataFrame, closure: DataFrame) -> DataFrame:
    """Per uri in the edges: how many datasets depend on it, and the deepest chain."""
    uris = edges.select(F.explode(F.array("input_uri", "output_uri")).alias("uri")).where(F.col("uri").isNotNull()).distinct()
    impact = closure.groupBy(F.col("upstream_uri").alias("uri")).agg(
        F.count(F.lit(1)).alias("downstream"), F.max("hops").alias("max_hops")
    )
    j = uris.join(impact, "uri", "left")
    return j.select(
        "uri", F.coalesce(F.col("downstream"), F.lit(0)).cast("long").alias("downstream"), F.col("max_hops").cast("int")
    )


def stale_outputs(edges: DataFrame) -> DataFrame:
    """Outputs last built before one of their inputs was rebuilt, with that newest input."""
    built = edges.groupBy(F.col("output_uri").alias("uri")).agg(F.max("last_completed_at").alias("built_at"))
    links = edges.select("input_uri", "output_uri").distinct()
    out_b = built.select(F.col("uri").alias("output_uri"), "built_at").where(F.col("built_at").isNotNull())
    in_b = built.select(F.col("uri").alias("input_uri"), F.col("built_at").alias("input_built_at")).where(
        F.col("input_built_at").isNotNull()
    )
    j = links.join(out_b, "output_uri").join(in_b, "input_uri")
    newest = j.groupBy("output_uri", "built_at").agg(
        F.max("input_built_at").alias("newest_input_built_at"),
        F.min_by(F.col("input_uri"), F.struct((-F.unix_micros("input_built_at")).alias("t"), F.col("input_uri"))).alias(
            "newest_input_uri"
        ),
    )
    return newest.where(F.col("newest_input_built_at") > F.col("built_at")).select(
        "output_uri", "built_at", "newest_input_uri", "newest_input_built_at"
    )


def declared_lineage_coverage(datasets: DataFrame, edges: DataFrame) -> DataFrame:
    """Whether each dataset's declared raw -> curated edge was observed, and when it last completed."""
    declared = datasets.select(
        "dataset_id",
        F.concat(F.lit("file://"), F.col("input_path")).alias("input_uri"),
        F.concat(F.lit("file://"), F.col("output_path")).alias("output_uri"),
    )
    seen = edges.groupBy("input_uri", "output_uri").agg(
        F.lit(True).alias("observed"), F.max("last_completed_at").alias("last_completed_at")
    )
    j = declared.join(seen, ["input_uri", "output_uri"], "left")
    return j.select(
        "dataset_id", "input_uri", "output_uri", F.coalesce(F.col("observed"), F.lit(False)).alias("observed"),
        "last_completed_at",
    )


def lineage_arrival_lag(events: DataFrame, late_seconds: float = 3600) -> DataFrame:
    """Deliveries, distinct events, redeliveries and lateness per job namespace."""
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    per_event = events.select(*EVENT_IDENTITY, lag.alias("lag")).groupBy(*EVENT_IDENTITY).agg(
        F.count(F.lit(1)).alias("d"),
        F.count_if(F.col("lag") > F.lit(late_seconds)).alias("late"),
        F.max("lag").alias("max_lag"),
    )
    g = per_event.groupBy(F.col("job.namespace").alias("namespace")).agg(
        F.sum("d").alias("deliveries"),
        F.count(F.lit(1)).alias("events"),
        F.sum("late").alias("late_deliveries"),
        F.max("max_lag").alias("max_lag_seconds"),
    )
    return g.select(
        "namespace",
        F.col("deliveries").cast("long"),
        F.col("events").cast("long"),
        (F.col("deliveries") - F.col("events")).cast("long").alias("redeliveries"),
        F.col("late_deliveries").cast("long"),
        F.col("max_lag_seconds").cast("double"),
    )
