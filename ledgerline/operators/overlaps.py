"""Runs that wrote the same output at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lineage import dataset_uri


def run_writes(events: DataFrame) -> DataFrame:
    """(output_uri, run_id, start, end): every output of every run, with the run's first and last event in microseconds."""
    run_id = F.col("run.run_id").alias("run_id")
    known = events.where(F.col("run.run_id").isNotNull())
    time = F.unix_micros("event_time")
    spans = known.groupBy(run_id).agg(F.min(time).alias("start"), F.max(time).alias("end")).where(F.col("end") > F.col("start"))
    outputs = known.select(run_id, F.explode("outputs").alias("o")).select("run_id", dataset_uri(F.col("o")).alias("output_uri"))
    return outputs.where("output_uri is not null").distinct().join(spans, "run_id")


def overlapping_runs(events: DataFrame) -> DataFrame:
    """Pairs of runs that overlap on an output that both write, the one that started earlier first.

    Two runs overlap if the later one starts within the earlier one. So each run is filed in the stretches of time
    that it covers, and met with the starts that fall into them. A run's stretches are as long as itself, rounded up to a
    power of two, but no longer than the output's runs are on average: a short run is met with few starts, a very long one is
    spread over many stretches, and all runs together fill no more than about three stretches each.
    """
    writes = run_writes(events)
    length = F.col("end") - F.col("start")
    widest = writes.groupBy("output_uri").agg(F.ceil(F.log2(F.avg(length))).cast("int").alias("widest"))
    # Stretches of 2^width microseconds.
    filed = writes.join(widest, "output_uri").withColumn("width", F.least(F.ceil(F.log2(length)).cast("int"), "widest"))
    widths = filed.select("output_uri", "width").distinct()
    covered = F.expr("sequence(shiftright(start, width), shiftright(end - 1, width))")
    first = filed.select("output_uri", "width", F.explode(covered).alias("stretch"), *(F.col(c).alias(f"first_{c}") for c in ("run_id", "start", "end")))
    second = writes.join(widths, "output_uri").select(
        "output_uri", "width", F.expr("shiftright(start, width)").alias("stretch"), *(F.col(c).alias(f"second_{c}") for c in ("run_id", "start", "end"))
    )
    within = F.struct("first_start", "first_run_id") < F.struct("second_start", "second_run_id")
    pairs = first.join(second, ["output_uri", "width", "stretch"]).where(within & (F.col("second_start") < F.col("first_end")))
    overlap = (F.least("first_end", "second_end") - F.col("second_start")) / F.lit(1_000_000.0)
    return pairs.select("output_uri", "first_run_id", "second_run_id", overlap.alias("overlap_seconds"))
