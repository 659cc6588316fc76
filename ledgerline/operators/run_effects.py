"""What failed and bad runs mean for the data: how long it went unprocessed, and where it still lies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lineage import dataset_uri, run_states
from ledgerline.operators.ordered import with_count_before, with_last_before
from ledgerline.operators.rebuild import Rounds
from ledgerline.sources.files import checkpointed


def run_datasets(events: DataFrame, side: str) -> DataFrame:
    """Distinct (run_id, uri) of the datasets in the `inputs` or `outputs` of any event of a run."""
    refs = events.select(F.col("run.run_id").alias("run_id"), F.explode(side).alias("ref")).select("run_id", dataset_uri(F.col("ref")).alias("uri"))
    return refs.where("run_id is not null and uri is not null").distinct()


def processing_outages(events: DataFrame) -> DataFrame:
    """Per job and input dataset, every stretch from a failed run to the next completed one.

    The completed runs before a run number its stretch, and the next completed run closes it. Runs
    without an end neither start nor end an outage.
    """
    ended = run_states(events).where("state in ('COMPLETE', 'FAIL') and run_id is not null").select("run_id", "namespace", "job_name", "state", "ended_at")
    runs = ended.join(run_datasets(events, "inputs").withColumnRenamed("uri", "input_uri"), "run_id")
    # A job may lack a name or a namespace, which joins would drop.
    keyed = runs.withColumn("job", F.to_json(F.struct("namespace", "job_name")))
    complete = F.col("state") == "COMPLETE"
    stretches = with_count_before(keyed, ("job", "input_uri"), "ended_at", ("run_id",), complete, "stretch").groupBy("job", "input_uri", "stretch").agg(
        F.min("namespace").alias("namespace"), F.min("job_name").alias("job_name"), F.min(F.when(~complete, F.struct("ended_at", "run_id"))).alias("first"),
        F.count_if(~complete).alias("failed_runs"), F.max(F.when(complete, F.col("ended_at"))).alias("recovered_at"),
    )
    failed_at = F.col("first.ended_at")
    return stretches.where("failed_runs > 0").select(
        "namespace", "job_name", "input_uri", F.col("first.run_id").alias("first_run_id"), failed_at.alias("failed_at"), "failed_runs", "recovered_at",
        ((F.unix_micros("recovered_at") - F.unix_micros(failed_at)) / F.lit(1_000_000.0)).alias("outage_seconds"),
    )


def data_sources(runs: DataFrame, reads: DataFrame, writes: DataFrame) -> DataFrame:
    """Distinct (run_id, source_run_id): whose data each run took over.

    A run reads a dataset as the last write at or before its start left it. `runs` has run_id, started_at and ended_at.
    """
    columns = ("uri", "time", "is_read", "run_id")
    written = writes.join(runs, "run_id").select("uri", F.col("ended_at").alias("time"), F.lit(False).alias("is_read"), "run_id")
    # The write before each write serves runs without length, which would otherwise read their own.
    written = with_last_before(written, ("uri",), "time", ("is_read", "run_id"), F.col("run_id"), "before")
    read = reads.join(runs, "run_id").where("started_at is not null").select("uri", F.col("started_at").alias("time"), F.lit(True).alias("is_read"), "run_id")
    both = written.select(*columns, F.struct("run_id", "before").alias("write")).unionByName(read, allowMissingColumns=True)
    found = with_last_before(both, ("uri",), "time", ("is_read", "run_id"), F.col("write"), "last").where("is_read")
    source = F.when(F.col("last.run_id") == F.col("run_id"), F.col("last.before")).otherwise(F.col("last.run_id"))
    return found.select("run_id", source.alias("source_run_id")).where("source_run_id is not null").distinct()


def run_data_reach(events: DataFrame) -> DataFrame:
    """The outputs whose current content holds data of a run, and over how many reads it got there.

    Starts from the run that wrote each output last and follows whose data it took over, a read at a time.
    """
    runs = checkpointed(run_states(events).where("state = 'COMPLETE' and run_id is not null").select("run_id", "started_at", "ended_at"))
    writes = run_datasets(events, "outputs")
    sources = checkpointed(data_sources(runs, run_datasets(events, "inputs"), writes))
    current = writes.join(runs, "run_id").groupBy("uri").agg(F.max(F.struct("ended_at", "run_id"))["run_id"].alias("run_id")).select("run_id", F.col("uri").alias("output_uri"))
    rounds = Rounds(current, "reach")
    fresh = rounds.add(current)
    while not fresh.isEmpty():
        further = fresh.join(sources, "run_id").select(F.col("source_run_id").alias("run_id"), "output_uri").distinct()
        fresh = rounds.add(further.join(rounds.all(), ["run_id", "output_uri"], "left_anti"))
    return rounds.all().select("run_id", "output_uri", (F.col("round") - 1).cast("int").alias("hops"))
