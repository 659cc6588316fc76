"""What must be rebuilt after a change, in which order and by which jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lineage import stale_outputs
from ledgerline.sources.files import checkpointed, scratch_folder


class Rounds:
    """Rows found round by round. Each round is written once, in a folder of its own that tells its number."""

    def __init__(self, like: DataFrame, purpose: str):
        self.spark, self.schema = like.sparkSession, like.schema
        self.root, self.count = scratch_folder(self.spark, purpose), 0

    def add(self, rows: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/round={self.count}"
        rows.write.parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def all(self) -> DataFrame:
        """Every row so far, with its `round`."""
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        return self.spark.read.schema(f"{schema}, round long").parquet(self.root)


def affected_outputs(links: DataFrame, changed: DataFrame) -> DataFrame:
    """The outputs (uri) in `changed` and all that depend on them through `links` (input_uri, output_uri)."""
    rounds = Rounds(changed, "affected")
    fresh = rounds.add(changed)
    while not fresh.isEmpty():
        reached = links.join(fresh.withColumnRenamed("uri", "input_uri"), "input_uri", "left_semi").select(F.col("output_uri").alias("uri")).distinct()
        fresh = rounds.add(reached.join(rounds.all(), "uri", "left_anti"))
    return rounds.all().select("uri")


def build_steps(links: DataFrame, outputs: DataFrame) -> DataFrame:
    """(uri, step) for each of `outputs` (uri) that has a place in an order where every input comes before its outputs.

    A round takes the outputs that wait for no input any more. What lies on or behind a cycle waits for ever and gets no step.
    """
    rounds = Rounds(outputs, "steps")
    left, waiting = outputs, links
    while True:
        placed = rounds.add(left.join(waiting.select(F.col("output_uri").alias("uri")), "uri", "left_anti"))
        if placed.isEmpty():
            return rounds.all().withColumnRenamed("round", "step")
        left = checkpointed(left.join(placed, "uri", "left_anti"))
        waiting = checkpointed(waiting.join(placed.withColumnRenamed("uri", "input_uri"), "input_uri", "left_anti"))


def rebuild_plan(edges: DataFrame) -> DataFrame:
    """Each output that is stale or depends on one, with its step in the rebuild and the jobs that write it.

    Outputs of one step can be built at the same time. `step` is null for outputs on a cycle of outputs to be rebuilt and for
    those that it feeds. The number of Spark jobs grows with the longest chain of datasets, not with their number.
    """
    edges = checkpointed(edges.where("output_uri is not null"))
    links = checkpointed(edges.where("input_uri is not null").select("input_uri", "output_uri").distinct())
    stale = checkpointed(stale_outputs(edges).select(F.col("output_uri").alias("uri")))
    affected = checkpointed(affected_outputs(links, stale))
    both = links.join(affected.withColumnRenamed("uri", "input_uri"), "input_uri", "left_semi")
    steps = build_steps(checkpointed(both), affected)
    jobs = edges.groupBy(F.col("output_uri").alias("uri")).agg(F.array_sort(F.collect_set(F.struct("namespace", "job"))).alias("jobs"))
    found = affected.join(jobs, "uri").join(steps, "uri", "left").join(stale.withColumn("is_stale", F.lit(True)), "uri", "left")
    return found.select(F.col("uri").alias("output_uri"), F.coalesce("is_stale", F.lit(False)).alias("is_stale"), "step", "jobs")
