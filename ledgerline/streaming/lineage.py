"""Maintain the lineage edge table from arriving lineage events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.lineage import lineage_edges
from ledgerline.plans.publish import publish_keyed
from ledgerline.schemas import LINEAGE_EVENT_SCHEMA


def lineage_edges_stream(
    spark: SparkSession,
    events_path: str,
    edges_table: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = 10,
) -> StreamingQuery:
    """Upserts edges as events arrive, however late.

    The last completion time per edge is a running maximum kept in the state
    store, so duplicates change nothing and a late COMPLETE still moves it;
    no watermark drops late events. Each micro-batch publishes the edges that it changed; read the
    table with `plans.publish.read_keyed`.
    """
    events = (
        spark.readStream.schema(LINEAGE_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(events_path)
    )
    edges = lineage_edges(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        publish_keyed(batch.sparkSession, batch, edges_table, "namespace", "job", "input_uri", "output_uri")

    writer = edges.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
