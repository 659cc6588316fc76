"""Route model responses to team queues as they arrive."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import triage as T
from ledgerline.schemas import RESPONSE_SCHEMA


def triage_stream(
    spark: SparkSession,
    responses_path: str,
    out_root: str,
    checkpoint_path: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int = 10,
) -> StreamingQuery:
    """Appends queue rows (partitioned by route), replies and quarantined responses.

    Every table is also partitioned by the micro-batch id and written with
    dynamic partition overwrite, so a batch replayed after a restart replaces
    its own rows instead of adding them twice.
    """
    stream = (
        spark.readStream.schema(RESPONSE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(responses_path)
        .select("response_id", "ticket_id", "response")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = T.assess(batch, ("response_id", "ticket_id"), "response", keep_text=True).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        valid = parsed.where(F.col("reject_reason").isNull())
        opts = {"partitionOverwriteMode": "dynamic"}
        T.team_messages(valid).select("*", tag).write.options(**opts).mode("overwrite").partitionBy(
            "route", "batch_id"
        ).parquet(f"{out_root}/queue")
        T.suggested_replies(valid).select("*", tag).write.options(**opts).mode("overwrite").partitionBy(
            "batch_id"
        ).parquet(f"{out_root}/replies")
        parsed.where(F.col("reject_reason").isNotNull()).select(
            "response_id", "ticket_id", "response", "reject_reason", tag
        ).write.options(**opts).mode("overwrite").partitionBy("batch_id").parquet(f"{out_root}/quarantine")
        parsed.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
