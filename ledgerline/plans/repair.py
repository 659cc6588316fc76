"""Repair after a crash: curate again what can't be trusted, and only that."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.inspection import METRIC_FIELDS
from ledgerline.plans.curation import run_curation_with_lineage
from ledgerline.sources.files import checkpointed


def damaged_outputs(datasets: DataFrame, status: DataFrame, reconciliation: DataFrame) -> DataFrame:
    """(dataset_id, reason) of the registered outputs whose files and stored metrics don't bear each other out.

    `status` is the state of each output folder, `reconciliation` its rows against the stored count.
    """
    checks = datasets.select("dataset_id", "output_exists").join(status.select("dataset_id", "state"), "dataset_id", "left").join(reconciliation, "dataset_id", "left")
    reason = (
        F.when(~F.col("output_exists"), "missing").when(F.col("state") == "no_parts", "no_parts").when(F.col("unreadable_parts") > 0, "unreadable")
        .when(F.col("stored_curated_rows").isNull(), "no_metrics").when(~F.col("matches"), "mismatch")
    )
    return checks.select("dataset_id", reason.alias("reason")).where("reason is not null")


def repair_outputs(spark: SparkSession, datasets: DataFrame, damaged: DataFrame, events_path: str) -> DataFrame:
    """Curates the `damaged` datasets (dataset_id, reason) in new runs, with lineage events below `events_path`.

    All outputs are judged before the first one is written. Sound datasets aren't touched, and a dataset without raw files fails and keeps what it has.
    """
    damaged = checkpointed(damaged)
    runs = run_curation_with_lineage(spark, datasets.join(damaged, "dataset_id", "left_semi"), events_path)
    return damaged.join(runs, "dataset_id").select("dataset_id", "reason", "state", *METRIC_FIELDS)
