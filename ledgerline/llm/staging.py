"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sources.files import scratch_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Writes `df` as Parquet below the session's shared checkpoint folder and reads it back.

    Later steps then start from files that outlive a lost executor, and Spark
    knows the table's size, so it broadcasts it only when it is small.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
