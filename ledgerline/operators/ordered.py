"""What came before a row, for keys with any number of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_last_before(rows: DataFrame, keys: tuple[str, ...], time: str, ties: tuple[str, ...], value: Column, name: str) -> DataFrame:
    """Adds `name`: the last `value` that isn't null among the rows of the same `keys` before each row, by `time`, then `ties`.

    Rows are put in order a day at a time. The first rows of a day take over the last value of the days before, of which each
    day has one. So a key with very many rows is spread over as many tasks as it has days.
    """
    rows = rows.withColumn("_day", F.date_trunc("day", time)).withColumn("_own", F.when(value.isNotNull(), F.struct(time, *ties, value.alias("value"))))
    in_day = Window.partitionBy(*keys, "_day").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, -1)
    over_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.max("_own").alias("_last")).withColumn("_earlier", F.last("_last", ignorenulls=True).over(over_days))
    found = rows.withColumn("_before", F.last("_own", ignorenulls=True).over(in_day)).join(days.drop("_last"), [*keys, "_day"])
    return found.withColumn(name, F.coalesce("_before", "_earlier")["value"]).drop("_day", "_own", "_before", "_earlier")


def with_count_before(rows: DataFrame, keys: tuple[str, ...], time: str, ties: tuple[str, ...], counted: Column, name: str) -> DataFrame:
    """Adds `name`: how many earlier rows of the same `keys` are `counted`; spread over tasks in the same way."""
    rows = rows.withColumn("_day", F.date_trunc("day", time)).withColumn("_one", counted.cast("long"))
    in_day = Window.partitionBy(*keys, "_day").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, -1)
    over_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "_day").agg(F.sum("_one").alias("_total")).withColumn("_earlier", F.sum("_total").over(over_days))
    found = rows.withColumn("_before", F.sum("_one").over(in_day)).join(days.drop("_total"), [*keys, "_day"])
    zero = F.lit(0).cast("long")
    return found.withColumn(name, F.coalesce("_before", zero) + F.coalesce("_earlier", zero)).drop("_day", "_one", "_before", "_earlier")
