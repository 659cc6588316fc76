"""Shards built from fixed virtual slots.

Every record hashes into one of a few thousand slots, once and for all. A small
slot-to-shard map says where each slot lives; rebalancing edits the map and never
rehashes a record. Maps are stored by version, so any earlier placement can be read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged
from ledgerline.sources.files import list_files, scratch_folder

SLOTS = 8192
RECORD_OVERHEAD = 8


def slotted_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus 8), text_crc32 and virtual_slot of every row; a null text has no bytes.

    The slot hashes id and text together, so one id on many rows, or one text
    under many ids, still spreads over the slots.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(RECORD_OVERHEAD)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).alias("virtual_slot"),
    )


def slot_totals(records: DataFrame) -> DataFrame:
    """Bytes and rows per virtual slot, summed on every task before the shuffle."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Map of version 1: slots dealt to the shards in turn, before any size is known."""
    slot = F.col("id")
    return spark.range(slots).select(slot.alias("virtual_slot"), (slot % shards).cast("int").alias("shard"))


def _before(value: Column, window) -> Column:
    return F.sum(value).over(window) - value


def rebalanced_map(slot_map: DataFrame, totals: DataFrame, shards: int) -> DataFrame:
    """The map edited so that `shards` shards hold nearly equal bytes, moving as few slots as it can.

    Each shard keeps its largest slots until they reach the mean; what is left over fills
    the gaps of the others, laid end to end. A shard ends within about one moved
    slot of the mean. Growing the number of shards moves slots only into the new
    ones. The work is on the map alone, which has a fixed number of rows.
    """
    largest_first = [F.col("bytes").desc(), F.col("virtual_slot")]
    everything = Window.partitionBy(F.lit(0))
    sized = slot_map.join(totals, "virtual_slot", "left").select(
        "virtual_slot", "shard", F.coalesce("bytes", F.lit(0)).alias("bytes")
    )
    marked = sized.withColumn("mean", F.ceil(F.sum("bytes").over(everything) / shards)).withColumn(
        "stays",
        (_before(F.col("bytes"), Window.partitionBy("shard").orderBy(*largest_first)) < F.col("mean"))
        & (F.col("shard") < shards),
    )
    held = marked.groupBy("shard").agg(
        F.sum(F.when(F.col("stays"), F.col("bytes"))).alias("held"), F.max("mean").alias("mean")
    )
    gaps = (
        slot_map.sparkSession.range(shards).select(F.col("id").cast("int").alias("shard"))
        .join(held, "shard", "left")
        .withColumn("gap", F.greatest(F.lit(0), F.max("mean").over(everything) - F.coalesce("held", F.lit(0))))
        .select(
            _before(F.col("gap"), everything.orderBy("shard")).cast("double").alias("at"),
            F.lit(0).alias("is_slot"), "shard", F.lit(None).cast("long").alias("virtual_slot"),
        )
    )
    surplus = marked.where(~F.col("stays")).select(
        (_before(F.col("bytes"), everything.orderBy(*largest_first)) + F.col("bytes") / 2).alias("at"),
        F.lit(1).alias("is_slot"), F.lit(None).cast("int").alias("shard"), "virtual_slot",
    )
    moved = (
        gaps.unionByName(surplus)
        .withColumn("shard", F.last("shard", ignorenulls=True).over(everything.orderBy("at", "is_slot", "shard")))
        .where("is_slot = 1").select("virtual_slot", "shard")
    )
    return marked.where("stays").select("virtual_slot", "shard").unionByName(moved)


def store_map(slot_map: DataFrame, folder: str, version: int) -> DataFrame:
    """Writes one version of the map below `folder` and returns it as stored; stored versions are never changed."""
    path = f"{folder}/version={version}"
    slot_map.coalesce(1).write.mode("error").parquet(path)
    return slot_map.sparkSession.read.schema(slot_map.schema).parquet(path)


def newest_map(spark: SparkSession, folder: str) -> tuple[int, DataFrame] | None:
    """The highest version stored below `folder` with its map, None if there is none."""
    versions = [int(row.path.rpartition("=")[2]) for row in list_files(spark, f"{folder.rstrip('/')}/version=*").collect()]
    return (max(versions), spark.read.parquet(f"{folder}/version={max(versions)}")) if versions else None


def placed_records(records: DataFrame, slot_map: DataFrame, totals: DataFrame) -> DataFrame:
    """Each record with its shard and its place there, gapless from 0.

    Records are numbered within their virtual slot, and the slots of a shard lie
    one after another; so no task ever holds a whole shard.
    """
    starts = slot_map.join(totals, "virtual_slot").select(
        "virtual_slot", "shard",
        _before(F.col("rows"), Window.partitionBy("shard").orderBy("virtual_slot")).alias("first"),
    )
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("nth", F.row_number().over(within))
        .join(starts, "virtual_slot")
        .withColumn("slot", F.col("first") + F.col("nth") - 1)
        .drop("first", "nth")
    )


def sharded_documents(docs: DataFrame, map_folder: str, shards: int = 24, slots: int = SLOTS) -> DataFrame:
    """Every row of `docs` with a shard of nearly equal bytes.

    The newest map in `map_folder` is edited to even out the bytes, and stored as the next version; without one, the slots are first dealt
    in turn. A stored map also decides how many slots there are.

    Defined cases: a null text counts as no bytes; equal rows share a slot and get
    places of their own; an empty table gives no rows; other columns are ignored.
    """
    newest = newest_map(docs.sparkSession, map_folder)
    version, dealt = newest or (1, store_map(first_map(docs.sparkSession, shards, slots), map_folder, 1))
    records = staged(slotted_records(docs, dealt.count()), "slotted-records")
    totals = staged(slot_totals(records).coalesce(1), "slot-totals")
    balanced = store_map(rebalanced_map(dealt, totals, shards), map_folder, version + 1)
    return placed_records(records, balanced, totals)


def shard_documents_by_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    placed = sharded_documents(docs, scratch_folder(spark, "slot-maps"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
