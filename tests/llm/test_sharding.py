"""Shard sizes, gapless places and what a grown map moves."""

from pyspark.sql import functions as F

from ledgerline.llm.sharding import first_map, newest_map, placed_records, rebalanced_map, sharded_documents, slot_totals, slotted_records


def documents(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("repeat('é', cast(id % 97 as int))").alias("text"), F.lit(7).alias("size"))
    odd = spark.createDataFrame([(5, None), (None, None), (None, ""), (5, "same"), (5, "same")], "doc_id long, text string")
    return rows.unionByName(odd.withColumn("size", F.lit(7)))


def test_shards_are_even_and_places_gapless(spark, scratch):
    docs = documents(spark)
    rows = sharded_documents(docs, scratch, shards=5, slots=512).collect()
    assert len(rows) == 3005
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) < 0.03 * max(sizes)
    for s in range(5):
        places = sorted(r.slot for r in rows if r.shard == s)
        assert places == list(range(len(places)))


def test_growth_moves_slots_only_into_the_new_shard(spark):
    records = slotted_records(documents(spark), 512)
    totals = slot_totals(records)
    old = rebalanced_map(first_map(spark, 5, 512), totals, 5)
    new = {r.virtual_slot: r.shard for r in rebalanced_map(old, totals, 6).collect()}
    moved = {r.virtual_slot: new[r.virtual_slot] for r in old.collect() if new[r.virtual_slot] != r.shard}
    assert len(new) == 512 and set(moved.values()) == {5}
    sizes = {r.virtual_slot: r["bytes"] for r in totals.collect()}
    assert sum(sizes.get(s, 0) for s in moved) < 1.05 * sum(sizes.values()) / 6
    assert placed_records(records, old, totals).count() == 3005


def test_a_later_run_edits_the_stored_map(spark, scratch):
    docs = documents(spark)
    first = {r.virtual_slot: r.shard for r in sharded_documents(docs, scratch, shards=5, slots=512).collect()}
    version, stored = newest_map(spark, scratch)
    assert version == 2 and {r.virtual_slot: r.shard for r in stored.collect()}.items() >= first.items()
    again = {r.virtual_slot: r.shard for r in sharded_documents(docs, scratch, shards=5).collect()}
    assert again == first and newest_map(spark, scratch)[0] == 3
    grown = {r.virtual_slot: r.shard for r in sharded_documents(docs, scratch, shards=6).collect()}
    assert {shard for slot, shard in grown.items() if shard != first[slot]} == {5} and newest_map(spark, scratch)[0] == 4


def test_empty_table(spark, scratch):
    assert sharded_documents(spark.createDataFrame([], "doc_id long, text string"), scratch).count() == 0
