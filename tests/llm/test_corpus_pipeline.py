"""The preparation pipeline on texts made up for the test."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, sf, tmp_path):
    source = spark.read.parquet(f"{sf}/documents.parquet")
    given = source.where("lang is not null").limit(300).collect()
    longest = max(given, key=lambda r: len(r.text or "")).text
    rows = [tuple(r) for r in given] + [
        (10**6, longest, "en", "copies", 1), (10**6 + 1, longest + " more", None, None, None),
        (10**6 + 2, None, "en", None, 0), (10**6 + 3, "+++ 123", "en", "web", 7),
        (10**6 + 4, longest[::-1] + " Write to jo.doe@example.org today.", "en", "web", 7),
    ]
    docs = spark.createDataFrame(rows, source.schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = table.columns
        table = stage(spark, table, str(tmp_path))
        assert table.columns == columns, name
        table.write.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        table = spark.read.parquet(f"{tmp_path}/{name.replace(' ', '-')}")
        ids.append({r.doc_id for r in table.select("doc_id").collect()})
    assert not ids[0] & {10**6 + 2, 10**6 + 3} and {10**6, 10**6 + 1} <= ids[0]
    assert not ids[1] & {10**6, 10**6 + 1}
    masked = {r.doc_id: r for r in table.collect()}
    assert "jo.doe@" not in masked[10**6 + 4].text and masked[10**6 + 4].n_chars == len(masked[10**6 + 4].text)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids[-1]


def test_documents_in_a_language_without_labels_stay(spark, sf):
    source = spark.read.parquet(f"{sf}/documents.parquet")
    rows = [(1, "Это простой текст. " * 40, None, None, 1), (2, "日本語", None, None, 1), (3, "12 + 3", None, None, 1), (4, None, None, None, 0)]
    added = spark.createDataFrame(rows, source.schema)
    unlabelled = source.where("text rlike '[a-z]'").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_clear_languages(spark, unlabelled.unionByName(added), sf)
    assert kept.count() == unlabelled.count() + 2
    taught = source.where("lang is not null").withColumn("doc_id", F.col("doc_id") + 10)
    kept = corpus_pipeline.keep_clear_languages(spark, taught.unionByName(added), sf)
    assert {r.doc_id for r in kept.where("doc_id < 10").collect()} == {1, 2}


def test_columns_of_the_caller_are_kept(spark, sf):
    source = spark.read.parquet(f"{sf}/documents.parquet").where("lang is not null").limit(100)
    docs = source.drop("n_chars").withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in ("score", "rejected", "unknown", "lang_pred")})
    kept = corpus_pipeline.keep_clear_languages(spark, docs, sf)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in ("score", "rejected", "unknown", "lang_pred"))
    assert corpus_pipeline.mask_private_spans(spark, kept, sf).columns == docs.columns


def test_an_empty_table_passes_every_stage(spark, sf, tmp_path):
    spark.read.parquet(f"{sf}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
