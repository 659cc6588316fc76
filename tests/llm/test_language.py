"""Language identification: accuracy on held-out documents, and odd texts."""

from pyspark.sql import functions as F

from ledgerline.llm.language import identify_document_languages, identify_languages, language_samples


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang").collect()}
    rows = identify_document_languages(spark, tables).where("held_out").collect()
    assert len(rows) > 2000
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) > 0.98 * len(rows)
    assert sum(r.rejected for r in rows) < 0.01 * len(rows)


def test_odd_texts_and_columns(spark, sf):
    samples = language_samples(spark.read.parquet(f"{sf}/documents.parquet"))
    rows = [(1, None), (2, ""), (3, "12 + 3 = 15 !"), (4, "the thing and the other " * 20000), (4, "日本語"), (5, "² ½ Ⅷ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("other"))
    got = identify_languages(docs, samples).collect()
    assert [r.lang_pred == "und" for r in got] == [True, True, True, False, False, True]
    assert [r.rejected for r in got][:4] == [True, True, True, False]
    assert all(0 <= r.score <= 1 for r in got)
    assert identify_languages(docs.limit(0), samples).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_short_texts_are_told_apart(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null")
    short = docs.where("length(text) < 40")
    rows = identify_languages(short, language_samples(docs.where("length(text) >= 40"))).collect()
    assert len(rows) > 50
    assert sum(r.lang_pred == r.lang and not r.rejected for r in rows) > 0.85 * len(rows)
